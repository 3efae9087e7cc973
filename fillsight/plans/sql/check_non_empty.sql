SELECT 'Product_Inventory' AS table_name, 'empty' AS check_name, 'Product_Name' AS column_name, n AS violations, 'Product_Inventory.Product_Name has ' || CAST(n AS VARCHAR) || ' empty values.' AS message FROM (SELECT CAST(count(*) FILTER (WHERE coalesce(trim(Product_Name, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) = '', true)) AS BIGINT) AS n FROM product_inventory WHERE true) WHERE n > 0
UNION ALL
SELECT 'Product_Inventory' AS table_name, 'empty' AS check_name, 'Vendors' AS column_name, n AS violations, 'Product_Inventory.Vendors has ' || CAST(n AS VARCHAR) || ' empty values.' AS message FROM (SELECT CAST(count(*) FILTER (WHERE coalesce(trim(Vendors, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) = '', true)) AS BIGINT) AS n FROM product_inventory WHERE true) WHERE n > 0
UNION ALL
SELECT 'Purchase_Orders' AS table_name, 'empty' AS check_name, 'PO_Number' AS column_name, n AS violations, 'Purchase_Orders.PO_Number has ' || CAST(n AS VARCHAR) || ' empty values.' AS message FROM (SELECT CAST(count(*) FILTER (WHERE coalesce(trim(PO_Number, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) = '', true)) AS BIGINT) AS n FROM purchase_orders WHERE true) WHERE n > 0
UNION ALL
SELECT 'Purchase_Orders' AS table_name, 'empty' AS check_name, 'Vendor' AS column_name, n AS violations, 'Purchase_Orders.Vendor has ' || CAST(n AS VARCHAR) || ' empty values.' AS message FROM (SELECT CAST(count(*) FILTER (WHERE coalesce(trim(Vendor, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) = '', true)) AS BIGINT) AS n FROM purchase_orders WHERE true) WHERE n > 0
UNION ALL
SELECT 'Purchase_Orders' AS table_name, 'empty' AS check_name, 'Product_Name' AS column_name, n AS violations, 'Purchase_Orders.Product_Name has ' || CAST(n AS VARCHAR) || ' empty values.' AS message FROM (SELECT CAST(count(*) FILTER (WHERE coalesce(trim(Product_Name, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) = '', true)) AS BIGINT) AS n FROM purchase_orders WHERE true) WHERE n > 0
UNION ALL
SELECT 'Sales_Invoiced' AS table_name, 'empty' AS check_name, 'SO_Number' AS column_name, n AS violations, 'Sales_Invoiced.SO_Number has ' || CAST(n AS VARCHAR) || ' empty values.' AS message FROM (SELECT CAST(count(*) FILTER (WHERE coalesce(trim(SO_Number, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) = '', true)) AS BIGINT) AS n FROM sales_invoiced WHERE true) WHERE n > 0
UNION ALL
SELECT 'Sales_Invoiced' AS table_name, 'empty' AS check_name, 'Pharmacy_Name' AS column_name, n AS violations, 'Sales_Invoiced.Pharmacy_Name has ' || CAST(n AS VARCHAR) || ' empty values.' AS message FROM (SELECT CAST(count(*) FILTER (WHERE coalesce(trim(Pharmacy_Name, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) = '', true)) AS BIGINT) AS n FROM sales_invoiced WHERE true) WHERE n > 0
UNION ALL
SELECT 'Sales_Invoiced' AS table_name, 'empty' AS check_name, 'Product' AS column_name, n AS violations, 'Sales_Invoiced.Product has ' || CAST(n AS VARCHAR) || ' empty values.' AS message FROM (SELECT CAST(count(*) FILTER (WHERE coalesce(trim(Product, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) = '', true)) AS BIGINT) AS n FROM sales_invoiced WHERE true) WHERE n > 0
