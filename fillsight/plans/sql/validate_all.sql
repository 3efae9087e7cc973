WITH i AS (WITH counts AS (SELECT CAST(count(*) FILTER (WHERE coalesce(trim(Product_Name, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) = '', true)) AS BIGINT) AS n0, CAST(count(*) FILTER (WHERE coalesce(trim(Vendors, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) = '', true)) AS BIGINT) AS n1, CAST(count(*) FILTER (WHERE (CASE WHEN isnan(CAST(Sales_Price AS DOUBLE)) THEN NULL ELSE CAST(Sales_Price AS DOUBLE) END) IS NULL) AS BIGINT) AS n2, CAST(count(*) FILTER (WHERE (CASE WHEN isnan(CAST(Sales_Price AS DOUBLE)) THEN NULL ELSE CAST(Sales_Price AS DOUBLE) END) < 0) AS BIGINT) AS n3, CAST(count(*) FILTER (WHERE (CASE WHEN isnan(CAST(Cost AS DOUBLE)) THEN NULL ELSE CAST(Cost AS DOUBLE) END) IS NULL) AS BIGINT) AS n4, CAST(count(*) FILTER (WHERE (CASE WHEN isnan(CAST(Cost AS DOUBLE)) THEN NULL ELSE CAST(Cost AS DOUBLE) END) < 0) AS BIGINT) AS n5, CAST(count(*) FILTER (WHERE (CASE WHEN isnan(CAST(Qty_On_Hand AS DOUBLE)) THEN NULL ELSE CAST(Qty_On_Hand AS DOUBLE) END) IS NULL) AS BIGINT) AS n6, CAST(count(*) FILTER (WHERE (CASE WHEN isnan(CAST(Qty_On_Hand AS DOUBLE)) THEN NULL ELSE CAST(Qty_On_Hand AS DOUBLE) END) < 0) AS BIGINT) AS n7, CAST(count(*) FILTER (WHERE (CASE WHEN isnan(CAST(Lagos AS DOUBLE)) THEN NULL ELSE CAST(Lagos AS DOUBLE) END) IS NULL) AS BIGINT) AS n8, CAST(count(*) FILTER (WHERE (CASE WHEN isnan(CAST(Lagos AS DOUBLE)) THEN NULL ELSE CAST(Lagos AS DOUBLE) END) < 0) AS BIGINT) AS n9, CAST(count(*) FILTER (WHERE (CASE WHEN isnan(CAST(Ibadan AS DOUBLE)) THEN NULL ELSE CAST(Ibadan AS DOUBLE) END) IS NULL) AS BIGINT) AS n10, CAST(count(*) FILTER (WHERE (CASE WHEN isnan(CAST(Ibadan AS DOUBLE)) THEN NULL ELSE CAST(Ibadan AS DOUBLE) END) < 0) AS BIGINT) AS n11, CAST(count(*) FILTER (WHERE (CASE WHEN regexp_full_match(Date_Added, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT prefix(Date_Added, '0000') THEN CAST(try_strptime(Date_Added, '%Y-%m-%d') AS DATE) END) IS NULL) AS BIGINT) AS n12, CAST(count(*) FILTER (WHERE (CASE WHEN isnan(CAST(Lagos AS DOUBLE)) THEN NULL ELSE CAST(Lagos AS DOUBLE) END) + (CASE WHEN isnan(CAST(Ibadan AS DOUBLE)) THEN NULL ELSE CAST(Ibadan AS DOUBLE) END) > (CASE WHEN isnan(CAST(Qty_On_Hand AS DOUBLE)) THEN NULL ELSE CAST(Qty_On_Hand AS DOUBLE) END)) AS BIGINT) AS n13 FROM product_inventory), items AS (SELECT 0 AS idx, 'empty' AS check_name, 'Product_Name' AS column_name, 'error' AS severity, n0 AS violations, 'Product_Inventory.Product_Name has ' || CAST(n0 AS VARCHAR) || ' empty values.' AS message FROM counts
UNION ALL SELECT 1 AS idx, 'empty' AS check_name, 'Vendors' AS column_name, 'error' AS severity, n1 AS violations, 'Product_Inventory.Vendors has ' || CAST(n1 AS VARCHAR) || ' empty values.' AS message FROM counts
UNION ALL SELECT 2 AS idx, 'non_numeric' AS check_name, 'Sales_Price' AS column_name, 'error' AS severity, n2 AS violations, 'Product_Inventory.Sales_Price has ' || CAST(n2 AS VARCHAR) || ' non-numeric values.' AS message FROM counts
UNION ALL SELECT 3 AS idx, 'negative' AS check_name, 'Sales_Price' AS column_name, 'error' AS severity, n3 AS violations, 'Product_Inventory.Sales_Price has ' || CAST(n3 AS VARCHAR) || ' negative values.' AS message FROM counts
UNION ALL SELECT 4 AS idx, 'non_numeric' AS check_name, 'Cost' AS column_name, 'error' AS severity, n4 AS violations, 'Product_Inventory.Cost has ' || CAST(n4 AS VARCHAR) || ' non-numeric values.' AS message FROM counts
UNION ALL SELECT 5 AS idx, 'negative' AS check_name, 'Cost' AS column_name, 'error' AS severity, n5 AS violations, 'Product_Inventory.Cost has ' || CAST(n5 AS VARCHAR) || ' negative values.' AS message FROM counts
UNION ALL SELECT 6 AS idx, 'non_numeric' AS check_name, 'Qty_On_Hand' AS column_name, 'error' AS severity, n6 AS violations, 'Product_Inventory.Qty_On_Hand has ' || CAST(n6 AS VARCHAR) || ' non-numeric values.' AS message FROM counts
UNION ALL SELECT 7 AS idx, 'negative' AS check_name, 'Qty_On_Hand' AS column_name, 'error' AS severity, n7 AS violations, 'Product_Inventory.Qty_On_Hand has ' || CAST(n7 AS VARCHAR) || ' negative values.' AS message FROM counts
UNION ALL SELECT 8 AS idx, 'non_numeric' AS check_name, 'Lagos' AS column_name, 'error' AS severity, n8 AS violations, 'Product_Inventory.Lagos has ' || CAST(n8 AS VARCHAR) || ' non-numeric values.' AS message FROM counts
UNION ALL SELECT 9 AS idx, 'negative' AS check_name, 'Lagos' AS column_name, 'error' AS severity, n9 AS violations, 'Product_Inventory.Lagos has ' || CAST(n9 AS VARCHAR) || ' negative values.' AS message FROM counts
UNION ALL SELECT 10 AS idx, 'non_numeric' AS check_name, 'Ibadan' AS column_name, 'error' AS severity, n10 AS violations, 'Product_Inventory.Ibadan has ' || CAST(n10 AS VARCHAR) || ' non-numeric values.' AS message FROM counts
UNION ALL SELECT 11 AS idx, 'negative' AS check_name, 'Ibadan' AS column_name, 'error' AS severity, n11 AS violations, 'Product_Inventory.Ibadan has ' || CAST(n11 AS VARCHAR) || ' negative values.' AS message FROM counts
UNION ALL SELECT 12 AS idx, 'invalid_date' AS check_name, 'Date_Added' AS column_name, 'error' AS severity, n12 AS violations, 'Product_Inventory.Date_Added has ' || CAST(n12 AS VARCHAR) || ' invalid dates.' AS message FROM counts
UNION ALL SELECT 13 AS idx, 'location_stock' AS check_name, 'Qty_On_Hand' AS column_name, 'warning' AS severity, n13 AS violations, 'Product_Inventory has ' || CAST(n13 AS VARCHAR) || ' rows where Lagos + Ibadan is greater than Qty_On_Hand.' AS message FROM counts) SELECT CAST(row_number() OVER (ORDER BY idx) AS INTEGER) AS seq, 'Product_Inventory' AS table_name, check_name, column_name, severity, violations, message FROM items WHERE violations > 0), p AS (WITH counts AS (SELECT CAST(count(*) FILTER (WHERE coalesce(trim(PO_Number, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) = '', true)) AS BIGINT) AS n0, CAST(count(*) FILTER (WHERE coalesce(trim(Vendor, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) = '', true)) AS BIGINT) AS n1, CAST(count(*) FILTER (WHERE coalesce(trim(Product_Name, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) = '', true)) AS BIGINT) AS n2, CAST(count(*) - count(DISTINCT coalesce(PO_Number, chr(0) || 'null')) AS BIGINT) AS n3, CAST(count(*) FILTER (WHERE (CASE WHEN isnan(CAST(Qty_Ordered AS DOUBLE)) THEN NULL ELSE CAST(Qty_Ordered AS DOUBLE) END) IS NULL) AS BIGINT) AS n4, CAST(count(*) FILTER (WHERE (CASE WHEN isnan(CAST(Qty_Ordered AS DOUBLE)) THEN NULL ELSE CAST(Qty_Ordered AS DOUBLE) END) < 0) AS BIGINT) AS n5, CAST(count(*) FILTER (WHERE (CASE WHEN isnan(CAST(Qty_Received AS DOUBLE)) THEN NULL ELSE CAST(Qty_Received AS DOUBLE) END) IS NULL) AS BIGINT) AS n6, CAST(count(*) FILTER (WHERE (CASE WHEN isnan(CAST(Qty_Received AS DOUBLE)) THEN NULL ELSE CAST(Qty_Received AS DOUBLE) END) < 0) AS BIGINT) AS n7, CAST(count(*) FILTER (WHERE (CASE WHEN isnan(CAST(Unit_Price AS DOUBLE)) THEN NULL ELSE CAST(Unit_Price AS DOUBLE) END) IS NULL) AS BIGINT) AS n8, CAST(count(*) FILTER (WHERE (CASE WHEN isnan(CAST(Unit_Price AS DOUBLE)) THEN NULL ELSE CAST(Unit_Price AS DOUBLE) END) < 0) AS BIGINT) AS n9, CAST(count(*) FILTER (WHERE (CASE WHEN isnan(CAST(Total AS DOUBLE)) THEN NULL ELSE CAST(Total AS DOUBLE) END) IS NULL) AS BIGINT) AS n10, CAST(count(*) FILTER (WHERE (CASE WHEN isnan(CAST(Total AS DOUBLE)) THEN NULL ELSE CAST(Total AS DOUBLE) END) < 0) AS BIGINT) AS n11, CAST(count(*) FILTER (WHERE (CASE WHEN isnan(CAST(Qty_Ordered AS DOUBLE)) THEN NULL ELSE CAST(Qty_Ordered AS DOUBLE) END) <= 0) AS BIGINT) AS n12, CAST(count(*) FILTER (WHERE (CASE WHEN regexp_full_match(Order_Date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND NOT suffix(Order_Date, '/0000') THEN CAST(try_strptime(Order_Date, '%d/%m/%Y') AS DATE) END) IS NULL) AS BIGINT) AS n13, CAST(count(*) FILTER (WHERE (CASE WHEN regexp_full_match(Delivery_Date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND NOT suffix(Delivery_Date, '/0000') THEN CAST(try_strptime(Delivery_Date, '%d/%m/%Y') AS DATE) END) IS NULL) AS BIGINT) AS n14, CAST(CASE WHEN count(*) FILTER (WHERE (CASE WHEN regexp_full_match(Order_Date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND NOT suffix(Order_Date, '/0000') THEN CAST(try_strptime(Order_Date, '%d/%m/%Y') AS DATE) END) IS NULL OR (CASE WHEN regexp_full_match(Delivery_Date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND NOT suffix(Delivery_Date, '/0000') THEN CAST(try_strptime(Delivery_Date, '%d/%m/%Y') AS DATE) END) IS NULL) = 0 THEN count(*) FILTER (WHERE (CASE WHEN regexp_full_match(Delivery_Date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND NOT suffix(Delivery_Date, '/0000') THEN CAST(try_strptime(Delivery_Date, '%d/%m/%Y') AS DATE) END) < (CASE WHEN regexp_full_match(Order_Date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND NOT suffix(Order_Date, '/0000') THEN CAST(try_strptime(Order_Date, '%d/%m/%Y') AS DATE) END)) ELSE 0 END AS BIGINT) AS n15, CAST(count(*) FILTER (WHERE (CASE WHEN isnan(CAST(Qty_Received AS DOUBLE)) THEN NULL ELSE CAST(Qty_Received AS DOUBLE) END) > (CASE WHEN isnan(CAST(Qty_Ordered AS DOUBLE)) THEN NULL ELSE CAST(Qty_Ordered AS DOUBLE) END)) AS BIGINT) AS n16, CAST(count(*) FILTER (WHERE abs((round_even((CASE WHEN isnan(CAST(Qty_Received AS DOUBLE)) THEN NULL ELSE CAST(Qty_Received AS DOUBLE) END) * (CASE WHEN isnan(CAST(Unit_Price AS DOUBLE)) THEN NULL ELSE CAST(Unit_Price AS DOUBLE) END) * 100, 0) / 100) - (round_even((CASE WHEN isnan(CAST(Total AS DOUBLE)) THEN NULL ELSE CAST(Total AS DOUBLE) END) * 100, 0) / 100)) > 0.01) AS BIGINT) AS n17 FROM purchase_orders), items AS (SELECT 0 AS idx, 'empty' AS check_name, 'PO_Number' AS column_name, 'error' AS severity, n0 AS violations, 'Purchase_Orders.PO_Number has ' || CAST(n0 AS VARCHAR) || ' empty values.' AS message FROM counts
UNION ALL SELECT 1 AS idx, 'empty' AS check_name, 'Vendor' AS column_name, 'error' AS severity, n1 AS violations, 'Purchase_Orders.Vendor has ' || CAST(n1 AS VARCHAR) || ' empty values.' AS message FROM counts
UNION ALL SELECT 2 AS idx, 'empty' AS check_name, 'Product_Name' AS column_name, 'error' AS severity, n2 AS violations, 'Purchase_Orders.Product_Name has ' || CAST(n2 AS VARCHAR) || ' empty values.' AS message FROM counts
UNION ALL SELECT 3 AS idx, 'duplicate' AS check_name, 'PO_Number' AS column_name, 'error' AS severity, n3 AS violations, 'Purchase_Orders.PO_Number has ' || CAST(n3 AS VARCHAR) || ' duplicate values.' AS message FROM counts
UNION ALL SELECT 4 AS idx, 'non_numeric' AS check_name, 'Qty_Ordered' AS column_name, 'error' AS severity, n4 AS violations, 'Purchase_Orders.Qty_Ordered has ' || CAST(n4 AS VARCHAR) || ' non-numeric values.' AS message FROM counts
UNION ALL SELECT 5 AS idx, 'negative' AS check_name, 'Qty_Ordered' AS column_name, 'error' AS severity, n5 AS violations, 'Purchase_Orders.Qty_Ordered has ' || CAST(n5 AS VARCHAR) || ' negative values.' AS message FROM counts
UNION ALL SELECT 6 AS idx, 'non_numeric' AS check_name, 'Qty_Received' AS column_name, 'error' AS severity, n6 AS violations, 'Purchase_Orders.Qty_Received has ' || CAST(n6 AS VARCHAR) || ' non-numeric values.' AS message FROM counts
UNION ALL SELECT 7 AS idx, 'negative' AS check_name, 'Qty_Received' AS column_name, 'error' AS severity, n7 AS violations, 'Purchase_Orders.Qty_Received has ' || CAST(n7 AS VARCHAR) || ' negative values.' AS message FROM counts
UNION ALL SELECT 8 AS idx, 'non_numeric' AS check_name, 'Unit_Price' AS column_name, 'error' AS severity, n8 AS violations, 'Purchase_Orders.Unit_Price has ' || CAST(n8 AS VARCHAR) || ' non-numeric values.' AS message FROM counts
UNION ALL SELECT 9 AS idx, 'negative' AS check_name, 'Unit_Price' AS column_name, 'error' AS severity, n9 AS violations, 'Purchase_Orders.Unit_Price has ' || CAST(n9 AS VARCHAR) || ' negative values.' AS message FROM counts
UNION ALL SELECT 10 AS idx, 'non_numeric' AS check_name, 'Total' AS column_name, 'error' AS severity, n10 AS violations, 'Purchase_Orders.Total has ' || CAST(n10 AS VARCHAR) || ' non-numeric values.' AS message FROM counts
UNION ALL SELECT 11 AS idx, 'negative' AS check_name, 'Total' AS column_name, 'error' AS severity, n11 AS violations, 'Purchase_Orders.Total has ' || CAST(n11 AS VARCHAR) || ' negative values.' AS message FROM counts
UNION ALL SELECT 12 AS idx, 'non_positive' AS check_name, 'Qty_Ordered' AS column_name, 'error' AS severity, n12 AS violations, 'Purchase_Orders.Qty_Ordered has ' || CAST(n12 AS VARCHAR) || ' non-positive values.' AS message FROM counts
UNION ALL SELECT 13 AS idx, 'invalid_date' AS check_name, 'Order_Date' AS column_name, 'error' AS severity, n13 AS violations, 'Purchase_Orders.Order_Date has ' || CAST(n13 AS VARCHAR) || ' invalid dates.' AS message FROM counts
UNION ALL SELECT 14 AS idx, 'invalid_date' AS check_name, 'Delivery_Date' AS column_name, 'error' AS severity, n14 AS violations, 'Purchase_Orders.Delivery_Date has ' || CAST(n14 AS VARCHAR) || ' invalid dates.' AS message FROM counts
UNION ALL SELECT 15 AS idx, 'date_order' AS check_name, 'Delivery_Date' AS column_name, 'error' AS severity, n15 AS violations, 'Purchase_Orders has ' || CAST(n15 AS VARCHAR) || ' rows where Delivery_Date is before Order_Date.' AS message FROM counts
UNION ALL SELECT 16 AS idx, 'over_quantity' AS check_name, 'Qty_Received' AS column_name, 'error' AS severity, n16 AS violations, 'Purchase_Orders has ' || CAST(n16 AS VARCHAR) || ' rows where Qty_Received is greater than Qty_Ordered.' AS message FROM counts
UNION ALL SELECT 17 AS idx, 'total_mismatch' AS check_name, 'Total' AS column_name, 'error' AS severity, n17 AS violations, 'Purchase_Orders has ' || CAST(n17 AS VARCHAR) || ' rows where Total does not equal Qty_Received * Unit_Price.' AS message FROM counts) SELECT CAST(row_number() OVER (ORDER BY idx) AS INTEGER) AS seq, 'Purchase_Orders' AS table_name, check_name, column_name, severity, violations, message FROM items WHERE violations > 0), s AS (WITH counts AS (SELECT CAST(count(*) FILTER (WHERE coalesce(trim(SO_Number, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) = '', true)) AS BIGINT) AS n0, CAST(count(*) FILTER (WHERE coalesce(trim(Pharmacy_Name, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) = '', true)) AS BIGINT) AS n1, CAST(count(*) FILTER (WHERE coalesce(trim(Product, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) = '', true)) AS BIGINT) AS n2, CAST(count(*) - count(DISTINCT coalesce(SO_Number, chr(0) || 'null')) AS BIGINT) AS n3, CAST(count(*) FILTER (WHERE (CASE WHEN isnan(CAST(Quantity_Ordered AS DOUBLE)) THEN NULL ELSE CAST(Quantity_Ordered AS DOUBLE) END) IS NULL) AS BIGINT) AS n4, CAST(count(*) FILTER (WHERE (CASE WHEN isnan(CAST(Quantity_Ordered AS DOUBLE)) THEN NULL ELSE CAST(Quantity_Ordered AS DOUBLE) END) < 0) AS BIGINT) AS n5, CAST(count(*) FILTER (WHERE (CASE WHEN isnan(CAST(Quantity_Invoiced AS DOUBLE)) THEN NULL ELSE CAST(Quantity_Invoiced AS DOUBLE) END) IS NULL) AS BIGINT) AS n6, CAST(count(*) FILTER (WHERE (CASE WHEN isnan(CAST(Quantity_Invoiced AS DOUBLE)) THEN NULL ELSE CAST(Quantity_Invoiced AS DOUBLE) END) < 0) AS BIGINT) AS n7, CAST(count(*) FILTER (WHERE (CASE WHEN isnan(CAST(Unit_Price AS DOUBLE)) THEN NULL ELSE CAST(Unit_Price AS DOUBLE) END) IS NULL) AS BIGINT) AS n8, CAST(count(*) FILTER (WHERE (CASE WHEN isnan(CAST(Unit_Price AS DOUBLE)) THEN NULL ELSE CAST(Unit_Price AS DOUBLE) END) < 0) AS BIGINT) AS n9, CAST(count(*) FILTER (WHERE (CASE WHEN isnan(CAST(Quantity_Ordered AS DOUBLE)) THEN NULL ELSE CAST(Quantity_Ordered AS DOUBLE) END) <= 0) AS BIGINT) AS n10, CAST(count(*) FILTER (WHERE (CASE WHEN isnan(CAST(Quantity_Invoiced AS DOUBLE)) THEN NULL ELSE CAST(Quantity_Invoiced AS DOUBLE) END) > (CASE WHEN isnan(CAST(Quantity_Ordered AS DOUBLE)) THEN NULL ELSE CAST(Quantity_Ordered AS DOUBLE) END)) AS BIGINT) AS n11 FROM sales_invoiced), items AS (SELECT 0 AS idx, 'empty' AS check_name, 'SO_Number' AS column_name, 'error' AS severity, n0 AS violations, 'Sales_Invoiced.SO_Number has ' || CAST(n0 AS VARCHAR) || ' empty values.' AS message FROM counts
UNION ALL SELECT 1 AS idx, 'empty' AS check_name, 'Pharmacy_Name' AS column_name, 'error' AS severity, n1 AS violations, 'Sales_Invoiced.Pharmacy_Name has ' || CAST(n1 AS VARCHAR) || ' empty values.' AS message FROM counts
UNION ALL SELECT 2 AS idx, 'empty' AS check_name, 'Product' AS column_name, 'error' AS severity, n2 AS violations, 'Sales_Invoiced.Product has ' || CAST(n2 AS VARCHAR) || ' empty values.' AS message FROM counts
UNION ALL SELECT 3 AS idx, 'duplicate' AS check_name, 'SO_Number' AS column_name, 'error' AS severity, n3 AS violations, 'Sales_Invoiced.SO_Number has ' || CAST(n3 AS VARCHAR) || ' duplicate values.' AS message FROM counts
UNION ALL SELECT 4 AS idx, 'non_numeric' AS check_name, 'Quantity_Ordered' AS column_name, 'error' AS severity, n4 AS violations, 'Sales_Invoiced.Quantity_Ordered has ' || CAST(n4 AS VARCHAR) || ' non-numeric values.' AS message FROM counts
UNION ALL SELECT 5 AS idx, 'negative' AS check_name, 'Quantity_Ordered' AS column_name, 'error' AS severity, n5 AS violations, 'Sales_Invoiced.Quantity_Ordered has ' || CAST(n5 AS VARCHAR) || ' negative values.' AS message FROM counts
UNION ALL SELECT 6 AS idx, 'non_numeric' AS check_name, 'Quantity_Invoiced' AS column_name, 'error' AS severity, n6 AS violations, 'Sales_Invoiced.Quantity_Invoiced has ' || CAST(n6 AS VARCHAR) || ' non-numeric values.' AS message FROM counts
UNION ALL SELECT 7 AS idx, 'negative' AS check_name, 'Quantity_Invoiced' AS column_name, 'error' AS severity, n7 AS violations, 'Sales_Invoiced.Quantity_Invoiced has ' || CAST(n7 AS VARCHAR) || ' negative values.' AS message FROM counts
UNION ALL SELECT 8 AS idx, 'non_numeric' AS check_name, 'Unit_Price' AS column_name, 'error' AS severity, n8 AS violations, 'Sales_Invoiced.Unit_Price has ' || CAST(n8 AS VARCHAR) || ' non-numeric values.' AS message FROM counts
UNION ALL SELECT 9 AS idx, 'negative' AS check_name, 'Unit_Price' AS column_name, 'error' AS severity, n9 AS violations, 'Sales_Invoiced.Unit_Price has ' || CAST(n9 AS VARCHAR) || ' negative values.' AS message FROM counts
UNION ALL SELECT 10 AS idx, 'non_positive' AS check_name, 'Quantity_Ordered' AS column_name, 'error' AS severity, n10 AS violations, 'Sales_Invoiced.Quantity_Ordered has ' || CAST(n10 AS VARCHAR) || ' non-positive values.' AS message FROM counts
UNION ALL SELECT 11 AS idx, 'over_quantity' AS check_name, 'Quantity_Invoiced' AS column_name, 'error' AS severity, n11 AS violations, 'Sales_Invoiced has ' || CAST(n11 AS VARCHAR) || ' rows where Quantity_Invoiced is greater than Quantity_Ordered.' AS message FROM counts) SELECT CAST(row_number() OVER (ORDER BY idx) AS INTEGER) AS seq, 'Sales_Invoiced' AS table_name, check_name, column_name, severity, violations, message FROM items WHERE violations > 0), x AS (WITH gaps AS (SELECT 'sales products in inventory products' AS coverage, k AS missing_key FROM (SELECT DISTINCT trim(Product, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS k FROM sales_invoiced WHERE trim(Product, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) <> '') WHERE k NOT IN (SELECT k FROM (SELECT DISTINCT trim(Product_Name, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS k FROM product_inventory WHERE trim(Product_Name, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) <> ''))
UNION ALL
SELECT 'sales products in purchase-order products' AS coverage, k AS missing_key FROM (SELECT DISTINCT trim(Product, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS k FROM sales_invoiced WHERE trim(Product, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) <> '') WHERE k NOT IN (SELECT k FROM (SELECT DISTINCT trim(Product_Name, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS k FROM purchase_orders WHERE trim(Product_Name, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) <> ''))
UNION ALL
SELECT 'purchase-order products in inventory products' AS coverage, k AS missing_key FROM (SELECT DISTINCT trim(Product_Name, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS k FROM purchase_orders WHERE trim(Product_Name, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) <> '') WHERE k NOT IN (SELECT k FROM (SELECT DISTINCT trim(Product_Name, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS k FROM product_inventory WHERE trim(Product_Name, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) <> ''))
UNION ALL
SELECT 'purchase-order vendors in inventory vendors' AS coverage, k AS missing_key FROM (SELECT DISTINCT trim(Vendor, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS k FROM purchase_orders WHERE trim(Vendor, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) <> '') WHERE k NOT IN (SELECT k FROM (SELECT DISTINCT trim(Vendors, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS k FROM product_inventory WHERE trim(Vendors, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) <> ''))), agg AS (SELECT coverage, CASE coverage WHEN 'sales products in inventory products' THEN 1 WHEN 'sales products in purchase-order products' THEN 2 WHEN 'purchase-order products in inventory products' THEN 3 WHEN 'purchase-order vendors in inventory vendors' THEN 4 END AS pair, count(*) AS n, array_to_string(list_slice(list_sort(list(missing_key)), 1, 10), ', ') AS keys FROM gaps GROUP BY coverage) SELECT CAST(row_number() OVER (ORDER BY pair) AS INTEGER) AS seq, 'Cross_Table' AS table_name, 'coverage' AS check_name, coverage AS column_name, 'error' AS severity, n AS violations, CAST(n AS VARCHAR) || ' ' || replace(coverage, ' in ', ' are missing from ') || ': ' || keys || CASE WHEN n > 10 THEN ' and ' || CAST(n - 10 AS VARCHAR) || ' more' ELSE '' END || '.' AS message FROM agg), tables AS (SELECT 1 AS t, * FROM i UNION ALL SELECT 2, * FROM p UNION ALL SELECT 3, * FROM s), found AS (SELECT * FROM tables UNION ALL SELECT 4, * FROM x WHERE NOT EXISTS (SELECT 1 FROM tables WHERE severity = 'error')) SELECT CAST(row_number() OVER (ORDER BY t, seq) AS INTEGER) AS seq, table_name, check_name, column_name, severity, violations, message FROM found
