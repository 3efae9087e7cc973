WITH counts AS (SELECT CAST(count(*) FILTER (WHERE coalesce(trim(SO_Number, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) = '', true)) AS BIGINT) AS n0, CAST(count(*) FILTER (WHERE coalesce(trim(Pharmacy_Name, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) = '', true)) AS BIGINT) AS n1, CAST(count(*) FILTER (WHERE coalesce(trim(Product, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) = '', true)) AS BIGINT) AS n2, CAST(count(*) - count(DISTINCT coalesce(SO_Number, chr(0) || 'null')) AS BIGINT) AS n3, CAST(count(*) FILTER (WHERE (CASE WHEN isnan(CAST(Quantity_Ordered AS DOUBLE)) THEN NULL ELSE CAST(Quantity_Ordered AS DOUBLE) END) IS NULL) AS BIGINT) AS n4, CAST(count(*) FILTER (WHERE (CASE WHEN isnan(CAST(Quantity_Ordered AS DOUBLE)) THEN NULL ELSE CAST(Quantity_Ordered AS DOUBLE) END) < 0) AS BIGINT) AS n5, CAST(count(*) FILTER (WHERE (CASE WHEN isnan(CAST(Quantity_Invoiced AS DOUBLE)) THEN NULL ELSE CAST(Quantity_Invoiced AS DOUBLE) END) IS NULL) AS BIGINT) AS n6, CAST(count(*) FILTER (WHERE (CASE WHEN isnan(CAST(Quantity_Invoiced AS DOUBLE)) THEN NULL ELSE CAST(Quantity_Invoiced AS DOUBLE) END) < 0) AS BIGINT) AS n7, CAST(count(*) FILTER (WHERE (CASE WHEN isnan(CAST(Unit_Price AS DOUBLE)) THEN NULL ELSE CAST(Unit_Price AS DOUBLE) END) IS NULL) AS BIGINT) AS n8, CAST(count(*) FILTER (WHERE (CASE WHEN isnan(CAST(Unit_Price AS DOUBLE)) THEN NULL ELSE CAST(Unit_Price AS DOUBLE) END) < 0) AS BIGINT) AS n9, CAST(count(*) FILTER (WHERE (CASE WHEN isnan(CAST(Quantity_Ordered AS DOUBLE)) THEN NULL ELSE CAST(Quantity_Ordered AS DOUBLE) END) <= 0) AS BIGINT) AS n10, CAST(count(*) FILTER (WHERE (CASE WHEN isnan(CAST(Quantity_Invoiced AS DOUBLE)) THEN NULL ELSE CAST(Quantity_Invoiced AS DOUBLE) END) > (CASE WHEN isnan(CAST(Quantity_Ordered AS DOUBLE)) THEN NULL ELSE CAST(Quantity_Ordered AS DOUBLE) END)) AS BIGINT) AS n11 FROM sales_invoiced), items AS (SELECT 0 AS idx, 'empty' AS check_name, 'SO_Number' AS column_name, 'error' AS severity, n0 AS violations, 'Sales_Invoiced.SO_Number has ' || CAST(n0 AS VARCHAR) || ' empty values.' AS message FROM counts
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
UNION ALL SELECT 11 AS idx, 'over_quantity' AS check_name, 'Quantity_Invoiced' AS column_name, 'error' AS severity, n11 AS violations, 'Sales_Invoiced has ' || CAST(n11 AS VARCHAR) || ' rows where Quantity_Invoiced is greater than Quantity_Ordered.' AS message FROM counts) SELECT CAST(row_number() OVER (ORDER BY idx) AS INTEGER) AS seq, 'Sales_Invoiced' AS table_name, check_name, column_name, severity, violations, message FROM items WHERE violations > 0
