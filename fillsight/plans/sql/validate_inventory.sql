WITH counts AS (SELECT CAST(count(*) FILTER (WHERE coalesce(trim(Product_Name, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) = '', true)) AS BIGINT) AS n0, CAST(count(*) FILTER (WHERE coalesce(trim(Vendors, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) = '', true)) AS BIGINT) AS n1, CAST(count(*) FILTER (WHERE (CASE WHEN isnan(CAST(Sales_Price AS DOUBLE)) THEN NULL ELSE CAST(Sales_Price AS DOUBLE) END) IS NULL) AS BIGINT) AS n2, CAST(count(*) FILTER (WHERE (CASE WHEN isnan(CAST(Sales_Price AS DOUBLE)) THEN NULL ELSE CAST(Sales_Price AS DOUBLE) END) < 0) AS BIGINT) AS n3, CAST(count(*) FILTER (WHERE (CASE WHEN isnan(CAST(Cost AS DOUBLE)) THEN NULL ELSE CAST(Cost AS DOUBLE) END) IS NULL) AS BIGINT) AS n4, CAST(count(*) FILTER (WHERE (CASE WHEN isnan(CAST(Cost AS DOUBLE)) THEN NULL ELSE CAST(Cost AS DOUBLE) END) < 0) AS BIGINT) AS n5, CAST(count(*) FILTER (WHERE (CASE WHEN isnan(CAST(Qty_On_Hand AS DOUBLE)) THEN NULL ELSE CAST(Qty_On_Hand AS DOUBLE) END) IS NULL) AS BIGINT) AS n6, CAST(count(*) FILTER (WHERE (CASE WHEN isnan(CAST(Qty_On_Hand AS DOUBLE)) THEN NULL ELSE CAST(Qty_On_Hand AS DOUBLE) END) < 0) AS BIGINT) AS n7, CAST(count(*) FILTER (WHERE (CASE WHEN isnan(CAST(Lagos AS DOUBLE)) THEN NULL ELSE CAST(Lagos AS DOUBLE) END) IS NULL) AS BIGINT) AS n8, CAST(count(*) FILTER (WHERE (CASE WHEN isnan(CAST(Lagos AS DOUBLE)) THEN NULL ELSE CAST(Lagos AS DOUBLE) END) < 0) AS BIGINT) AS n9, CAST(count(*) FILTER (WHERE (CASE WHEN isnan(CAST(Ibadan AS DOUBLE)) THEN NULL ELSE CAST(Ibadan AS DOUBLE) END) IS NULL) AS BIGINT) AS n10, CAST(count(*) FILTER (WHERE (CASE WHEN isnan(CAST(Ibadan AS DOUBLE)) THEN NULL ELSE CAST(Ibadan AS DOUBLE) END) < 0) AS BIGINT) AS n11, CAST(count(*) FILTER (WHERE (CASE WHEN regexp_full_match(Date_Added, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT prefix(Date_Added, '0000') THEN CAST(try_strptime(Date_Added, '%Y-%m-%d') AS DATE) END) IS NULL) AS BIGINT) AS n12, CAST(count(*) FILTER (WHERE (CASE WHEN isnan(CAST(Lagos AS DOUBLE)) THEN NULL ELSE CAST(Lagos AS DOUBLE) END) + (CASE WHEN isnan(CAST(Ibadan AS DOUBLE)) THEN NULL ELSE CAST(Ibadan AS DOUBLE) END) > (CASE WHEN isnan(CAST(Qty_On_Hand AS DOUBLE)) THEN NULL ELSE CAST(Qty_On_Hand AS DOUBLE) END)) AS BIGINT) AS n13 FROM product_inventory), items AS (SELECT 0 AS idx, 'empty' AS check_name, 'Product_Name' AS column_name, 'error' AS severity, n0 AS violations, 'Product_Inventory.Product_Name has ' || CAST(n0 AS VARCHAR) || ' empty values.' AS message FROM counts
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
UNION ALL SELECT 13 AS idx, 'location_stock' AS check_name, 'Qty_On_Hand' AS column_name, 'warning' AS severity, n13 AS violations, 'Product_Inventory has ' || CAST(n13 AS VARCHAR) || ' rows where Lagos + Ibadan is greater than Qty_On_Hand.' AS message FROM counts) SELECT CAST(row_number() OVER (ORDER BY idx) AS INTEGER) AS seq, 'Product_Inventory' AS table_name, check_name, column_name, severity, violations, message FROM items WHERE violations > 0
