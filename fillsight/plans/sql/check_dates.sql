SELECT 'Product_Inventory' AS table_name, 'invalid_date' AS check_name, 'Date_Added' AS column_name, n AS violations, 'Product_Inventory.Date_Added has ' || CAST(n AS VARCHAR) || ' invalid dates.' AS message FROM (SELECT CAST(count(*) FILTER (WHERE (CASE WHEN regexp_full_match(Date_Added, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT prefix(Date_Added, '0000') THEN CAST(try_strptime(Date_Added, '%Y-%m-%d') AS DATE) END) IS NULL) AS BIGINT) AS n FROM product_inventory WHERE true) WHERE n > 0
UNION ALL
SELECT 'Purchase_Orders' AS table_name, 'invalid_date' AS check_name, 'Order_Date' AS column_name, n AS violations, 'Purchase_Orders.Order_Date has ' || CAST(n AS VARCHAR) || ' invalid dates.' AS message FROM (SELECT CAST(count(*) FILTER (WHERE (CASE WHEN regexp_full_match(Order_Date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND NOT suffix(Order_Date, '/0000') THEN CAST(try_strptime(Order_Date, '%d/%m/%Y') AS DATE) END) IS NULL) AS BIGINT) AS n FROM purchase_orders WHERE true) WHERE n > 0
UNION ALL
SELECT 'Purchase_Orders' AS table_name, 'invalid_date' AS check_name, 'Delivery_Date' AS column_name, n AS violations, 'Purchase_Orders.Delivery_Date has ' || CAST(n AS VARCHAR) || ' invalid dates.' AS message FROM (SELECT CAST(count(*) FILTER (WHERE (CASE WHEN regexp_full_match(Delivery_Date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND NOT suffix(Delivery_Date, '/0000') THEN CAST(try_strptime(Delivery_Date, '%d/%m/%Y') AS DATE) END) IS NULL) AS BIGINT) AS n FROM purchase_orders WHERE true) WHERE n > 0
