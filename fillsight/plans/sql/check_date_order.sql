SELECT * FROM (SELECT 'Purchase_Orders' AS table_name, 'date_order' AS check_name, 'Delivery_Date' AS column_name, n AS violations, 'Purchase_Orders has ' || CAST(n AS VARCHAR) || ' rows where Delivery_Date is before Order_Date.' AS message FROM (SELECT CAST(count(*) FILTER (WHERE (CASE WHEN regexp_full_match(Delivery_Date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND NOT suffix(Delivery_Date, '/0000') THEN CAST(try_strptime(Delivery_Date, '%d/%m/%Y') AS DATE) END) < (CASE WHEN regexp_full_match(Order_Date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND NOT suffix(Order_Date, '/0000') THEN CAST(try_strptime(Order_Date, '%d/%m/%Y') AS DATE) END)) AS BIGINT) AS n FROM purchase_orders WHERE true) WHERE n > 0) WHERE (SELECT count(*) FILTER (WHERE (CASE WHEN regexp_full_match(Order_Date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND NOT suffix(Order_Date, '/0000') THEN CAST(try_strptime(Order_Date, '%d/%m/%Y') AS DATE) END) IS NULL OR (CASE WHEN regexp_full_match(Delivery_Date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND NOT suffix(Delivery_Date, '/0000') THEN CAST(try_strptime(Delivery_Date, '%d/%m/%Y') AS DATE) END) IS NULL) FROM purchase_orders) = 0
