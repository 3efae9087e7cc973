SELECT 'Purchase_Orders' AS table_name, 'duplicate' AS check_name, 'PO_Number' AS column_name, n AS violations, 'Purchase_Orders.PO_Number has ' || CAST(n AS VARCHAR) || ' duplicate values.' AS message FROM (SELECT CAST(count(*) - count(DISTINCT coalesce(PO_Number, chr(0) || 'null')) AS BIGINT) AS n FROM purchase_orders WHERE true) WHERE n > 0
UNION ALL
SELECT 'Sales_Invoiced' AS table_name, 'duplicate' AS check_name, 'SO_Number' AS column_name, n AS violations, 'Sales_Invoiced.SO_Number has ' || CAST(n AS VARCHAR) || ' duplicate values.' AS message FROM (SELECT CAST(count(*) - count(DISTINCT coalesce(SO_Number, chr(0) || 'null')) AS BIGINT) AS n FROM sales_invoiced WHERE true) WHERE n > 0
