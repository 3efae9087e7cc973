SELECT 'Purchase_Orders' AS table_name, 'non_positive' AS check_name, 'Qty_Ordered' AS column_name, n AS violations, 'Purchase_Orders.Qty_Ordered has ' || CAST(n AS VARCHAR) || ' non-positive values.' AS message FROM (SELECT CAST(count(*) FILTER (WHERE (CASE WHEN isnan(CAST(Qty_Ordered AS DOUBLE)) THEN NULL ELSE CAST(Qty_Ordered AS DOUBLE) END) <= 0) AS BIGINT) AS n FROM purchase_orders WHERE true) WHERE n > 0
UNION ALL
SELECT 'Sales_Invoiced' AS table_name, 'non_positive' AS check_name, 'Quantity_Ordered' AS column_name, n AS violations, 'Sales_Invoiced.Quantity_Ordered has ' || CAST(n AS VARCHAR) || ' non-positive values.' AS message FROM (SELECT CAST(count(*) FILTER (WHERE (CASE WHEN isnan(CAST(Quantity_Ordered AS DOUBLE)) THEN NULL ELSE CAST(Quantity_Ordered AS DOUBLE) END) <= 0) AS BIGINT) AS n FROM sales_invoiced WHERE true) WHERE n > 0
