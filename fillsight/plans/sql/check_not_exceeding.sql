SELECT 'Purchase_Orders' AS table_name, 'over_quantity' AS check_name, 'Qty_Received' AS column_name, n AS violations, 'Purchase_Orders has ' || CAST(n AS VARCHAR) || ' rows where Qty_Received is greater than Qty_Ordered.' AS message FROM (SELECT CAST(count(*) FILTER (WHERE (CASE WHEN isnan(CAST(Qty_Received AS DOUBLE)) THEN NULL ELSE CAST(Qty_Received AS DOUBLE) END) > (CASE WHEN isnan(CAST(Qty_Ordered AS DOUBLE)) THEN NULL ELSE CAST(Qty_Ordered AS DOUBLE) END)) AS BIGINT) AS n FROM purchase_orders WHERE true) WHERE n > 0
UNION ALL
SELECT 'Sales_Invoiced' AS table_name, 'over_quantity' AS check_name, 'Quantity_Invoiced' AS column_name, n AS violations, 'Sales_Invoiced has ' || CAST(n AS VARCHAR) || ' rows where Quantity_Invoiced is greater than Quantity_Ordered.' AS message FROM (SELECT CAST(count(*) FILTER (WHERE (CASE WHEN isnan(CAST(Quantity_Invoiced AS DOUBLE)) THEN NULL ELSE CAST(Quantity_Invoiced AS DOUBLE) END) > (CASE WHEN isnan(CAST(Quantity_Ordered AS DOUBLE)) THEN NULL ELSE CAST(Quantity_Ordered AS DOUBLE) END)) AS BIGINT) AS n FROM sales_invoiced WHERE true) WHERE n > 0
