SELECT 'Purchase_Orders' AS table_name, 'total_mismatch' AS check_name, 'Total' AS column_name, n AS violations, 'Purchase_Orders has ' || CAST(n AS VARCHAR) || ' rows where Total does not equal Qty_Received * Unit_Price.' AS message FROM (SELECT CAST(count(*) FILTER (WHERE abs((round_even((CASE WHEN isnan(CAST(Qty_Received AS DOUBLE)) THEN NULL ELSE CAST(Qty_Received AS DOUBLE) END) * (CASE WHEN isnan(CAST(Unit_Price AS DOUBLE)) THEN NULL ELSE CAST(Unit_Price AS DOUBLE) END) * 100, 0) / 100) - (round_even((CASE WHEN isnan(CAST(Total AS DOUBLE)) THEN NULL ELSE CAST(Total AS DOUBLE) END) * 100, 0) / 100)) > 0.01) AS BIGINT) AS n FROM purchase_orders WHERE true) WHERE n > 0
