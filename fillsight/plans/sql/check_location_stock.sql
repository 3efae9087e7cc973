SELECT table_name, check_name, column_name, violations, message, 'warning' AS severity FROM (SELECT 'Product_Inventory' AS table_name, 'location_stock' AS check_name, 'Qty_On_Hand' AS column_name, n AS violations, 'Product_Inventory has ' || CAST(n AS VARCHAR) || ' rows where Lagos + Ibadan is greater than Qty_On_Hand.' AS message FROM (SELECT CAST(count(*) FILTER (WHERE (CASE WHEN isnan(CAST(Lagos AS DOUBLE)) THEN NULL ELSE CAST(Lagos AS DOUBLE) END) + (CASE WHEN isnan(CAST(Ibadan AS DOUBLE)) THEN NULL ELSE CAST(Ibadan AS DOUBLE) END) > (CASE WHEN isnan(CAST(Qty_On_Hand AS DOUBLE)) THEN NULL ELSE CAST(Qty_On_Hand AS DOUBLE) END)) AS BIGINT) AS n FROM product_inventory WHERE true) WHERE n > 0)
