WITH r AS (SELECT Product, (CASE WHEN (CASE WHEN isnan(CAST(Quantity_Ordered AS DOUBLE)) THEN NULL ELSE CAST(Quantity_Ordered AS DOUBLE) END) = 0 THEN NULL ELSE (CASE WHEN isnan(CAST(Quantity_Invoiced AS DOUBLE)) THEN NULL ELSE CAST(Quantity_Invoiced AS DOUBLE) END) / (CASE WHEN isnan(CAST(Quantity_Ordered AS DOUBLE)) THEN NULL ELSE CAST(Quantity_Ordered AS DOUBLE) END) END) AS rate FROM sales_invoiced) SELECT 'product' AS scope, Product, avg(rate) AS mean_rate, count(*) AS rows FROM r WHERE rate IS NOT NULL AND Product IS NOT NULL GROUP BY Product UNION ALL SELECT 'global', NULL, avg(rate), count(*) FROM r WHERE rate IS NOT NULL
