WITH m AS (WITH r AS (SELECT Product, (CASE WHEN (CASE WHEN isnan(CAST(Quantity_Ordered AS DOUBLE)) THEN NULL ELSE CAST(Quantity_Ordered AS DOUBLE) END) = 0 THEN NULL ELSE (CASE WHEN isnan(CAST(Quantity_Invoiced AS DOUBLE)) THEN NULL ELSE CAST(Quantity_Invoiced AS DOUBLE) END) / (CASE WHEN isnan(CAST(Quantity_Ordered AS DOUBLE)) THEN NULL ELSE CAST(Quantity_Ordered AS DOUBLE) END) END) AS rate FROM sales_invoiced) SELECT 'product' AS scope, Product, avg(rate) AS mean_rate, count(*) AS rows FROM r WHERE rate IS NOT NULL AND Product IS NOT NULL GROUP BY Product UNION ALL SELECT 'global', NULL, avg(rate), count(*) FROM r WHERE rate IS NOT NULL), s AS (SELECT (CASE WHEN (CASE WHEN isnan(CAST(s.Quantity_Ordered AS DOUBLE)) THEN NULL ELSE CAST(s.Quantity_Ordered AS DOUBLE) END) = 0 THEN NULL ELSE (CASE WHEN isnan(CAST(s.Quantity_Invoiced AS DOUBLE)) THEN NULL ELSE CAST(s.Quantity_Invoiced AS DOUBLE) END) / (CASE WHEN isnan(CAST(s.Quantity_Ordered AS DOUBLE)) THEN NULL ELSE CAST(s.Quantity_Ordered AS DOUBLE) END) END) AS actual, round(coalesce(p.mean_rate, (SELECT mean_rate FROM m WHERE scope = 'global')), 6) AS predicted FROM sales_invoiced s LEFT JOIN (SELECT * FROM m WHERE scope = 'product') p ON s.Product = p.Product) SELECT count(*) AS rows, avg(CASE WHEN (CASE WHEN actual IS NULL OR isnan(actual) THEN 'Critical' WHEN actual < 0.25 THEN 'Critical' WHEN actual < 0.5 THEN 'High' WHEN actual < 0.75 THEN 'Medium' WHEN actual < 0.99 THEN 'Low' ELSE 'OK' END) = (CASE WHEN (CASE WHEN predicted IS NULL THEN NULL WHEN predicted < 0 THEN 0.0 WHEN predicted > 1 THEN 1.0 ELSE predicted END) IS NULL OR isnan((CASE WHEN predicted IS NULL THEN NULL WHEN predicted < 0 THEN 0.0 WHEN predicted > 1 THEN 1.0 ELSE predicted END)) THEN 'Critical' WHEN (CASE WHEN predicted IS NULL THEN NULL WHEN predicted < 0 THEN 0.0 WHEN predicted > 1 THEN 1.0 ELSE predicted END) < 0.25 THEN 'Critical' WHEN (CASE WHEN predicted IS NULL THEN NULL WHEN predicted < 0 THEN 0.0 WHEN predicted > 1 THEN 1.0 ELSE predicted END) < 0.5 THEN 'High' WHEN (CASE WHEN predicted IS NULL THEN NULL WHEN predicted < 0 THEN 0.0 WHEN predicted > 1 THEN 1.0 ELSE predicted END) < 0.75 THEN 'Medium' WHEN (CASE WHEN predicted IS NULL THEN NULL WHEN predicted < 0 THEN 0.0 WHEN predicted > 1 THEN 1.0 ELSE predicted END) < 0.99 THEN 'Low' ELSE 'OK' END) THEN 1.0 ELSE 0.0 END) AS risk_band_accuracy FROM s
