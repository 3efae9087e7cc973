WITH o AS (SELECT *, row_number() OVER (ORDER BY SO_Number ASC NULLS FIRST, Pharmacy_Name ASC NULLS FIRST, Product ASC NULLS FIRST, Quantity_Ordered ASC NULLS FIRST, Quantity_Invoiced ASC NULLS FIRST, Unit_Price ASC NULLS FIRST) AS position, count(*) OVER () AS n FROM sales_invoiced), t AS (SELECT Product, (CASE WHEN (CASE WHEN isnan(CAST(Quantity_Ordered AS DOUBLE)) THEN NULL ELSE CAST(Quantity_Ordered AS DOUBLE) END) = 0 THEN NULL ELSE (CASE WHEN isnan(CAST(Quantity_Invoiced AS DOUBLE)) THEN NULL ELSE CAST(Quantity_Invoiced AS DOUBLE) END) / (CASE WHEN isnan(CAST(Quantity_Ordered AS DOUBLE)) THEN NULL ELSE CAST(Quantity_Ordered AS DOUBLE) END) END) AS rate FROM o WHERE position <= floor(n * 4 / 5)), g AS (SELECT avg(rate) AS m FROM t WHERE rate IS NOT NULL), p AS (SELECT Product, avg(rate) AS m FROM t WHERE rate IS NOT NULL AND Product IS NOT NULL GROUP BY Product), s AS (SELECT s.SO_Number, s.Product, s.Pharmacy_Name, s.Quantity_Ordered, s.Unit_Price, round(coalesce(p.m, (SELECT m FROM g)), 6) AS rate FROM sales_invoiced s LEFT JOIN p ON s.Product = p.Product), r AS (SELECT *, (1 - rate) * (CASE WHEN isnan(CAST(Quantity_Ordered AS DOUBLE)) THEN NULL ELSE CAST(Quantity_Ordered AS DOUBLE) END) * (CASE WHEN isnan(CAST(Unit_Price AS DOUBLE)) THEN NULL ELSE CAST(Unit_Price AS DOUBLE) END) AS shortfall FROM s), f AS (SELECT *, coalesce(rate < 0.5, false) AS low, coalesce(shortfall >= 100000, false) AS big FROM r) SELECT SO_Number, Product, Pharmacy_Name, Quantity_Ordered, Unit_Price, rate AS predicted_fulfillment_rate, (CASE WHEN (CASE WHEN rate IS NULL THEN NULL WHEN rate < 0 THEN 0.0 WHEN rate > 1 THEN 1.0 ELSE rate END) IS NULL OR isnan((CASE WHEN rate IS NULL THEN NULL WHEN rate < 0 THEN 0.0 WHEN rate > 1 THEN 1.0 ELSE rate END)) THEN 'Critical' WHEN (CASE WHEN rate IS NULL THEN NULL WHEN rate < 0 THEN 0.0 WHEN rate > 1 THEN 1.0 ELSE rate END) < 0.25 THEN 'Critical' WHEN (CASE WHEN rate IS NULL THEN NULL WHEN rate < 0 THEN 0.0 WHEN rate > 1 THEN 1.0 ELSE rate END) < 0.5 THEN 'High' WHEN (CASE WHEN rate IS NULL THEN NULL WHEN rate < 0 THEN 0.0 WHEN rate > 1 THEN 1.0 ELSE rate END) < 0.75 THEN 'Medium' WHEN (CASE WHEN rate IS NULL THEN NULL WHEN rate < 0 THEN 0.0 WHEN rate > 1 THEN 1.0 ELSE rate END) < 0.99 THEN 'Low' ELSE 'OK' END) AS predicted_risk_band, shortfall AS estimated_shortfall_value, low OR big AS review_required, concat_ws('; ', CASE WHEN low THEN 'predicted fulfillment rate below threshold' END, CASE WHEN big THEN 'estimated shortfall value above threshold' END) AS review_reason FROM f
