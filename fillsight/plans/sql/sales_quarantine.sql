WITH r AS (SELECT DISTINCT SO_Number, Pharmacy_Name, Product, Quantity_Ordered, Quantity_Invoiced, Unit_Price FROM sales_invoiced), c AS (SELECT SO_Number FROM r WHERE SO_Number IS NOT NULL GROUP BY SO_Number HAVING count(*) > 1) SELECT r.*, CASE WHEN r.SO_Number IN (SELECT SO_Number FROM c) THEN 'conflicting SO_Number' WHEN coalesce(trim(r.SO_Number, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) = '', true) THEN 'missing SO_Number' WHEN coalesce(trim(r.Pharmacy_Name, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) = '', true) THEN 'missing Pharmacy_Name' WHEN coalesce(trim(r.Product, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) = '', true) THEN 'missing Product' WHEN (CASE WHEN isnan(CAST(r.Quantity_Ordered AS DOUBLE)) THEN NULL ELSE CAST(r.Quantity_Ordered AS DOUBLE) END) IS NULL OR (CASE WHEN isnan(CAST(r.Quantity_Invoiced AS DOUBLE)) THEN NULL ELSE CAST(r.Quantity_Invoiced AS DOUBLE) END) IS NULL OR (CASE WHEN isnan(CAST(r.Unit_Price AS DOUBLE)) THEN NULL ELSE CAST(r.Unit_Price AS DOUBLE) END) IS NULL THEN 'non-numeric' WHEN r.Quantity_Ordered <= 0 THEN 'non-positive Quantity_Ordered' WHEN r.Quantity_Invoiced < 0 OR r.Unit_Price < 0 THEN 'negative Quantity_Invoiced or Unit_Price' WHEN r.Quantity_Invoiced > r.Quantity_Ordered THEN 'over-invoiced' END AS quarantine_reason FROM r
