WITH o AS (SELECT *, row_number() OVER (ORDER BY SO_Number ASC NULLS FIRST, Pharmacy_Name ASC NULLS FIRST, Product ASC NULLS FIRST, Quantity_Ordered ASC NULLS FIRST, Quantity_Invoiced ASC NULLS FIRST, Unit_Price ASC NULLS FIRST) + 1 AS csv_row FROM sales_invoiced), d AS (SELECT *, row_number() OVER (PARTITION BY SO_Number ORDER BY csv_row) AS k FROM o), f AS (SELECT csv_row, SO_Number, CASE WHEN k > 1 THEN 'Duplicate SO_Number at CSV row ' || csv_row || ': ' || coalesce(SO_Number, '') WHEN Quantity_Ordered IS NULL THEN 'Quantity_Ordered must be numeric at CSV row ' || csv_row || '.' WHEN Quantity_Invoiced IS NULL THEN 'Quantity_Invoiced must be numeric at CSV row ' || csv_row || '.' WHEN Unit_Price IS NULL THEN 'Unit_Price must be numeric at CSV row ' || csv_row || '.' WHEN NOT isnan(Quantity_Ordered) AND Quantity_Ordered <= 0 THEN 'Quantity_Ordered must be positive at CSV row ' || csv_row || '.' WHEN (NOT isnan(Quantity_Invoiced) AND Quantity_Invoiced < 0) OR (NOT isnan(Unit_Price) AND Unit_Price < 0) THEN 'Quantity_Invoiced and Unit_Price must be non-negative at CSV row ' || csv_row || '.' WHEN NOT isnan(Quantity_Invoiced) AND NOT isnan(Quantity_Ordered) AND Quantity_Invoiced > Quantity_Ordered THEN 'Quantity_Invoiced exceeds Quantity_Ordered at CSV row ' || csv_row || '.' END AS message FROM d) SELECT CAST(csv_row AS INTEGER) AS csv_row, SO_Number, message FROM f WHERE message IS NOT NULL ORDER BY csv_row LIMIT 1
