WITH blanks AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS chars),
names AS (
  SELECT 'product' AS kind, Product_Name AS spelling FROM product_inventory
  UNION ALL SELECT 'product', Product_Name FROM purchase_orders
  UNION ALL SELECT 'product', Product FROM sales_invoiced
  UNION ALL SELECT 'pharmacy', Pharmacy_Name FROM sales_invoiced),
tidy AS (SELECT kind, spelling, trim(nfc_normalize(spelling), chars) AS tidy FROM names, blanks WHERE trim(spelling, chars) <> ''),
ranked AS (
  SELECT kind, tidy, lower(tidy) AS name, row_number() OVER (PARTITION BY kind, lower(tidy) ORDER BY count(*) DESC, tidy) AS place
  FROM tidy GROUP BY kind, tidy)
SELECT t.kind, t.spelling, r.tidy AS canonical_name, count(*) AS rows
FROM tidy t JOIN ranked r ON r.kind = t.kind AND r.name = lower(t.tidy) AND r.place = 1
WHERE t.spelling <> r.tidy GROUP BY ALL
