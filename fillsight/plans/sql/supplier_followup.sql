WITH blanks AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS chars),
orders AS (
  SELECT Product_Name, coalesce(nullif(trim(Vendor, chars), ''), 'UNKNOWN') AS vendor, nullif(trim(Vendor, chars), '') AS named,
    (CASE WHEN NOT isnan(Qty_Ordered) THEN Qty_Ordered END) AS ordered, (CASE WHEN NOT isnan(Qty_Received) THEN Qty_Received END) AS received, (CASE WHEN regexp_full_match(Delivery_Date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND NOT suffix(Delivery_Date, '/0000') THEN CAST(try_strptime(Delivery_Date, '%d/%m/%Y') AS DATE) END) - (CASE WHEN regexp_full_match(Order_Date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND NOT suffix(Order_Date, '/0000') THEN CAST(try_strptime(Order_Date, '%d/%m/%Y') AS DATE) END) AS days
  FROM purchase_orders, blanks),
record AS (
  SELECT vendor, count(*) AS purchase_lines, avg(CASE WHEN ordered <> 0 THEN received / ordered END) AS receipt_rate,
    avg(days) AS lead_time_days, avg(CASE WHEN received < ordered THEN 1.0 ELSE 0.0 END) AS short_receipt_rate
  FROM orders GROUP BY vendor),
counted AS (SELECT Product_Name, named, count(*) AS n FROM orders WHERE named IS NOT NULL AND Product_Name IS NOT NULL GROUP BY ALL),
main AS (SELECT Product_Name, arg_min(named, (-n, named)) AS vendor FROM counted GROUP BY Product_Name),
sold AS (
  SELECT coalesce(m.vendor, 'UNKNOWN') AS vendor, (CASE WHEN NOT isnan(s.Quantity_Ordered) THEN s.Quantity_Ordered END) - (CASE WHEN NOT isnan(s.Quantity_Invoiced) THEN s.Quantity_Invoiced END) AS gap, (CASE WHEN NOT isnan(s.Unit_Price) THEN s.Unit_Price END) AS price
  FROM sales_invoiced s LEFT JOIN main m ON s.Product = m.Product_Name),
unfilled AS (
  SELECT vendor, count(*) AS sales_lines, coalesce(sum(gap * price) FILTER (WHERE gap > 0 AND price > 0), 0) AS unfilled_value FROM sold GROUP BY vendor)
SELECT vendor, coalesce(purchase_lines, 0) AS purchase_lines, receipt_rate, lead_time_days, short_receipt_rate,
  coalesce(sales_lines, 0) AS sales_lines, coalesce(unfilled_value, 0) AS unfilled_value,
  row_number() OVER (ORDER BY coalesce(unfilled_value, 0) DESC, vendor) AS priority
FROM record FULL JOIN unfilled USING (vendor)
