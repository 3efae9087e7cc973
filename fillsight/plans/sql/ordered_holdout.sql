SELECT SO_Number, Pharmacy_Name, Product, Quantity_Ordered, Quantity_Invoiced, Unit_Price, position, CASE WHEN position <= floor(count(*) OVER () * 4 / 5) THEN 'train' ELSE 'test' END AS split FROM (SELECT *, row_number() OVER (ORDER BY SO_Number ASC NULLS FIRST, Pharmacy_Name ASC NULLS FIRST, Product ASC NULLS FIRST, Quantity_Ordered ASC NULLS FIRST, Quantity_Invoiced ASC NULLS FIRST, Unit_Price ASC NULLS FIRST) AS position FROM sales_invoiced)
