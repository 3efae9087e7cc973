WITH fit AS (SELECT * FROM (SELECT s.SO_Number, s.Pharmacy_Name, s.Product, (CASE WHEN isnan(CAST(s.Quantity_Ordered AS DOUBLE)) THEN NULL ELSE CAST(s.Quantity_Ordered AS DOUBLE) END) AS Quantity_Ordered, (CASE WHEN isnan(CAST(s.Unit_Price AS DOUBLE)) THEN NULL ELSE CAST(s.Unit_Price AS DOUBLE) END) AS Unit_Price, (CASE WHEN isnan(CAST(s.Quantity_Ordered AS DOUBLE)) THEN NULL ELSE CAST(s.Quantity_Ordered AS DOUBLE) END) * (CASE WHEN isnan(CAST(s.Unit_Price AS DOUBLE)) THEN NULL ELSE CAST(s.Unit_Price AS DOUBLE) END) AS order_value, (CASE WHEN (CASE WHEN isnan(CAST(s.Quantity_Ordered AS DOUBLE)) THEN NULL ELSE CAST(s.Quantity_Ordered AS DOUBLE) END) = 0 THEN NULL ELSE (CASE WHEN isnan(CAST(s.Quantity_Invoiced AS DOUBLE)) THEN NULL ELSE CAST(s.Quantity_Invoiced AS DOUBLE) END) / (CASE WHEN isnan(CAST(s.Quantity_Ordered AS DOUBLE)) THEN NULL ELSE CAST(s.Quantity_Ordered AS DOUBLE) END) END) AS fulfillment_rate, inv_sales_price_avg, inv_cost_avg, inv_qty_on_hand_avg, inv_lagos_avg, inv_ibadan_avg, inv_margin_avg, inv_margin_pct_avg, inv_total_location_stock_avg, inv_zero_stock_rate, inv_record_count, inv_product_category, inv_vendor, inv_class, inv_responsible, po_ordered_qty_avg, po_unit_price_avg, po_receipt_rate_avg, po_lead_time_days_avg, po_short_receipt_rate, po_record_count, po_primary_vendor FROM sales_invoiced s LEFT JOIN (SELECT coalesce(i.Product_Name, p.Product_Name) AS Product_Name, inv_sales_price_avg, inv_cost_avg, inv_qty_on_hand_avg, inv_lagos_avg, inv_ibadan_avg, inv_margin_avg, inv_margin_pct_avg, inv_total_location_stock_avg, inv_zero_stock_rate, inv_record_count, inv_product_category, inv_vendor, inv_class, inv_responsible, po_ordered_qty_avg, po_unit_price_avg, po_receipt_rate_avg, po_lead_time_days_avg, po_short_receipt_rate, po_record_count, po_primary_vendor FROM (SELECT Product_Name, avg((CASE WHEN isnan(CAST(Sales_Price AS DOUBLE)) THEN NULL ELSE CAST(Sales_Price AS DOUBLE) END)) AS inv_sales_price_avg, avg((CASE WHEN isnan(CAST(Cost AS DOUBLE)) THEN NULL ELSE CAST(Cost AS DOUBLE) END)) AS inv_cost_avg, avg((CASE WHEN isnan(CAST(Qty_On_Hand AS DOUBLE)) THEN NULL ELSE CAST(Qty_On_Hand AS DOUBLE) END)) AS inv_qty_on_hand_avg, avg((CASE WHEN isnan(CAST(Lagos AS DOUBLE)) THEN NULL ELSE CAST(Lagos AS DOUBLE) END)) AS inv_lagos_avg, avg((CASE WHEN isnan(CAST(Ibadan AS DOUBLE)) THEN NULL ELSE CAST(Ibadan AS DOUBLE) END)) AS inv_ibadan_avg, avg((CASE WHEN isnan(CAST(Sales_Price AS DOUBLE)) THEN NULL ELSE CAST(Sales_Price AS DOUBLE) END) - (CASE WHEN isnan(CAST(Cost AS DOUBLE)) THEN NULL ELSE CAST(Cost AS DOUBLE) END)) AS inv_margin_avg, avg(CASE WHEN (CASE WHEN isnan(CAST(Sales_Price AS DOUBLE)) THEN NULL ELSE CAST(Sales_Price AS DOUBLE) END) = 0 THEN NULL ELSE ((CASE WHEN isnan(CAST(Sales_Price AS DOUBLE)) THEN NULL ELSE CAST(Sales_Price AS DOUBLE) END) - (CASE WHEN isnan(CAST(Cost AS DOUBLE)) THEN NULL ELSE CAST(Cost AS DOUBLE) END)) / (CASE WHEN isnan(CAST(Sales_Price AS DOUBLE)) THEN NULL ELSE CAST(Sales_Price AS DOUBLE) END) END) AS inv_margin_pct_avg, avg((CASE WHEN isnan(CAST(Lagos AS DOUBLE)) THEN NULL ELSE CAST(Lagos AS DOUBLE) END) + (CASE WHEN isnan(CAST(Ibadan AS DOUBLE)) THEN NULL ELSE CAST(Ibadan AS DOUBLE) END)) AS inv_total_location_stock_avg, avg(CASE WHEN (CASE WHEN isnan(CAST(Qty_On_Hand AS DOUBLE)) THEN NULL ELSE CAST(Qty_On_Hand AS DOUBLE) END) <= 0 THEN 1.0 ELSE 0.0 END) AS inv_zero_stock_rate, count(*) AS inv_record_count, coalesce((SELECT k FROM (SELECT trim(m2.Product_Category, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS k, count(*) AS n FROM product_inventory m2 WHERE m2.Product_Name = product_inventory.Product_Name AND trim(m2.Product_Category, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) <> '' GROUP BY k) ORDER BY n DESC, k LIMIT 1), 'UNKNOWN') AS inv_product_category, coalesce((SELECT k FROM (SELECT trim(m2.Vendors, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS k, count(*) AS n FROM product_inventory m2 WHERE m2.Product_Name = product_inventory.Product_Name AND trim(m2.Vendors, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) <> '' GROUP BY k) ORDER BY n DESC, k LIMIT 1), 'UNKNOWN') AS inv_vendor, coalesce((SELECT k FROM (SELECT trim(m2.Class, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS k, count(*) AS n FROM product_inventory m2 WHERE m2.Product_Name = product_inventory.Product_Name AND trim(m2.Class, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) <> '' GROUP BY k) ORDER BY n DESC, k LIMIT 1), 'UNKNOWN') AS inv_class, coalesce((SELECT k FROM (SELECT trim(m2.Responsible, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS k, count(*) AS n FROM product_inventory m2 WHERE m2.Product_Name = product_inventory.Product_Name AND trim(m2.Responsible, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) <> '' GROUP BY k) ORDER BY n DESC, k LIMIT 1), 'UNKNOWN') AS inv_responsible FROM product_inventory WHERE Product_Name IS NOT NULL GROUP BY Product_Name) i FULL OUTER JOIN (SELECT Product_Name, avg((CASE WHEN isnan(CAST(Qty_Ordered AS DOUBLE)) THEN NULL ELSE CAST(Qty_Ordered AS DOUBLE) END)) AS po_ordered_qty_avg, avg((CASE WHEN isnan(CAST(Unit_Price AS DOUBLE)) THEN NULL ELSE CAST(Unit_Price AS DOUBLE) END)) AS po_unit_price_avg, avg(CASE WHEN (CASE WHEN isnan(CAST(Qty_Ordered AS DOUBLE)) THEN NULL ELSE CAST(Qty_Ordered AS DOUBLE) END) = 0 THEN NULL ELSE (CASE WHEN isnan(CAST(Qty_Received AS DOUBLE)) THEN NULL ELSE CAST(Qty_Received AS DOUBLE) END) / (CASE WHEN isnan(CAST(Qty_Ordered AS DOUBLE)) THEN NULL ELSE CAST(Qty_Ordered AS DOUBLE) END) END) AS po_receipt_rate_avg, avg((CASE WHEN regexp_full_match(Delivery_Date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND NOT suffix(Delivery_Date, '/0000') THEN CAST(try_strptime(Delivery_Date, '%d/%m/%Y') AS DATE) END) - (CASE WHEN regexp_full_match(Order_Date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND NOT suffix(Order_Date, '/0000') THEN CAST(try_strptime(Order_Date, '%d/%m/%Y') AS DATE) END)) AS po_lead_time_days_avg, avg(CASE WHEN (CASE WHEN isnan(CAST(Qty_Received AS DOUBLE)) THEN NULL ELSE CAST(Qty_Received AS DOUBLE) END) < (CASE WHEN isnan(CAST(Qty_Ordered AS DOUBLE)) THEN NULL ELSE CAST(Qty_Ordered AS DOUBLE) END) THEN 1.0 ELSE 0.0 END) AS po_short_receipt_rate, count(*) AS po_record_count, coalesce((SELECT k FROM (SELECT trim(m2.Vendor, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS k, count(*) AS n FROM purchase_orders m2 WHERE m2.Product_Name = purchase_orders.Product_Name AND trim(m2.Vendor, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) <> '' GROUP BY k) ORDER BY n DESC, k LIMIT 1), 'UNKNOWN') AS po_primary_vendor FROM purchase_orders WHERE Product_Name IS NOT NULL GROUP BY Product_Name) p ON i.Product_Name = p.Product_Name) c ON s.Product = c.Product_Name) WHERE fulfillment_rate IS NOT NULL) SELECT 'Quantity_Ordered' AS column_name, 'numeric' AS kind, CAST(median(CAST(Quantity_Ordered AS DOUBLE)) AS DOUBLE) AS fill_value, CAST(NULL AS VARCHAR) AS fill_text FROM fit HAVING count(Quantity_Ordered) > 0
UNION ALL SELECT 'Unit_Price' AS column_name, 'numeric' AS kind, CAST(median(CAST(Unit_Price AS DOUBLE)) AS DOUBLE) AS fill_value, CAST(NULL AS VARCHAR) AS fill_text FROM fit HAVING count(Unit_Price) > 0
UNION ALL SELECT 'order_value' AS column_name, 'numeric' AS kind, CAST(median(CAST(order_value AS DOUBLE)) AS DOUBLE) AS fill_value, CAST(NULL AS VARCHAR) AS fill_text FROM fit HAVING count(order_value) > 0
UNION ALL SELECT 'inv_sales_price_avg' AS column_name, 'numeric' AS kind, CAST(median(CAST(inv_sales_price_avg AS DOUBLE)) AS DOUBLE) AS fill_value, CAST(NULL AS VARCHAR) AS fill_text FROM fit HAVING count(inv_sales_price_avg) > 0
UNION ALL SELECT 'inv_cost_avg' AS column_name, 'numeric' AS kind, CAST(median(CAST(inv_cost_avg AS DOUBLE)) AS DOUBLE) AS fill_value, CAST(NULL AS VARCHAR) AS fill_text FROM fit HAVING count(inv_cost_avg) > 0
UNION ALL SELECT 'inv_qty_on_hand_avg' AS column_name, 'numeric' AS kind, CAST(median(CAST(inv_qty_on_hand_avg AS DOUBLE)) AS DOUBLE) AS fill_value, CAST(NULL AS VARCHAR) AS fill_text FROM fit HAVING count(inv_qty_on_hand_avg) > 0
UNION ALL SELECT 'inv_lagos_avg' AS column_name, 'numeric' AS kind, CAST(median(CAST(inv_lagos_avg AS DOUBLE)) AS DOUBLE) AS fill_value, CAST(NULL AS VARCHAR) AS fill_text FROM fit HAVING count(inv_lagos_avg) > 0
UNION ALL SELECT 'inv_ibadan_avg' AS column_name, 'numeric' AS kind, CAST(median(CAST(inv_ibadan_avg AS DOUBLE)) AS DOUBLE) AS fill_value, CAST(NULL AS VARCHAR) AS fill_text FROM fit HAVING count(inv_ibadan_avg) > 0
UNION ALL SELECT 'inv_margin_avg' AS column_name, 'numeric' AS kind, CAST(median(CAST(inv_margin_avg AS DOUBLE)) AS DOUBLE) AS fill_value, CAST(NULL AS VARCHAR) AS fill_text FROM fit HAVING count(inv_margin_avg) > 0
UNION ALL SELECT 'inv_margin_pct_avg' AS column_name, 'numeric' AS kind, CAST(median(CAST(inv_margin_pct_avg AS DOUBLE)) AS DOUBLE) AS fill_value, CAST(NULL AS VARCHAR) AS fill_text FROM fit HAVING count(inv_margin_pct_avg) > 0
UNION ALL SELECT 'inv_total_location_stock_avg' AS column_name, 'numeric' AS kind, CAST(median(CAST(inv_total_location_stock_avg AS DOUBLE)) AS DOUBLE) AS fill_value, CAST(NULL AS VARCHAR) AS fill_text FROM fit HAVING count(inv_total_location_stock_avg) > 0
UNION ALL SELECT 'inv_zero_stock_rate' AS column_name, 'numeric' AS kind, CAST(median(CAST(inv_zero_stock_rate AS DOUBLE)) AS DOUBLE) AS fill_value, CAST(NULL AS VARCHAR) AS fill_text FROM fit HAVING count(inv_zero_stock_rate) > 0
UNION ALL SELECT 'inv_record_count' AS column_name, 'numeric' AS kind, CAST(median(CAST(inv_record_count AS DOUBLE)) AS DOUBLE) AS fill_value, CAST(NULL AS VARCHAR) AS fill_text FROM fit HAVING count(inv_record_count) > 0
UNION ALL SELECT 'po_ordered_qty_avg' AS column_name, 'numeric' AS kind, CAST(median(CAST(po_ordered_qty_avg AS DOUBLE)) AS DOUBLE) AS fill_value, CAST(NULL AS VARCHAR) AS fill_text FROM fit HAVING count(po_ordered_qty_avg) > 0
UNION ALL SELECT 'po_unit_price_avg' AS column_name, 'numeric' AS kind, CAST(median(CAST(po_unit_price_avg AS DOUBLE)) AS DOUBLE) AS fill_value, CAST(NULL AS VARCHAR) AS fill_text FROM fit HAVING count(po_unit_price_avg) > 0
UNION ALL SELECT 'po_receipt_rate_avg' AS column_name, 'numeric' AS kind, CAST(median(CAST(po_receipt_rate_avg AS DOUBLE)) AS DOUBLE) AS fill_value, CAST(NULL AS VARCHAR) AS fill_text FROM fit HAVING count(po_receipt_rate_avg) > 0
UNION ALL SELECT 'po_lead_time_days_avg' AS column_name, 'numeric' AS kind, CAST(median(CAST(po_lead_time_days_avg AS DOUBLE)) AS DOUBLE) AS fill_value, CAST(NULL AS VARCHAR) AS fill_text FROM fit HAVING count(po_lead_time_days_avg) > 0
UNION ALL SELECT 'po_short_receipt_rate' AS column_name, 'numeric' AS kind, CAST(median(CAST(po_short_receipt_rate AS DOUBLE)) AS DOUBLE) AS fill_value, CAST(NULL AS VARCHAR) AS fill_text FROM fit HAVING count(po_short_receipt_rate) > 0
UNION ALL SELECT 'po_record_count' AS column_name, 'numeric' AS kind, CAST(median(CAST(po_record_count AS DOUBLE)) AS DOUBLE) AS fill_value, CAST(NULL AS VARCHAR) AS fill_text FROM fit HAVING count(po_record_count) > 0
UNION ALL SELECT 'Pharmacy_Name', 'categorical', CAST(NULL AS DOUBLE), 'UNKNOWN'
UNION ALL SELECT 'Product', 'categorical', CAST(NULL AS DOUBLE), 'UNKNOWN'
UNION ALL SELECT 'inv_product_category', 'categorical', CAST(NULL AS DOUBLE), 'UNKNOWN'
UNION ALL SELECT 'inv_vendor', 'categorical', CAST(NULL AS DOUBLE), 'UNKNOWN'
UNION ALL SELECT 'inv_class', 'categorical', CAST(NULL AS DOUBLE), 'UNKNOWN'
UNION ALL SELECT 'inv_responsible', 'categorical', CAST(NULL AS DOUBLE), 'UNKNOWN'
UNION ALL SELECT 'po_primary_vendor', 'categorical', CAST(NULL AS DOUBLE), 'UNKNOWN'
