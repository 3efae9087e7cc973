WITH m AS (WITH r AS (SELECT Product, (CASE WHEN (CASE WHEN isnan(CAST(Quantity_Ordered AS DOUBLE)) THEN NULL ELSE CAST(Quantity_Ordered AS DOUBLE) END) = 0 THEN NULL ELSE (CASE WHEN isnan(CAST(Quantity_Invoiced AS DOUBLE)) THEN NULL ELSE CAST(Quantity_Invoiced AS DOUBLE) END) / (CASE WHEN isnan(CAST(Quantity_Ordered AS DOUBLE)) THEN NULL ELSE CAST(Quantity_Ordered AS DOUBLE) END) END) AS rate FROM sales_invoiced) SELECT 'product' AS scope, Product, avg(rate) AS mean_rate, count(*) AS rows FROM r WHERE rate IS NOT NULL AND Product IS NOT NULL GROUP BY Product UNION ALL SELECT 'global', NULL, avg(rate), count(*) FROM r WHERE rate IS NOT NULL), c AS (SELECT coalesce(i.Product_Name, p.Product_Name) AS Product_Name, inv_sales_price_avg, inv_cost_avg, inv_qty_on_hand_avg, inv_lagos_avg, inv_ibadan_avg, inv_margin_avg, inv_margin_pct_avg, inv_total_location_stock_avg, inv_zero_stock_rate, inv_record_count, inv_product_category, inv_vendor, inv_class, inv_responsible, po_ordered_qty_avg, po_unit_price_avg, po_receipt_rate_avg, po_lead_time_days_avg, po_short_receipt_rate, po_record_count, po_primary_vendor FROM (SELECT Product_Name, avg((CASE WHEN isnan(CAST(Sales_Price AS DOUBLE)) THEN NULL ELSE CAST(Sales_Price AS DOUBLE) END)) AS inv_sales_price_avg, avg((CASE WHEN isnan(CAST(Cost AS DOUBLE)) THEN NULL ELSE CAST(Cost AS DOUBLE) END)) AS inv_cost_avg, avg((CASE WHEN isnan(CAST(Qty_On_Hand AS DOUBLE)) THEN NULL ELSE CAST(Qty_On_Hand AS DOUBLE) END)) AS inv_qty_on_hand_avg, avg((CASE WHEN isnan(CAST(Lagos AS DOUBLE)) THEN NULL ELSE CAST(Lagos AS DOUBLE) END)) AS inv_lagos_avg, avg((CASE WHEN isnan(CAST(Ibadan AS DOUBLE)) THEN NULL ELSE CAST(Ibadan AS DOUBLE) END)) AS inv_ibadan_avg, avg((CASE WHEN isnan(CAST(Sales_Price AS DOUBLE)) THEN NULL ELSE CAST(Sales_Price AS DOUBLE) END) - (CASE WHEN isnan(CAST(Cost AS DOUBLE)) THEN NULL ELSE CAST(Cost AS DOUBLE) END)) AS inv_margin_avg, avg(CASE WHEN (CASE WHEN isnan(CAST(Sales_Price AS DOUBLE)) THEN NULL ELSE CAST(Sales_Price AS DOUBLE) END) = 0 THEN NULL ELSE ((CASE WHEN isnan(CAST(Sales_Price AS DOUBLE)) THEN NULL ELSE CAST(Sales_Price AS DOUBLE) END) - (CASE WHEN isnan(CAST(Cost AS DOUBLE)) THEN NULL ELSE CAST(Cost AS DOUBLE) END)) / (CASE WHEN isnan(CAST(Sales_Price AS DOUBLE)) THEN NULL ELSE CAST(Sales_Price AS DOUBLE) END) END) AS inv_margin_pct_avg, avg((CASE WHEN isnan(CAST(Lagos AS DOUBLE)) THEN NULL ELSE CAST(Lagos AS DOUBLE) END) + (CASE WHEN isnan(CAST(Ibadan AS DOUBLE)) THEN NULL ELSE CAST(Ibadan AS DOUBLE) END)) AS inv_total_location_stock_avg, avg(CASE WHEN (CASE WHEN isnan(CAST(Qty_On_Hand AS DOUBLE)) THEN NULL ELSE CAST(Qty_On_Hand AS DOUBLE) END) <= 0 THEN 1.0 ELSE 0.0 END) AS inv_zero_stock_rate, count(*) AS inv_record_count, coalesce((SELECT k FROM (SELECT trim(m2.Product_Category, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS k, count(*) AS n FROM product_inventory m2 WHERE m2.Product_Name = product_inventory.Product_Name AND trim(m2.Product_Category, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) <> '' GROUP BY k) ORDER BY n DESC, k LIMIT 1), 'UNKNOWN') AS inv_product_category, coalesce((SELECT k FROM (SELECT trim(m2.Vendors, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS k, count(*) AS n FROM product_inventory m2 WHERE m2.Product_Name = product_inventory.Product_Name AND trim(m2.Vendors, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) <> '' GROUP BY k) ORDER BY n DESC, k LIMIT 1), 'UNKNOWN') AS inv_vendor, coalesce((SELECT k FROM (SELECT trim(m2.Class, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS k, count(*) AS n FROM product_inventory m2 WHERE m2.Product_Name = product_inventory.Product_Name AND trim(m2.Class, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) <> '' GROUP BY k) ORDER BY n DESC, k LIMIT 1), 'UNKNOWN') AS inv_class, coalesce((SELECT k FROM (SELECT trim(m2.Responsible, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS k, count(*) AS n FROM product_inventory m2 WHERE m2.Product_Name = product_inventory.Product_Name AND trim(m2.Responsible, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) <> '' GROUP BY k) ORDER BY n DESC, k LIMIT 1), 'UNKNOWN') AS inv_responsible FROM product_inventory WHERE Product_Name IS NOT NULL GROUP BY Product_Name) i FULL OUTER JOIN (SELECT Product_Name, avg((CASE WHEN isnan(CAST(Qty_Ordered AS DOUBLE)) THEN NULL ELSE CAST(Qty_Ordered AS DOUBLE) END)) AS po_ordered_qty_avg, avg((CASE WHEN isnan(CAST(Unit_Price AS DOUBLE)) THEN NULL ELSE CAST(Unit_Price AS DOUBLE) END)) AS po_unit_price_avg, avg(CASE WHEN (CASE WHEN isnan(CAST(Qty_Ordered AS DOUBLE)) THEN NULL ELSE CAST(Qty_Ordered AS DOUBLE) END) = 0 THEN NULL ELSE (CASE WHEN isnan(CAST(Qty_Received AS DOUBLE)) THEN NULL ELSE CAST(Qty_Received AS DOUBLE) END) / (CASE WHEN isnan(CAST(Qty_Ordered AS DOUBLE)) THEN NULL ELSE CAST(Qty_Ordered AS DOUBLE) END) END) AS po_receipt_rate_avg, avg((CASE WHEN regexp_full_match(Delivery_Date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND NOT suffix(Delivery_Date, '/0000') THEN CAST(try_strptime(Delivery_Date, '%d/%m/%Y') AS DATE) END) - (CASE WHEN regexp_full_match(Order_Date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND NOT suffix(Order_Date, '/0000') THEN CAST(try_strptime(Order_Date, '%d/%m/%Y') AS DATE) END)) AS po_lead_time_days_avg, avg(CASE WHEN (CASE WHEN isnan(CAST(Qty_Received AS DOUBLE)) THEN NULL ELSE CAST(Qty_Received AS DOUBLE) END) < (CASE WHEN isnan(CAST(Qty_Ordered AS DOUBLE)) THEN NULL ELSE CAST(Qty_Ordered AS DOUBLE) END) THEN 1.0 ELSE 0.0 END) AS po_short_receipt_rate, count(*) AS po_record_count, coalesce((SELECT k FROM (SELECT trim(m2.Vendor, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS k, count(*) AS n FROM purchase_orders m2 WHERE m2.Product_Name = purchase_orders.Product_Name AND trim(m2.Vendor, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) <> '' GROUP BY k) ORDER BY n DESC, k LIMIT 1), 'UNKNOWN') AS po_primary_vendor FROM purchase_orders WHERE Product_Name IS NOT NULL GROUP BY Product_Name) p ON i.Product_Name = p.Product_Name), s AS (SELECT s.SO_Number, s.Product, s.Pharmacy_Name, s.Quantity_Ordered, s.Unit_Price, (CASE WHEN round(coalesce(p.mean_rate, (SELECT mean_rate FROM m WHERE scope = 'global')), 6) IS NULL THEN NULL WHEN round(coalesce(p.mean_rate, (SELECT mean_rate FROM m WHERE scope = 'global')), 6) < 0 THEN 0.0 WHEN round(coalesce(p.mean_rate, (SELECT mean_rate FROM m WHERE scope = 'global')), 6) > 1 THEN 1.0 ELSE round(coalesce(p.mean_rate, (SELECT mean_rate FROM m WHERE scope = 'global')), 6) END) AS rate, c.inv_zero_stock_rate, c.po_short_receipt_rate FROM sales_invoiced s LEFT JOIN (SELECT * FROM m WHERE scope = 'product') p ON s.Product = p.Product LEFT JOIN c ON s.Product = c.Product_Name), r AS (SELECT *, (1 - rate) * (CASE WHEN isnan(CAST(Quantity_Ordered AS DOUBLE)) THEN NULL ELSE CAST(Quantity_Ordered AS DOUBLE) END) * (CASE WHEN isnan(CAST(Unit_Price AS DOUBLE)) THEN NULL ELSE CAST(Unit_Price AS DOUBLE) END) AS shortfall FROM s), f AS (SELECT *, coalesce(rate < 0.4, false) AS low, coalesce(shortfall >= 500000, false) AS big FROM r) SELECT SO_Number, Product, Pharmacy_Name, Quantity_Ordered, Unit_Price, rate AS predicted_fulfillment_rate, (CASE WHEN rate IS NULL OR isnan(rate) THEN 'Critical' WHEN rate < 0.25 THEN 'Critical' WHEN rate < 0.5 THEN 'High' WHEN rate < 0.75 THEN 'Medium' WHEN rate < 0.99 THEN 'Low' ELSE 'OK' END) AS predicted_risk_band, shortfall AS estimated_shortfall_value, low OR big AS review_required, concat_ws('; ', CASE WHEN low THEN 'predicted fulfillment rate below threshold' END, CASE WHEN big THEN 'estimated shortfall value above threshold' END, CASE WHEN (low OR big) AND coalesce(inv_zero_stock_rate > 0.7, false) THEN 'product has severe zero-stock history' END, CASE WHEN (low OR big) AND coalesce(po_short_receipt_rate >= 0.9, false) THEN 'supplier has severe short-receipt history' END) AS review_reason, inv_zero_stock_rate, po_short_receipt_rate FROM f
