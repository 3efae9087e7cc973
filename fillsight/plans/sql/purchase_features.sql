SELECT Product_Name, avg((CASE WHEN isnan(CAST(Qty_Ordered AS DOUBLE)) THEN NULL ELSE CAST(Qty_Ordered AS DOUBLE) END)) AS po_ordered_qty_avg, avg((CASE WHEN isnan(CAST(Unit_Price AS DOUBLE)) THEN NULL ELSE CAST(Unit_Price AS DOUBLE) END)) AS po_unit_price_avg, avg(CASE WHEN (CASE WHEN isnan(CAST(Qty_Ordered AS DOUBLE)) THEN NULL ELSE CAST(Qty_Ordered AS DOUBLE) END) = 0 THEN NULL ELSE (CASE WHEN isnan(CAST(Qty_Received AS DOUBLE)) THEN NULL ELSE CAST(Qty_Received AS DOUBLE) END) / (CASE WHEN isnan(CAST(Qty_Ordered AS DOUBLE)) THEN NULL ELSE CAST(Qty_Ordered AS DOUBLE) END) END) AS po_receipt_rate_avg, avg((CASE WHEN regexp_full_match(Delivery_Date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND NOT suffix(Delivery_Date, '/0000') THEN CAST(try_strptime(Delivery_Date, '%d/%m/%Y') AS DATE) END) - (CASE WHEN regexp_full_match(Order_Date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND NOT suffix(Order_Date, '/0000') THEN CAST(try_strptime(Order_Date, '%d/%m/%Y') AS DATE) END)) AS po_lead_time_days_avg, avg(CASE WHEN (CASE WHEN isnan(CAST(Qty_Received AS DOUBLE)) THEN NULL ELSE CAST(Qty_Received AS DOUBLE) END) < (CASE WHEN isnan(CAST(Qty_Ordered AS DOUBLE)) THEN NULL ELSE CAST(Qty_Ordered AS DOUBLE) END) THEN 1.0 ELSE 0.0 END) AS po_short_receipt_rate, count(*) AS po_record_count, coalesce((SELECT k FROM (SELECT trim(m2.Vendor, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS k, count(*) AS n FROM purchase_orders m2 WHERE m2.Product_Name = purchase_orders.Product_Name AND trim(m2.Vendor, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) <> '' GROUP BY k) ORDER BY n DESC, k LIMIT 1), 'UNKNOWN') AS po_primary_vendor FROM purchase_orders WHERE Product_Name IS NOT NULL GROUP BY Product_Name
