SELECT SO_Number, Product, (CASE WHEN (CASE WHEN isnan(CAST(Quantity_Ordered AS DOUBLE)) THEN NULL ELSE CAST(Quantity_Ordered AS DOUBLE) END) = 0 THEN NULL ELSE (CASE WHEN isnan(CAST(Quantity_Invoiced AS DOUBLE)) THEN NULL ELSE CAST(Quantity_Invoiced AS DOUBLE) END) / (CASE WHEN isnan(CAST(Quantity_Ordered AS DOUBLE)) THEN NULL ELSE CAST(Quantity_Ordered AS DOUBLE) END) END) AS fulfillment_rate, (CASE WHEN (CASE WHEN (CASE WHEN isnan(CAST(Quantity_Ordered AS DOUBLE)) THEN NULL ELSE CAST(Quantity_Ordered AS DOUBLE) END) = 0 THEN NULL ELSE (CASE WHEN isnan(CAST(Quantity_Invoiced AS DOUBLE)) THEN NULL ELSE CAST(Quantity_Invoiced AS DOUBLE) END) / (CASE WHEN isnan(CAST(Quantity_Ordered AS DOUBLE)) THEN NULL ELSE CAST(Quantity_Ordered AS DOUBLE) END) END) IS NULL OR isnan((CASE WHEN (CASE WHEN isnan(CAST(Quantity_Ordered AS DOUBLE)) THEN NULL ELSE CAST(Quantity_Ordered AS DOUBLE) END) = 0 THEN NULL ELSE (CASE WHEN isnan(CAST(Quantity_Invoiced AS DOUBLE)) THEN NULL ELSE CAST(Quantity_Invoiced AS DOUBLE) END) / (CASE WHEN isnan(CAST(Quantity_Ordered AS DOUBLE)) THEN NULL ELSE CAST(Quantity_Ordered AS DOUBLE) END) END)) THEN 'Critical' WHEN (CASE WHEN (CASE WHEN isnan(CAST(Quantity_Ordered AS DOUBLE)) THEN NULL ELSE CAST(Quantity_Ordered AS DOUBLE) END) = 0 THEN NULL ELSE (CASE WHEN isnan(CAST(Quantity_Invoiced AS DOUBLE)) THEN NULL ELSE CAST(Quantity_Invoiced AS DOUBLE) END) / (CASE WHEN isnan(CAST(Quantity_Ordered AS DOUBLE)) THEN NULL ELSE CAST(Quantity_Ordered AS DOUBLE) END) END) < 0.25 THEN 'Critical' WHEN (CASE WHEN (CASE WHEN isnan(CAST(Quantity_Ordered AS DOUBLE)) THEN NULL ELSE CAST(Quantity_Ordered AS DOUBLE) END) = 0 THEN NULL ELSE (CASE WHEN isnan(CAST(Quantity_Invoiced AS DOUBLE)) THEN NULL ELSE CAST(Quantity_Invoiced AS DOUBLE) END) / (CASE WHEN isnan(CAST(Quantity_Ordered AS DOUBLE)) THEN NULL ELSE CAST(Quantity_Ordered AS DOUBLE) END) END) < 0.5 THEN 'High' WHEN (CASE WHEN (CASE WHEN isnan(CAST(Quantity_Ordered AS DOUBLE)) THEN NULL ELSE CAST(Quantity_Ordered AS DOUBLE) END) = 0 THEN NULL ELSE (CASE WHEN isnan(CAST(Quantity_Invoiced AS DOUBLE)) THEN NULL ELSE CAST(Quantity_Invoiced AS DOUBLE) END) / (CASE WHEN isnan(CAST(Quantity_Ordered AS DOUBLE)) THEN NULL ELSE CAST(Quantity_Ordered AS DOUBLE) END) END) < 0.75 THEN 'Medium' WHEN (CASE WHEN (CASE WHEN isnan(CAST(Quantity_Ordered AS DOUBLE)) THEN NULL ELSE CAST(Quantity_Ordered AS DOUBLE) END) = 0 THEN NULL ELSE (CASE WHEN isnan(CAST(Quantity_Invoiced AS DOUBLE)) THEN NULL ELSE CAST(Quantity_Invoiced AS DOUBLE) END) / (CASE WHEN isnan(CAST(Quantity_Ordered AS DOUBLE)) THEN NULL ELSE CAST(Quantity_Ordered AS DOUBLE) END) END) < 0.99 THEN 'Low' ELSE 'OK' END) AS actual_risk_band FROM sales_invoiced
