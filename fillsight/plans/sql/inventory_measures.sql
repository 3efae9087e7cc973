SELECT Product_Name, (CASE WHEN isnan(CAST(Sales_Price AS DOUBLE)) THEN NULL ELSE CAST(Sales_Price AS DOUBLE) END) - (CASE WHEN isnan(CAST(Cost AS DOUBLE)) THEN NULL ELSE CAST(Cost AS DOUBLE) END) AS margin, CASE WHEN (CASE WHEN isnan(CAST(Sales_Price AS DOUBLE)) THEN NULL ELSE CAST(Sales_Price AS DOUBLE) END) = 0 THEN NULL ELSE ((CASE WHEN isnan(CAST(Sales_Price AS DOUBLE)) THEN NULL ELSE CAST(Sales_Price AS DOUBLE) END) - (CASE WHEN isnan(CAST(Cost AS DOUBLE)) THEN NULL ELSE CAST(Cost AS DOUBLE) END)) / (CASE WHEN isnan(CAST(Sales_Price AS DOUBLE)) THEN NULL ELSE CAST(Sales_Price AS DOUBLE) END) END AS margin_pct, (CASE WHEN isnan(CAST(Lagos AS DOUBLE)) THEN NULL ELSE CAST(Lagos AS DOUBLE) END) + (CASE WHEN isnan(CAST(Ibadan AS DOUBLE)) THEN NULL ELSE CAST(Ibadan AS DOUBLE) END) AS total_location_stock, CAST(CASE WHEN (CASE WHEN isnan(CAST(Qty_On_Hand AS DOUBLE)) THEN NULL ELSE CAST(Qty_On_Hand AS DOUBLE) END) <= 0 THEN 1 ELSE 0 END AS INTEGER) AS zero_stock_flag FROM product_inventory
