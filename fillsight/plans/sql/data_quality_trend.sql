WITH before AS (
  SELECT 'missing_columns' AS measure, 'Product_Inventory' AS field, 0.0 AS value
  UNION ALL SELECT 'missing_columns' AS measure, 'Purchase_Orders' AS field, 0.0 AS value
  UNION ALL SELECT 'missing_columns' AS measure, 'Sales_Invoiced' AS field, 0.0 AS value
  UNION ALL SELECT 'bad_date_rate', 'Product_Inventory.Date_Added', avg(CASE WHEN (CASE WHEN regexp_full_match(Date_Added, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT prefix(Date_Added, '0000') THEN CAST(try_strptime(Date_Added, '%Y-%m-%d') AS DATE) END) IS NULL THEN 1.0 ELSE 0.0 END) FROM product_inventory
  UNION ALL SELECT 'bad_date_rate', 'Purchase_Orders.Order_Date', avg(CASE WHEN (CASE WHEN regexp_full_match(Order_Date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND NOT suffix(Order_Date, '/0000') THEN CAST(try_strptime(Order_Date, '%d/%m/%Y') AS DATE) END) IS NULL THEN 1.0 ELSE 0.0 END) FROM purchase_orders
  UNION ALL SELECT 'bad_date_rate', 'Purchase_Orders.Delivery_Date', avg(CASE WHEN (CASE WHEN regexp_full_match(Delivery_Date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND NOT suffix(Delivery_Date, '/0000') THEN CAST(try_strptime(Delivery_Date, '%d/%m/%Y') AS DATE) END) IS NULL THEN 1.0 ELSE 0.0 END) FROM purchase_orders
  UNION ALL SELECT 'negative_count', 'Product_Inventory.Qty_On_Hand', CAST(count(*) FILTER (WHERE Qty_On_Hand < 0) AS DOUBLE) FROM product_inventory
  UNION ALL SELECT 'negative_count', 'Product_Inventory.Lagos', CAST(count(*) FILTER (WHERE Lagos < 0) AS DOUBLE) FROM product_inventory
  UNION ALL SELECT 'negative_count', 'Product_Inventory.Ibadan', CAST(count(*) FILTER (WHERE Ibadan < 0) AS DOUBLE) FROM product_inventory
  UNION ALL SELECT 'negative_count', 'Purchase_Orders.Qty_Ordered', CAST(count(*) FILTER (WHERE Qty_Ordered < 0) AS DOUBLE) FROM purchase_orders
  UNION ALL SELECT 'negative_count', 'Purchase_Orders.Qty_Received', CAST(count(*) FILTER (WHERE Qty_Received < 0) AS DOUBLE) FROM purchase_orders
  UNION ALL SELECT 'negative_count', 'Sales_Invoiced.Quantity_Ordered', CAST(count(*) FILTER (WHERE Quantity_Ordered < 0) AS DOUBLE) FROM sales_invoiced
  UNION ALL SELECT 'negative_count', 'Sales_Invoiced.Quantity_Invoiced', CAST(count(*) FILTER (WHERE Quantity_Invoiced < 0) AS DOUBLE) FROM sales_invoiced
  UNION ALL SELECT 'join_failure_rate', 'Sales_Invoiced.Product', avg(CASE WHEN t.Product IS NULL OR k.Product_Name IS NULL THEN 1.0 ELSE 0.0 END)
    FROM sales_invoiced t LEFT JOIN (SELECT DISTINCT Product_Name FROM product_inventory) k ON k.Product_Name = t.Product
  UNION ALL SELECT 'join_failure_rate', 'Purchase_Orders.Product_Name', avg(CASE WHEN t.Product_Name IS NULL OR k.Product_Name IS NULL THEN 1.0 ELSE 0.0 END)
    FROM purchase_orders t LEFT JOIN (SELECT DISTINCT Product_Name FROM product_inventory) k ON k.Product_Name = t.Product_Name
  UNION ALL SELECT 'join_failure_rate', 'Purchase_Orders.Vendor', avg(CASE WHEN t.Vendor IS NULL OR k.Vendors IS NULL THEN 1.0 ELSE 0.0 END)
    FROM purchase_orders t LEFT JOIN (SELECT DISTINCT Vendors FROM product_inventory) k ON k.Vendors = t.Vendor),
now AS (
  SELECT 'missing_columns' AS measure, 'Product_Inventory' AS field, 0.0 AS value
  UNION ALL SELECT 'missing_columns' AS measure, 'Purchase_Orders' AS field, 0.0 AS value
  UNION ALL SELECT 'missing_columns' AS measure, 'Sales_Invoiced' AS field, 0.0 AS value
  UNION ALL SELECT 'bad_date_rate', 'Product_Inventory.Date_Added', avg(CASE WHEN (CASE WHEN regexp_full_match(Date_Added, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT prefix(Date_Added, '0000') THEN CAST(try_strptime(Date_Added, '%Y-%m-%d') AS DATE) END) IS NULL THEN 1.0 ELSE 0.0 END) FROM next_inventory
  UNION ALL SELECT 'bad_date_rate', 'Purchase_Orders.Order_Date', avg(CASE WHEN (CASE WHEN regexp_full_match(Order_Date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND NOT suffix(Order_Date, '/0000') THEN CAST(try_strptime(Order_Date, '%d/%m/%Y') AS DATE) END) IS NULL THEN 1.0 ELSE 0.0 END) FROM next_purchase_orders
  UNION ALL SELECT 'bad_date_rate', 'Purchase_Orders.Delivery_Date', avg(CASE WHEN (CASE WHEN regexp_full_match(Delivery_Date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND NOT suffix(Delivery_Date, '/0000') THEN CAST(try_strptime(Delivery_Date, '%d/%m/%Y') AS DATE) END) IS NULL THEN 1.0 ELSE 0.0 END) FROM next_purchase_orders
  UNION ALL SELECT 'negative_count', 'Product_Inventory.Qty_On_Hand', CAST(count(*) FILTER (WHERE Qty_On_Hand < 0) AS DOUBLE) FROM next_inventory
  UNION ALL SELECT 'negative_count', 'Product_Inventory.Lagos', CAST(count(*) FILTER (WHERE Lagos < 0) AS DOUBLE) FROM next_inventory
  UNION ALL SELECT 'negative_count', 'Product_Inventory.Ibadan', CAST(count(*) FILTER (WHERE Ibadan < 0) AS DOUBLE) FROM next_inventory
  UNION ALL SELECT 'negative_count', 'Purchase_Orders.Qty_Ordered', CAST(count(*) FILTER (WHERE Qty_Ordered < 0) AS DOUBLE) FROM next_purchase_orders
  UNION ALL SELECT 'negative_count', 'Purchase_Orders.Qty_Received', CAST(count(*) FILTER (WHERE Qty_Received < 0) AS DOUBLE) FROM next_purchase_orders
  UNION ALL SELECT 'negative_count', 'Sales_Invoiced.Quantity_Ordered', CAST(count(*) FILTER (WHERE Quantity_Ordered < 0) AS DOUBLE) FROM next_sales
  UNION ALL SELECT 'negative_count', 'Sales_Invoiced.Quantity_Invoiced', CAST(count(*) FILTER (WHERE Quantity_Invoiced < 0) AS DOUBLE) FROM next_sales
  UNION ALL SELECT 'join_failure_rate', 'Sales_Invoiced.Product', avg(CASE WHEN t.Product IS NULL OR k.Product_Name IS NULL THEN 1.0 ELSE 0.0 END)
    FROM next_sales t LEFT JOIN (SELECT DISTINCT Product_Name FROM next_inventory) k ON k.Product_Name = t.Product
  UNION ALL SELECT 'join_failure_rate', 'Purchase_Orders.Product_Name', avg(CASE WHEN t.Product_Name IS NULL OR k.Product_Name IS NULL THEN 1.0 ELSE 0.0 END)
    FROM next_purchase_orders t LEFT JOIN (SELECT DISTINCT Product_Name FROM next_inventory) k ON k.Product_Name = t.Product_Name
  UNION ALL SELECT 'join_failure_rate', 'Purchase_Orders.Vendor', avg(CASE WHEN t.Vendor IS NULL OR k.Vendors IS NULL THEN 1.0 ELSE 0.0 END)
    FROM next_purchase_orders t LEFT JOIN (SELECT DISTINCT Vendors FROM next_inventory) k ON k.Vendors = t.Vendor)
SELECT measure, field, b.value AS reference, n.value AS current, n.value - b.value AS change FROM before b JOIN now n USING (measure, field)
