WITH stock AS (
  SELECT Product_Name, (CASE WHEN regexp_full_match(Date_Added, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT prefix(Date_Added, '0000') THEN CAST(try_strptime(Date_Added, '%Y-%m-%d') AS DATE) END) AS day, avg((CASE WHEN NOT isnan(Qty_On_Hand) THEN Qty_On_Hand END)) AS qty
  FROM (SELECT Product_Name, Date_Added, Qty_On_Hand FROM product_inventory UNION ALL SELECT Product_Name, Date_Added, Qty_On_Hand FROM next_inventory)
  GROUP BY ALL HAVING day IS NOT NULL),
orders AS (
  SELECT Product_Name, (CASE WHEN regexp_full_match(Order_Date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND NOT suffix(Order_Date, '/0000') THEN CAST(try_strptime(Order_Date, '%d/%m/%Y') AS DATE) END) AS ordered, (CASE WHEN regexp_full_match(Delivery_Date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND NOT suffix(Delivery_Date, '/0000') THEN CAST(try_strptime(Delivery_Date, '%d/%m/%Y') AS DATE) END) AS delivered, (CASE WHEN NOT isnan(Qty_Ordered) THEN Qty_Ordered END) AS qty,
    CASE WHEN (CASE WHEN NOT isnan(Qty_Ordered) THEN Qty_Ordered END) <> 0 THEN (CASE WHEN NOT isnan(Qty_Received) THEN Qty_Received END) / (CASE WHEN NOT isnan(Qty_Ordered) THEN Qty_Ordered END) END AS rate
  FROM (SELECT * FROM purchase_orders UNION ALL BY NAME SELECT * FROM next_purchase_orders)),
asked AS (SELECT DISTINCT Product, CAST(ordered_at AS DATE) AS day FROM order_requests),
stocked AS (
  SELECT a.Product, a.day, max(s.day) AS stock_date, arg_max(coalesce(s.qty, 'nan'), s.day) AS qty_on_hand
  FROM asked a JOIN stock s ON s.Product_Name = a.Product AND s.day < a.day GROUP BY ALL),
supplied AS (
  SELECT a.Product, a.day, count(*) FILTER (WHERE delivered < a.day) AS received_orders, avg(rate) FILTER (WHERE delivered < a.day) AS receipt_rate,
    avg(delivered - ordered) FILTER (WHERE delivered < a.day) AS lead_time_days,
    count(*) FILTER (WHERE ordered < a.day AND delivered >= a.day) AS open_orders,
    sum(qty) FILTER (WHERE ordered < a.day AND delivered >= a.day) AS open_quantity
  FROM asked a JOIN orders o ON o.Product_Name = a.Product GROUP BY ALL)
SELECT r.request_id, r.received_at, r.ordered_at, r.Product, s.stock_date, (CASE WHEN NOT isnan(s.qty_on_hand) THEN s.qty_on_hand END) AS qty_on_hand,
  coalesce(o.received_orders, 0) AS received_orders, o.receipt_rate, o.lead_time_days, coalesce(o.open_orders, 0) AS open_orders,
  coalesce(o.open_quantity, 0) AS open_quantity
FROM order_requests r LEFT JOIN stocked s ON s.Product = r.Product AND s.day = CAST(r.ordered_at AS DATE)
LEFT JOIN supplied o ON o.Product = r.Product AND o.day = CAST(r.ordered_at AS DATE)
