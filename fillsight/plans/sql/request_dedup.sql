SELECT request_id, received_at, ordered_at, SO_Number, Product, Pharmacy_Name, Quantity_Ordered, Unit_Price FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at) AS k FROM order_requests) WHERE k = 1
