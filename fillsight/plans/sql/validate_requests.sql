SELECT request_id, received_at, ordered_at, SO_Number, Product, Pharmacy_Name, Quantity_Ordered, Unit_Price,
       reason IS NULL AS accepted, reason AS reject_reason
FROM (SELECT *, nullif(concat_ws('; ',
        CASE WHEN coalesce(length(SO_Number) < 1, true) THEN 'SO_Number is missing' END,
        CASE WHEN coalesce(length(Product) < 1, true) THEN 'Product is missing' END,
        CASE WHEN coalesce(length(Pharmacy_Name) < 1, true) THEN 'Pharmacy_Name is missing' END,
        CASE WHEN coalesce(isnan(Quantity_Ordered) OR Quantity_Ordered <= 0, true) THEN 'Quantity_Ordered must be a number above 0' END,
        CASE WHEN coalesce(isnan(Unit_Price) OR Unit_Price < 0, true) THEN 'Unit_Price must be a number at least 0' END), '') AS reason
      FROM order_requests)
