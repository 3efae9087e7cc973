SELECT 'Product_Inventory' AS table_name, 'non_numeric' AS check_name, 'Sales_Price' AS column_name, n AS violations, 'Product_Inventory.Sales_Price has ' || CAST(n AS VARCHAR) || ' non-numeric values.' AS message FROM (SELECT CAST(count(*) FILTER (WHERE (CASE WHEN isnan(CAST(Sales_Price AS DOUBLE)) THEN NULL ELSE CAST(Sales_Price AS DOUBLE) END) IS NULL) AS BIGINT) AS n FROM product_inventory WHERE true) WHERE n > 0
UNION ALL
SELECT 'Product_Inventory' AS table_name, 'negative' AS check_name, 'Sales_Price' AS column_name, n AS violations, 'Product_Inventory.Sales_Price has ' || CAST(n AS VARCHAR) || ' negative values.' AS message FROM (SELECT CAST(count(*) FILTER (WHERE (CASE WHEN isnan(CAST(Sales_Price AS DOUBLE)) THEN NULL ELSE CAST(Sales_Price AS DOUBLE) END) < 0) AS BIGINT) AS n FROM product_inventory WHERE true) WHERE n > 0
UNION ALL
SELECT 'Product_Inventory' AS table_name, 'non_numeric' AS check_name, 'Cost' AS column_name, n AS violations, 'Product_Inventory.Cost has ' || CAST(n AS VARCHAR) || ' non-numeric values.' AS message FROM (SELECT CAST(count(*) FILTER (WHERE (CASE WHEN isnan(CAST(Cost AS DOUBLE)) THEN NULL ELSE CAST(Cost AS DOUBLE) END) IS NULL) AS BIGINT) AS n FROM product_inventory WHERE true) WHERE n > 0
UNION ALL
SELECT 'Product_Inventory' AS table_name, 'negative' AS check_name, 'Cost' AS column_name, n AS violations, 'Product_Inventory.Cost has ' || CAST(n AS VARCHAR) || ' negative values.' AS message FROM (SELECT CAST(count(*) FILTER (WHERE (CASE WHEN isnan(CAST(Cost AS DOUBLE)) THEN NULL ELSE CAST(Cost AS DOUBLE) END) < 0) AS BIGINT) AS n FROM product_inventory WHERE true) WHERE n > 0
UNION ALL
SELECT 'Product_Inventory' AS table_name, 'non_numeric' AS check_name, 'Qty_On_Hand' AS column_name, n AS violations, 'Product_Inventory.Qty_On_Hand has ' || CAST(n AS VARCHAR) || ' non-numeric values.' AS message FROM (SELECT CAST(count(*) FILTER (WHERE (CASE WHEN isnan(CAST(Qty_On_Hand AS DOUBLE)) THEN NULL ELSE CAST(Qty_On_Hand AS DOUBLE) END) IS NULL) AS BIGINT) AS n FROM product_inventory WHERE true) WHERE n > 0
UNION ALL
SELECT 'Product_Inventory' AS table_name, 'negative' AS check_name, 'Qty_On_Hand' AS column_name, n AS violations, 'Product_Inventory.Qty_On_Hand has ' || CAST(n AS VARCHAR) || ' negative values.' AS message FROM (SELECT CAST(count(*) FILTER (WHERE (CASE WHEN isnan(CAST(Qty_On_Hand AS DOUBLE)) THEN NULL ELSE CAST(Qty_On_Hand AS DOUBLE) END) < 0) AS BIGINT) AS n FROM product_inventory WHERE true) WHERE n > 0
UNION ALL
SELECT 'Product_Inventory' AS table_name, 'non_numeric' AS check_name, 'Lagos' AS column_name, n AS violations, 'Product_Inventory.Lagos has ' || CAST(n AS VARCHAR) || ' non-numeric values.' AS message FROM (SELECT CAST(count(*) FILTER (WHERE (CASE WHEN isnan(CAST(Lagos AS DOUBLE)) THEN NULL ELSE CAST(Lagos AS DOUBLE) END) IS NULL) AS BIGINT) AS n FROM product_inventory WHERE true) WHERE n > 0
UNION ALL
SELECT 'Product_Inventory' AS table_name, 'negative' AS check_name, 'Lagos' AS column_name, n AS violations, 'Product_Inventory.Lagos has ' || CAST(n AS VARCHAR) || ' negative values.' AS message FROM (SELECT CAST(count(*) FILTER (WHERE (CASE WHEN isnan(CAST(Lagos AS DOUBLE)) THEN NULL ELSE CAST(Lagos AS DOUBLE) END) < 0) AS BIGINT) AS n FROM product_inventory WHERE true) WHERE n > 0
UNION ALL
SELECT 'Product_Inventory' AS table_name, 'non_numeric' AS check_name, 'Ibadan' AS column_name, n AS violations, 'Product_Inventory.Ibadan has ' || CAST(n AS VARCHAR) || ' non-numeric values.' AS message FROM (SELECT CAST(count(*) FILTER (WHERE (CASE WHEN isnan(CAST(Ibadan AS DOUBLE)) THEN NULL ELSE CAST(Ibadan AS DOUBLE) END) IS NULL) AS BIGINT) AS n FROM product_inventory WHERE true) WHERE n > 0
UNION ALL
SELECT 'Product_Inventory' AS table_name, 'negative' AS check_name, 'Ibadan' AS column_name, n AS violations, 'Product_Inventory.Ibadan has ' || CAST(n AS VARCHAR) || ' negative values.' AS message FROM (SELECT CAST(count(*) FILTER (WHERE (CASE WHEN isnan(CAST(Ibadan AS DOUBLE)) THEN NULL ELSE CAST(Ibadan AS DOUBLE) END) < 0) AS BIGINT) AS n FROM product_inventory WHERE true) WHERE n > 0
UNION ALL
SELECT 'Purchase_Orders' AS table_name, 'non_numeric' AS check_name, 'Qty_Ordered' AS column_name, n AS violations, 'Purchase_Orders.Qty_Ordered has ' || CAST(n AS VARCHAR) || ' non-numeric values.' AS message FROM (SELECT CAST(count(*) FILTER (WHERE (CASE WHEN isnan(CAST(Qty_Ordered AS DOUBLE)) THEN NULL ELSE CAST(Qty_Ordered AS DOUBLE) END) IS NULL) AS BIGINT) AS n FROM purchase_orders WHERE true) WHERE n > 0
UNION ALL
SELECT 'Purchase_Orders' AS table_name, 'negative' AS check_name, 'Qty_Ordered' AS column_name, n AS violations, 'Purchase_Orders.Qty_Ordered has ' || CAST(n AS VARCHAR) || ' negative values.' AS message FROM (SELECT CAST(count(*) FILTER (WHERE (CASE WHEN isnan(CAST(Qty_Ordered AS DOUBLE)) THEN NULL ELSE CAST(Qty_Ordered AS DOUBLE) END) < 0) AS BIGINT) AS n FROM purchase_orders WHERE true) WHERE n > 0
UNION ALL
SELECT 'Purchase_Orders' AS table_name, 'non_numeric' AS check_name, 'Qty_Received' AS column_name, n AS violations, 'Purchase_Orders.Qty_Received has ' || CAST(n AS VARCHAR) || ' non-numeric values.' AS message FROM (SELECT CAST(count(*) FILTER (WHERE (CASE WHEN isnan(CAST(Qty_Received AS DOUBLE)) THEN NULL ELSE CAST(Qty_Received AS DOUBLE) END) IS NULL) AS BIGINT) AS n FROM purchase_orders WHERE true) WHERE n > 0
UNION ALL
SELECT 'Purchase_Orders' AS table_name, 'negative' AS check_name, 'Qty_Received' AS column_name, n AS violations, 'Purchase_Orders.Qty_Received has ' || CAST(n AS VARCHAR) || ' negative values.' AS message FROM (SELECT CAST(count(*) FILTER (WHERE (CASE WHEN isnan(CAST(Qty_Received AS DOUBLE)) THEN NULL ELSE CAST(Qty_Received AS DOUBLE) END) < 0) AS BIGINT) AS n FROM purchase_orders WHERE true) WHERE n > 0
UNION ALL
SELECT 'Purchase_Orders' AS table_name, 'non_numeric' AS check_name, 'Unit_Price' AS column_name, n AS violations, 'Purchase_Orders.Unit_Price has ' || CAST(n AS VARCHAR) || ' non-numeric values.' AS message FROM (SELECT CAST(count(*) FILTER (WHERE (CASE WHEN isnan(CAST(Unit_Price AS DOUBLE)) THEN NULL ELSE CAST(Unit_Price AS DOUBLE) END) IS NULL) AS BIGINT) AS n FROM purchase_orders WHERE true) WHERE n > 0
UNION ALL
SELECT 'Purchase_Orders' AS table_name, 'negative' AS check_name, 'Unit_Price' AS column_name, n AS violations, 'Purchase_Orders.Unit_Price has ' || CAST(n AS VARCHAR) || ' negative values.' AS message FROM (SELECT CAST(count(*) FILTER (WHERE (CASE WHEN isnan(CAST(Unit_Price AS DOUBLE)) THEN NULL ELSE CAST(Unit_Price AS DOUBLE) END) < 0) AS BIGINT) AS n FROM purchase_orders WHERE true) WHERE n > 0
UNION ALL
SELECT 'Purchase_Orders' AS table_name, 'non_numeric' AS check_name, 'Total' AS column_name, n AS violations, 'Purchase_Orders.Total has ' || CAST(n AS VARCHAR) || ' non-numeric values.' AS message FROM (SELECT CAST(count(*) FILTER (WHERE (CASE WHEN isnan(CAST(Total AS DOUBLE)) THEN NULL ELSE CAST(Total AS DOUBLE) END) IS NULL) AS BIGINT) AS n FROM purchase_orders WHERE true) WHERE n > 0
UNION ALL
SELECT 'Purchase_Orders' AS table_name, 'negative' AS check_name, 'Total' AS column_name, n AS violations, 'Purchase_Orders.Total has ' || CAST(n AS VARCHAR) || ' negative values.' AS message FROM (SELECT CAST(count(*) FILTER (WHERE (CASE WHEN isnan(CAST(Total AS DOUBLE)) THEN NULL ELSE CAST(Total AS DOUBLE) END) < 0) AS BIGINT) AS n FROM purchase_orders WHERE true) WHERE n > 0
UNION ALL
SELECT 'Sales_Invoiced' AS table_name, 'non_numeric' AS check_name, 'Quantity_Ordered' AS column_name, n AS violations, 'Sales_Invoiced.Quantity_Ordered has ' || CAST(n AS VARCHAR) || ' non-numeric values.' AS message FROM (SELECT CAST(count(*) FILTER (WHERE (CASE WHEN isnan(CAST(Quantity_Ordered AS DOUBLE)) THEN NULL ELSE CAST(Quantity_Ordered AS DOUBLE) END) IS NULL) AS BIGINT) AS n FROM sales_invoiced WHERE true) WHERE n > 0
UNION ALL
SELECT 'Sales_Invoiced' AS table_name, 'negative' AS check_name, 'Quantity_Ordered' AS column_name, n AS violations, 'Sales_Invoiced.Quantity_Ordered has ' || CAST(n AS VARCHAR) || ' negative values.' AS message FROM (SELECT CAST(count(*) FILTER (WHERE (CASE WHEN isnan(CAST(Quantity_Ordered AS DOUBLE)) THEN NULL ELSE CAST(Quantity_Ordered AS DOUBLE) END) < 0) AS BIGINT) AS n FROM sales_invoiced WHERE true) WHERE n > 0
UNION ALL
SELECT 'Sales_Invoiced' AS table_name, 'non_numeric' AS check_name, 'Quantity_Invoiced' AS column_name, n AS violations, 'Sales_Invoiced.Quantity_Invoiced has ' || CAST(n AS VARCHAR) || ' non-numeric values.' AS message FROM (SELECT CAST(count(*) FILTER (WHERE (CASE WHEN isnan(CAST(Quantity_Invoiced AS DOUBLE)) THEN NULL ELSE CAST(Quantity_Invoiced AS DOUBLE) END) IS NULL) AS BIGINT) AS n FROM sales_invoiced WHERE true) WHERE n > 0
UNION ALL
SELECT 'Sales_Invoiced' AS table_name, 'negative' AS check_name, 'Quantity_Invoiced' AS column_name, n AS violations, 'Sales_Invoiced.Quantity_Invoiced has ' || CAST(n AS VARCHAR) || ' negative values.' AS message FROM (SELECT CAST(count(*) FILTER (WHERE (CASE WHEN isnan(CAST(Quantity_Invoiced AS DOUBLE)) THEN NULL ELSE CAST(Quantity_Invoiced AS DOUBLE) END) < 0) AS BIGINT) AS n FROM sales_invoiced WHERE true) WHERE n > 0
UNION ALL
SELECT 'Sales_Invoiced' AS table_name, 'non_numeric' AS check_name, 'Unit_Price' AS column_name, n AS violations, 'Sales_Invoiced.Unit_Price has ' || CAST(n AS VARCHAR) || ' non-numeric values.' AS message FROM (SELECT CAST(count(*) FILTER (WHERE (CASE WHEN isnan(CAST(Unit_Price AS DOUBLE)) THEN NULL ELSE CAST(Unit_Price AS DOUBLE) END) IS NULL) AS BIGINT) AS n FROM sales_invoiced WHERE true) WHERE n > 0
UNION ALL
SELECT 'Sales_Invoiced' AS table_name, 'negative' AS check_name, 'Unit_Price' AS column_name, n AS violations, 'Sales_Invoiced.Unit_Price has ' || CAST(n AS VARCHAR) || ' negative values.' AS message FROM (SELECT CAST(count(*) FILTER (WHERE (CASE WHEN isnan(CAST(Unit_Price AS DOUBLE)) THEN NULL ELSE CAST(Unit_Price AS DOUBLE) END) < 0) AS BIGINT) AS n FROM sales_invoiced WHERE true) WHERE n > 0
