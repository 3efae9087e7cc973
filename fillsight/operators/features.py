"""Per-row measures, per-product features and the model input tables.

Product features are aggregated **before** they are joined to sales lines, so each sales
row gets exactly one match and the join carries one small row per product.  Adaptive
execution broadcasts those tables when they are small and splits hot products otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillsight.functions.columns import (
    fulfillment_rate, mode_or_unknown, number, safe_divide, valid_dmy,
)

# Feature columns in model order.
INVENTORY_FEATURES = [
    "inv_sales_price_avg", "inv_cost_avg", "inv_qty_on_hand_avg", "inv_lagos_avg",
    "inv_ibadan_avg", "inv_margin_avg", "inv_margin_pct_avg", "inv_total_location_stock_avg",
    "inv_zero_stock_rate", "inv_record_count", "inv_product_category", "inv_vendor",
    "inv_class", "inv_responsible",
]
PURCHASE_FEATURES = [
    "po_ordered_qty_avg", "po_unit_price_avg", "po_receipt_rate_avg", "po_lead_time_days_avg",
    "po_short_receipt_rate", "po_record_count", "po_primary_vendor",
]
SALES_BASE = ["SO_Number", "Pharmacy_Name", "Product", "Quantity_Ordered", "Unit_Price",
              "order_value"]
TARGET = "fulfillment_rate"
TRAINING_COLUMNS = SALES_BASE + [TARGET] + INVENTORY_FEATURES + PURCHASE_FEATURES
INFERENCE_COLUMNS = SALES_BASE + INVENTORY_FEATURES + PURCHASE_FEATURES
# Columns that would leak the outcome or identify the line; never model inputs.
LEAKAGE_COLUMNS = ("SO_Number", TARGET, "Quantity_Invoiced")
CATEGORICAL_FEATURES = ["Pharmacy_Name", "Product", "inv_product_category", "inv_vendor",
                        "inv_class", "inv_responsible", "po_primary_vendor"]
NUMERIC_FEATURES = ["Quantity_Ordered", "Unit_Price", "order_value"] + [
    c for c in INVENTORY_FEATURES + PURCHASE_FEATURES if c not in CATEGORICAL_FEATURES]


def sales_base(sales: DataFrame, include_target: bool = True) -> DataFrame:
    """Sales lines with order value and, optionally, the unclipped fulfilment rate."""
    qty = number("Quantity_Ordered")
    price = number("Unit_Price")
    cols = [F.col("SO_Number"), F.col("Pharmacy_Name"), F.col("Product"),
            qty.alias("Quantity_Ordered"), price.alias("Unit_Price"),
            (qty * price).alias("order_value")]
    if include_target:
        cols.append(fulfillment_rate().alias(TARGET))
    return sales.select(*cols)


def inventory_measures(inventory: DataFrame) -> DataFrame:
    """Per inventory row: margin, margin share, stock in both stores, zero-stock flag."""
    price, cost = number("Sales_Price"), number("Cost")
    margin = price - cost
    return inventory.select(
        F.col("Product_Name"),
        margin.alias("margin"),
        safe_divide(margin, price).alias("margin_pct"),
        (number("Lagos") + number("Ibadan")).alias("total_location_stock"),
        F.when(number("Qty_On_Hand") <= 0, 1).otherwise(0).cast("int").alias("zero_stock_flag"),
    )


def group_modes(inventory: DataFrame) -> DataFrame:
    """Per inventory product: the most common category, vendor, class and team."""
    return (inventory.where(F.col("Product_Name").isNotNull()).groupBy("Product_Name")
            .agg(*_mode_aggs()))


def _mode_aggs() -> list[Column]:
    return [mode_or_unknown("Product_Category").alias("inv_product_category"),
            mode_or_unknown("Vendors").alias("inv_vendor"),
            mode_or_unknown("Class").alias("inv_class"),
            mode_or_unknown("Responsible").alias("inv_responsible")]


def inventory_features(inventory: DataFrame) -> DataFrame:
    """Fourteen stock, price, margin and category features per inventory product.

    One ``groupBy`` with partial (map-side) aggregation: a hot product is combined
    before the shuffle.  ``margin_pct`` is averaged per row (a mean of ratios).
    """
    price, cost = number("Sales_Price"), number("Cost")
    margin = price - cost
    rows = inventory.where(F.col("Product_Name").isNotNull())
    return rows.groupBy("Product_Name").agg(
        F.avg(price).alias("inv_sales_price_avg"),
        F.avg(cost).alias("inv_cost_avg"),
        F.avg(number("Qty_On_Hand")).alias("inv_qty_on_hand_avg"),
        F.avg(number("Lagos")).alias("inv_lagos_avg"),
        F.avg(number("Ibadan")).alias("inv_ibadan_avg"),
        F.avg(margin).alias("inv_margin_avg"),
        F.avg(safe_divide(margin, price)).alias("inv_margin_pct_avg"),
        F.avg(number("Lagos") + number("Ibadan")).alias("inv_total_location_stock_avg"),
        F.avg(F.when(number("Qty_On_Hand") <= 0, 1.0).otherwise(0.0)).alias("inv_zero_stock_rate"),
        F.count(F.lit(1)).alias("inv_record_count"),
        *_mode_aggs(),
    )


def purchase_measures(purchase_orders: DataFrame, *more: Column) -> DataFrame:
    """Per purchase-order row: receipt rate, lead time in days, short-receipt flag, and any ``more`` columns."""
    ordered, received = number("Qty_Ordered"), number("Qty_Received")
    return purchase_orders.select(
        F.col("PO_Number"), F.col("Product_Name"),
        safe_divide(received, ordered).alias("po_receipt_rate"),
        F.datediff(valid_dmy("Delivery_Date"), valid_dmy("Order_Date")).alias("po_lead_time_days"),
        F.when(received < ordered, 1).otherwise(0).cast("int").alias("po_short_receipt_flag"), *more,
    )


def purchase_features(purchase_orders: DataFrame) -> DataFrame:
    """Receipt, lead-time, price and primary-vendor features per purchased product."""
    ordered, received = number("Qty_Ordered"), number("Qty_Received")
    rows = purchase_orders.where(F.col("Product_Name").isNotNull())
    return rows.groupBy("Product_Name").agg(
        F.avg(ordered).alias("po_ordered_qty_avg"),
        F.avg(number("Unit_Price")).alias("po_unit_price_avg"),
        F.avg(safe_divide(received, ordered)).alias("po_receipt_rate_avg"),
        F.avg(F.datediff(valid_dmy("Delivery_Date"), valid_dmy("Order_Date")))
        .alias("po_lead_time_days_avg"),
        F.avg(F.when(received < ordered, 1.0).otherwise(0.0)).alias("po_short_receipt_rate"),
        F.count(F.lit(1)).alias("po_record_count"),
        mode_or_unknown("Vendor").alias("po_primary_vendor"),
    )


def product_context(inventory: DataFrame, purchase_orders: DataFrame) -> DataFrame:
    """Inventory and purchase features of every known product, one row per product.

    A full outer join of two per-product tables (both already reduced to one row per
    product), so its size is the product catalogue, not the order history.
    """
    return (inventory_features(inventory)
            .join(purchase_features(purchase_orders), "Product_Name", "full")
            .select("Product_Name", *INVENTORY_FEATURES, *PURCHASE_FEATURES))


def join_product_table(lines: DataFrame, products: DataFrame, line_key: str = "Product",
                       product_key: str = "Product_Name") -> DataFrame:
    """Left-join lines to a per-product table on the exact product name."""
    joined = lines.join(products, lines[line_key] == products[product_key], "left")
    return joined.drop(products[product_key]) if line_key != product_key else joined


def join_product_features(lines: DataFrame, inventory: DataFrame, purchase_orders: DataFrame) -> DataFrame:
    """Lines with the inventory and purchase features of their product.

    Two left joins to grouped tables: a query that uses no column of one drops that join.
    """
    return join_product_table(join_product_table(lines, inventory_features(inventory)), purchase_features(purchase_orders))


def training_dataset(inventory: DataFrame, purchase_orders: DataFrame, sales: DataFrame) -> DataFrame:
    """Per sales line: the target and the 26 model inputs (one row per sales row)."""
    return join_product_features(sales_base(sales, True), inventory, purchase_orders).select(*TRAINING_COLUMNS)


def inference_dataset(inventory: DataFrame, purchase_orders: DataFrame, sales: DataFrame) -> DataFrame:
    """As ``training_dataset`` without the target; never reads ``Quantity_Invoiced``."""
    return join_product_features(sales_base(sales, False), inventory, purchase_orders).select(*INFERENCE_COLUMNS)


def model_inputs(dataset: DataFrame) -> DataFrame:
    """Drop identifiers, the target and the invoiced quantity; keep the rest in order."""
    return dataset.select(*[c for c in dataset.columns if c not in LEAKAGE_COLUMNS])
