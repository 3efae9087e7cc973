"""Jobs on names, stock and suppliers: one spelling per name, what was known when a request was
placed, and which suppliers to chase first.

Every job writes its result below ``out``.
"""

from __future__ import annotations

import os
import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fillsight.functions.columns import clean_text, number, strip, valid_dmy, valid_ymd
from fillsight.operators import features as FE
from fillsight.operators import quality as Q
from fillsight.operators.models import UNKNOWN
from fillsight.operators.splits import global_positions
from fillsight.sources import tables as S

# ---------------------------------------------------------------------------------------
# One spelling per name

#: The columns that hold names of each kind.
NAMES = {"product": [(Q.INVENTORY, "Product_Name"), (Q.PURCHASE_ORDERS, "Product_Name"), (Q.SALES, "Product")],
         "pharmacy": [(Q.SALES, "Pharmacy_Name")]}


@F.pandas_udf(T.StringType())
def composed(names: pd.Series) -> pd.Series:
    """Unicode form NFC, which Spark has no function for; runs on distinct names only."""
    return names.map(lambda name: name if name is None else unicodedata.normalize("NFC", name))


def replaced_spellings(tables: dict[str, DataFrame]) -> DataFrame:
    """``kind``, ``spelling``, ``canonical_name`` and ``rows`` of each spelling that is not its name's usual one.

    Names are the same if they differ only in case, outer white space or Unicode form.  The usual
    spelling is the most frequent tidy one, the smallest of equally frequent ones.
    """
    counted = reduce(DataFrame.unionByName, (
        tables[table].select(F.lit(kind).alias("kind"), F.col(column).alias("spelling"))
        for kind, columns in NAMES.items() for table, column in columns)).groupBy("kind", "spelling").agg(F.count(F.lit(1)).alias("rows"))
    tidy = (counted.where(clean_text("spelling").isNotNull()).withColumn("tidy", strip(composed("spelling")))
            .withColumn("name", F.lower("tidy")))
    usual = (tidy.groupBy("kind", "name", "tidy").agg(F.sum("rows").alias("n"))
             .groupBy("kind", "name").agg(F.min(F.struct(-F.col("n"), "tidy"))["tidy"].alias("canonical_name")))
    return (tidy.join(usual, ["kind", "name"]).where(F.col("spelling") != F.col("canonical_name"))
            .select("kind", "spelling", "canonical_name", "rows"))


def name_repair_job(spark: SparkSession, tables: dict[str, DataFrame], out: str) -> DataFrame:
    """Write the extracts with one spelling per name to ``out/repaired``, and the list of replaced spellings."""
    path = os.path.join(out, "replaced")
    S.write_table(replaced_spellings(tables), path)
    replaced = spark.read.parquet(path)
    for table, df in tables.items():
        rows = df
        for kind, columns in NAMES.items():
            for _, column in (place for place in columns if place[0] == table):
                names = replaced.where(F.col("kind") == kind).select(F.col("spelling").alias("_spelling"), F.col("canonical_name").alias("_name"))
                rows = (rows.join(names, F.col(column) == F.col("_spelling"), "left")
                        .withColumn(column, F.coalesce("_name", column)).select(*df.columns))
        S.write_table(rows, S.table_path(os.path.join(out, "repaired"), table))
    return replaced


# ---------------------------------------------------------------------------------------
# What was known when a request was placed

REQUEST_KEYS = ["request_id", "received_at", "ordered_at", "Product"]
FACTS = ["stock_date", "qty_on_hand", "received_orders", "receipt_rate", "lead_time_days", "open_orders", "open_quantity"]


def daily_changes(inventory: DataFrame, purchase_orders: DataFrame) -> DataFrame:
    """Per product and day, what the day adds to the facts; days before the next hold all that was known."""
    stock = (inventory.select(F.col("Product_Name").alias("product"), valid_ymd("Date_Added").alias("day"), number("Qty_On_Hand").alias("qty"))
             .where("day IS NOT NULL").groupBy("product", "day").agg(F.avg("qty").alias("qty"))
             .select("product", "day", F.struct("day", "qty").alias("stock")))
    ordered, delivered = valid_dmy("Order_Date"), valid_dmy("Delivery_Date")
    orders = (FE.purchase_measures(purchase_orders, ordered.alias("ordered"), delivered.alias("delivered"), number("Qty_Ordered").alias("qty"))
              .withColumnRenamed("Product_Name", "product"))
    received = orders.where("delivered IS NOT NULL").groupBy("product", F.col("delivered").alias("day")).agg(
        F.count(F.lit(1)).alias("received"), F.sum("po_receipt_rate").alias("rates"), F.count("po_receipt_rate").alias("rated"),
        F.sum("po_lead_time_days").alias("times"), F.count("po_lead_time_days").alias("timed"))
    both = orders.where("ordered IS NOT NULL AND delivered IS NOT NULL")
    # An order is open from the day after it was placed; one delivered before that day never is.
    turns = both.select("product", F.inline(F.array(
        F.struct(F.col("ordered").alias("day"), F.lit(1).alias("step"), F.col("qty")),
        F.struct(F.greatest("ordered", "delivered").alias("day"), F.lit(-1).alias("step"), (-F.col("qty")).alias("qty")))))
    opened = turns.groupBy("product", "day").agg(F.sum("step").alias("opened"), F.sum("qty").alias("open_qty"))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), (stock, received, opened)).where("product IS NOT NULL")


def point_in_time_job(spark: SparkSession, inventory: DataFrame, purchase_orders: DataFrame, requests: DataFrame, out: str) -> DataFrame:
    """Each request with the stock and supply facts of its product from days before it was ordered.

    Facts are added up per product and day first, so even a hot product brings at most one row a
    day and source to the running totals.  Requests meet them by product and day.
    """
    placed = requests.select(*REQUEST_KEYS, F.date_from_unix_date(
        F.floor(F.unix_seconds("ordered_at") / 86_400).cast("int")).alias("day"))
    asked = placed.select(F.col("Product").alias("product"), "day").where("product IS NOT NULL AND day IS NOT NULL").distinct()
    known = Window.partitionBy("product").orderBy(F.unix_date("day")).rangeBetween(Window.unboundedPreceding, -1)

    def total(column: str) -> Column:
        return F.coalesce(F.sum(column).over(known), F.lit(0))

    events = daily_changes(inventory, purchase_orders).unionByName(asked.withColumn("asked", F.lit(True)), allowMissingColumns=True)
    facts = events.select(
        "product", "day", "asked", F.last("stock", ignorenulls=True).over(known).alias("stock"), total("received").alias("received_orders"),
        F.try_divide(total("rates"), total("rated")).alias("receipt_rate"), F.try_divide(total("times"), total("timed")).alias("lead_time_days"),
        total("opened").alias("open_orders"), total("open_qty").alias("open_quantity"))
    facts = facts.where("asked").select(
        F.col("product").alias("_product"), F.col("day").alias("_day"), F.col("stock.day").alias("stock_date"),
        F.col("stock.qty").alias("qty_on_hand"), *FACTS[2:])
    counts = {name: F.coalesce(name, F.lit(0)).cast("bigint") for name in ("received_orders", "open_orders")}
    joined = placed.join(facts, (F.col("Product") == F.col("_product")) & (F.col("day") == F.col("_day")), "left").withColumns(counts)
    context = joined.withColumn("open_quantity", F.when(F.col("open_orders") > 0, F.col("open_quantity")).otherwise(0.0))
    path = os.path.join(out, "context")
    S.write_table(context.select(*REQUEST_KEYS, *FACTS), path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------------------------------
# Suppliers to chase


def supplier_followup_job(purchase_orders: DataFrame, sales: DataFrame, out: str) -> DataFrame:
    """Suppliers by the sales value that stayed unfilled on their products, with their delivery record.

    A sale counts for the main supplier of its product.  Sales are added up per product before
    they meet suppliers.
    """
    vendor = F.coalesce(clean_text("Vendor"), F.lit(UNKNOWN)).alias("vendor")
    record = FE.purchase_measures(purchase_orders, vendor).groupBy("vendor").agg(
        F.count(F.lit(1)).alias("purchase_lines"), F.avg("po_receipt_rate").alias("receipt_rate"),
        F.avg("po_lead_time_days").alias("lead_time_days"), F.avg("po_short_receipt_flag").alias("short_receipt_rate"))
    gap, price = number("Quantity_Ordered") - number("Quantity_Invoiced"), number("Unit_Price")
    sold = sales.groupBy("Product").agg(F.count(F.lit(1)).alias("lines"), F.sum(F.when((gap > 0) & (price > 0), gap * price)).alias("value"))
    main = FE.purchase_features(purchase_orders).select("Product_Name", "po_primary_vendor")
    unfilled = (FE.join_product_table(sold, main).groupBy(F.coalesce("po_primary_vendor", F.lit(UNKNOWN)).alias("vendor"))
                .agg(F.sum("lines").alias("sales_lines"), F.sum("value").alias("unfilled_value")))
    rows = record.join(unfilled, "vendor", "full").fillna(0, ["purchase_lines", "sales_lines", "unfilled_value"])
    listed = (global_positions(rows.withColumn("_first", -F.col("unfilled_value")), ["_first", "vendor"])
              .withColumnRenamed("position", "priority").drop("_first"))
    S.write_csv(listed.orderBy("priority"), os.path.join(out, "supplier_followup"))
    return listed
