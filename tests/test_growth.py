"""What one task reads, and how often rows are compared, does not grow with the way the rows are stored."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from fillsight.operators import quality, quantiles, splits
from fillsight.plans import queries as Q
from fillsight.sources import tables as S

SALES = "SO_Number STRING, Pharmacy_Name STRING, Product STRING, Quantity_Ordered DOUBLE, Quantity_Invoiced DOUBLE, Unit_Price DOUBLE"


def test_rows_are_spread_before_medians_are_searched(spark, monkeypatch):
    parts = []
    search = quantiles.order_statistics
    monkeypatch.setattr(quantiles, "order_statistics", lambda df, *rest: parts.append(df.rdd.getNumPartitions()) or search(df, *rest))
    setting = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "100KB")
    try:
        rows = spark.range(0, 200_001, 1, 1).select(F.rand(1).alias("x"), F.col("id").cast("double").alias("y"))
        assert quantiles.exact_medians(rows, ["x", "y"])["y"] == 100_000.0
    finally:
        spark.conf.set(setting, before)
    assert parts[0] > 1


def test_medians_of_few_values_take_one_search(spark, monkeypatch):
    searches, search = [], quantiles._enclosing
    monkeypatch.setattr(quantiles, "_enclosing", lambda *args: searches.append(1) or search(*args))
    rows = spark.range(0, 30_001, 1, 3).select((F.col("id") * 7919 % 30_001).cast("double").alias("x"), F.rand(1).alias("y"))
    assert quantiles.exact_medians(rows, ["x", "y"])["x"] == 15_000.0
    assert len(searches) == 1


def test_holdout_sorts_only_copies_that_are_parted(spark, monkeypatch):
    """Rows at the cut are numbered only if some of them are test rows and others are not."""
    sorts, number = [], splits.global_positions
    monkeypatch.setattr(splits, "global_positions", lambda *args: sorts.append(1) or number(*args))

    def test_rows(copies):
        rows = spark.range(100).select((F.col("id") / copies).cast("long").cast("string").alias("SO_Number"), F.lit(0.5).alias("fulfillment_rate"))
        return splits.random_holdout(rows, 0.2, 42).where("split = 'test'").count()

    assert test_rows(1) == 20 and test_rows(4) == 20 and not sorts
    assert test_rows(50) == 20 and len(sorts) == 1


def test_csv_files_hold_a_bounded_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(S, "CSV_FILE_ROWS", 10)
    path = os.path.join(tempfile.mkdtemp(prefix="fillsight-csv-"), "export")
    S.write_csv(spark.range(0, 35, 1, 1).select(F.concat(F.lit("line\n"), "id").alias("text")), path)
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 4
    assert sorted(r.text for r in S.read_csv_text(spark, path).collect()) == sorted(f"line\n{i}" for i in range(35))


def test_quarantine_compares_the_rows_once(spark, monkeypatch):
    folder = tempfile.mkdtemp(prefix="fillsight-sales-")
    rows = [("a", "p", "x", 1.0, 1.0, 1.0), ("a", "p", "x", 1.0, 1.0, 1.0), ("b", "p", "x", 1.0, 2.0, 1.0), ("c", "p", "x", 2.0, 1.0, 1.0)]
    spark.createDataFrame(rows, SALES).write.parquet(S.table_path(folder, "sales_invoiced"))
    compared, write = [], S.write_table

    def watched(df, path, *rest):
        compared.append("Aggregate" in df._jdf.queryExecution().optimizedPlan().toString())
        write(df, path, *rest)

    monkeypatch.setattr(S, "write_table", watched)
    found = {r.SO_Number: r.quarantine_reason for r in Q.sales_quarantine(spark, folder).collect()}
    assert found == {"a": None, "b": "over-invoiced", "c": None} and sum(compared) == 1


INVENTORY = ("Product_Name STRING, Product_Category STRING, Sales_Price DOUBLE, Cost DOUBLE, Qty_On_Hand DOUBLE, Lagos DOUBLE, Ibadan DOUBLE, "
             "Vendors STRING, Class STRING, Responsible STRING, Date_Added STRING")
ORDERS = ("PO_Number STRING, Order_Date STRING, Delivery_Date STRING, Vendor STRING, Product_Name STRING, Qty_Ordered DOUBLE, "
          "Qty_Received DOUBLE, Unit_Price DOUBLE, Total DOUBLE")


def extracts(spark, products, orders, sales):
    """Inventory rows by (product, vendor), orders by (number, vendor, product), sales by (number, product)."""
    return {
        "product_inventory": spark.createDataFrame([(p, "c", 2.0, 1.0, 5.0, 1.0, 1.0, v, "k", "r", "2024-01-31") for p, v in products], INVENTORY),
        "purchase_orders": spark.createDataFrame([(n, "01/02/2024", "03/02/2024", v, p, 2.0, 2.0, 3.0, 6.0) for n, v, p in orders], ORDERS),
        "sales_invoiced": spark.createDataFrame([(n, "ph", p, 2.0, 1.0, 3.0) for n, p in sales], SALES),
    }


def test_coverage_reads_every_table_once(spark):
    """A key that is a product in one column and a vendor in another is known only where it stands."""
    tables = extracts(spark, [("x", "v"), (" y ", "x"), (None, None)], [("1", "y", "x"), ("2", "x", "z"), ("3", " ", "y")],
                      [("1", "x "), ("2", "z"), ("3", "w"), ("4", "w"), ("5", None), ("6", "v")])
    gaps = quality.coverage_gaps(tables)
    assert sorted(map(tuple, gaps.collect())) == [
        (1, "sales products in inventory products", "v"), (1, "sales products in inventory products", "w"), (1, "sales products in inventory products", "z"),
        (2, "sales products in purchase-order products", "v"), (2, "sales products in purchase-order products", "w"),
        (3, "purchase-order products in inventory products", "z"), (4, "purchase-order vendors in inventory vendors", "y")]
    plan = gaps._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and plan.count("Aggregate") == 1
