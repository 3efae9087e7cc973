"""Small hand-built tables with answers worked out by hand: features, validation,
bands, metrics, review routing and splits."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from fillsight.operators import features as FE
from fillsight.operators import quality as Q
from fillsight.operators import review as R
from fillsight.operators import splits as SP
from fillsight.functions.columns import risk_band

INV_SCHEMA = ("Product_Name STRING, Product_Category STRING, Sales_Price DOUBLE, Cost DOUBLE, "
              "Qty_On_Hand DOUBLE, Lagos DOUBLE, Ibadan DOUBLE, Vendors STRING, Class STRING, "
              "Responsible STRING, Date_Added STRING")
PO_SCHEMA = ("PO_Number STRING, Order_Date STRING, Delivery_Date STRING, Vendor STRING, "
             "Product_Name STRING, Qty_Ordered DOUBLE, Qty_Received DOUBLE, Unit_Price DOUBLE, "
             "Total DOUBLE")
SALES_SCHEMA = ("SO_Number STRING, Pharmacy_Name STRING, Product STRING, Quantity_Ordered DOUBLE, "
                "Quantity_Invoiced DOUBLE, Unit_Price DOUBLE")

INV_ROWS = [
    ("Product_1", "OTC", 100.0, 70.0, 20.0, 10.0, 10.0, "Vendor_1", "Alpha", "Ops", "2025-01-01"),
    ("Product_1", "OTC", 120.0, 80.0, 0.0, 0.0, 0.0, "Vendor_2", "Alpha", "Ops", "2025-01-02"),
    ("Product_2", "Prescription", 200.0, 150.0, 10.0, 4.0, 6.0, "Vendor_1", "Beta",
     "Procurement", "2025-01-03"),
]
PO_ROWS = [
    ("PO_1", "01/01/2026", "05/01/2026", "Vendor_1", "Product_1", 10.0, 8.0, 50.0, 400.0),
    ("PO_2", "03/01/2026", "08/01/2026", "Vendor_2", "Product_1", 20.0, 10.0, 60.0, 600.0),
    ("PO_3", "01/01/2026", "03/01/2026", "Vendor_1", "Product_2", 5.0, 5.0, 80.0, 400.0),
]
SALES_ROWS = [
    ("SO_1", "Pharmacy_1", "Product_1", 10.0, 7.0, 100.0),
    ("SO_2", "Pharmacy_2", "Product_2", 4.0, 4.0, 200.0),
]


@pytest.fixture()
def tables(spark):
    return {
        Q.INVENTORY: spark.createDataFrame(INV_ROWS, INV_SCHEMA),
        Q.PURCHASE_ORDERS: spark.createDataFrame(PO_ROWS, PO_SCHEMA),
        Q.SALES: spark.createDataFrame(SALES_ROWS, SALES_SCHEMA),
    }


def test_training_dataset_features(tables):
    rows = {r["SO_Number"]: r for r in FE.training_dataset(
        tables[Q.INVENTORY], tables[Q.PURCHASE_ORDERS], tables[Q.SALES]).collect()}
    a, b = rows["SO_1"], rows["SO_2"]
    assert (a["inv_sales_price_avg"], a["inv_cost_avg"]) == (110, 75)
    assert (a["inv_qty_on_hand_avg"], a["inv_lagos_avg"], a["inv_ibadan_avg"]) == (10, 5, 5)
    assert a["inv_margin_avg"] == 35
    assert a["inv_margin_pct_avg"] == pytest.approx(0.316667, abs=1e-6)
    assert (a["inv_total_location_stock_avg"], a["inv_zero_stock_rate"], a["inv_record_count"]) == (10, 0.5, 2)
    assert (a["inv_product_category"], a["inv_vendor"], a["inv_class"], a["inv_responsible"]) == (
        "OTC", "Vendor_1", "Alpha", "Ops")
    assert (a["po_ordered_qty_avg"], a["po_unit_price_avg"]) == (15, 55)
    assert a["po_receipt_rate_avg"] == pytest.approx(0.65)
    assert (a["po_lead_time_days_avg"], a["po_short_receipt_rate"], a["po_record_count"]) == (4.5, 1, 2)
    assert a["po_primary_vendor"] == "Vendor_1"
    assert (a["order_value"], a["fulfillment_rate"]) == (1000, 0.7)
    assert (b["inv_margin_pct_avg"], b["po_receipt_rate_avg"], b["po_lead_time_days_avg"]) == (0.25, 1, 2)
    assert (b["order_value"], b["fulfillment_rate"]) == (800, 1)


def test_model_inputs_drop_leakage(tables):
    ds = FE.training_dataset(tables[Q.INVENTORY], tables[Q.PURCHASE_ORDERS], tables[Q.SALES])
    cols = FE.model_inputs(ds.withColumn("Quantity_Invoiced", F.lit(1.0))).columns
    assert "SO_Number" not in cols and "fulfillment_rate" not in cols
    assert "Quantity_Invoiced" not in cols and len(cols) == 26


def test_inference_ignores_invoiced(tables):
    sales = tables[Q.SALES]
    a = FE.inference_dataset(tables[Q.INVENTORY], tables[Q.PURCHASE_ORDERS], sales)
    b = FE.inference_dataset(tables[Q.INVENTORY], tables[Q.PURCHASE_ORDERS],
                             sales.withColumn("Quantity_Invoiced", F.lit(None).cast("double")))
    assert sorted(a.collect()) == sorted(b.collect())


def test_join_miss_gives_null_features(spark, tables):
    sales = spark.createDataFrame([("SO_9", "P", " Product_1", 1.0, 1.0, 1.0)], SALES_SCHEMA)
    row = FE.training_dataset(tables[Q.INVENTORY], tables[Q.PURCHASE_ORDERS], sales).first()
    assert row["inv_record_count"] is None and row["po_primary_vendor"] is None


def _first_rows(tables):
    return {t: df.limit(1) for t, df in tables.items()}


def _findings(tables):
    f, passed, _ = Q.validate_source_tables(tables)
    return f.collect(), passed


def test_validation_passes_on_clean_rows(tables):
    findings, passed = _findings(_first_rows(tables))
    assert passed and findings == []


def test_missing_column_is_an_error(tables):
    t = _first_rows(tables)
    t[Q.INVENTORY] = t[Q.INVENTORY].drop("Product_Name")
    findings, passed = _findings(t)
    assert not passed
    assert findings[0]["message"] == ("Product_Inventory is missing required columns: "
                                      "Product_Name.")


def test_negative_stock_error_and_location_warning(tables):
    t = _first_rows(tables)
    t[Q.INVENTORY] = t[Q.INVENTORY].withColumn("Qty_On_Hand", F.lit(-1.0))
    findings, passed = _findings(t)
    names = [(f["check_name"], f["severity"]) for f in findings]
    assert ("negative", "error") in names and ("location_stock", "warning") in names
    assert not passed


def test_iso_order_date_is_invalid_and_skips_date_order(tables):
    t = _first_rows(tables)
    t[Q.PURCHASE_ORDERS] = t[Q.PURCHASE_ORDERS].withColumn("Order_Date", F.lit("2026-01-01"))
    findings, _ = _findings(t)
    checks = [f["check_name"] for f in findings]
    assert "invalid_date" in checks and "date_order" not in checks


def test_reversed_dates(tables):
    t = _first_rows(tables)
    t[Q.PURCHASE_ORDERS] = t[Q.PURCHASE_ORDERS].withColumn("Order_Date", F.lit("05/01/2026")) \
        .withColumn("Delivery_Date", F.lit("01/01/2026"))
    findings, _ = _findings(t)
    assert [f["message"] for f in findings if f["check_name"] == "date_order"] == [
        "Purchase_Orders has 1 rows where Delivery_Date is before Order_Date."]


def test_unknown_products_fail_cross_table(tables):
    t = _first_rows(tables)
    t[Q.INVENTORY] = t[Q.INVENTORY].withColumn("Product_Name", F.lit("Product_2"))
    findings, passed = _findings(t)
    messages = [f["message"] for f in findings]
    assert "1 sales products are missing from inventory products: Product_1." in messages
    assert "1 purchase-order products are missing from inventory products: Product_1." in messages
    assert not passed


def test_location_warning_alone_passes(tables):
    t = _first_rows(tables)
    t[Q.INVENTORY] = t[Q.INVENTORY].withColumn("Qty_On_Hand", F.lit(5.0)) \
        .withColumn("Lagos", F.lit(4.0)).withColumn("Ibadan", F.lit(4.0))
    findings, passed = _findings(t)
    assert passed and [f["check_name"] for f in findings] == ["location_stock"]


def test_over_invoicing_is_an_error(tables):
    t = _first_rows(tables)
    t[Q.SALES] = t[Q.SALES].withColumn("Quantity_Ordered", F.lit(5.0)) \
        .withColumn("Quantity_Invoiced", F.lit(6.0))
    findings, passed = _findings(t)
    assert not passed and "over_quantity" in [f["check_name"] for f in findings]


def test_coverage_preview_lists_ten_and_counts_the_rest(spark, tables):
    t = _first_rows(tables)
    # Made-up product names for the test.
    rows = [(f"SO_{i}", "P", f"Missing_{i:02d}", 1.0, 1.0, 1.0) for i in range(12)]
    t[Q.SALES] = spark.createDataFrame(rows, SALES_SCHEMA)
    msg = Q.cross_table_findings(t).orderBy("seq").first()["message"]
    assert msg.startswith("12 sales products are missing from inventory products: Missing_00, ")
    assert msg.endswith("Missing_09 and 2 more.")


def test_text_columns_are_accepted(spark):
    # Every column as text, as a CSV extract would give it.
    df = spark.createDataFrame(
        [("SO_1", "P", "X", "abc", "1", "2"), ("SO_2", "P", "X", "1d", "NaN", " 3 ")],
        "SO_Number STRING, Pharmacy_Name STRING, Product STRING, Quantity_Ordered STRING, "
        "Quantity_Invoiced STRING, Unit_Price STRING")
    found = {(f["check_name"], f["column_name"]): f["violations"]
             for f in Q.validate_table(df, Q.SALES).collect()}
    assert found[("non_numeric", "Quantity_Ordered")] == 2
    assert found[("non_numeric", "Quantity_Invoiced")] == 1
    assert ("non_numeric", "Unit_Price") not in found


def test_band_boundaries(spark):
    df = spark.createDataFrame([(0.10,), (0.25,), (0.50,), (0.75,), (0.99,), (1.4,), (-0.2,),
                                (None,), (float("nan"),)], "r DOUBLE")
    assert [r[0] for r in df.select(risk_band(F.col("r"))).collect()] == [
        "Critical", "High", "Medium", "Low", "OK", "OK", "Critical", "Critical", "Critical"]


ROUTING_SCHEMA = ("SO_Number STRING, Quantity_Ordered DOUBLE, Unit_Price DOUBLE, "
                  "predicted_fulfillment_rate DOUBLE, inv_zero_stock_rate DOUBLE, "
                  "po_short_receipt_rate DOUBLE")


def _route(spark, rows, thresholds=R.DEFAULT):
    df = spark.createDataFrame(rows, ROUTING_SCHEMA)
    return R.add_prediction_context(df, thresholds).orderBy("SO_Number").collect()


def test_review_routing(spark):
    rows = _route(spark, [
        ("A", 10.0, 100.0, 0.30, 0.0, 0.0),
        ("B", 50000.0, 1.0, 0.80, 0.0, 0.0),
        ("C", 10.0, 100.0, 0.80, 0.95, 0.0),
        ("D", 10.0, 100.0, 0.30, 0.95, 0.95),
        ("E", 10.0, 10.0, 0.90, 0.0, 0.0),
        ("F", 10.0, 100.0, None, None, None),
    ], R.Thresholds(shortfall=1000.0))
    a, b, c, d, e, f = rows
    assert a["estimated_shortfall_value"] == 700.0 and a["predicted_risk_band"] == "High"
    assert a["review_required"] and a["review_reason"] == R.REASON_RATE
    assert b["review_required"] and b["review_reason"] == R.REASON_SHORTFALL
    assert not c["review_required"] and c["review_reason"] == ""
    assert d["review_reason"] == "; ".join([R.REASON_RATE, R.REASON_ZERO_STOCK,
                                            R.REASON_SHORT_RECEIPT])
    assert not e["review_required"] and e["review_reason"] == ""
    # A missing prediction is Critical yet never flagged.
    assert f["predicted_risk_band"] == "Critical" and not f["review_required"]


def test_random_holdout_exact_and_partition_independent(spark):
    rows = [(f"SO_{i}", float(i % 7) / 7) for i in range(12)]
    df = spark.createDataFrame(rows, "SO_Number STRING, fulfillment_rate DOUBLE")
    a = SP.random_holdout(df, 0.25, 7)
    assert a.where("split = 'test'").count() == 3 and a.where("split = 'train'").count() == 9
    b = SP.random_holdout(df.repartition(5), 0.25, 7)
    assert sorted(a.collect()) == sorted(b.collect())


def test_random_holdout_needs_target(spark):
    with pytest.raises(ValueError):
        SP.random_holdout(spark.createDataFrame([("a",)], "SO_Number STRING"))


def test_random_holdout_with_many_copies(spark):
    # One row repeated many times plus a few distinct ones: the cut falls inside copies.
    rows = [("SO_X", 0.5)] * 40 + [(f"SO_{i}", 0.1 * i) for i in range(5)]
    df = spark.createDataFrame(rows, "SO_Number STRING, fulfillment_rate DOUBLE")
    out = SP.random_holdout(df, 0.2, 42)
    assert out.count() == 45 and out.where("split = 'test'").count() == math.ceil(45 * 0.2)


def test_ordered_holdout_positions(spark):
    rows = [(f"SO_{i:02d}", "P", "X", 1.0, 1.0, 1.0) for i in range(10)] + [(None, "P", "X", 1.0, 1.0, 1.0)]
    df = spark.createDataFrame(rows, SALES_SCHEMA).repartition(4)
    out = SP.ordered_holdout(df, Q.REQUIRED_COLUMNS[Q.SALES]).orderBy("position").collect()
    assert [r["position"] for r in out] == list(range(1, 12))
    assert out[0]["SO_Number"] is None and [r["split"] for r in out].count("train") == 8


def test_first_invalid_sale_rules(spark):
    rows = [("SO_1", "P", "X", 5.0, 5.0, 1.0), ("SO_2", "P", "X", 5.0, 6.0, 1.0),
            ("SO_1", "P", "X", 5.0, 5.0, 2.0)]
    out = Q.first_invalid_sale(spark.createDataFrame(rows, SALES_SCHEMA)).first()
    assert (out["csv_row"], out["message"]) == (3, "Duplicate SO_Number at CSV row 3: SO_1")
    rows = [("SO_1", "P", "X", 5.0, None, 1.0), ("SO_2", "P", "X", 0.0, 0.0, 1.0)]
    out = Q.first_invalid_sale(spark.createDataFrame(rows, SALES_SCHEMA)).first()
    assert out["message"] == "Quantity_Invoiced must be numeric at CSV row 2."
    empty = Q.first_invalid_sale(spark.createDataFrame([], SALES_SCHEMA)).first()
    assert empty["message"] == "Sales file is empty." and empty["csv_row"] is None
