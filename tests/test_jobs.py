"""Jobs over a month of clean extracts built in the test, so the validation gate passes:
training, batch scoring, the review queue, the fallback jobs, streams and round trips."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from fillsight.operators import review as R
from fillsight.plans import jobs as J
from fillsight.plans import queries as Q
from fillsight.sources import tables as S

# Made-up products, vendors and pharmacies for the test.
PRODUCTS = [f"Product_{i}" for i in range(4)]


@pytest.fixture(scope="module")
def clean_dir(spark):
    folder = tempfile.mkdtemp(prefix="fillsight-clean-")
    inv, po, sales, req = [], [], [], []
    for i, p in enumerate(PRODUCTS):
        for k in range(3):
            inv.append((p, "OTC" if i % 2 else "Prescription", 100.0 + i, 60.0, 10.0 * k, 4.0 * k,
                        5.0 * k, f"Vendor_{i % 2}", "A", "Ops", f"2025-01-{k + 1:02d}"))
        for k in range(5):
            ordered, received = 20.0, 20.0 - (i * k) % 7
            po.append((f"PO_{i}_{k}", f"{k + 1}/01/2025", f"{k + 9}/01/2025", f"Vendor_{i % 2}", p,
                       ordered, received, 10.0, received * 10.0))
    for n in range(400):
        p = PRODUCTS[n % 4]
        ordered = float(10 + n % 13)
        share = [0.95, 0.7, 0.35, 0.15][n % 4] + ((n * 7) % 10 - 5) / 100
        sales.append((f"SO_{n:05d}", f"Pharmacy_{n % 9}", p, ordered,
                      float(int(ordered * share)), 50.0 + n % 5))
    for n in range(60):
        req.append((1000 + n, f"2026-01-01 00:{n:02d}:00", f"2026-01-01 00:00:00", f"NEW_{n}",
                    PRODUCTS[n % 4] if n % 10 else "Unknown product", f"Pharmacy_{n % 3}",
                    float(n % 6), 20.0))
    # A retry of request 1005, two minutes later.
    req.append((1005, "2026-01-01 00:07:00", "2026-01-01 00:00:00", "NEW_5", PRODUCTS[1],
                "Pharmacy_2", 5.0, 20.0))
    from tests.test_known_answers import INV_SCHEMA, PO_SCHEMA, SALES_SCHEMA
    spark.createDataFrame(inv, INV_SCHEMA).write.parquet(S.table_path(folder, "product_inventory"))
    spark.createDataFrame(po, PO_SCHEMA).write.parquet(S.table_path(folder, "purchase_orders"))
    spark.createDataFrame(sales, SALES_SCHEMA).write.parquet(S.table_path(folder, "sales_invoiced"))
    spark.createDataFrame(req, "request_id BIGINT, received_at STRING, ordered_at STRING, "
                               "SO_Number STRING, Product STRING, Pharmacy_Name STRING, "
                               "Quantity_Ordered DOUBLE, Unit_Price DOUBLE") \
        .withColumn("received_at", F.to_timestamp("received_at")) \
        .withColumn("ordered_at", F.to_timestamp("ordered_at")) \
        .write.parquet(S.table_path(folder, "order_requests"))
    return folder


def test_validation_passes(spark, clean_dir):
    findings = Q.validate_all(spark, clean_dir).collect()
    assert all(f["severity"] != "error" for f in findings), findings


def test_training_report_beats_baseline(spark, clean_dir):
    report = {r["model"]: r for r in Q.training_report(spark, clean_dir).collect()}
    assert set(report) == {"baseline", "candidate"}
    assert report["baseline"]["test_rows"] == 80 and report["baseline"]["train_rows"] == 320
    assert report["candidate"]["mae"] < report["baseline"]["mae"]
    allowed = report["candidate"]["mae"] <= 0.9 * report["baseline"]["mae"]
    assert report["candidate"]["production_promotion_allowed"] == allowed


def test_batch_predictions_and_queue(spark, clean_dir):
    Q.training_report(spark, clean_dir)
    preds = Q.batch_predictions(spark, clean_dir)
    rows = preds.collect()
    assert len(rows) == 400
    for r in rows:
        assert 0 <= r["predicted_fulfillment_rate"] <= 1
        expected = (1 - r["predicted_fulfillment_rate"]) * r["Quantity_Ordered"] * r["Unit_Price"]
        assert r["estimated_shortfall_value"] == pytest.approx(expected)
        assert r["review_required"] == (r["predicted_fulfillment_rate"] < 0.4
                                        or r["estimated_shortfall_value"] >= 500000)
    queue = Q.review_queue(spark, clean_dir).collect()
    assert len(queue) == sum(r["review_required"] for r in rows)
    shortfalls = [q["estimated_shortfall_value"] for q in queue]
    assert shortfalls == sorted(shortfalls, reverse=True)
    assert all(q["human_decision"] == "" for q in queue)


def test_missing_model_is_an_error(spark, clean_dir):
    with pytest.raises(FileNotFoundError):
        J.batch_predictions_job(spark, S.read_sources(spark, clean_dir),
                                os.path.join(tempfile.mkdtemp(), "absent"),
                                tempfile.mkdtemp())


def test_fallback_report_and_predictions(spark, clean_dir):
    report = {r["model"]: r for r in Q.product_mean_report(spark, clean_dir).collect()}
    assert report["baseline"]["train_rows"] == 320 and report["baseline"]["test_rows"] == 80
    assert report["candidate"]["mae"] < report["baseline"]["mae"]
    preds = Q.product_mean_predictions(spark, clean_dir)
    assert preds.count() == 400
    flagged = preds.where("review_required").select("review_reason").distinct().collect()
    assert all(R.REASON_ZERO_STOCK not in r[0] for r in flagged)


def test_csv_source_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="fillsight-csv-")
    path = os.path.join(folder, "sales.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\ufeffSO_Number,Pharmacy_Name,Product,Quantity_Ordered,Quantity_Invoiced,Unit_Price,Extra\n")
        fh.write('SO_1,"Pharmacy ""A""",X,10,abc,2.5,z\n')
        fh.write("SO_2, B ,X,NA,3,1e2,z\n")
    df = S.read_csv_source(spark, path, "sales_invoiced", null_tokens=("NA",))
    rows = df.orderBy("SO_Number").collect()
    assert rows[0]["Pharmacy_Name"] == 'Pharmacy "A"' and rows[0]["Quantity_Invoiced"] is None
    assert rows[1]["Pharmacy_Name"] == " B " and rows[1]["Quantity_Ordered"] is None
    assert rows[1]["Unit_Price"] == 100.0


def test_prediction_export_text(spark):
    df = spark.createDataFrame([(0.1234567, 1234.5678, True)],
                               "predicted_fulfillment_rate DOUBLE, estimated_shortfall_value DOUBLE, "
                               "review_required BOOLEAN")
    row = S.export_predictions_text(df).first()
    assert (row[0], row[1], row[2]) == ("0.123457", "1234.57", "true")
    missing = spark.createDataFrame([(None, None, None)], df.schema)
    assert tuple(S.export_predictions_text(missing).first()) == (None, None, None)
    path = os.path.join(tempfile.mkdtemp(prefix="fillsight-export-"), "csv")
    S.write_csv(S.export_predictions_text(df.union(missing)), path)
    written = S.read_csv_text(spark, path).collect()
    assert {tuple(r) for r in written} == {("0.123457", "1234.57", "true"), (None, None, None)}
