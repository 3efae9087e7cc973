"""Name repair, point-in-time facts and supplier follow-up on small hand-worked tables."""

from __future__ import annotations

import tempfile
import unicodedata

import pytest
from pyspark.sql import functions as F

from fillsight.operators import quality as Q
from fillsight.plans import supply as SU
from fillsight.sources import tables as S
from tests.test_known_answers import INV_SCHEMA, PO_SCHEMA, SALES_SCHEMA

REQUESTS = "request_id BIGINT, received_at TIMESTAMP, ordered_at TIMESTAMP, Product STRING"


def _stock(product, day, quantity):
    return (product, "OTC", 2.0, 1.0, quantity, 1.0, 1.0, "V", "A", "Ops", day)


def _order(product, ordered, delivered, quantity=4.0, received=4.0, vendor="V"):
    return ("PO", ordered, delivered, vendor, product, quantity, received, 2.0, received * 2.0)


@pytest.fixture()
def out():
    return tempfile.mkdtemp(prefix="fillsight-supply-")


def test_repaired_tables_have_one_spelling(spark, out):
    decomposed = unicodedata.normalize("NFD", "Ọṣun Care")
    sales = [("1", name, product, 1.0, 1.0, 1.0) for name, product in
             [("Ọṣun Care", "Aspirin"), (decomposed, "ASPIRIN"), ("Ọṣun care", " Aspirin\t"), ("Ọṣun Care", None), (" ", "b"), (None, "B")]]
    tables = {Q.INVENTORY: spark.createDataFrame([_stock("aspirin", "2025-01-01", 1.0)], INV_SCHEMA),
              Q.PURCHASE_ORDERS: spark.createDataFrame([_order("Aspirin", None, None)], PO_SCHEMA),
              Q.SALES: spark.createDataFrame(sales, SALES_SCHEMA)}
    replaced = {(r.kind, r.spelling): (r.canonical_name, r.rows) for r in SU.name_repair_job(spark, tables, out).collect()}
    assert replaced == {("product", "ASPIRIN"): ("Aspirin", 1), ("product", " Aspirin\t"): ("Aspirin", 1), ("product", "aspirin"): ("Aspirin", 1),
                        ("product", "b"): ("B", 1), ("pharmacy", decomposed): ("Ọṣun Care", 1), ("pharmacy", "Ọṣun care"): ("Ọṣun Care", 1)}
    repaired = {table: S.read_table(spark, f"{out}/repaired", table) for table in tables}
    found = sorted((r.Pharmacy_Name or "", r.Product or "") for r in repaired[Q.SALES].collect())
    assert found == [("", "B"), (" ", "B"), ("Ọṣun Care", ""), ("Ọṣun Care", "Aspirin"), ("Ọṣun Care", "Aspirin"), ("Ọṣun Care", "Aspirin")]
    assert SU.replaced_spellings(repaired).count() == 0


def test_facts_stop_at_the_day_of_the_order(spark, out):
    inventory = spark.createDataFrame([_stock("a", "2026-01-01", 10.0), _stock("a", "2026-01-01", 20.0), _stock("a", "2026-01-05", 99.0),
                                       _stock("a", "2026-02-30", 5.0), _stock("b", "2026-01-02", None)], INV_SCHEMA)
    orders = spark.createDataFrame([
        _order("a", "01/01/2026", "03/01/2026", 4.0, 2.0), _order("a", "02/01/2026", "05/01/2026", 7.0), _order("a", "04/01/2026", "09/01/2026", 1.5),
        _order("a", "08/01/2026", "02/01/2026"), _order("a", "TBC", "03/01/2026", 0.0), _order("a", "01/01/2026", None)], PO_SCHEMA)
    asked = spark.createDataFrame([(1, "a", "2026-01-05 23:59:59"), (1, "a", "2026-01-05 23:59:59"), (2, "a", "2026-01-01 00:00:00"),
                                   (3, "b", "2026-01-03 00:00:00"), (4, None, "2026-01-03 00:00:00"), (5, "a", None)], "id BIGINT, p STRING, t STRING")
    requests = asked.select(F.col("id").alias("request_id"), F.to_timestamp("t").alias("received_at"), F.to_timestamp("t").alias("ordered_at"), F.col("p").alias("Product"))
    found = sorted(tuple(map(str, (r.request_id, *r[4:]))) for r in SU.point_in_time_job(spark, inventory, orders, requests, out).collect())
    nothing = ("None", "None", "0", "None", "None", "0", "0.0")
    # Before 5 January: three deliveries (rates 0.5 and 1, lead times 2 and -6 days), two orders under way.
    first = ("1", "2026-01-01", "15.0", "3", "0.75", "-2.0", "2", "8.5")
    assert found == [first, first, ("2", *nothing), ("3", "2026-01-02", *nothing[1:]), ("4", *nothing), ("5", *nothing)]


def test_suppliers_by_unfilled_value(spark, out):
    orders = spark.createDataFrame([_order("a", "01/01/2026", "03/01/2026", vendor=" V "), _order("a", "01/01/2026", None, 4.0, 1.0, "V"),
                                    _order("a", None, None, vendor=None), _order("b", None, None, vendor="W")], PO_SCHEMA)
    sales = spark.createDataFrame([("1", "P", "a", 10.0, 4.0, 2.0), ("2", "P", "a", 1.0, 4.0, 2.0), ("3", "P", "new", 3.0, 1.0, 50.0),
                                   ("4", "P", None, 3.0, float("nan"), 50.0)], SALES_SCHEMA)
    found = [tuple(r) for r in SU.supplier_followup_job(orders, sales, out).orderBy("priority").collect()]
    assert found == [("UNKNOWN", 1, 1.0, None, 0.0, 2, 100.0, 1), ("V", 2, 0.625, 2.0, 0.5, 2, 12.0, 2), ("W", 1, 1.0, None, 0.0, 0, 0.0, 3)]
    assert S.read_csv_text(spark, f"{out}/supplier_followup").count() == 3
