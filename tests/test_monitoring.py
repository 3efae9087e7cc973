"""Repair, drift, monitoring, review profiles and CSV import on small hand-worked tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from fillsight.operators import quality as Q
from fillsight.sources import tables as S
from tests.test_known_answers import INV_SCHEMA, PO_SCHEMA, SALES_SCHEMA

NAN = float("nan")


def _stock(product, vendor="V", category="OTC", cost=1.0):
    return (product, category, 2.0, cost, 5.0, 1.0, 1.0, vendor, "A", "Ops", "2025-01-01")


def _order(number, product, vendor="V", received=4.0, delivered="05/01/2025"):
    return (number, "02/01/2025", delivered, vendor, product, 4.0, received, 2.0, received * 2.0)


def _tables(spark, inventory, orders, sales):
    return {Q.INVENTORY: spark.createDataFrame(inventory, INV_SCHEMA), Q.PURCHASE_ORDERS: spark.createDataFrame(orders, PO_SCHEMA),
            Q.SALES: spark.createDataFrame(sales, SALES_SCHEMA)}


@pytest.fixture()
def out():
    return tempfile.mkdtemp(prefix="fillsight-monitoring-")


def test_import_keeps_text_and_names_missing_columns(spark, out):
    path = os.path.join(out, "sales.csv")
    with open(path, "w", encoding="utf-8-sig", newline="") as f:  # made-up extract
        f.write('Notes,Unit_Price,Quantity_Invoiced,Quantity_Ordered,Product,Pharmacy_Name,SO_Number\r\n'
                'x,0.1,,1e3," a ""b"", c\t","n/a\nline",\r\n')
    row = S.import_extracts(spark, {Q.SALES: path}, os.path.join(out, "typed"))[Q.SALES].collect()
    assert [tuple(r) for r in row] == [(None, "n/a\nline", ' a "b", c\t', 1000.0, None, 0.1)]
    with pytest.raises(ValueError, match="purchase_orders lacks Delivery_Date"):
        S.import_extracts(spark, {Q.PURCHASE_ORDERS: path}, os.path.join(out, "none"))
