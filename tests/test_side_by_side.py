"""Steps that do not need each other run at the same time, on made-up rows."""

from __future__ import annotations

import threading

import pytest

from fillsight.operators import models as M
from fillsight.operators import quality as QU
from fillsight.session import together


def meeting(monkeypatch, count: int):
    """Makes functions wait until ``count`` calls have begun; fails if they come one after the other."""
    barrier = threading.Barrier(count, timeout=60)

    def meet(owner, name, replacement=None):
        step = replacement or getattr(owner, name)
        monkeypatch.setattr(owner, name, lambda *args, **kwargs: (barrier.wait(), step(*args, **kwargs))[1])
    return meet


def test_results_keep_their_order_and_errors_are_raised(spark):
    assert together(spark, lambda: 1, lambda: spark.range(2).count()) == [1, 2]
    with pytest.raises(ValueError, match="no rows"):
        together(spark, lambda: 1, lambda: (_ for _ in ()).throw(ValueError("no rows")))


def test_tables_are_checked_at_once(spark, monkeypatch):
    meeting(monkeypatch, 3)(QU, "_table_findings", lambda df, table: ([(0, table, "", "", "error", 1, table)], df.count()))
    tables = {table: spark.range(i) for i, table in enumerate((QU.INVENTORY, QU.PURCHASE_ORDERS, QU.SALES), 1)}
    findings, passed, counts = QU.validate_source_tables(tables)
    assert [r.table_name for r in findings.orderBy("seq").collect()] == list(tables) == list(counts)
    assert not passed and list(counts.values()) == [1, 2, 3]


def test_fill_values_and_categories_are_found_at_once(spark, monkeypatch):
    meet = meeting(monkeypatch, 2)
    meet(M, "fill_values")
    meet(M, "category_dictionary")
    train = spark.createDataFrame([(1.0, "a"), (3.0, "b"), (8.0, None)], "Quantity_Ordered DOUBLE, Product STRING")
    assert M.fit_transform(train).transform(train).first().features.toArray().tolist() == [1.0, 0.0, 1.0, 0.0]
