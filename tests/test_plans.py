"""Physical plans: no Python evaluation in the batch queries, columns pruned at the scan,
and the product table broadcast to sales lines."""

from __future__ import annotations

import pytest
from fillsight.plans import queries as Q

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "MapInPandas", "PythonUDF")

BATCH_QUERIES = ["validate_inventory", "validate_purchase_orders", "validate_sales",
                 "check_coverage", "training_dataset", "prediction_context", "risk_band",
                  "sales_quarantine",
                 "first_invalid_sale", "product_mean_predict"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_no_python_in_plan(spark, data_dir, name):
    plan = _plan(getattr(Q, name)(spark, data_dir))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_scan_reads_only_needed_columns(spark, data_dir):
    plan = _plan(Q.risk_band(spark, data_dir))
    assert "Pharmacy_Name" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_product_features_are_broadcast(spark, data_dir):
    plan = _plan(Q.training_dataset(spark, data_dir))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_order_numbers_are_shuffled_alone(spark, data_dir):
    """Counting repeats shuffles the key with one count, none of the other checks' counts."""
    plan = _plan(Q.validate_sales(spark, data_dir))
    keyed = [line for line in plan.splitlines() if "keys=[SO_Number" in line and "functions=" in line]
    assert keyed and all(line.count("count(") == 1 for line in keyed)
    assert "distinct" not in plan.lower()
