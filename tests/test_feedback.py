"""Review feedback and model selection on small hand-worked cases."""

from __future__ import annotations

import tempfile

import pytest

from fillsight.operators.review import Thresholds
from fillsight.plans import feedback as FB
from tests.test_known_answers import SALES_SCHEMA

QUEUE = ("SO_Number STRING, Quantity_Ordered DOUBLE, Unit_Price DOUBLE, predicted_fulfillment_rate DOUBLE, "
         "human_decision STRING, reviewer STRING, final_outcome STRING")


def test_decisions_are_stored_and_measured(spark):
    out = tempfile.mkdtemp(prefix="fillsight-feedback-")
    # Made-up decisions of made-up reviewers.
    returned = spark.createDataFrame([
        ("1", 10.0, 1.0, 0.3, " Approved\t", "A", "short"), ("2", 10.0, 1e5, 0.2, "CHANGED", "B", None),
        ("3", 10.0, 1e5, 0.45, "rejected", None, None), ("4", 10.0, 1.0, 0.1, " ", None, None),
        (None, None, None, 0.1, "later", None, None)], QUEUE)
    sales = spark.createDataFrame([("1", "P", "a", 10.0, 2.0, 1.0), ("2", "P", "a", 10.0, 12.0, 1.0), ("3", "P", "a", 10.0, 4.5, 1.0),
                                   ("4", "P", "a", 10.0, float("nan"), 1.0), (None, "P", "a", 1.0, 1.0, 1.0)], SALES_SCHEMA)
    found = {r.trigger: tuple(r)[1:] for r in FB.review_feedback_job(returned, sales, "v1", out).collect()}
    assert found["any"] == pytest.approx((5, 4, 0.25, 0.5, (0.2 + 1.2 + 0.45) / 3, 0.4))
    assert found["rate"] == pytest.approx((4, 3, 1 / 3, 1 / 3, 0.7, 0.25))
    assert found["shortfall"] == pytest.approx((2, 2, 0.0, 1.0, 0.825, 0.5))
    stored = {r.SO_Number: r for r in spark.read.parquet(f"{out}/decisions").collect()}
    assert len(stored) == 5 and stored["1"].model_version == "v1" and (stored["1"].reviewer, stored["1"].final_outcome) == ("A", "short")
    lines = spark.read.parquet(f"{out}/decisions")
    assert {tuple(r)[1:] for r in FB.feedback_report(lines.limit(0)).collect()} == {(0, 0, None, None, None, None)}
    only_rate = {r.trigger: r.queue_lines for r in FB.feedback_report(lines, Thresholds(rate=0.5, shortfall=None)).collect()}
    assert only_rate == {"rate": 5, "shortfall": 0, "any": 5}
