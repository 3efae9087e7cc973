"""Exact order statistics from merged sketches."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from fillsight.operators import quantiles


@pytest.mark.parametrize("kind", ["spread", "two values", "few values", "infinite", "one hot value"])
def test_ranks_equal_a_sorted_list(spark, kind):
    rng = random.Random(3)
    draw = {"spread": lambda: rng.lognormvariate(0, 9), "two values": lambda: float(rng.random() < 0.5),
            "few values": lambda: float(rng.randrange(7)), "infinite": lambda: rng.choice([math.inf, -math.inf, rng.random()]),
            "one hot value": lambda: 3.0 if rng.random() < 0.4 else rng.gauss(3, 1)}[kind]
    values = [draw() for _ in range(30_000)]
    frame = spark.createDataFrame([(v, None if i % 3 else -v) for i, v in enumerate(values)], "v double, w double").repartition(7)
    columns = {"v": sorted(values), "w": sorted(-v for v in values[::3])}
    ranks = {c: {0, len(own) // 4, (len(own) - 1) // 2, len(own) // 2, len(own) - 1} for c, own in columns.items()}
    found = quantiles.order_statistics(frame, ranks, {c: len(own) for c, own in columns.items()})
    assert found == {(c, r): (columns[c][r], columns[c].index(columns[c][r])) for c, own in ranks.items() for r in own}


def test_no_task_merges_all_sketches(spark, monkeypatch):
    """With more partitions than groups, each first-level task merges its group's share only."""
    monkeypatch.setattr(quantiles, "MERGE_GROUPS", 4)
    frame = spark.range(0, 6_000, 1, 24).select(F.col("id").cast("double").alias("v"))
    groups = frame.select((F.spark_partition_id() % 4).alias("g")).groupBy("g").count()
    assert [r["count"] for r in groups.collect()] == [1_500] * 4
    plan = quantiles.merged_sketches(frame, [F.col("v"), -F.col("v")])._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(_group" in plan and "hashpartitioning(target" in plan and "SinglePartition" not in plan
    assert quantiles.exact_medians(frame, ["v"]) == {"v": 2_999.5}
