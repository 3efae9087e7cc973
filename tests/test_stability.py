"""Results that must not depend on partitioning, arrival times, odd numbers or odd text."""

from __future__ import annotations

import math
import os
import tempfile

from pyspark.sql import functions as F

from fillsight.operators import features as FE
from fillsight.operators.quantiles import exact_medians, interpolated_quantiles
from fillsight.operators.splits import random_holdout
from fillsight.plans import queries as Q
from fillsight.sources import tables as S


def test_holdout_survives_repartitioning(spark, data_dir):
    tables = [S.read_table(spark, data_dir, name) for name in S.SOURCE_TABLES]
    own = ["SO_Number", "Pharmacy_Name", "Product", "Quantity_Ordered", "Unit_Price", "fulfillment_rate"]

    def test_rows(parts):
        given = [t.repartition(parts) if parts else t for t in tables]
        split = random_holdout(FE.training_dataset(*given)).where("split = 'test'")
        return split.groupBy(*own).count()

    one, other = test_rows(0).collect(), test_rows(7).collect()
    assert sorted(map(repr, one)) == sorted(map(repr, other))
    n = FE.sales_base(tables[2]).where(F.col("fulfillment_rate").isNotNull()).count()
    assert sum(r["count"] for r in one) == math.ceil(n / 5)


def test_medians_with_infinity_and_copies(spark):
    values = [float(i % 5000) for i in range(12_001)] + [float("inf"), float("nan"), None]
    df = spark.createDataFrame([(v, -1.0) for v in values], "x double, y double")
    ranked = sorted(v for v in values if v is not None and not math.isnan(v))
    middle = (ranked[(len(ranked) - 1) // 2] + ranked[len(ranked) // 2]) / 2
    assert exact_medians(df, ["x", "y"]) == {"x": middle, "y": -1.0}
    n, found = interpolated_quantiles(df, "x", [0.0, 0.25, 1.0])
    assert (n, found[0.0], found[1.0]) == (len(ranked), 0.0, math.inf)


def test_exported_text_comes_back_as_it_was(spark):
    # Made-up names that need quoting.
    rows = [('Pharmacy "A", Lagos', ""), ("  padded ", None), ("two\nlines", "a,b"), ("back\\slash", '"')]
    path = os.path.join(tempfile.mkdtemp(prefix="fillsight-export-"), "csv")
    S.write_csv(spark.createDataFrame(rows, "name string, reason string"), path)
    assert sorted(map(repr, map(tuple, S.read_csv_text(spark, path).collect()))) == sorted(map(repr, rows))


def test_changed_data_gets_new_work(spark):
    folder = tempfile.mkdtemp(prefix="fillsight-data-")
    keys = []
    for rows in (5, 9):
        spark.range(rows).write.mode("overwrite").parquet(S.table_path(folder, "sales_invoiced"))
        keys.append(Q.data_work(spark, folder))
    assert keys[0] != keys[1]
