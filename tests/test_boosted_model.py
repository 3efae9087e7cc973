"""The candidate model: its feature vectors, a saved copy and held-out accuracy on made-up rows."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F
from fillsight.operators import models as M

SCHEMA = "Quantity_Ordered DOUBLE, Unit_Price DOUBLE, Product STRING, label DOUBLE"


def test_vectors_fill_gaps_and_ignore_unseen_categories(spark):
    train = spark.createDataFrame([(1.0, None, "a", 0.0), (3.0, None, "b", 0.0), (8.0, None, None, 0.0), (None, None, "b", 0.0)], SCHEMA)
    lines = spark.createDataFrame([(5.0, 2.0, "b", 0.0), (None, None, None, 0.0), (float("nan"), 1.0, "new", 0.0)], SCHEMA)
    transform = M.fit_transform(train)
    # Unit_Price has no value in training, so it is left out.  Slots: UNKNOWN, a, b.
    assert [r.features.toArray().tolist() for r in transform.transform(lines).collect()] == [
        [5.0, 0.0, 0.0, 1.0], [3.0, 1.0, 0.0, 0.0], [3.0, 0.0, 0.0, 0.0]]
    common = M.fit_transform(train, min_rows=2)
    assert [r.features.toArray().tolist() for r in common.transform(lines).collect()] == [[5.0, 1.0], [3.0, 0.0], [3.0, 0.0]]


def test_joined_dictionary_gives_the_same_vectors(spark):
    """Rows that look their slots up in a table get the vectors of the fitted pipeline."""
    rows = [(float(i % 11) if i % 5 else None, float(i), f"p{i * i % 37}" if i % 7 else None, 0.0) for i in range(300)]
    train = spark.createDataFrame(rows, SCHEMA).repartition(4)
    lines = train.union(spark.createDataFrame([(None, float("nan"), "new", 1.0), (2.0, 1.0, "", None)], SCHEMA))
    numeric, categorical = M.model_columns(train)
    vectors = M.feature_vectors(lines, M.fill_values(train, numeric, categorical), M.category_dictionary(train, categorical))
    assert vectors.columns == [*lines.columns, "features"]
    expected = M.fit_transform(train).transform(lines).select(*vectors.columns)
    assert sorted(map(repr, vectors.collect())) == sorted(map(repr, expected.collect()))
    one = vectors.where("Product = 'p1'").first().features
    assert len(one) == 2 + train.select(F.coalesce("Product", F.lit("UNKNOWN"))).distinct().count() and len(one.indices) == 3


def test_saved_model_predicts_held_out_rows(spark):
    rows = [(float(i * 37 % 100), 1.0, "abcd"[i % 4], (0.9 if i % 4 == 1 else 0.3) + (0.05 if i * 37 % 100 > 60 else 0.0))
            for i in range(400)]
    data = spark.createDataFrame(rows, SCHEMA)
    train, test = data.where("Quantity_Ordered % 5 <> 0"), data.where("Quantity_Ordered % 5 = 0")
    path = os.path.join(tempfile.mkdtemp(prefix="fillsight-model-"), "model")
    fitted = M.fit_boosted(train)
    fitted.write().save(path)
    mean = train.agg(F.avg("label")).first()[0]
    error, baseline = PipelineModel.load(path).transform(test).agg(
        F.avg(F.abs(F.col("prediction") - F.col("label"))), F.avg(F.abs(F.lit(mean) - F.col("label")))).first()
    assert error < 0.5 * baseline


def test_trees_are_those_of_one_hot_vectors(spark, monkeypatch):
    monkeypatch.setattr(M, "BOOSTING", M.BOOSTING | {"maxIter": 6})
    rows = [(float(i * 37 % 101), float(i * 13 % 7), f"it's {i * i % 9}", (i * i % 9 * 29 + i * 37 % 101) % 50 / 50) for i in range(900)]
    train = spark.createDataFrame(rows, SCHEMA).repartition(3)
    vectors = M.fit_transform(train, min_rows=30).transform(train)
    expected = GBTRegressor(**M.BOOSTING).fit(vectors.select("features", "label")).transform(vectors)
    found = M.fit_boosted(train).transform(train)
    order = ["Quantity_Ordered", "Unit_Price", "Product", "label", "prediction"]
    assert [r.prediction for r in found.orderBy(order).collect()] == pytest.approx([r.prediction for r in expected.orderBy(order).collect()], abs=1e-6)
