"""Whitened embeddings against numpy on the same vectors."""

from __future__ import annotations

import numpy as np
import pytest

from fillsight.llm import whitening

SCHEMA = "vec_id bigint, embedding array<float>, x string, component string, n int"


def expected(vectors: dict[int, list[float]], most: int):
    whole = {i: [int(np.floor(64 * np.float64(np.float32(c)))) + 1_000_000 for c in v] for i, v in vectors.items()}
    fit = np.array(sorted(set(map(tuple, whole.values()))))
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    covariance = centred.T @ centred / n
    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1][:most], directions[:, ::-1][:, :most]
    deviation = {i: sum((n * a - int(s)) ** 2 for a, s in zip(v, sums)) for i, v in whole.items()}
    white = {i: (np.array(v) - sums / n) @ directions / np.sqrt(values) for i, v in whole.items()}
    return n, deviation, white, values / np.trace(covariance)


def test_whitened_values_match_numpy(spark):
    rng = np.random.default_rng(6)
    base = rng.normal(size=(3000, 24)) * np.linspace(0.05, 1, 24) @ rng.normal(size=(24, 24))
    vectors = {i: v for i, v in enumerate(base.tolist())}
    vectors |= {5000 + i: vectors[0] for i in range(400)}  # a third of a table can be one vector
    odd = [None, [], [1.0] * 23, [None] + [1.0] * 23, [float("nan")] * 24, [float("inf")] + [0.0] * 23, [3e38] * 24]
    rows = [(i, v, "clash", "clash", 1) for i, v in [*vectors.items(), *((9000 + i, v) for i, v in enumerate(odd))]]
    found = whitening.whiten(spark, spark.createDataFrame(rows, SCHEMA).repartition(5), most=6).toPandas()
    n, deviation, white, explained = expected(vectors, 6)
    assert len(found) == 6 * len(vectors) and set(found.n) == {n}
    assert found.identity_error.nunique() == 1 and found.identity_error[0] < 1e-9
    assert all(deviation[r.vec_id] == r.deviation for r in found.itertuples())
    table = found.pivot(index="vec_id", columns="component", values="whitened")
    expected_table = np.array([white[i] for i in table.index])
    signs = np.sign((table.to_numpy() * expected_table).sum(axis=0))
    np.testing.assert_allclose(table.to_numpy() * signs, expected_table, atol=1e-8)
    np.testing.assert_allclose(found.groupby("component").explained.first(), explained, rtol=1e-10)


def test_directions_without_variance_are_left_out(spark):
    rows = [(i, [float(i), 2.0 * i, 7.0], None, None, None) for i in range(9)] + [(3, [3.0, 6.0, 7.0], None, None, None)]
    found = whitening.whiten(spark, spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == 10 and {r.component for r in found} == {1} and {r.n for r in found} == {9}
    assert found[0].explained == pytest.approx(1)


@pytest.mark.parametrize("rows", [[], [(1, None, None, None, None)], [(1, [0.5, 1.0], None, None, None)] * 3])
def test_tables_without_variance(spark, rows):
    found = whitening.whiten(spark, spark.createDataFrame(rows, SCHEMA))
    assert found.count() == 0 and found.columns == [
        "vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
