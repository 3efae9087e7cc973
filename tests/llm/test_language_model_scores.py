"""The language model's scores against counts made with plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fillsight.llm import language_model


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: frequent words and pairs, words seen once, repeated words, an empty text and a null."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    out = [" ".join([*rng.choices(words, [1 / (i + 1) for i in range(300)], k=rng.randint(1, 200)), f"Only{n} Only{n} only{n}"])
           for n in range(400)]
    return [*out, "", None, "w0 " * 5000]


def test_scores_match_plain_counts(spark, texts):
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()), ""] for text in texts]
    pairs = [Counter(zip(["", *own], own)) for own in tokens]
    word_n, pair_n = Counter(), Counter()
    for i, own in enumerate(tokens):
        if i % 5 != 1:
            word_n.update(own)
            pair_n.update(pairs[i])

    def counts(chosen):
        return np.array([(pair_n[a, b], word_n[a], word_n[b], times) for i in chosen for (a, b), times in pairs[i].items()]).T

    model = language_model.Model(sum(word_n.values()), len(word_n), np.full((65, 3), 1 / 3))
    *known, times = counts(i for i in range(len(texts)) if i % 5 == 2)
    steps = language_model.STEPS
    model.learn(*(np.exp2(np.rint(np.log2(n - times + 1) * steps) / steps) - 1 for n in known), times)

    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(5)
    found = {r.doc_id: r.score for r in language_model.language_scores(
        spark, documents, F.col("doc_id") % 5 == 1, F.col("doc_id") % 5 == 2).collect()}
    for i in range(len(texts)):
        *known, times = counts([i])
        assert found[i] == pytest.approx((times * np.log10(model.probability(*known))).sum(), abs=1e-3)


def test_rows_without_id_are_one_document(spark):
    documents = spark.createDataFrame([(None, "a b"), (None, "a"), (3, "b a b")], "doc_id bigint, text string")
    found = language_model.language_scores(spark, documents, F.col("doc_id") == 9, F.col("doc_id") == 3).collect()
    assert sorted((r.doc_id or 0, r.n_tokens, r.held_out) for r in found) == [(0, 5, False), (3, 4, False)]


def test_blocks_return_what_was_packed():
    rng = np.random.default_rng(1)
    bucket = np.sort(rng.integers(0, 5, 1000))
    columns = [np.sort(rng.integers(-(1 << 63), 1 << 63, 1000)), rng.integers(-9, 9, 1000)]
    batch = language_model.pack(bucket, columns)
    back = [language_model.unpack(size, body, 2) for size, body in zip(batch["size"].to_pylist(), batch["body"].to_pylist())]
    assert (np.concatenate(back, axis=1) == np.stack(columns)).all() and batch["bucket"].to_pylist() == sorted(set(bucket.tolist()))
