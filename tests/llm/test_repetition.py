"""Periodic runs against a plain scan of all periods, on texts made up here."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from fillsight.llm.repetition import WaveletTree, periodic_runs, repeated_stretches, run_summary

SCHEMA = "doc_id bigint, text string, runs string, start int, collapsed double"


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 3 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i + period - start
            if i > start and length >= max(24, 3 * period):
                found.setdefault((start, length), period)
            i += i == start
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


def repeating(rng: random.Random, n: int, vocabulary: int) -> list[int]:
    words = [rng.randrange(vocabulary) for _ in range(n)]
    for _ in range(rng.randrange(4) if n > 30 else 0):
        start, period = rng.randrange(n), rng.randrange(1, n // 3)
        for i in range(start, min(n, start + rng.randrange(2 * period, 5 * period + 30))):
            words[i] = words[start + (i - start) % period]
    return words


def test_runs_match_a_plain_scan():
    rng = random.Random(2)
    total = 0
    for _ in range(600):
        words = repeating(rng, rng.choice([0, 5, 24, 60, 200, 400]), rng.choice([1, 2, 3, 50, 1000]))
        found = [tuple(run) for run in periodic_runs(np.array(words, np.int64)).tolist()]
        assert found == plain_runs(words)
        total += len(found)
    assert total > 150


def test_wavelet_tree_finds_next_values():
    rng = np.random.default_rng(1)
    for n in (1, 2, 7, 64, 300):
        values = rng.permutation(n)
        tree = WaveletTree(values)
        low = rng.integers(0, n, 50)
        high = np.array([rng.integers(start, n + 1) for start in low])
        bound = rng.integers(0, 2 * n + 2, 50)
        for a, b, x, below in zip(low, high, bound, tree.count_below(low, high, bound)):
            assert below == (values[a:b] < x).sum()
            if below < b - a:
                assert tree.nth(*(np.array([v]) for v in (a, b, below)))[0] == min(v for v in values[a:b] if v >= x)


def test_summaries_and_collapsed_texts(spark):
    rng = random.Random(3)
    texts = [" ".join(f"W{k}" for k in repeating(rng, rng.choice([40, 90, 300]), 1000)) for _ in range(40)]
    texts += [None, "", " \n", "one", "a b \t" * 30, "x " * 24, "é ü " * 23, "x" * 60_000, "line one\r\nline two\n" * 9_000]
    rows = [(i, text, "clash", 5, 0.5) for i, text in enumerate([*texts, texts[0]])] + [(None, "x " * 30, None, None, None)] * 2
    found = run_summary(repeated_stretches(spark.createDataFrame(rows, SCHEMA).repartition(3))).collect()
    assert len(found) == len(rows)
    by_id = {r.doc_id: r for r in found}
    for doc_id, text, *_ in rows[:-1]:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words) if len(words) < 1000 else [(0, len(words), 4)]
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        r = by_id[doc_id]
        assert r.n_runs == len(runs)
        assert r.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest()
        assert r.collapsed_sha256 == hashlib.sha256(
            " ".join(w for i, w in enumerate(words) if i not in dropped).encode()).hexdigest()
        best = max(runs, key=lambda run: (run[1] / run[2], -run[0], -run[2]), default=(None, None, None))
        assert (r.start, r.length, r.period) == best
        assert r.exponent_milli == (1000 * best[1] // best[2] if runs else None)


def test_empty_table(spark):
    assert run_summary(repeated_stretches(spark.createDataFrame([], SCHEMA))).count() == 0
