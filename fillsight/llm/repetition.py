"""Periodic runs: stretches of a text in which the same words come round again and again.

A run is a stretch of consecutive words with smallest period ``q`` that no neighbouring word
extends, at least ``MIN_WORDS`` long and with at least ``MIN_REPEATS`` periods.  Runs are found
by matching parts of the text against the text itself:

* Words are cut into dyadic blocks: for each power of two ``B``, blocks of ``B`` words that start
  at multiples of ``B``.  Every run holds a block with ``B <= q < 2 * B`` (or the smallest block,
  for short periods) that occurs again ``q`` words later.
* All suffixes that start with a block are neighbours in the suffix array.  A wavelet tree over
  that array finds the next occurrence after any position.
* Occurrences that start within ``B`` words of each other form an arithmetic progression, so its
  first two members and their number give all candidate periods.
* Each candidate is extended to both sides by comparing blocks of shrinking size.

Texts are worked through in slices; texts in which no eight words recur are left out early.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillsight.llm.words import mix, slices

MIN_WORDS, MIN_REPEATS = 24, 3
#: The smallest blocks have 2 ** 3 words; a run of MIN_WORDS holds one that recurs.
SMALLEST = 3
_STEP = np.uint64(0x9E3779B97F4A7C15)


class WaveletTree:
    """Counts and finds values in any range of an array of numbers from 0 to ``len(values)``."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in reversed(range(int(len(values)).bit_length())):
            ones = (values >> bit & 1).astype(bool)
            before = np.concatenate([[0], np.cumsum(ones)])
            self.levels.append((bit, before, len(values) - before[-1]))
            values = np.concatenate([values[~ones], values[ones]])

    def count_below(self, low: np.ndarray, high: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """How many values in each range [low, high) are smaller than the bound."""
        found = np.zeros(len(low), np.int64)
        bound = np.minimum(bound, (1 << len(self.levels)) - 1)
        for bit, before, zeros in self.levels:
            ones_low, ones_high = before[low], before[high]
            right = (bound >> bit & 1).astype(bool)
            found += np.where(right, high - low - ones_high + ones_low, 0)
            low = np.where(right, zeros + ones_low, low - ones_low)
            high = np.where(right, zeros + ones_high, high - ones_high)
        return found

    def nth(self, low: np.ndarray, high: np.ndarray, n: np.ndarray) -> np.ndarray:
        """The value with ``n`` smaller ones in each range."""
        found = np.zeros(len(low), np.int64)
        for bit, before, zeros in self.levels:
            ones_low, ones_high = before[low], before[high]
            left = high - low - ones_high + ones_low
            right = n >= left
            found += right.astype(np.int64) << bit
            n = np.where(right, n - left, n)
            low = np.where(right, zeros + ones_low, low - ones_low)
            high = np.where(right, zeros + ones_high, high - ones_high)
        return found


def _ranks(words: np.ndarray) -> list[np.ndarray]:
    """For each power of two, the rank of the words that start at each position.

    Equal stretches have equal ranks.  The last ranks are all different: they order the suffixes.
    Each array has one more entry, -1, for the end of the text.
    """
    n, ranks = len(words), []
    while True:
        _, rank = np.unique(words, return_inverse=True)
        ranks.append(np.append(rank, -1).astype(np.int32))
        if rank.max() == n - 1:
            return ranks
        step = 1 << len(ranks) - 1
        after = np.zeros(n, np.int64)
        after[:n - step] = rank[step:] + 1
        words = rank * (n + 1) + after


def _extended(ranks: list[np.ndarray], start: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stretch around each start in which words ``period`` apart are equal: its start and end."""
    first, last = start.copy(), start + period
    for level in reversed(range(len(ranks))):
        rank, size = ranks[level], 1 << level
        last += size * (rank[last - period] == rank[last])
        fits = first >= size
        first -= size * (fits & (rank[np.where(fits, first - size, 0)] == rank[np.where(fits, first - size + period, -1)]))
    return first, last


def periodic_runs(words: np.ndarray) -> np.ndarray:
    """All runs in a sequence of word numbers: rows of start, length and period, by start and period."""
    n = len(words)
    found = [np.empty((3, 0), np.int64)]
    if n < MIN_WORDS:
        return found[0].T
    ranks = _ranks(words)
    order = np.argsort(ranks[-1][:-1])
    tree = WaveletTree(order)
    for level in range(SMALLEST, len(ranks)):
        size = 1 << level
        ends = np.cumsum(np.bincount(ranks[level][:-1]))
        block = np.arange(0, n - size + 1, size)
        high = ends[ranks[level][block]]
        low = np.where(ranks[level][block] > 0, ends[ranks[level][block] - 1], 0)
        again = high - low > 1
        block, low, high = block[again], low[again], high[again]
        # A period of at most one block is the distance to the next occurrence.
        before = tree.count_below(low, high, block + 1)
        near = tree.count_below(low, high, block + size + 1)
        one = near > before
        starts, nexts = [block[one]], [tree.nth(low[one], high[one], before[one])]
        # Longer ones are distances to the progression of occurrences in the next window.
        number = tree.count_below(low, high, block + 2 * size) - near
        some, more = number > 0, number[number > 0] > 1
        block, low, high, near, number = (x[some] for x in (block, low, high, near, number))
        first, step = tree.nth(low, high, near), np.zeros(len(block), np.int64)
        step[more] = tree.nth(low[more], high[more], near[more] + 1) - first[more]
        member = np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number)
        starts.append(np.repeat(block, number))
        nexts.append(np.repeat(first, number) + member * np.repeat(step, number))
        start, period = np.concatenate(starts), np.concatenate(nexts) - np.concatenate(starts)
        start, end = _extended(ranks, start, period)
        long = end - start >= np.maximum(MIN_WORDS, MIN_REPEATS * period)
        found.append(np.stack([start, end - start, period])[:, long])
    start, length, period = np.concatenate(found, axis=1)
    by = np.lexsort((period, length, start))
    start, length, period = start[by], length[by], period[by]
    # A stretch also repeats with multiples of its period; the smallest comes first.
    smallest = np.ones(len(start), bool)
    smallest[1:] = (np.diff(start) != 0) | (np.diff(length) != 0)
    runs = np.stack([start, length, period], axis=1)[smallest]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _recurring(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Marks the texts in which some words of the size of the smallest block recur."""
    windows = mix(words.astype(np.uint64) + np.uint64(1))
    for level in range(SMALLEST):
        windows = mix(windows[:-(1 << level)] * _STEP + windows[1 << level:])
    ordered = np.sort(windows)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    marked = np.zeros(len(bounds) - 1, bool)
    marked[np.searchsorted(bounds, np.flatnonzero(np.isin(windows, twice)), "right") - 1] = True
    return marked


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        texts = [(text.as_py() or b"").split() for text in batch.column("text").cast(pa.large_binary())]
        bounds = np.cumsum([0, *map(len, texts)])
        numbers, words = count(), np.empty(bounds[-1], np.int64)
        for text, start, end in zip(texts, bounds.tolist(), bounds[1:].tolist()):
            own = defaultdict(numbers.__next__)  # no number occurs in two texts, so no run crosses their border
            words[start:end] = np.fromiter(map(own.__getitem__, text), np.int64, end - start)
        marked = _recurring(words, bounds)
        inside = np.repeat(marked, np.diff(bounds))
        runs = periodic_runs(words[inside])
        runs[:, 0] = np.flatnonzero(inside)[runs[:, 0]]
        row = np.searchsorted(bounds, runs[:, 0], "right") - 1
        dropped = np.zeros(len(words) + 1, np.int64)
        np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
        np.add.at(dropped, runs[:, 0] + runs[:, 1], -1)
        kept = np.cumsum(dropped) == 0
        changed = set(row.tolist())
        collapsed = [b" ".join(compress(text, kept[bounds[i]:bounds[i + 1]].tolist()) if i in changed else text)
                     for i, text in enumerate(texts)]
        fields = pa.StructArray.from_arrays(
            [pa.array(runs[:, 0] - bounds[row]), pa.array(runs[:, 1]), pa.array(runs[:, 2])], ["start", "length", "period"])
        ends = np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends), fields),
             pa.array(collapsed, pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"])


def repeated_stretches(documents: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, its ``runs`` and the ``collapsed`` text.

    Words are separated by ASCII white space and numbered from 0.  ``runs`` holds start, length
    and period of each run in words, by start and then period.  In ``collapsed`` each run keeps
    its first period only; the words left are joined by one space.  A null or empty text has no
    runs and an empty collapsed text.  Repeated rows and rows without an id are treated like any other.
    """
    return (documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
            .mapInArrow(_found, "doc_id bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"))


def run_summary(stretches: DataFrame) -> DataFrame:
    """Number of runs, the run with the most periods, and digests of all runs and of the collapsed text.

    Of equal runs the first, then the one with the smaller period, is named; without runs its columns are null.
    """
    most = F.reduce("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    return stretches.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "most.start", "most.length", "most.period",
        F.floor(1000 * F.col("most.length") / F.col("most.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
