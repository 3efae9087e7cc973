"""Exact order statistics without collecting a column into one task.

Spark's exact ``percentile`` and ``median`` buffer every value of a group in one task, which
does not survive a very large training set.  Here quantile sketches name two values just below and
just above each wanted rank.  Counting the values before, at and between them finds the rank or
leaves a much smaller open interval for the next pass, so a few passes over all columns at once find
the exact values; only they reach the driver.

Sketches of single partitions are merged in two levels, first those of a group of partitions and
then, column by column, those of the groups.  No task reads a sketch of every partition.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Values that a sketch of many values keeps, and up to how many values a sketch keeps all.
SKETCH_SIZE = 1024
ALL_VALUES = 1 << 15
MERGE_GROUPS = 1024


def _number(column: str) -> Column:
    """The column as a double, with NaN as null."""
    return F.nanvl(F.col(column).cast("double"), F.lit(None).cast("double")).alias(column)


def merged_sketches(df: DataFrame, values: list[Column], sizes: list[int] | None = None) -> DataFrame:
    """``target`` (position in ``values``) and the ``sketch`` of its values, one row each."""
    sizes = sizes or [SKETCH_SIZE] * len(values)
    grouped = df.withColumn("_group", F.spark_partition_id() % MERGE_GROUPS).groupBy("_group").agg(
        *(F.kll_sketch_agg_double(value, size).alias(f"s{i}") for i, (value, size) in enumerate(zip(values, sizes))))
    return (grouped.select(F.inline(F.array(*(F.struct(F.lit(i).alias("target"), F.col(f"s{i}").alias("sketch"))
                                              for i in range(len(values))))))
            .groupBy("target").agg(F.kll_merge_agg_double("sketch").alias("sketch")))


def _enclosing(df: DataFrame, spans: dict[tuple, set[int]]) -> dict[tuple, dict[int, tuple[float, float]]]:
    """For each span (column, low, high, values before, values inside) two values around each rank."""
    values, sizes, around = [], [], F.lit(None).cast("array<double>")
    for i, ((column, low, high, before, n), ranks) in enumerate(spans.items()):
        above = F.lit(True) if low is None else F.col(column) > low
        below = F.lit(True) if high is None else F.col(column) < high
        values.append(F.when(above & below, F.col(column)))
        sizes.append(ALL_VALUES if n <= ALL_VALUES else SKETCH_SIZE)
        slack = 0 if n <= ALL_VALUES else math.ceil(4 * n / SKETCH_SIZE)
        at = [min(max((rank - before + 0.5 + side) / n, 0.0), 1.0) for rank in sorted(ranks) for side in (-slack, slack)]
        around = F.when(F.col("target") == i, F.kll_sketch_get_quantile_double("sketch", F.array(*map(F.lit, at)))).otherwise(around)
    found = {row.target: row.around for row in merged_sketches(df, values, sizes).select("target", around.alias("around")).collect()}
    return {span: {rank: (found[i][2 * k], found[i][2 * k + 1]) for k, rank in enumerate(sorted(ranks))}
            for i, (span, ranks) in enumerate(spans.items())}


def order_statistics(df: DataFrame, ranks: dict[str, set[int]], counts: dict[str, int]
                     ) -> dict[tuple[str, int], tuple[float, int]]:
    """Values at 0-based ascending ranks, and how many values are smaller.

    The columns are doubles without NaN; ``counts`` holds their numbers of non-null values.
    """
    found: dict[tuple[str, int], tuple[float, int]] = {}
    spans = {(column, None, None, 0, counts[column]): set(own) for column, own in ranks.items() if own}
    while spans:
        ends = _enclosing(df, spans)
        targets = [(span, rank, *ends[span][rank]) for span, own in spans.items() for rank in own]
        sizes = df.agg(*(F.array(*(F.count_if(test) for value in (low, high) for test in (F.col(span[0]) < value, F.col(span[0]) <= value)))
                         .alias(f"t{i}") for i, (span, _, low, high) in enumerate(targets))).first()
        spans = {}
        for ((column, first, last, before, n), rank, low, high), (under_low, upto_low, under_high, upto_high) in zip(targets, sizes):
            if under_low <= rank < upto_low:
                found[column, rank] = (low, under_low)
            elif under_high <= rank < upto_high:
                found[column, rank] = (high, under_high)
            elif rank < under_low:
                spans.setdefault((column, first, low, before, under_low - before), set()).add(rank)
            elif rank < under_high:
                spans.setdefault((column, low, high, upto_low, under_high - upto_low), set()).add(rank)
            else:
                spans.setdefault((column, high, last, upto_high, before + n - upto_high), set()).add(rank)
    return found


def _ranked(df: DataFrame, columns: list[str], ranks) -> tuple[dict[str, int], dict[tuple[str, int], tuple[float, int]]]:
    """Counts of the columns, and their order statistics at ``ranks(count)``."""
    # A small file part can hold very many rows, so they are spread before they are kept.
    numbers = df.select(*map(_number, columns)).hint("rebalance").persist()
    counts = numbers.agg(*(F.count(c).alias(c) for c in columns)).first().asDict()
    found = order_statistics(numbers, {c: ranks(n) for c, n in counts.items() if n}, counts)
    numbers.unpersist()
    return counts, found


def exact_medians(df: DataFrame, columns: list[str]) -> dict[str, float | None]:
    """Exact median of each column (mean of the two middle values for an even count)."""
    if not columns:
        return {}
    counts, found = _ranked(df, columns, lambda n: {(n - 1) // 2, n // 2})
    return {c: (found[c, (n - 1) // 2][0] + found[c, n // 2][0]) / 2 if n else None for c, n in counts.items()}


def interpolated_quantiles(df: DataFrame, column: str, qs: list[float]) -> tuple[int, dict]:
    """Linear-interpolation quantiles at 0-based position q * (n - 1)."""
    def around(n: int) -> set[int]:
        return {min(math.floor(q * (n - 1)) + up, n - 1) for q in qs for up in (0, 1)}

    counts, found = _ranked(df, [column], around)
    n, out = counts[column], {}
    for q in qs:
        at = q * (n - 1)
        low = math.floor(at) if n else 0
        if n:
            a, b = found[column, low][0], found[column, min(low + 1, n - 1)][0]
        out[q] = (a if a == b else a + (b - a) * (at - low)) if n else None
    return n, out
