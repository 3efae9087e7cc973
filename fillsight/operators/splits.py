"""Train/test splits with exact sizes that do not depend on partitioning.

* ``random_holdout`` -- a seeded pseudo-random split with exactly ``ceil(n * share)`` test
  rows.  Each row gets a seeded hash of the values that come from the sales line itself:
  averaged product features differ in their last bits with the order of summation.  The test
  rows are those up to the exact k-th smallest hash; rows that share it are copies, and are
  numbered by a distributed sort if only some of them are test rows.
* ``ordered_holdout`` -- a positional split: rows are sorted by the given columns (a
  range shuffle; identical rows are spread by a random tie-breaker so a hot row does not
  land in one partition), written to the checkpoint folder, and numbered by adding each
  partition's offset to the row's index inside its partition.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillsight.functions.columns import clip01
from fillsight.operators.features import TARGET
from fillsight.operators.quantiles import order_statistics
from fillsight.functions.frames import local_frame

UNCLIPPED = "unclipped"


def exact_ceil(n: int, share: float) -> int:
    """ceil(n * share) with the share read as the decimal it is written as."""
    return math.ceil(n * Fraction(str(share)))


def exact_floor(n: int, share: float) -> int:
    return math.floor(n * Fraction(str(share)))


def random_holdout(dataset: DataFrame, test_share: float = 0.2, seed: int = 42,
                   target: str = TARGET) -> DataFrame:
    """Rows with a target, the target clipped to [0, 1], ``unclipped`` as it was, and ``split`` 'train' or 'test'."""
    if target not in dataset.columns:
        raise ValueError(f"the dataset has no target column {target!r}")
    columns = [*dataset.columns, UNCLIPPED]
    own = [c for c in dataset.columns if not c.startswith(("inv_", "po_"))]
    # 53 bits, which a double holds exactly.
    order = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *own), 11).cast("double")
    rows = (dataset.where(F.col(target).isNotNull()).withColumn(UNCLIPPED, F.col(target)).withColumn(target, clip01(F.col(target)))
            .withColumn("_order", order))
    # The cut takes several passes; they read the kept hashes, not the extracts.
    hashes = rows.select("_order").persist()
    try:
        n = hashes.count()
        k = exact_ceil(n, test_share)
        if k == 0:
            return rows.select(*columns, F.lit("train").alias("split"))
        cut, below = order_statistics(hashes, {"_order": {k - 1}}, {"_order": n})["_order", k - 1]
        at_cut = hashes.where(F.col("_order") == cut).count()
    finally:
        hashes.unpersist()
    if at_cut == k - below:
        return rows.select(*columns, F.when(F.col("_order") <= cut, "test").otherwise("train").alias("split"))
    clear = rows.where(F.col("_order") != cut).withColumn(
        "split", F.when(F.col("_order") < cut, "test").otherwise("train"))
    tied = global_positions(rows.where(F.col("_order") == cut), own).withColumn(
        "split", F.when(F.col("position") <= k - below, "test").otherwise("train"))
    return clear.select(*columns, "split").unionByName(tied.select(*columns, "split"))


def global_positions(df: DataFrame, order_cols: list[str], seed: int = 7) -> DataFrame:
    """Add ``position`` 1..n in ascending order of ``order_cols`` (nulls first).

    The sorted rows are checkpointed to the shared folder so partition ids and in-partition
    indices are fixed; positions are then offset + index, with the offsets (one row per
    partition) broadcast.
    """
    spark = df.sparkSession
    from fillsight.session import work_folder
    work_folder(spark)
    ordered = (df.withColumn("_salt", F.rand(seed))
               .orderBy(*[F.col(c).asc_nulls_first() for c in order_cols], "_salt"))
    fixed = ordered.checkpoint(eager=True)
    tagged = fixed.select("*", F.spark_partition_id().alias("_pid"),
                          F.monotonically_increasing_id().alias("_mid"))
    counts = sorted((r["_pid"], r["count"]) for r in tagged.groupBy("_pid").count().collect())
    offsets, acc = [], 0
    for pid, c in counts:
        offsets.append((pid, acc))
        acc += c
    off = local_frame(spark, offsets, "_pid INT, _offset LONG")
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (tagged.join(F.broadcast(off), "_pid")
            .withColumn("position", F.col("_offset") + local + 1)
            .drop("_pid", "_mid", "_offset", "_salt"))


def ordered_holdout(sales: DataFrame, order_cols: list[str], test_fraction: float = 0.2
                    ) -> DataFrame:
    """The first floor(n * (1 - test_fraction)) rows in order train, the rest test."""
    positioned = global_positions(sales.select(*order_cols), order_cols)
    n = positioned.count()
    n_train = exact_floor(n, 1 - Fraction(str(test_fraction)))
    return positioned.withColumn(
        "split", F.when(F.col("position") <= n_train, "train").otherwise("test"))
