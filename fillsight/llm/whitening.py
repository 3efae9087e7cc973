"""Whitening of embeddings: directions of equal variance that do not vary together.

Embeddings usually vary much in a few directions and little in the others, which makes all
distances look alike.  Here the different vectors become an MLlib ``BlockMatrix`` of centred
rows.  Its transpose times itself gives the scatter, one small square matrix, whose eigenvectors
are found on the driver; multiplying the rows by the scaled eigenvectors projects them.

Entries are rounded down to multiples of 1/64 and kept as whole numbers, so that means and
distances from them are exact and do not depend on the order of summation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fillsight.operators.splits import global_positions
from fillsight.session import work_folder

COMPONENTS = 16
STEPS, SHIFT = 64, 1_000_000
#: Entries from this size on are not usable: whole steps of them do not fit the exact sums.
LARGEST = 2.0 ** 31
BLOCK_ROWS, BLOCKS_PER_TASK = 1024, 8
SCHEMA = ("vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, "
          "identity_error double")


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and the vector ``x`` in whole steps, without unusable rows.

    A row is unusable if its vector is null or empty, holds a null, an entry that is not finite
    or one beyond ``LARGEST``, or is not as long as most vectors (of equally many, the longer ones count).
    """
    usable = F.forall("embedding", lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < LARGEST), F.lit(False)))
    rows = (embeddings.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
            .where((F.size("embedding") > 0) & usable))
    lengths = rows.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return (rows.where(F.size("embedding") == (lengths.length if lengths else 0))
            .select("vec_id", F.transform("embedding", lambda c: F.floor(STEPS * c) + SHIFT).alias("x")))


def scatter(rows: BlockMatrix) -> np.ndarray:
    """The transpose times the matrix.

    All blocks meet in one small result.  They are multiplied in many tasks, whose products are then
    added; only the JVM's own method takes the number of tasks.
    """
    tasks = 1 + rows.numRows() // (rows.rowsPerBlock * BLOCKS_PER_TASK)
    product = rows.transpose()._java_matrix_wrapper.call("multiply", rows._java_matrix_wrapper._java_model, tasks)
    return BlockMatrix(product, rows.colsPerBlock, rows.colsPerBlock).toLocalMatrix().toArray()


def components(covariance: np.ndarray, most: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors as columns.

    The largest entry of each eigenvector is positive.  Directions without variance are left out.
    """
    values, vectors = np.linalg.eigh(covariance)
    order = np.argsort(-values)[:most]
    order = order[values[order] > len(values) * np.finfo(float).eps * max(values.max(), 0)]
    vectors = vectors[:, order]
    return values[order], vectors * np.sign(vectors[np.abs(vectors).argmax(axis=0), range(len(order))])


def _rows(block: tuple) -> Iterator[tuple[int, list[float]]]:
    (number, _), matrix = block
    return ((number * BLOCK_ROWS + i, row) for i, row in enumerate(matrix.toArray().tolist()))


def whiten(spark: SparkSession, embeddings: DataFrame, most: int = COMPONENTS) -> DataFrame:
    """Rows and components: the whitened value, and how well whitening worked.

    For each usable row (see ``whole_vectors``) and each of the first components: ``n`` different
    vectors were fitted; ``deviation`` is the sum over dimensions of (n * x - sum of all x) squared
    (null where that exceeds a bigint); ``explained`` is the component's share of the whole variance;
    ``identity_error`` is the largest difference between the covariance of the whitened vectors and
    the identity.  Directions without variance have no component, so equal vectors alone give no
    rows.  Repeated rows get the same answer, but count once in the fit.
    """
    work_folder(spark)
    vectors = whole_vectors(embeddings).checkpoint()
    first = vectors.first()
    if first is None:
        return spark.createDataFrame([], SCHEMA)
    size = len(first.x)
    fitted = global_positions(vectors.select("x").distinct(), ["x"]).checkpoint()
    totals = fitted.agg(F.count("*"), *(F.sum(F.col("x")[i] - SHIFT) for i in range(size))).first()
    n, sums = totals[0], [total + totals[0] * SHIFT for total in totals[1:]]

    apart = F.transform("x", lambda x, i: n * (x - SHIFT) - F.get(F.lit([s - n * SHIFT for s in sums]), i))
    centred = fitted.select((F.col("position") - 1).alias("index"), array_to_vector(F.transform(apart, lambda d: d / n)).alias("vector"))
    rows = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(centred, "vector"), n, size).toBlockMatrix(BLOCK_ROWS, size)
    covariance = scatter(rows) / n
    variances, directions = components(covariance, most)
    k = len(variances)
    if not k:
        return spark.createDataFrame([], SCHEMA)
    scaled = Matrices.dense(size, k, (directions / np.sqrt(variances)).ravel(order="F").tolist())
    projected = rows.multiply(BlockMatrix(spark.sparkContext.parallelize([((0, 0), scaled)], 1), size, k))
    error = float(np.abs(scatter(projected) / n - np.eye(k)).max())

    def squares(differences: Column) -> Column:
        return F.aggregate(differences, F.lit(0).cast("bigint"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))

    values = spark.createDataFrame(projected.blocks.flatMap(_rows), "index bigint, whitened array<double>")
    answers = (fitted.withColumn("index", F.col("position") - 1).join(values, "index")
               .select("x", squares(apart).alias("deviation"), "whitened"))
    return (vectors.join(answers, "x").select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("bigint").alias("n"), "deviation", "whitened",
                    F.get(F.lit((variances / np.trace(covariance)).tolist()), F.col("at")).alias("explained"),
                    F.lit(error).alias("identity_error")))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first whitened components of the embeddings table of a data folder."""
    return whiten(spark, spark.read.parquet(f"{data_dir}/embeddings.parquet"))
