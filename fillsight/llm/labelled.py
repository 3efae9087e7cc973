"""A bounded sample of labelled documents, for classifiers that are fitted on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, usable: Column, limit: int) -> DataFrame:
    """Texts with their ``label`` (0 or 1): at most ``limit`` labels whose ``doc_id`` is ``usable``.

    Which labels are taken depends on a hash of the id alone.  The sample's ids fit in
    memory by that limit and are sent to the documents, which are not shuffled.
    """
    chosen = (labels.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col(label).cast("int").alias("label"))
              .where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1) & usable)
              .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").join(
        F.broadcast(chosen), "doc_id").select("text", "label")
