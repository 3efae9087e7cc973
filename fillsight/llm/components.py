"""Connected components of a link table, with joins and grouping only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from each linked id.

    ``links`` has columns ``a`` and ``b``; null ids, self-links and repeats change nothing.
    Returns ``id`` and ``component``.  Each round takes the smallest label among the
    neighbours and then the label of that label, so a chain of n links needs about log n
    rounds; the labels are checkpointed between rounds.  Without links the result is empty.
    """
    both = links.select("a", "b").union(links.select("b", "a")).where("a IS NOT NULL AND b IS NOT NULL")
    both = both.distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("id")).agg(
        F.least(F.first("a"), F.min("b")).alias("component")).checkpoint()
    while True:
        near = (both.join(labels, both.b == labels.id)
                .groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near")))
        closer = labels.join(near, "id").select("id", F.col("component").alias("old"),
                                                F.least("component", "near").alias("next"))
        roots = labels.select(F.col("id").alias("next"), F.col("component").alias("root"))
        moved = closer.join(roots, "next").select(
            "id", "old", F.least("next", "root").alias("component")).checkpoint()
        labels = moved.select("id", "component")
        if moved.where("component <> old").isEmpty():
            return labels
