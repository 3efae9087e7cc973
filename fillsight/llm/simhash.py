"""SimHash near duplicates: all fingerprints are compared, tile by tile.

A fingerprint has 64 bits.  Bit k is set if it is set in more than half of the hashes of the
text's word shingles, so texts that share most shingles differ in few bits.  Two fingerprints
differ in at least as many bits as their numbers of set bits do.  Fingerprints are therefore
laid out in tiles by that number, and only tiles whose numbers lie within the radius of each
other meet.  Within a pair of tiles numpy compares each fingerprint with each, so no link is
missed, whatever the data.

The comparisons grow with the square of the number of different fingerprints, the data sent
between tasks with that square divided by ``TILE_VALUES``.  Equal fingerprints count once, and
a pair of tiles returns only the links that connect its groups, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fillsight.llm.components import connected_components
from fillsight.llm.words import slices
from fillsight.session import work_folder

SHINGLE_WORDS = 4
RADIUS = 4
SEED = 42
#: Fingerprints in a full tile, and in one row of it.
TILE_VALUES, STRIP_VALUES = 1 << 17, 1 << 12
_HASHES, _CELLS = 1 << 16, 1 << 16


def simhash(text: bytes | None, size: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text: A-Z lower-cased, words separated by ASCII white space.

    Shingles count as often as they occur; fewer words than ``size`` are one shingle, and a
    text without words has the fingerprint zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    count = max(len(words) - size + 1, 1)
    starts, ends = starts[:count], ends[-count:]
    set_bits = np.zeros(64, np.int64)
    for i in range(0, count, _HASHES):
        spans = zip(starts[i:i + _HASHES].tolist(), ends[i:i + _HASHES].tolist())
        hashes = np.fromiter((xxh64_intdigest(joined[s:e], SEED) for s, e in spans), np.uint64)
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > count, bitorder="little").view(np.uint64)[0])


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        texts = batch.column("text").cast(pa.large_binary())
        prints = np.fromiter((simhash(text.as_py()) for text in texts), np.uint64, batch.num_rows)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])


def _roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    roots = parent[nodes]
    while not np.array_equal(above := parent[roots], roots):
        roots = above
    parent[nodes] = roots
    return roots


def tile_links(a: np.ndarray, b: np.ndarray, radius: int = RADIUS) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints of two tiles: enough to connect all that belong together.

    Every value of ``a`` is compared with every value of ``b``.  A link is left out if those
    before it already connect its ends, so there are fewer links than values.
    """
    values, nodes = np.unique(np.concatenate([a, b]), return_inverse=True)
    parent, of_a, of_b = np.arange(len(values)), nodes[:len(a)], nodes[len(a):]
    links = [np.empty((2, 0), np.int64)]
    step = max(1, _CELLS // max(len(b), 1))
    differ, bits = np.empty((step, len(b)), np.uint64), np.empty((step, len(b)), np.uint8)
    for start in range(0, len(a), step):
        part = a[start:start + step, None]
        np.bitwise_xor(part, b, out=differ[:len(part)])
        near = np.bitwise_count(differ[:len(part)], out=bits[:len(part)]) <= radius
        if not near.any():
            continue
        rows, columns = np.divmod(np.flatnonzero(near), len(b))
        rows, columns = of_a[rows + start], of_b[columns]
        apart = _roots(parent, rows) != _roots(parent, columns)
        for row in np.unique(rows[apart]):
            own = columns[rows == row]
            roots, first = np.unique(_roots(parent, own), return_index=True)
            root = _roots(parent, np.array([row]))
            new = roots != root
            parent[roots[new]] = root
            links.append(np.stack([np.full(int(new.sum()), row), own[first[new]]]))
    from_a, to_b = np.concatenate(links, axis=1)
    return values[from_a], values[to_b]


def _compared(pair: pd.DataFrame) -> pd.DataFrame:
    low = pair.loc[pair["in_low"], "fingerprints"]
    high = pair.loc[pair["in_high"], "fingerprints"]
    if low.empty or high.empty:
        return pd.DataFrame({"a": [], "b": []}, dtype=np.int64)
    a, b = tile_links(np.concatenate(low.tolist()).view(np.uint64), np.concatenate(high.tolist()).view(np.uint64))
    return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})


def fingerprint_links(fingerprints: DataFrame, radius: int = RADIUS, tile_values: int = TILE_VALUES) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct values of ``fingerprint`` within the radius.

    Only the number of fingerprints for each number of set bits reaches the driver.
    """
    counted = fingerprints.select("fingerprint", F.bit_count("fingerprint").alias("bits"))
    sizes = {row.bits: row["count"] for row in counted.groupBy("bits").count().collect()}
    tiles = F.array(*(F.lit(-(-sizes.get(bits, 0) // tile_values)) for bits in range(65)))
    strips = F.array(*(F.lit(max(1, -(-sizes.get(bits, 0) // STRIP_VALUES))) for bits in range(65)))
    place = F.pmod(F.xxhash64("fingerprint"), F.get(strips, F.col("bits")))
    laid_out = (counted.withColumn("strip", place)
                .withColumn("tile", F.struct("bits", F.pmod("strip", F.get(tiles, F.col("bits"))).alias("number")))
                .groupBy("tile", "strip").agg(F.collect_list("fingerprint").alias("fingerprints")))
    near_bits = F.sequence(F.greatest(F.col("tile.bits") - radius, F.lit(0)), F.least(F.col("tile.bits") + radius, F.lit(64)))
    pairs = (laid_out.withColumn("bits", F.explode(near_bits))
             .where(F.get(tiles, F.col("bits")) > 0)
             .withColumn("number", F.explode(F.sequence(F.lit(0), F.get(tiles, F.col("bits")) - 1)))
             .withColumn("other", F.struct("bits", F.col("number").cast("bigint").alias("number")))
             .select(F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"), "tile", "fingerprints")
             .select("low", "high", (F.col("tile") == F.col("low")).alias("in_low"),
                     (F.col("tile") == F.col("high")).alias("in_high"), "fingerprints"))
    return pairs.groupBy("low", "high").applyInPandas(_compared, "a bigint, b bigint")


def simhash_components(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``.

    ``component_id`` is the smallest id that a chain of fingerprints, each within the radius of
    the next, reaches.  Null and empty texts have the fingerprint zero and are linked like any
    other.  A row without an id links nothing and has no component.  Repeated rows get the same
    answer; of two texts under one id, each has its own.
    """
    work_folder(spark)
    signed = (documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
              .mapInArrow(_signed, "doc_id bigint, fingerprint bigint").checkpoint())
    distinct = signed.where("doc_id IS NOT NULL").groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    found = connected_components(fingerprint_links(distinct)).withColumnRenamed("id", "fingerprint")
    smallest = found.join(distinct, "fingerprint").groupBy("component").agg(F.min("first_id").alias("component_id"))
    answers = (distinct.join(found.join(smallest, "component"), "fingerprint", "left")
               .select("fingerprint", F.coalesce("component_id", "first_id").alias("component_id")).checkpoint())
    return signed.join(answers, "fingerprint", "left").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def document_simhashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints and near-duplicate components of the documents table of a data folder."""
    return simhash_components(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))
