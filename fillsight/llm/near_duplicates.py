"""Near-duplicate documents: MinHash signatures joined by a multi-index Hamming search.

A document is the set of its word shingles.  Its signature has one b-bit MinHash value per
position, and two signatures are as far apart as the positions in which they differ.  The
positions are split into chunks.  Two signatures with at most ``2 * CHUNKS - 1`` differences
have, by the pigeonhole principle, a chunk with at most one difference; a key is therefore
made of each chunk with each of its positions left out, and such signatures share a key.
Documents as similar as the threshold miss every key with a probability of about 1 in
10,000, and more similar ones far less often.  Pairs with a common key whose signatures are
close enough are confirmed on the full shingle sets.  Signatures that agree in whole chunks share many
keys; the first such chunk alone brings them together.

Groups of copies are never paired with each other: equal sets are one member, each bucket
first links its members to one of them, and only members that are still in different
components are compared after that.  All buckets order their members alike, so that a group
has few such hubs.  Large groups of edited copies leave many members apart; there parity bitmaps
of the shingle sets give a lower bound of how many shingles two documents differ in.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fillsight.llm.components import connected_components
from fillsight.llm.words import mix, row_words, slices
from fillsight.session import work_folder

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
CHUNKS, CHUNK_VALUES = 12, 6
#: Two bits of each of the 72 values form a sketch.  At the least similarity 18 of its 144
#: bits differ, give or take 5; pairs beyond this number are not compared in full.
SKETCH_DISTANCE = 40
#: Bits of a parity bitmap: each shingle flips one of them.
PARITY_BITS = 1024

_random = np.random.default_rng(20)
_FACTORS = _random.integers(0, 1 << 32, CHUNKS * CHUNK_VALUES, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _random.integers(0, 1 << 32, CHUNKS * CHUNK_VALUES, dtype=np.uint32)
_WEIGHTS = _random.integers(0, 1 << 63, CHUNKS * CHUNK_VALUES, dtype=np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(column: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles and the bounds of each row; fewer words than ``size`` are one shingle."""
    words, bounds = row_words(column)
    lengths = np.diff(bounds)
    counts = np.where(lengths >= size, lengths - size + 1, np.minimum(lengths, 1))
    ends = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(ends[-1]) - np.repeat(ends[:-1] - bounds[:-1], counts)
    wide = np.repeat(np.minimum(lengths, size), counts)
    out = wide.astype(np.uint64)
    for k in range(size):
        here = wide > k
        out[here] = out[here] * _STEP + words[at[here] + k]
    return mix(out), ends


def signatures(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """16-bit MinHash values, one row per row of shingles; rows must not be empty."""
    low = values.astype(np.uint32)
    out = np.empty((len(bounds) - 1, len(_FACTORS)), np.uint16)
    groups = np.flatnonzero(np.diff(bounds[:-1] >> 16)) + 1
    for i, j in zip([0, *groups.tolist()], [*groups.tolist(), len(bounds) - 1]):
        part, starts = low[bounds[i]:bounds[j]], bounds[i:j] - bounds[i]
        for k, (factor, shift) in enumerate(zip(_FACTORS, _SHIFTS)):
            out[i:j, k] = np.minimum.reduceat(part * factor + shift, starts).astype(np.uint16)
    return out


def _weighted(signature: np.ndarray) -> np.ndarray:
    return ((signature.astype(np.uint64) + np.uint64(1)) * _WEIGHTS).reshape(-1, CHUNKS, CHUNK_VALUES)


def index_keys(signature: np.ndarray) -> np.ndarray:
    """A key for each chunk of each signature and each of the chunk's positions left out.

    Its last seven bits are the number of the position left out.
    """
    chunks = _weighted(signature)
    left_out = np.arange(CHUNKS * CHUNK_VALUES, dtype=np.uint64).reshape(CHUNKS, CHUNK_VALUES)
    keys = mix(chunks.sum(axis=2, keepdims=True) - chunks + left_out * _STEP)
    return (keys & ~np.uint64(127) | left_out).reshape(len(signature), -1)


def chunk_hashes(signature: np.ndarray) -> np.ndarray:
    """A 32-bit hash of each chunk of each signature."""
    return mix(_weighted(signature).sum(axis=2)).astype(np.uint32).view(np.int32)


def sketches(signature: np.ndarray) -> np.ndarray:
    """Two bits of each value, 24 values to a 64-bit integer."""
    bits = (signature & 3).astype(np.int64).reshape(len(signature), 3, 24)
    return (bits << (2 * np.arange(24))).sum(axis=2)


def parity_bitmap(own: np.ndarray) -> np.ndarray:
    """Parity of the number of shingles that fall on each bit, as 64-bit integers.

    Common shingles cancel out when two bitmaps are combined by exclusive or, so two sets
    differ in at least as many shingles as their bitmaps differ in bits.
    """
    counts = np.bincount((own >> np.uint64(20)).astype(np.int64) % PARITY_BITS, minlength=PARITY_BITS)
    return np.packbits(counts & 1).view(np.int64)


def _lists(rows: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]), pa.array(rows.ravel()))


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        values, bounds = shingles(batch.column("text"))
        sizes, marks = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.uint64)
        parity = np.zeros((batch.num_rows, PARITY_BITS // 64), np.int64)
        for row in range(batch.num_rows):
            own = np.unique(values[bounds[row]:bounds[row + 1]])
            sizes[row], marks[row], parity[row] = len(own), own.sum(), parity_bitmap(own)
        signature = np.zeros((batch.num_rows, len(_FACTORS)), np.uint16)
        full = np.diff(bounds) > 0
        if full.any():
            signature[full] = signatures(values, np.append(bounds[:-1][full], bounds[-1]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes), pa.array(mix(marks).view(np.int64)),
             pa.array([row.tobytes() for row in signature], pa.binary()), *map(pa.array, sketches(signature).T),
             _lists(parity), _lists(chunk_hashes(signature))],
            ["doc_id", "n_shingles", "set_hash", "signature", "s0", "s1", "s2", "parity", "chunks"])


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 4096):
            part = batch.slice(start, 4096)
            signature = np.frombuffer(b"".join(part.column("signature").to_pylist()), np.uint16).reshape(part.num_rows, -1)
            keys = index_keys(signature)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.ravel().view(np.int64)), part.column("id").take(pa.array(np.arange(keys.size) // keys.shape[1]))],
                ["key", "id"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        values, bounds = shingles(batch.column("text"))
        own = [np.unique(values[i:j]) for i, j in zip(bounds, bounds[1:])]
        ends = np.cumsum([0, *map(len, own)]).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.ListArray.from_arrays(
                pa.array(ends), pa.array(np.concatenate(own).view(np.int64)))], ["id", "shingles"])


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    a = sets.select(F.col("id").alias("a"), F.col("shingles").alias("a_set"))
    b = sets.select(F.col("id").alias("b"), F.col("shingles").alias("b_set"))
    common = F.size(F.array_intersect("a_set", "b_set"))
    return (pairs.join(a, "a").join(b, "b")
            .withColumn("common", common)
            .where(100 * F.col("common") >= SIMILAR_PERCENT * (F.size("a_set") + F.size("b_set") - F.col("common")))
            .select("a", "b"))


def near_duplicates(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id that a chain of similar documents reaches; that
    document is the one kept.  A null or empty text has no shingles and is linked with
    nothing.  A row without an id takes no part, is kept and has no component.  Rows that
    repeat an id and a text get the same answer.
    """
    work_folder(spark)
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    signed = texts.mapInArrow(_signed, "doc_id bigint, n_shingles bigint, set_hash bigint, signature binary, "
                                       "s0 bigint, s1 bigint, s2 bigint, parity array<bigint>, chunks array<int>").checkpoint()
    equal = (signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
             .groupBy("set_hash", "n_shingles").agg(F.min("doc_id").alias("first_id")))
    members = (signed.join(equal.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
               .dropDuplicates(["doc_id"]).withColumnRenamed("doc_id", "id").checkpoint())
    sketched = members.select("id", F.struct(F.col("n_shingles").alias("n"), "s0", "s1", "s2").alias("sketch"))
    bucket = Window.partitionBy("key").orderBy(F.xxhash64("id"), "id").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    crowded = (members.select("id", "signature").mapInArrow(_keyed, "key bigint, id bigint")
               .withColumn("hub", F.first("id").over(bucket)).withColumn("members", F.count("*").over(bucket))
               .where("members > 1").select("key", "id", "hub").checkpoint())

    def close(a: str, b: str) -> Column:
        """Sizes and sketches allow the least similarity."""
        n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
        differ = sum((F.bit_count(F.col(f"{a}.{part}").bitwiseXOR(F.col(f"{b}.{part}"))) for part in ("s0", "s1", "s2")), F.lit(0))
        return (100 * F.least(n, m) >= SIMILAR_PERCENT * F.greatest(n, m)) & (differ <= SKETCH_DISTANCE)

    involved = crowded.select(F.col("id").alias("doc_id")).distinct()
    sets = (texts.join(involved, "doc_id", "left_semi").mapInArrow(_sets, "id bigint, shingles array<bigint>")
            .dropDuplicates(["id"]).checkpoint())

    first = (crowded.where("id <> hub").select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct()
             .join(sketched.toDF("a", "a_sketch"), "a").join(sketched.toDF("b", "b_sketch"), "b")
             .where(close("a_sketch", "b_sketch")).select("a", "b").checkpoint())
    links = _confirmed(first, sets).checkpoint()
    found = connected_components(links)

    def few_differences(a: str, b: str) -> Column:
        """The parity bitmaps allow the least similarity."""
        bits = F.aggregate(F.zip_with(f"{a}_parity", f"{b}_parity", lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                           F.lit(0), lambda total, x: total + x)
        return (100 + SIMILAR_PERCENT) * bits <= (100 - SIMILAR_PERCENT) * (F.col(f"{a}_sketch.n") + F.col(f"{b}_sketch.n"))

    def first_meeting() -> Column:
        """The key leaves out the first position of the first chunk that both have, if they have one."""
        chunk = F.array_position(F.zip_with("a_chunks", "b_chunks", lambda x, y: x == y), True)
        return (chunk == 0) | (F.col("key").bitwiseAND(127) == (chunk - 1) * CHUNK_VALUES)

    # Members that the first links left outside their hub's component meet the whole bucket.
    apart = (crowded.join(found, "id", "left").join(found.toDF("hub", "hub_component"), "hub", "left")
             .withColumn("component", F.coalesce("component", "id"))
             .where(F.col("component") != F.coalesce("hub_component", "hub"))
             .select("key", "id", "component").checkpoint())
    described = members.select("id", "parity", "chunks", F.struct(F.col("n_shingles").alias("n"), "s0", "s1", "s2").alias("sketch"))
    a_side = apart.join(described, "id").select(
        "key", F.col("id").alias("a"), F.col("component").alias("a_component"),
        F.col("sketch").alias("a_sketch"), F.col("parity").alias("a_parity"), F.col("chunks").alias("a_chunks"))
    b_side = (crowded.join(apart.select("key").distinct(), "key", "left_semi")
              .join(apart.select("key", "id", F.lit(True).alias("apart")), ["key", "id"], "left")
              .join(found, "id", "left").join(described, "id").select(
                  "key", F.col("id").alias("b"), F.coalesce("component", "id").alias("b_component"), "apart",
                  F.col("sketch").alias("b_sketch"), F.col("parity").alias("b_parity"), F.col("chunks").alias("b_chunks")))
    rest = (a_side.join(b_side, "key")
            .where((F.col("a_component") != F.col("b_component")) & (F.col("apart").isNull() | (F.col("a") < F.col("b")))
                   & close("a_sketch", "b_sketch") & first_meeting() & few_differences("a", "b"))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
            .join(first, ["a", "b"], "left_anti"))
    more = _confirmed(rest, sets).checkpoint()
    if not more.isEmpty():
        found = connected_components(links.union(more))

    return (signed.select("doc_id", "n_shingles", "set_hash")
            .join(equal, ["set_hash", "n_shingles"], "left")
            .join(found.withColumnRenamed("id", "first_id"), "first_id", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "first_id", "doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def distinct_documents(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """The rows, with all their columns, without all but one document of each component."""
    repeated = near_duplicates(spark, documents).where(~F.col("kept")).select("doc_id").distinct()
    return documents.join(repeated, "doc_id", "left_anti").select(documents.columns)


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of the documents table of a data folder."""
    return near_duplicates(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))
