"""Language-model scores of documents by deleted interpolation.

The model mixes maximum-likelihood bigram and unigram estimates with a uniform one.  The
weights depend on how often the context was seen and are learned by expectation
maximisation on tuning documents, whose own pairs are taken out of the counts first.

Every word and every pair of neighbouring words of the training documents is counted.
Memory stays bounded at any corpus size: the counts of frequent words and pairs travel with
the job.  The other pairs go to buckets by their hash, where they are counted and scored, and
each document's sums come back.  They travel as sorted, compressed blocks, which take about a
third of the room of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fillsight.llm.words import mix, row_words, slices
from fillsight.session import work_folder

#: A word is frequent if it makes up this share of the tokens, so at most 2^23 words are.
FREQUENT_WORD = 1 / (1 << 23)
#: Frequent pairs are found in one of so many documents, and counted in all of them.
PAIR_SAMPLE = 16
FREQUENT_PAIR = 1 / (1 << 22)
EM_ROUNDS = 40
#: Steps per doubling in which counts are grouped to learn the weights.
STEPS = 8
#: The token that closes every document: the hash of an empty word.
END = np.zeros(1, np.uint64)
_MERGE_AT = 1 << 22
#: A bucket receives about 2^20 pairs and tells them apart by 40 bits, so at any corpus size
#: one pair in a million shares its count with another.
_BUCKET_BITS, _KEY_BITS = 20, 40
_KEY_MASK = np.uint64((1 << _KEY_BITS) - 1)
_BLOCK_ROWS = 1 << 20
#: Scores are added up in millionths (2^-20), in any order with the same result.
_UNITS = 1 << 20
#: Stands for a missing id between the steps.
_NO_ID = -(1 << 63)


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of each row followed by one END, and the bounds of each row."""
    words, bounds = row_words(column)
    return np.insert(words, bounds[1:], END[0]), bounds + np.arange(len(bounds))


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def pair_hash(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + words)


def pair_hashes(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The token before each token (a document starts after an END), and a hash of both."""
    before = np.concatenate([END, words[:-1]])
    before[bounds[:-1]] = END[0]
    return before, pair_hash(before, words)


def _counter(keys: Callable[[pa.Array], np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts the keys of all texts of a task."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[tuple[np.ndarray, np.ndarray]] = []

        def merged() -> tuple[np.ndarray, np.ndarray]:
            return _summed(np.concatenate([k for k, _ in parts]), np.concatenate([c for _, c in parts]))

        for batch in slices(batches):
            parts.append(np.unique(keys(batch.column("text")), return_counts=True))
            if sum(len(k) for k, _ in parts[1:]) > _MERGE_AT:
                parts[:] = [merged()]
        if parts:
            found, counts = merged()
            for i in range(0, len(found), 1 << 18):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found[i:i + (1 << 18)].view(np.int64)), pa.array(counts[i:i + (1 << 18)])], ["word", "n"])
    return count


def _counts(texts: DataFrame, keys: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    return (texts.select("text").mapInArrow(_counter(keys), "word bigint, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")))


@dataclass
class Counts:
    """Counts of frequent words or pairs, sorted by hash, and where each leading bit pattern begins."""

    keys: np.ndarray
    counts: np.ndarray
    begins: np.ndarray
    shift: np.uint64

    @classmethod
    def of(cls, counted: DataFrame) -> Counts:
        found = counted.toArrow()
        keys, counts = found["word"].to_numpy().view(np.uint64), found["n"].to_numpy()
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        bits = max(len(keys).bit_length(), 1)
        begins = np.searchsorted(keys, np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits)).astype(np.int32)
        return cls(np.append(keys, np.uint64((1 << 64) - 1)), np.append(counts, -1), begins, np.uint64(64 - bits))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The count of each key, or -1 for one that is not frequent."""
        at = self.begins[keys >> self.shift]
        behind = np.flatnonzero(self.keys[at] < keys)
        while len(behind):
            at[behind] += 1
            behind = behind[self.keys[at[behind]] < keys[behind]]
        return np.where(self.keys[at] == keys, self.counts[at], -1)


@dataclass
class Model:
    """Totals of the training documents and the weights of the three estimates by context frequency."""

    tokens: int
    types: int
    weights: np.ndarray

    def estimates(self, n: np.ndarray, before_n: np.ndarray, word_n: np.ndarray) -> np.ndarray:
        """Bigram, unigram and uniform estimate; a context never seen says what the unigrams say."""
        unigram = word_n / max(self.tokens, 1)
        return np.stack([np.where(before_n > 0, n / np.maximum(before_n, 1), unigram), unigram,
                         np.full(len(n), 1 / (self.types + 1))])

    def probability(self, n: np.ndarray, before_n: np.ndarray, word_n: np.ndarray) -> np.ndarray:
        """Probability of a word seen ``word_n`` times, ``n`` of them after a context seen ``before_n`` times."""
        return np.einsum("nk,kn->n", self.weights[_bucket(before_n)], self.estimates(n, before_n, word_n))

    def base(self, word_n: np.ndarray) -> np.ndarray:
        return np.log10((word_n + 1) / (self.tokens + self.types + 1))

    def learn(self, n: np.ndarray, before_n: np.ndarray, word_n: np.ndarray, times: np.ndarray) -> None:
        """Sets the weights that make pairs with these counts, seen ``times`` times, most likely."""
        parts, bucket = self.estimates(n, before_n, word_n), _bucket(before_n)
        for b in np.unique(bucket):
            p, own = parts[:, bucket == b], times[bucket == b]
            for _ in range(EM_ROUNDS):
                share = self.weights[b][:, None] * p
                self.weights[b] = (share / share.sum(0) * own).sum(1) / own.sum()
            self.weights[b] = (self.weights[b] * own.sum() + 1) / (own.sum() + 3)


def _bucket(before_n: np.ndarray) -> np.ndarray:
    return np.log2(before_n + 1).astype(np.int64)


def _bucket_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Spreads hashes evenly over buckets by their upper 24 bits."""
    return ((hashes >> np.uint64(_KEY_BITS)) * np.uint64(buckets)) >> np.uint64(64 - _KEY_BITS)


BLOCKS = "bucket bigint, size int, body binary"


def pack(bucket: np.ndarray, columns: list[np.ndarray]) -> pa.RecordBatch:
    """One compressed block for each bucket; rows are sorted by bucket and first column.

    The first column is stored as differences, and all columns byte by byte, so that the
    many high bytes that are zero take no room.
    """
    cuts = [0, *(np.flatnonzero(bucket[1:] != bucket[:-1]) + 1).tolist(), len(bucket)]
    codec = pa.Codec("zstd", 1)
    bodies = []
    for i, j in zip(cuts, cuts[1:]):
        own = np.stack([column[i:j].astype(np.int64) for column in columns])
        own[0, 1:] = np.diff(own[0])
        planes = own.view(np.uint8).reshape(len(columns), j - i, 8).transpose(0, 2, 1)
        bodies.append(codec.compress(planes.tobytes(), asbytes=True))
    return pa.RecordBatch.from_arrays(
        [pa.array(bucket[cuts[:-1]].astype(np.int64)), pa.array(np.diff(cuts).astype(np.int32)), pa.array(bodies, pa.binary())],
        ["bucket", "size", "body"])


def unpack(size: int, body: bytes, width: int) -> np.ndarray:
    """The columns of a block of ``pack``, one row each."""
    planes = np.frombuffer(pa.Codec("zstd").decompress(body, width * size * 8), np.uint8).reshape(width, 8, size)
    values = np.ascontiguousarray(planes.transpose(0, 2, 1)).view(np.int64)[:, :, 0]
    np.cumsum(values[0], out=values[0])
    return values


def _by_bucket(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[np.ndarray]:
    """All rows of one bucket after the other, from blocks sorted by bucket."""
    current, parts = None, []
    for batch in batches:
        for bucket, size, body in zip(*(batch.column(name).to_pylist() for name in ("bucket", "size", "body"))):
            if bucket != current and parts:
                yield np.concatenate(parts, axis=1)
                parts = []
            current = bucket
            parts.append(unpack(size, body, width))
    if parts:
        yield np.concatenate(parts, axis=1)


def _gathered(parts: Iterator[list[np.ndarray]]) -> Iterator[list[np.ndarray]]:
    """Joins short columns to long ones, so that each bucket gets a block worth compressing."""
    waiting: list[list[np.ndarray]] = []
    for part in parts:
        waiting.append(part)
        if sum(len(columns[0]) for columns in waiting) >= _BLOCK_ROWS:
            joined = [np.concatenate(column) for column in zip(*waiting)]
            waiting = []
            yield joined
            del joined
    if waiting and sum(len(columns[0]) for columns in waiting):
        yield [np.concatenate(column) for column in zip(*waiting)]


def _looked_up(column: pa.Array, tables: Broadcast) -> tuple[np.ndarray, ...]:
    """For each token: the one before it, the pair's hash and count, and the counts of both; then the tokens and bounds."""
    own, bounds = tokens(column)
    words, pairs = tables.value
    before, pair = pair_hashes(own, bounds)
    word_n = words.find(own)
    before_n = np.concatenate([[0], word_n[:-1]])
    before_n[bounds[:-1]] = words.find(END)[0]
    return before, pair, pairs.find(pair), before_n, word_n, own, bounds


def _distinct_pairs(batch: pa.RecordBatch, tables: Broadcast, kind: str) -> list[np.ndarray]:
    """The different pairs of each document, of one kind, with their number of occurrences there.

    ``frequent`` pairs have a known count; ``other`` ones consist of frequent words, and
    ``half`` and ``rare`` ones hold one or two words whose count is unknown here and given as -1.
    Columns: document, role, times, count, previous word, its count, word, its count.
    """
    before, pair, n, before_n, word_n, own, bounds = _looked_up(batch.column("text"), tables)
    unknown = (before_n < 0).astype(np.int8) + (word_n < 0)
    at = np.flatnonzero({"frequent": (unknown == 0) & (n >= 0), "other": (unknown == 0) & (n < 0),
                         "half": unknown == 1, "rare": unknown == 2}[kind])
    row = np.repeat(np.arange(batch.num_rows), np.diff(bounds))[at]
    order = np.lexsort((pair[at], row))
    at, row = at[order], row[order]
    new = np.ones(len(at), bool)
    new[1:] = (pair[at[1:]] != pair[at[:-1]]) | (row[1:] != row[:-1])
    first = np.flatnonzero(new)
    times = np.diff(np.append(first, len(at)))
    at, row = at[first], row[first]
    doc, role = (batch.column(name).to_numpy() for name in ("doc_id", "role"))
    return [doc[row], role[row], times, n[at], before[at], before_n[at], own[at], word_n[at]]


def _rare_pairs(tables: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pairs of two infrequent words, as rows, because the count of the first comes from a join."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            doc, role, times, _, before, _, word, _ = _distinct_pairs(batch, tables, "rare")
            yield pa.RecordBatch.from_arrays(
                [pa.array(column) for column in (doc, role, times, before.view(np.int64), word.view(np.int64))],
                ["doc_id", "role", "times", "before", "word"])
    return emit


def _keyed_blocks(parts: Iterator[list[np.ndarray]], buckets: int) -> Iterator[pa.RecordBatch]:
    """Blocks of columns whose first one is a hash, which chooses the bucket."""
    for hashes, *columns in _gathered(parts):
        key = (_bucket_of(hashes, buckets) << np.uint64(_KEY_BITS)) | (hashes & _KEY_MASK)
        order = np.argsort(key)
        key = key[order]
        yield pack(key >> np.uint64(_KEY_BITS), [key & _KEY_MASK, *(column[order] for column in columns)])


def _half_blocks(tables: Broadcast, buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Packs the pairs with one infrequent word, for that word's bucket.

    Columns: the word, the pair, document, role, times, the other word's count, and 1 if the
    infrequent word is the second of the pair.
    """
    def columns(batch: pa.RecordBatch) -> list[np.ndarray]:
        doc, role, times, _, before, before_n, word, word_n = _distinct_pairs(batch, tables, "half")
        second = word_n < 0
        return [np.where(second, word, before), pair_hash(before, word) & _KEY_MASK, doc, role, times,
                np.where(second, before_n, word_n), second]

    return lambda batches: _keyed_blocks(map(columns, slices(batches)), buckets)


def _rare_blocks(buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Packs pairs of two infrequent words like those with one, for the second word's bucket."""
    def columns(batch: pa.RecordBatch) -> list[np.ndarray]:
        doc, role, times, before, word, before_n = (column.to_numpy() for column in batch.columns)
        before, word = before.view(np.uint64), word.view(np.uint64)
        return [word, pair_hash(before, word) & _KEY_MASK, doc, role, times, before_n, np.ones(len(doc), np.int64)]

    return lambda batches: _keyed_blocks(map(columns, batches), buckets)


def _group_sums(new: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each row the sum over its group; ``new`` marks the first row of each."""
    first = np.flatnonzero(new)
    return np.repeat(np.add.reduceat(values, first), np.diff(np.append(first, len(values))))


def _resolved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of document, role, times and the three counts of all pairs that hold an infrequent word.

    All occurrences of such a word as the second of a pair meet in its bucket, and they are
    all its occurrences, because every token is the second of one pair.
    """
    for number, rows in enumerate(_by_bucket(batches, 7)):
        key, pair, doc, role, times, other_n, second = rows[:, np.lexsort((rows[1], rows[0]))]
        seen = np.where(role > 0, times, 0)
        new_word = np.concatenate([[True], key[1:] != key[:-1]])
        new_pair = new_word | np.concatenate([[True], pair[1:] != pair[:-1]])
        n, own_n = _group_sums(new_pair, seen), _group_sums(new_word, seen * second)
        order = np.argsort(doc)
        yield pack(np.full(len(doc), number), [column[order] for column in (
            doc, role, times, n, np.where(second, other_n, own_n), np.where(second, own_n, other_n))])


def _known_blocks(tables: Broadcast, buckets: int,
                  learning: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Packs the infrequent pairs of frequent words; for learning, only tuning documents need more than the count."""
    def columns(batch: pa.RecordBatch) -> list[np.ndarray]:
        doc, role, times, _, before, before_n, word, word_n = _distinct_pairs(batch, tables, "other")
        asks = role == 2 if learning else 1
        return [pair_hash(before, word), doc * asks, role, times, before_n * asks, word_n * asks]

    return lambda batches: _keyed_blocks(map(columns, slices(batches)), buckets)


def _counted_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The rows of each bucket, with the pair's count over all training documents in place of its key."""
    for rows in _by_bucket(batches, 6):
        rows = rows[:, np.argsort(rows[0])]
        rows[0] = _group_sums(np.concatenate([[True], rows[0, 1:] != rows[0, :-1]]), np.where(rows[2] > 0, rows[3], 0))
        yield rows


CELLS = "n int, before_n int, word_n int, times bigint"


def _cells(n: np.ndarray, before_n: np.ndarray, word_n: np.ndarray, times: np.ndarray) -> pa.RecordBatch:
    """Pairs grouped by their counts, in steps, without what the document itself adds to them."""
    steps = np.stack([np.rint(np.log2(count - times + 1) * STEPS).astype(np.int32) for count in (n, before_n, word_n)])
    cells, group = np.unique(steps, axis=1, return_inverse=True)
    return pa.RecordBatch.from_arrays(
        [*map(pa.array, cells), pa.array(np.bincount(group.ravel(), times, cells.shape[1]).astype(np.int64))],
        ["n", "before_n", "word_n", "times"])


def _bucket_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in _counted_pairs(batches):
        n, _, _, times, before_n, word_n = rows[:, rows[2] == 2]
        if len(n):
            yield _cells(n, before_n, word_n, times)


def _resolved_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in _by_bucket(batches, 6):
        _, _, times, n, before_n, word_n = rows[:, rows[1] == 2]
        if len(n):
            yield _cells(n, before_n, word_n, times)


def _frequent_cells(tables: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            _, _, times, n, _, before_n, _, word_n = _distinct_pairs(batch, tables, "frequent")
            if len(n):
                yield _cells(n, before_n, word_n, times)
    return cells


def _learn(model: Model, counted: DataFrame) -> None:
    """Learns the weights from the cells of all pairs of the tuning documents."""
    cells = counted.groupBy("n", "before_n", "word_n").agg(F.sum("times").alias("times")).toArrow()
    counts = [np.exp2(cells[name].to_numpy() / STEPS) - 1 for name in ("n", "before_n", "word_n")]
    model.learn(*counts, cells["times"].to_numpy())


def _bucket_scores(model: Model, buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sums of log10 probabilities by document, in whole units, as blocks for the document's bucket."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
        for n, doc, _, times, before_n, word_n in _counted_pairs(batches):
            units = np.rint(times * np.log10(model.probability(n, before_n, word_n)) * _UNITS).astype(np.int64)
            yield list(_summed(doc, units))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc, units in _gathered(sums(batches)):
            doc, units = _summed(doc, units)
            bucket = _bucket_of(mix(doc.view(np.uint64)), buckets)
            order = np.lexsort((doc, bucket))
            yield pack(bucket[order], [doc[order], units[order]])
    return scored


SUMS = "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"


def _sums(doc: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    types = (np.int64, np.int64, np.float64, np.float64)
    return pa.RecordBatch.from_arrays([pa.array(doc), *(pa.array(column.astype(kind)) for column, kind in zip(columns, types))],
                                      [field.split()[0] for field in SUMS.split(", ")])


def _document_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for doc, units in _by_bucket(batches, 2):
        doc, units = _summed(doc, units)
        none = np.zeros(len(doc), np.int64)
        yield _sums(doc, none, none, none, units / _UNITS)


def _resolved_sums(model: Model, limit: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """What the infrequent words and their pairs add to each document's sums."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc, _, times, n, before_n, word_n in _by_bucket(batches, 6):
            own, row = np.unique(doc, return_inverse=True)
            total = lambda values: np.bincount(row, values, len(own))
            token = times * (word_n < limit)
            yield _sums(own, total(token), total(token * (word_n > 0)), total(token * model.base(word_n)),
                        total(times * np.log10(model.probability(n, before_n, word_n))))
    return sums


def _frequent_sums(tables: Broadcast, model: Model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """What the frequent words and the frequent pairs add to each document's sums."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            _, _, n, before_n, word_n, _, bounds = _looked_up(batch.column("text"), tables)
            row = np.repeat(np.arange(batch.num_rows), np.diff(bounds))

            def total(at: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
                return np.bincount(row[at], values, batch.num_rows)

            word, both = np.flatnonzero(word_n >= 0), np.flatnonzero((n >= 0) & (before_n >= 0) & (word_n >= 0))
            count = total(word)
            yield _sums(batch.column("doc_id").to_numpy(), count, count, total(word, model.base(word_n[word])),
                        total(both, np.log10(model.probability(n[both], before_n[both], word_n[both]))))
    return sums


def language_scores(spark: SparkSession, documents: DataFrame, held_out: Column, tuning: Column) -> DataFrame:
    """Scores every document with a model learned from those that are not ``held_out``.

    ``tuning`` marks the training documents that set the mixture weights.  Both flags may
    use only ``doc_id``.  Returns
    ``doc_id``, ``held_out``, ``n_tokens`` (words and one END), ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (log10 probability of the text under add-one
    unigrams) and ``score`` (under the model).  A null text is empty and consists of END.
    Rows that repeat an id are scored together, as one document, and so are rows without one.
    """
    work_folder(spark)
    held_out, tuning = (F.coalesce(flag, F.lit(False)) for flag in (held_out, tuning))
    texts = documents.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NO_ID)).alias("doc_id"), "text",
                             F.when(held_out, 0).when(tuning, 2).otherwise(1).alias("role"))
    training = texts.where("role > 0")
    counted = _counts(training, lambda column: tokens(column)[0]).checkpoint()
    totals = counted.agg(F.sum("n").alias("tokens"), F.count("*").alias("types")).first()
    model = Model(totals["tokens"] or 0, totals["types"], np.full((65, 3), 1 / 3))
    buckets = min((model.tokens >> _BUCKET_BITS) + 1, 1 << (64 - _KEY_BITS))
    limit = max(2, model.tokens * FREQUENT_WORD)
    words = Counts.of(counted.where(F.col("n") >= limit))

    hashes = lambda column: pair_hashes(*tokens(column))[1]
    sample = training.where(F.pmod(F.xxhash64("doc_id"), F.lit(PAIR_SAMPLE)) == 0)
    often = Counts.of(_counts(sample, hashes).where(F.col("n") >= max(3, model.tokens / PAIR_SAMPLE * FREQUENT_PAIR)))
    pairs = Counts.of(_counts(training, lambda column: (own := hashes(column))[often.find(own) >= 0]))
    tables = spark.sparkContext.broadcast((words, pairs))  # once for all steps, not with each of them

    infrequent = counted.where(F.col("n") < limit).select(F.col("word").alias("before"), F.col("n").alias("before_n"))
    rare = (texts.mapInArrow(_rare_pairs(tables), "doc_id bigint, role int, times bigint, before bigint, word bigint")
            .join(infrequent, "before", "left")
            .select("doc_id", "role", "times", "before", "word", F.coalesce("before_n", F.lit(0)).alias("before_n"))
            .mapInArrow(_rare_blocks(buckets), BLOCKS))
    placed = lambda blocks: blocks.repartition("bucket").sortWithinPartitions("bucket")
    resolved = placed(texts.mapInArrow(_half_blocks(tables, buckets), BLOCKS).union(rare)).mapInArrow(_resolved, BLOCKS).checkpoint()

    known = training.mapInArrow(_known_blocks(tables, buckets, True), BLOCKS)
    _learn(model, placed(known).mapInArrow(_bucket_cells, CELLS).union(resolved.mapInArrow(_resolved_cells, CELLS))
           .union(texts.where("role = 2").mapInArrow(_frequent_cells(tables), CELLS)))

    known = texts.mapInArrow(_known_blocks(tables, buckets, False), BLOCKS)
    scored = placed(known).mapInArrow(_bucket_scores(model, buckets), BLOCKS)
    return (placed(scored).mapInArrow(_document_sums, SUMS)
            .union(resolved.mapInArrow(_resolved_sums(model, limit), SUMS))
            .union(texts.mapInArrow(_frequent_sums(tables, model), SUMS))
            .groupBy("doc_id").agg(*(F.sum(name).alias(name) for name in ("n_tokens", "n_known", "base_score", "score")))
            .withColumn("doc_id", F.nullif("doc_id", F.lit(_NO_ID)))
            .select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                    F.lit(model.tokens).cast("bigint").alias("train_tokens"), "base_score", "score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores the documents table; two in seven ids, by checksum, are held out or set the weights."""
    remainder = F.crc32(F.col("doc_id").cast("string")) % 7
    return language_scores(spark, spark.read.parquet(f"{data_dir}/documents.parquet"), remainder == 2, remainder == 5)
