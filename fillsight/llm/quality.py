"""Document quality from a linear-chain conditional random field over lines.

Each line is good or bad.  Its features are shares of kinds of characters and of repeated
words, in the line itself and in its neighbours, and the chain adds how likely a good line
follows a good or a bad one.  Forward and backward passes give each line's probability of
being good, and a document's quality is their mean, weighted by the length of the lines.

Both states and all passes are kept as log-odds of "good", one number per line, and the
lines of many documents are passed over at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fillsight.llm.labelled import labelled_sample
from fillsight.llm.words import SPACE, cut_words, hash_words, keep_rows, mix, slices, text_bytes

TRAINING_DOCUMENTS = 3_000
GOOD_FROM = 0.7
RELABELLINGS, STEPS, RATE, PENALTY = 3, 120, 0.1, 1e-3

_LINE_BREAK = np.arange(256) == 10
_KINDS = np.array([[chr(b).isupper() and b < 128 for b in range(256)], [chr(b).isdigit() and b < 128 for b in range(256)],
                   *([chr(b) in group for b in range(256)] for group in ("|\t", "!?", ".,;:'\"()-", "#$%&*@^~_=+<>/\\{}[]`"))])
FEATURES = len(_KINDS) + 4


def line_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of each line with a character, its bytes, and the bounds of each row.

    Every value is between 0 and 1: a share of the line's bytes or words, except the last
    two, which say how long its words are and how short it is.
    """
    data, offsets = text_bytes(column)
    starts, ends, bounds = cut_words(data, offsets, _LINE_BREAK)
    sizes = ends - starts
    out = np.empty((len(starts), FEATURES))
    if not len(starts):
        return out, sizes, bounds

    def inside(marks: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])
        return sums[ends] - sums[starts]

    for k, kind in enumerate(_KINDS):
        out[:, k] = inside(kind[data]) / sizes
    first, last, _ = cut_words(data, np.union1d(offsets, starts), SPACE)
    words = hash_words(data, first, last)
    line = np.searchsorted(starts, first, side="right") - 1
    n_words = np.maximum(np.bincount(line, minlength=len(starts)), 1)
    again = np.zeros(len(words))
    again[1:] = (words[1:] == words[:-1]) & (line[1:] == line[:-1])
    different = np.unique(words ^ mix(line.astype(np.uint64)), return_index=True)[1]
    out[:, -4] = np.bincount(line, again, len(starts)) / n_words
    out[:, -3] = 1 - np.bincount(line[different], minlength=len(starts)) / n_words
    out[:, -2] = np.minimum(sizes / n_words / 20, 1)
    out[:, -1] = 1 / (1 + n_words / 4)
    return out, sizes, bounds


def with_neighbours(features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Each line's features, those of the line before and after in its document, and a one."""
    before, after = np.zeros_like(features), np.zeros_like(features)
    before[1:], after[:-1] = features[:-1], features[1:]
    full = bounds[:-1][np.diff(bounds) > 0]
    before[full], after[bounds[1:][np.diff(bounds) > 0] - 1] = 0, 0
    return np.hstack([features, before, after, np.ones((len(features), 1))])


@dataclass
class LineField:
    """Weights of the line features, and of each step from state to state (bad 0, good 1)."""

    weights: np.ndarray
    steps: np.ndarray
    #: Share of good documents, the quality of a document without lines.
    prior: float

    def passes(self, inputs: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of each line given the lines up to it, and what the later lines add."""
        (bad_bad, bad_good), (good_bad, good_good) = self.steps
        own = inputs @ self.weights
        forward, backward = own.copy(), np.zeros_like(own)
        lengths = np.diff(bounds)
        order = np.argsort(-lengths, kind="stable")
        starts = bounds[:-1][order]
        longer = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
        for t in range(1, len(longer)):
            at = starts[:longer[t]] + t
            odds = forward[at - 1]
            forward[at] += np.logaddexp(odds + good_good, bad_good) - np.logaddexp(odds + good_bad, bad_bad)
        for t in range(len(longer) - 2, -1, -1):
            at = starts[:longer[t + 1]] + t
            odds = own[at + 1] + backward[at + 1]
            backward[at] = np.logaddexp(odds + good_good, good_bad) - np.logaddexp(odds + bad_good, bad_bad)
        return forward, backward

    def good_lines(self, inputs: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        forward, backward = self.passes(inputs, bounds)
        return 1 / (1 + np.exp(-np.clip(forward + backward, -50, 50)))

    def quality(self, column: pa.Array) -> np.ndarray:
        """Length-weighted mean over each row's lines."""
        features, sizes, bounds = line_features(column)
        good = self.good_lines(with_neighbours(features, bounds), bounds) if len(sizes) else np.zeros(0)
        rows = np.repeat(np.arange(len(column)), np.diff(bounds))
        length = np.bincount(rows, sizes, len(column))
        return np.where(length > 0, np.bincount(rows, good * sizes, len(column)) / np.maximum(length, 1), self.prior)


def _fit_lines(inputs: np.ndarray, bounds: np.ndarray, good: np.ndarray, prior: float) -> LineField:
    """Maximises the likelihood of the lines' labels by Adam."""
    inner = np.ones(len(good), bool)
    inner[bounds[:-1][np.diff(bounds) > 0]] = False
    here = np.flatnonzero(inner)
    pairs = np.bincount(2 * good[here - 1].astype(int) + good[here].astype(int), minlength=4)
    size = inputs.shape[1]
    values = np.zeros(size + 4)
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, STEPS + 1):
        field = LineField(values[:size], values[size:].reshape(2, 2), prior)
        forward, backward = field.passes(inputs, bounds)
        marginal = 1 / (1 + np.exp(-np.clip(forward + backward, -50, 50)))
        left, right = forward[here - 1], inputs[here] @ field.weights + backward[here]
        joint = np.stack([i * left + field.steps[i, j] + j * right for i in (0, 1) for j in (0, 1)])
        joint = np.exp(joint - joint.max(0))
        expected = (joint / joint.sum(0)).sum(1)
        slope = np.concatenate([inputs.T @ (marginal - good), expected - pairs]) / len(good) + PENALTY * values
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        values = values - RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return LineField(values[:size], values[size:].reshape(2, 2), prior)


def fit(features: np.ndarray, bounds: np.ndarray, labels: np.ndarray) -> LineField:
    """Learns line states from document labels.

    All lines start with the label of their document.  As bad documents have good lines too,
    their lines are labelled anew by each fitted field; the worst line of each stays bad.
    """
    prior = (labels.sum() + 1) / (len(labels) + 2)
    inputs = with_neighbours(features, bounds)
    rows = np.repeat(np.arange(len(labels)), np.diff(bounds))
    good = labels[rows].astype(float)
    if not len(good) or good.min() == good.max():
        odds = np.log(prior / (1 - prior))
        return LineField(np.append(np.zeros(3 * FEATURES), odds), np.zeros((2, 2)), prior)
    for _ in range(RELABELLINGS):
        field = _fit_lines(inputs, bounds, good, prior)
        chance = field.good_lines(inputs, bounds)
        worst = np.full(len(labels), np.inf)
        np.minimum.at(worst, rows, chance)
        good = np.where(labels[rows] == 1, 1.0, (chance > 0.5) & (chance > worst[rows]))
    return field


def _sample_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        features, _, bounds = line_features(batch.column("text"))
        lists = pa.ListArray.from_arrays(pa.array((bounds * FEATURES).astype(np.int32)),
                                         pa.array(features.ravel().astype(np.float32)))
        yield pa.RecordBatch.from_arrays([batch.column("label"), lists], ["label", "features"])


def _scorer(field: LineField) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(field.quality(batch.column("text")))], ["doc_id", "score"])
    return score


def train(documents: DataFrame, labels: DataFrame, usable: Column) -> LineField:
    """Fits the field on at most TRAINING_DOCUMENTS labelled documents whose id is ``usable``."""
    sample = labelled_sample(documents, labels, "quality", usable, TRAINING_DOCUMENTS)
    sample = sample.mapInArrow(_sample_lines, "label int, features array<float>").toArrow().combine_chunks()
    if not sample.num_rows:
        return fit(np.empty((0, FEATURES)), np.zeros(1, np.int64), np.empty(0))
    lists = sample["features"].combine_chunks()
    bounds = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy() // FEATURES)])
    return fit(lists.flatten().to_numpy().reshape(-1, FEATURES).astype(float), bounds, sample["label"].to_numpy())


def quality_scores(documents: DataFrame, field: LineField) -> DataFrame:
    """``doc_id``, ``score`` from 0 to 1 and ``predicted`` (1 from GOOD_FROM) of each row.

    A null text, or one without any line, gets the share of good training documents.  Rows
    without an id and repeated rows are scored like any other.
    """
    return (documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
            .mapInArrow(_scorer(field), "doc_id bigint, score double")
            .withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int")))


def good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows, with all their columns, that a field fitted on the labelled ones takes for good."""
    field = train(documents, labels, F.lit(True))
    return keep_rows(documents, lambda column: field.quality(column) >= GOOD_FROM)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores the documents table, with a quarter of the ids held out of training by checksum."""
    documents, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    scores = quality_scores(documents, train(documents, labels, ~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")
