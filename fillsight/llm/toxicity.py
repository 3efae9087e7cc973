"""Toxicity scores from a factorization machine over hashed terms.

A term is a word, its stem, or, in scripts that write no spaces, a short sequence of characters,
together with how often it occurs at least, so that one chance occurrence and a habit are
different terms.  The machine adds a weight for each term and,
for each pair of terms in a document, the product of their factor vectors: an insult weighs
more next to the mention of a group than alone, which no sum of single weights expresses.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fillsight.llm.labelled import labelled_sample
from fillsight.llm.words import PUNCTUATION, SPACE, cut_words, hash_words, keep_rows, slices, text_bytes

TRAINING_DOCUMENTS = 12_000
HASH_BITS = 26
STEM_BYTES = 6
#: Characters from this first byte on take three bytes or more: Chinese, Japanese, Thai and others without spaces.
UNSPACED_FROM = 0xE0
#: A term for each of these numbers of occurrences that a stem reaches.
LEVELS = (1, 2, 4, 8)
#: The machine keeps at most so many terms: those that tell most about the label.
TERMS, FACTORS = 2_000, 8
TOXIC_FROM = 0.7


def hashed_terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and term of everything that occurs in the column, sorted by row, each pair once."""
    data, offsets = text_bytes(column)
    starts, ends, bounds = cut_words(data, offsets, PUNCTUATION | SPACE)
    long = np.flatnonzero(ends - starts > STEM_BYTES)
    inside = np.flatnonzero(data >= UNSPACED_FROM)
    word = np.searchsorted(starts, inside, "right") - 1
    full = (inside > starts[word]) & (inside + STEM_BYTES <= ends[word]) if len(starts) else np.empty(0, bool)
    inside, word = inside[full], word[full]
    hashes = np.concatenate([hash_words(data, starts, np.minimum(ends, starts + STEM_BYTES)), hash_words(data, starts[long], ends[long]),
                             hash_words(data, inside, inside + STEM_BYTES)])
    rows = np.repeat(np.arange(len(column)), np.diff(bounds))[np.concatenate([np.arange(len(starts)), long, word])]
    stems = hashes >> np.uint64(64 - HASH_BITS + 2)
    pairs, times = np.unique((rows << HASH_BITS) + (stems.astype(np.int64) << 2), return_counts=True)
    found = [pairs[times >= least] + level for level, least in enumerate(LEVELS)]
    pairs = np.sort(np.concatenate(found))
    return pairs >> HASH_BITS, pairs & ((1 << HASH_BITS) - 1)


#: How much more a missed toxic document counts in training than a false alarm.
TOXIC_WEIGHT = 8.0


@dataclass
class FactorizationMachine:
    """Weights of the chosen terms, sorted by term."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def text_scores(self, column: pa.Array) -> np.ndarray:
        return self.scores(*hashed_terms(column), len(column))

    def scores(self, rows: np.ndarray, terms: np.ndarray, n_rows: int) -> np.ndarray:
        """Probability that each of ``n_rows`` rows is toxic; without known terms, the bias decides."""
        known = np.isin(terms, self.terms)
        rows, at = rows[known], np.searchsorted(self.terms, terms[known])
        return 1 / (1 + np.exp(-_margins(rows, at, n_rows, self.bias, self.weights, self.factors)[0]))


def _margins(rows, at, n_rows, bias, weights, factors) -> tuple[np.ndarray, np.ndarray]:
    own = factors[at]
    sums = np.stack([np.bincount(rows, own[:, k], n_rows) for k in range(factors.shape[1])], axis=1)
    squares = np.bincount(rows, (own ** 2).sum(1), n_rows)
    linear = np.bincount(rows, weights[at], n_rows)
    return np.clip(bias + linear + ((sums ** 2).sum(1) - squares) / 2, -30, 30), sums


def telling_terms(rows: np.ndarray, terms: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Up to TERMS terms whose presence depends on the label more than chance explains."""
    known, at = np.unique(terms, return_inverse=True)
    toxic = np.bincount(at, labels[rows], len(known))
    seen = np.bincount(at, minlength=len(known)).astype(float)
    n, positive = len(labels), labels.sum()
    expected = seen * positive / n
    spread = expected * (1 - positive / n) * (1 - seen / n) + 0.5
    strength = (np.abs(toxic - expected) - 0.5) ** 2 / spread
    # Chance seldom brings any of m terms without bearing beyond this.
    best = np.argsort(-strength, kind="stable")[:TERMS]
    return np.sort(known[best[strength[best] > 1.4 * np.log(len(known) + 1)]])


def fit(rows: np.ndarray, terms: np.ndarray, labels: np.ndarray, steps: int = 400, rate: float = 0.05,
        penalty: float = 2e-4) -> FactorizationMachine:
    """Minimises the logistic loss over the telling terms by Adam; rows are numbered from 0."""
    if not len(labels) or labels.min() == labels.max():
        share = (labels.sum() + 0.5) / (len(labels) + 1)
        return FactorizationMachine(np.empty(0, np.int64), float(np.log(share / (1 - share))), np.zeros(0), np.zeros((0, FACTORS)))
    chosen = telling_terms(rows, terms, labels)
    at = np.searchsorted(chosen, terms)
    known = np.isin(terms, chosen)
    rows, at, n = rows[known], at[known], len(labels)
    weight = np.where(labels == 1, TOXIC_WEIGHT, 1.0)
    start = np.random.default_rng(7).normal(0, 0.01, (len(chosen), FACTORS))
    values = np.concatenate([[np.log(labels.mean() / (1 - labels.mean()))], np.zeros(len(chosen)), start.ravel()])
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        bias, weights, factors = values[0], values[1:len(chosen) + 1], values[len(chosen) + 1:].reshape(len(chosen), FACTORS)
        margins, sums = _margins(rows, at, n, bias, weights, factors)
        error = (1 / (1 + np.exp(-margins)) - labels) * weight / n
        each = error[rows]
        pull = each[:, None] * (sums[rows] - factors[at])
        slope = np.concatenate([[error.sum()], np.bincount(at, each, len(chosen)) + penalty * weights, (np.stack(
            [np.bincount(at, pull[:, k], len(chosen)) for k in range(FACTORS)], axis=1) + penalty * factors).ravel()])
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        values = values - rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return FactorizationMachine(chosen, float(values[0]), values[1:len(chosen) + 1], values[len(chosen) + 1:].reshape(len(chosen), FACTORS))


def _sample_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        rows, terms = hashed_terms(batch.column("text"))
        ends = np.searchsorted(rows, np.arange(batch.num_rows + 1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays([batch.column("label"), pa.ListArray.from_arrays(
            pa.array(ends), pa.array(terms.astype(np.int32)))], ["label", "terms"])


def _scorer(machine: FactorizationMachine) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(machine.text_scores(batch.column("text")))], ["doc_id", "score"])
    return score


def train(documents: DataFrame, labels: DataFrame, usable: Column) -> FactorizationMachine:
    """Fits the machine on at most TRAINING_DOCUMENTS labelled documents whose id is ``usable``."""
    sample = labelled_sample(documents, labels, "toxic", usable, TRAINING_DOCUMENTS)
    sample = sample.mapInArrow(_sample_terms, "label int, terms array<int>").toArrow().combine_chunks()
    if not sample.num_rows:
        return fit(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
    terms = sample["terms"].combine_chunks()
    rows = np.repeat(np.arange(sample.num_rows), terms.value_lengths().to_numpy())
    return fit(rows, terms.flatten().to_numpy().astype(np.int64), sample["label"].to_numpy().astype(float))


def toxicity_scores(documents: DataFrame, machine: FactorizationMachine) -> DataFrame:
    """``doc_id``, ``score`` from 0 to 1 and ``predicted`` (1 from TOXIC_FROM) of each row.

    A null or empty text gets the score that the bias alone gives.  Rows without an id and
    repeated rows are scored like any other.
    """
    return (documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
            .mapInArrow(_scorer(machine), "doc_id bigint, score double")
            .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int")))


def clean_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows, with all their columns, that a machine fitted on the labelled ones doesn't take for toxic."""
    machine = train(documents, labels, F.lit(True))
    return keep_rows(documents, lambda column: machine.text_scores(column) < TOXIC_FROM)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores the documents table, with a third of the ids held out of training by checksum."""
    documents, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    scores = toxicity_scores(documents, train(documents, labels, ~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")
