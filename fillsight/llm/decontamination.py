"""Benchmark decontamination: BM25 search of test items with passages of the documents.

Test items are cut into sections and indexed; every passage of every document is a query.  A
section's score is its share of the BM25 score that it gives itself, so one threshold fits
sections of any length.  Upper bounds decide, as in block-max WAND, what is scored at all:
first the sum of each word's best weight over the whole index drops nearly all passages, then
the sum of its best weights per block of sections drops blocks.  Neither bound can lose a
section at or above the threshold.  The bounds are applied to whole batches of passages.

Words end at white space and punctuation.  In scripts that write no spaces, each two adjacent
characters stand for a word.

A retrieved item contaminates a document if the document holds enough of the word pairs of
both its question and its answer.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fillsight.llm.words import PUNCTUATION, SPACE, cut_words, hash_words, keep_rows, mix, slices, text_bytes

PASSAGE_WORDS, PASSAGE_STEP = 128, 64
#: A section is no longer than the overlap of two passages, so that one passage holds it all.
SECTION_WORDS = PASSAGE_WORDS - PASSAGE_STEP
THRESHOLD = 0.5
OVERLAP = 0.5
BLOCK_SECTIONS = 16
K1, B = 1.2, 0.75
#: Test items are searched in groups of about this size, so that an index fits any executor.
INDEX_BYTES = 16 << 20

_SEPARATORS = PUNCTUATION | SPACE
_LAST_SENTENCE = re.compile(r"(?:(?<=[.!?])\s+|(?<=[。！？])\s*)(?=[^\s.!?。！？][^.!?。！？]*[.!?。！？]*\s*$)")


def _leading_bytes(*ranges: tuple[int, int]) -> np.ndarray:
    """Whether a character is in the ranges of code points, by the first two of its three UTF-8 bytes."""
    table = np.zeros(1 << 16, bool)
    for first, last in ranges:
        for code in range(first, last, 64):
            table[int.from_bytes(chr(code).encode()[:2], "big")] = True
    return table


#: General, ideographic and full-width punctuation.
_WIDE_PUNCTUATION = _leading_bytes((0x2000, 0x2040), (0x3000, 0x3040), (0xFF00, 0xFF10))
#: Thai and Lao, Myanmar, Khmer, kana, and Chinese characters.
_UNSPACED = _leading_bytes((0x0E00, 0x0F00), (0x1000, 0x10A0), (0x1780, 0x1800), (0x3040, 0x3100), (0x3400, 0xA000))


def row_terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the column, and for each row the index of its first word."""
    data, offsets = text_bytes(column)
    wide = np.flatnonzero(data >= 0xE0)
    wide = wide[data[wide] < 0xF0]
    leading = data[wide].astype(np.int64) << 8 | data[wide + 1]
    characters = wide[_UNSPACED[leading]]
    blank = np.concatenate([wide[_WIDE_PUNCTUATION[leading]], characters])
    if not len(blank):
        starts, ends, bounds = cut_words(data, offsets, _SEPARATORS)
        return hash_words(data, starts, ends), bounds
    spaced = data.copy()
    spaced[(blank[:, None] + np.arange(3)).ravel()] = 0x20
    starts, ends, _ = cut_words(spaced, offsets, _SEPARATORS)
    # A character meets the next one if nothing, not even the end of a row, lies between; one that meets none stands alone.
    meets = np.zeros(len(characters) + 1, bool)
    meets[1:-1] = (np.diff(characters) == 3) & ~np.isin(characters[1:], offsets)
    used = meets[1:] | ~meets[:-1]
    starts = np.concatenate([starts, characters[used]])
    ends = np.concatenate([ends, characters[used] + np.where(meets[1:], 6, 3)[used]])
    order = np.argsort(starts, kind="stable")
    return hash_words(data, starts[order], ends[order]), np.searchsorted(starts[order], offsets)


def question_and_answer(text: str) -> tuple[str, str]:
    """The item without its last sentence, and that sentence; a single sentence is halved."""
    parts = _LAST_SENTENCE.split(text.strip(), maxsplit=1)
    if len(parts) == 2:
        return parts[0], parts[1]
    words = text.split()
    if len(words) == 1:
        return text[:len(text) // 2], text[len(text) // 2:]
    return " ".join(words[:len(words) // 2]), " ".join(words[len(words) // 2:])


def word_pairs(words: np.ndarray) -> np.ndarray:
    """Different pairs of adjacent words; a single word stands for itself."""
    return np.unique(words if len(words) < 2 else mix(words[:-1]) + words[1:])


def _expand(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions of the given ranges, and which range each belongs to."""
    sizes = ends - starts
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(starts, sizes), owner


@dataclass
class SectionIndex:
    """Postings of each word by section and by block; word ``i`` owns ``bounds[i]`` to ``bounds[i + 1]``."""

    items: np.ndarray
    parts: list[tuple[np.ndarray, np.ndarray]]
    section_item: np.ndarray
    words: np.ndarray
    best: np.ndarray
    bounds: np.ndarray
    sections: np.ndarray
    weights: np.ndarray
    block_bounds: np.ndarray
    blocks: np.ndarray
    block_best: np.ndarray

    def search(self, passages: np.ndarray, words: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Passage, section and score of all that reach the threshold.

        ``passages`` and ``words`` (indexes into the vocabulary) list each word of a passage once.
        """
        at, owner = _expand(self.block_bounds[words], self.block_bounds[words + 1])
        n_blocks = int(self.blocks.max(initial=0)) + 1
        keys, inverse = np.unique(passages[owner] * n_blocks + self.blocks[at], return_inverse=True)
        keys = keys[np.bincount(inverse, self.block_best[at], len(keys)) >= threshold]
        at, owner = _expand(self.bounds[words], self.bounds[words + 1])
        open_block = np.isin(passages[owner] * n_blocks + self.sections[at] // BLOCK_SECTIONS, keys)
        at, owner = at[open_block], owner[open_block]
        n = len(self.section_item)
        keys, inverse = np.unique(passages[owner] * n + self.sections[at], return_inverse=True)
        scores = np.bincount(inverse, self.weights[at], len(keys))
        found = scores >= threshold
        return keys[found] // n, keys[found] % n, scores[found]


def build_index(items: np.ndarray, texts: list[str], frequency: dict[int, int], n_sections: int, mean_words: float) -> SectionIndex:
    """Indexes test items, given each word's number of sections and totals over all items."""
    hashed, bounds = row_terms(pa.array(texts, pa.string()))
    questions = np.diff(row_terms(pa.array([question_and_answer(text)[0] for text in texts], pa.string()))[1])
    # The pair where the question meets the answer belongs to both, so an answer may be one word.
    parts = [(word_pairs(hashed[start:min(start + size + 1, end)]), word_pairs(hashed[max(start + size - 1, start):end]))
             for start, end, size in zip(bounds, bounds[1:], questions)]
    sections, section_item = [], []
    for item, (start, end) in enumerate(zip(bounds, bounds[1:])):
        for at in range(start, end, SECTION_WORDS):
            sections.append(hashed[at:min(at + SECTION_WORDS, end)])
            section_item.append(item)
    if not sections:
        sections, section_item = [np.zeros(1, np.uint64)], [0]
    words, section, weight = [], [], []
    for number, own in enumerate(sections):
        different, times = np.unique(own, return_counts=True)
        seen = np.array([frequency.get(word, 1) for word in different.view(np.int64).tolist()])
        score = np.log(1 + (n_sections - seen + 0.5) / (seen + 0.5)) * times * (K1 + 1) / (
            times + K1 * (1 - B + B * len(own) / mean_words))
        words.append(different)
        section.append(np.full(len(different), number))
        weight.append(score / score.sum())
    word, section, weight = map(np.concatenate, (words, section, weight))
    order = np.lexsort((section, word))
    word, section, weight = word[order], section[order], weight[order]
    first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
    block = section // BLOCK_SECTIONS
    block_first = np.flatnonzero(np.concatenate([[True], (word[1:] != word[:-1]) | (block[1:] != block[:-1])]))
    return SectionIndex(
        items, parts, np.array(section_item), word[first], np.maximum.reduceat(weight, first),
        np.append(first, len(word)), section, weight,
        np.searchsorted(block_first, np.append(first, len(word))), block[block_first], np.maximum.reduceat(weight, block_first))


def _passages(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first word and end of each passage; together they cover every row."""
    sizes = np.diff(bounds)
    counts = np.where(sizes > 0, np.maximum(-(-(sizes - PASSAGE_STEP) // PASSAGE_STEP), 1), 0)
    row = np.repeat(np.arange(len(sizes)), counts)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    first = bounds[:-1][row] + nth * PASSAGE_STEP
    return row, first, np.minimum(first + PASSAGE_WORDS, bounds[1:][row])


def matches(index: SectionIndex, column: pa.Array) -> Iterator[tuple[int, int, float, float, float]]:
    """Row, item, best score, and shares of the question's and answer's word pairs in the row."""
    words, bounds = row_terms(column)
    at = np.minimum(np.searchsorted(index.words, words), len(index.words) - 1)
    known = index.words[at] == words
    sums = np.concatenate([[0], np.cumsum(np.where(known, index.best[at], 0))])
    row, first, end = _passages(bounds)
    able = sums[end] - sums[first] >= THRESHOLD
    row, first, end = row[able], first[able], end[able]
    place, passage = _expand(first, end)
    place, passage = place[known[place]], passage[known[place]]
    pairs = np.unique(passage * len(index.words) + at[place])
    passage, word = pairs // len(index.words), pairs % len(index.words)
    able = np.bincount(passage, index.best[word], len(row)) >= THRESHOLD
    passage, word = passage[able[passage]], word[able[passage]]
    found: dict[tuple[int, int], float] = {}
    for where, section, score in zip(*index.search(passage, word, THRESHOLD)):
        key = int(row[where]), int(index.section_item[section])
        found[key] = max(found.get(key, 0.0), float(score))
    own_row, own = -1, np.empty(0, np.uint64)
    for (where, item), score in sorted(found.items()):
        if where != own_row:
            own_row, own = where, word_pairs(words[bounds[where]:bounds[where + 1]])
        question, answer = (float(np.isin(part, own).mean()) if len(part) else 1.0 for part in index.parts[item])
        yield where, item, score, question, answer


def _searcher(index: SectionIndex) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids = batch.column("doc_id")
            rows = [(ids[row].as_py(), int(index.items[item]), *values) for row, item, *values in matches(index, batch.column("text"))
                    if min(values[1:]) >= OVERLAP]
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(column), kind) for column, kind in zip(columns, [pa.int64()] * 2 + [pa.float64()] * 3)],
                ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])
    return search


def _section_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words, bounds = row_terms(batch.column("text"))
        parts = [words[at:min(at + SECTION_WORDS, end)] for start, end in zip(bounds, bounds[1:])
                 for at in range(start, end, SECTION_WORDS)]
        different = [np.unique(part) for part in parts]
        sizes = pa.array(map(len, parts), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [sizes, pa.array([own.view(np.int64) for own in different], pa.list_(pa.int64()))], ["size", "words"])


def benchmark_indexes(benchmark: DataFrame) -> Iterator[SectionIndex]:
    """Indexes of all test items, one for each group of about INDEX_BYTES of text.

    Word frequencies and the mean section length are taken over all items.
    """
    items = benchmark.select(F.col("item_id").cast("bigint").alias("item_id"), "text").where(
        "item_id IS NOT NULL AND text IS NOT NULL").distinct()
    sections = items.select("text").mapInArrow(_section_words, "size bigint, words array<bigint>")
    totals = sections.agg(F.count("*").alias("n"), F.avg("size").alias("mean")).first()
    frequency = sections.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    n_groups = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // INDEX_BYTES
    for group in range(n_groups):
        own = items.where(F.pmod(F.xxhash64("item_id"), F.lit(n_groups)) == group)
        own_words = own.select("text").mapInArrow(_section_words, "size bigint, words array<bigint>").select(
            F.explode("words").alias("word")).distinct()
        counts = frequency.join(own_words, "word", "left_semi").toArrow()
        table = own.orderBy("item_id", "text").toArrow()
        yield build_index(table["item_id"].to_numpy(), table["text"].to_pylist(),
                          dict(zip(counts["word"].to_pylist(), counts["n"].to_pylist())), totals["n"], totals["mean"] or 1.0)


def contaminated_documents(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and test item that it holds.

    Columns: ``doc_id``, ``item_id``, ``score`` (the best share of a section's own BM25
    score), ``question_overlap`` and ``answer_overlap``.  Empty or null texts and items match
    nothing, items without an id are left out, and repeated rows match as often as they occur.
    """
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return reduce(DataFrame.union, (texts.mapInArrow(
        _searcher(index), "doc_id bigint, item_id bigint, score double, question_overlap double, answer_overlap double")
        for index in benchmark_indexes(benchmark)))


def uncontaminated_documents(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows, with all their columns, that hold no test item."""
    def without(index: SectionIndex) -> Callable[[pa.Array], np.ndarray]:
        def keep(column: pa.Array) -> np.ndarray:
            clean = np.ones(len(column), bool)
            clean[[row for row, _, _, *overlaps in matches(index, column) if min(overlaps) >= OVERLAP]] = False
            return clean
        return keep
    for index in benchmark_indexes(benchmark):
        documents = keep_rows(documents, without(index))
    return documents


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test items of the benchmark table found in the documents table."""
    return contaminated_documents(*(spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark")))
