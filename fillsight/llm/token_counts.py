"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton lists every vocabulary piece that ends at each character, and a
dynamic programme keeps the best score and its number of pieces for each prefix.  Ties go to
the piece that starts first, and characters without a piece of their own cost the lowest
score less ten, as in the ``Unigram`` model of the ``tokenizers`` library.

A piece holds spaces only at its start, so texts fall apart into independent stretches, and
each different stretch is computed once.

A vocabulary made for byte-pair merges has merge ranks as scores.  Read as a unigram model it
needs about 14 % more tokens than its own tokenizer, so these counts do not budget that one.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fillsight.llm.words import slices

SPACE = "\u2581"
UNKNOWN_PENALTY = 10.0
#: Counts that a worker process keeps for later batches and tasks.
KNOWN_STRETCHES = 1_000_000


class PieceCounter:
    """Counts the pieces of the best segmentation of texts."""

    def __init__(self, pieces: list[tuple[str, float]], byte_fallback: bool):
        self._automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            if piece and piece not in self._automaton:
                self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()
        self._single = {piece for piece, _ in pieces if len(piece) == 1}
        self._unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        self._byte_fallback = byte_fallback
        self.known: dict[str, int] = {}
        if any(SPACE in piece.lstrip(SPACE) for piece, _ in pieces):
            raise ValueError("a piece has a space after another character")
        joined = {c for piece, _ in pieces if len(piece) > 1 for c in piece}
        # A line break that no longer piece holds is a stretch of its own.
        alone = "" if "\n" in joined else "\n"
        self._stretch = re.compile(f"{alone}|{SPACE}*[^{SPACE}{alone}]+|{SPACE}+" if alone else
                                   f"{SPACE}*[^{SPACE}]+|{SPACE}+")

    def stretches(self, text: str) -> list[str]:
        """The text as pieces see it, cut where no piece can cross."""
        return self._stretch.findall(SPACE + text.replace(" ", SPACE)) if text else []

    def count_all(self, stretches: Iterable[str]) -> dict[str, int]:
        """The count of each stretch.

        Those whose characters are all pieces run as one text: nothing matches across the
        line breaks between them, where score and count start again from zero.
        """
        counts, joined = {}, []
        for stretch in stretches:
            if "\n" not in stretch and self._single.issuperset(stretch):
                joined.append(stretch)
            else:
                counts[stretch] = self.count(stretch)
        text = "\n".join(joined)
        best, pieces, done = [0.0] * (len(text) + 1), [0] * (len(text) + 1), 0
        for at, (length, value) in self._automaton.iter(text):
            end = at + 1
            start = end - length
            score = best[start] + value
            if end != done or score > best[end]:
                best[end], pieces[end], done = score, pieces[start] + 1, end
        end = -1
        for stretch in joined:
            end += len(stretch) + 1
            counts[stretch] = pieces[end]
        return counts

    def count(self, stretch: str) -> int:
        """The count of one stretch, which may have characters without a piece."""
        size = len(stretch)
        best, pieces, last_unknown = [0.0] + [None] * size, [0] * (size + 1), [False] * (size + 1)
        unknown, fallback = self._unknown, self._byte_fallback

        def single(end: int) -> None:
            score = best[end - 1] + unknown
            if best[end] is None or score > best[end]:
                best[end] = score
                more = len(stretch[end - 1].encode()) if fallback else int(not last_unknown[end - 1])
                pieces[end], last_unknown[end] = pieces[end - 1] + more, True

        done = 0
        has_single = True
        for at, (length, value) in self._automaton.iter(stretch):
            end = at + 1
            if end != done:
                if not has_single:
                    single(done)
                for missing in range(done + 1, end):
                    single(missing)
                done, has_single = end, False
            has_single |= length == 1
            score = best[end - length] + value
            if best[end] is None or score > best[end]:
                best[end], pieces[end], last_unknown[end] = score, pieces[end - length] + 1, False
        if not has_single:
            single(done)
        for missing in range(done + 1, size + 1):
            single(missing)
        return pieces[size]


@lru_cache(maxsize=2)
def _counter(model_file: str) -> PieceCounter:
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    usable = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return PieceCounter([(model.id_to_piece(i), model.get_score(i)) for i in usable], any(map(model.is_byte, ids)))


def token_counts(documents: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, ``n_chars`` and ``n_tokens`` of each row; a null or empty text has no tokens.

    ``model_file`` is a sentencepiece file on every executor, whose pieces and scores are
    used as a unigram vocabulary.  Repeated rows and rows without an id are counted alike.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model_file)
        for batch in slices(batches):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            cut = [counter.stretches(text) for text in texts]
            known = counter.known
            known.update(counter.count_all(set(chain.from_iterable(cut)).difference(known)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(len, texts), pa.int64()),
                 pa.array((sum(map(known.__getitem__, own)) for own in cut), pa.int64())],
                ["doc_id", "n_chars", "n_tokens"])
            if len(known) > KNOWN_STRETCHES:
                known.clear()

    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        count, "doc_id bigint, n_chars bigint, n_tokens bigint")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of the documents table, with the vocabulary file in TOKENIZER_DIR."""
    return token_counts(spark.read.parquet(f"{data_dir}/documents.parquet"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
