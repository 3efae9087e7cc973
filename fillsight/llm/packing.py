"""Packing of tokenised documents into training sequences of balanced attention cost.

A piece of n tokens costs ``n + n * n / QUADRATIC_TOKENS``: a linear part for the dense
layers and a quadratic one for attention.  Pieces go in descending length to the sequence
with the lowest cost so far among those with room; a piece that fits nowhere is cut.

Each task packs its own rows in blocks of bounded size, so nothing is shuffled and a lost
task is repeated alone.  A block's tokens fill its sequences exactly: all have full length
but a few, whose lengths are the powers of two that add up to the remainder.
"""

from __future__ import annotations

import base64
import heapq
import json
import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fillsight.llm.words import SPACE, hash_words, slices, text_bytes

SEQUENCE_TOKENS = 2048
QUADRATIC_TOKENS = 2048
BLOCK_TOKENS = 4 << 20
#: Text encoded at once; a part that repeats within it is encoded once.
SLICE_BYTES = 8 << 20
#: The id appended to every document.
END_OF_DOCUMENT = 1
#: How the vocabulary's tokenizer cuts text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space outside ASCII, where texts may not be cut at bytes.
_WIDE_SPACE = re.compile("[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
_AS_IT_IS = np.arange(256, dtype=np.uint8)

PIECES = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")


@lru_cache(maxsize=2)
def _encoding(rank_file: str):
    """The tokenizer, the number of bytes of each of its tokens, and the tokens added to its vocabulary.

    Added tokens, such as a document separator, are single ids wherever a text holds them.
    """
    import tiktoken
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    added = {}
    settings = os.path.splitext(rank_file)[0] + ".json"
    if os.path.exists(settings):
        with open(settings, "rb") as file:
            added = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
    lengths = {token.encode(): i for token, i in added.items()} | ranks
    sizes = np.zeros(max(lengths.values()) + 1, np.int64)
    sizes[list(lengths.values())] = list(map(len, lengths))
    encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=added)
    return encoding, sizes, [token.encode() for token in added]


def _encode_parts(parts: list[bytes], plain: np.ndarray, rank_file: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of all parts in one array, with the place and number of each part's ids.

    Plain parts start with at most one space, do not end in white space and hold no added
    token, so a line break keeps them apart and they are encoded as one text.
    """
    encoding, token_bytes, _ = _encoding(rank_file)
    joined = [part for part, alone in zip(parts, plain) if alone]
    ids = np.array(encoding.encode_to_numpy(b"\n".join(joined).decode(), disallowed_special=()), np.uint32)
    begins = np.cumsum(token_bytes[ids]) - token_bytes[ids]
    sizes = np.fromiter(map(len, joined), np.int64, len(joined))
    first = np.cumsum(sizes + 1) - sizes - 1
    at, count = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64)
    at[plain] = np.searchsorted(begins, first)
    count[plain] = np.searchsorted(begins, first + sizes) - at[plain]
    others = [encoding.encode(parts[i].decode(), allowed_special="all") for i in np.flatnonzero(~plain)]
    count[~plain] = np.fromiter(map(len, others), np.int64, len(others))
    at[~plain] = len(ids) + np.cumsum(count[~plain]) - count[~plain]
    return np.concatenate([ids, *(np.array(own, np.uint32) for own in others)]), at, count


def token_ids(column: pa.Array, rank_file: str) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all rows and the bounds of each row, without the closing id.

    No token spans the start of a white-space run, nor the end of a run that is one line
    break, so the text is cut there and each different part is encoded once.
    """
    data, offsets = text_bytes(column)
    n = len(data)
    if not n:
        return np.empty(0, np.uint32), offsets
    space = SPACE[data]
    starts = np.zeros(n + 1, bool)
    starts[1:n] = space[1:] & ~space[:-1]
    starts[2:n] |= ~space[2:] & (data[1:-1] == 10) & ~space[:-2]
    starts[offsets] = True
    starts = np.flatnonzero(starts[:n])
    bounds = np.searchsorted(starts, offsets)
    ends = np.append(starts[1:], n)
    _, first, part = np.unique(hash_words(data, starts, ends, _AS_IT_IS), return_index=True, return_inverse=True)
    raw = data.tobytes()
    begin, end = starts[first], ends[first]
    plain = ~space[end - 1] & (~space[begin] | (data[begin] == 32) & ~space[np.minimum(begin + 1, n - 1)])
    parts = [raw[i:j] for i, j in zip(begin.tolist(), end.tolist())]
    for token in _encoding(rank_file)[2]:
        if token in raw:
            plain &= np.fromiter((token not in own for own in parts), bool, len(parts))
    pool, at, count = _encode_parts(parts, plain, rank_file)
    own = count[part]
    ends = np.cumsum(own)
    ids = pool[np.arange(ends[-1]) + np.repeat(at[part] - (ends - own), own)]
    bounds = np.concatenate([[0], ends])[bounds]
    if _WIDE_SPACE.search(raw.decode()):
        rows = np.split(ids, bounds[1:-1])
        for row, text in enumerate(column.to_pylist()):
            if text and _WIDE_SPACE.search(text):
                rows[row] = np.array(_encoding(rank_file)[0].encode(text, allowed_special="all"), np.uint32)
        ids, bounds = np.concatenate(rows), np.cumsum([0, *map(len, rows)])
    return ids, bounds


def pack(lengths: np.ndarray, sequence_tokens: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Places documents of these lengths: (document, start, length, sequence, offset) of each piece."""
    total = int(lengths.sum())
    short = total % sequence_tokens
    room = [sequence_tokens] * (total // sequence_tokens) + [1 << b for b in range(short.bit_length()) if short >> b & 1]
    used = [0] * len(room)
    pieces = []
    waiting = []
    for document, length in enumerate(lengths.tolist()):
        waiting += [(-min(sequence_tokens, length - start), document, start) for start in range(0, length, sequence_tokens)]
    heapq.heapify(waiting)
    costs = np.zeros(len(room))
    free = np.array(room, np.int64)
    while waiting:
        length, document, start = heapq.heappop(waiting)
        length = -length
        fits = np.flatnonzero(free >= length)
        if len(fits):
            to = int(fits[np.argmin(costs[fits])])
        else:
            to = int(np.argmax(free))
            heapq.heappush(waiting, (int(free[to]) - length, document, start + int(free[to])))
            length = int(free[to])
        pieces.append((document, start, length, to, used[to]))
        used[to] += length
        free[to] -= length
        costs[to] += length + length * length / QUADRATIC_TOKENS
    return pieces


def _packed(ids: list, tokens: list[np.ndarray], first_sequence: int) -> tuple[pa.RecordBatch, int]:
    lengths = np.array([len(own) for own in tokens], np.int64)
    document, start, length, sequence, offset = np.array(pack(lengths), np.int64).T
    sums = [zlib.crc32(tokens[d][s:s + n].astype("<u4").tobytes()) for d, s, n in zip(document, start, length)]
    columns = [pa.array([ids[d] for d in document], pa.int64()), start, length, np.array(sums, np.int64),
               lengths[document], first_sequence + sequence, offset]
    names = [field.split()[0] for field in PIECES.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(column) for column in columns], names), int(sequence.max()) + 1


def _packer(rank_file: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 40
        ids, tokens, size = [], [], 0
        for batch in slices(batches, SLICE_BYTES):
            own, bounds = token_ids(batch.column("text"), rank_file)
            own = np.insert(own, bounds[1:], END_OF_DOCUMENT).astype(np.uint32)
            bounds = bounds + np.arange(len(bounds))
            ids += batch.column("doc_id").to_pylist()
            tokens += np.split(own, bounds[1:-1])
            size += len(own)
            if size >= BLOCK_TOKENS:
                rows, sequences = _packed(ids, tokens, sequence)
                yield rows
                sequence += sequences
                ids, tokens, size = [], [], 0
        if ids:
            yield _packed(ids, tokens, sequence)[0]
    return packed


def packed_sequences(documents: DataFrame, rank_file: str) -> DataFrame:
    """One row per piece of a document, with its place in a sequence of at most 2048 tokens.

    ``start`` and ``length`` are the piece's place among its document's ``doc_tokens`` ids,
    ``ids_crc32`` is the checksum of its ids as little-endian 32-bit integers, and
    ``sequence_id`` and ``offset`` say where it goes.  Each id of each document is in exactly
    one piece.  A null or empty text consists of the closing id alone.  Repeated rows are
    packed as often as they occur, and a row without an id gives pieces without one.
    ``rank_file`` lists the vocabulary's tokens by rank and must exist on every executor, as
    must the JSON file of the same name beside it if the vocabulary has added tokens.
    """
    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(_packer(rank_file), PIECES)


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packs the documents table with the byte-level vocabulary in TOKENIZER_DIR."""
    return packed_sequences(spark.read.parquet(f"{data_dir}/documents.parquet"),
                            os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
