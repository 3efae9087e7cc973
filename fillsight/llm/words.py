"""Words of whole text columns as numpy arrays, for operators that read every word.

An Arrow column is cut into words by a table of 256 byte classes and each word becomes a
64-bit hash, without a Python object per word.  White space and A-Z are single bytes in
UTF-8 and never part of a longer character, so cutting and folding bytes is the same as
cutting and folding text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

SLICE_BYTES = 2 << 20
_CHUNK = 1 << 18
_LONG_WORD = 64
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

_bytes = np.arange(256, dtype=np.uint8)
#: White space that separates words: U+0020 and U+0009 to U+000D.
SPACE = (_bytes == 0x20) | ((_bytes >= 0x09) & (_bytes <= 0x0D))
#: All ASCII characters except letters and digits.
PUNCTUATION = (_bytes < 0x80) & ~np.array([chr(b).isalnum() for b in range(256)])
#: Lower-cases A-Z and leaves every other byte as it is.
FOLD = np.where((_bytes >= 0x41) & (_bytes <= 0x5A), _bytes + 0x20, _bytes).astype(np.uint8)


def slices(batches: Iterator[pa.RecordBatch], size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text, so that arrays stay small."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the offset of each row in them; a null is an empty text."""
    column = pc.fill_null(column, "").cast(pa.large_binary())
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or offsets[-1] == offsets[0]:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def cut_words(data: np.ndarray, offsets: np.ndarray,
              separators: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word in ``data``, and for each row the index of its first word."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~separators[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | first))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | first))
    return starts, ends, np.searchsorted(starts, offsets)


@lru_cache(maxsize=8)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    tables = []
    for base in (_BASE, _INVERSE):
        table = np.full(size, base, np.uint64)
        table[0] = 1
        tables.append(np.multiply.accumulate(table))
    return tables[0], tables[1]


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly, so that any part of them can serve as a hash."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
               fold: np.ndarray = FOLD) -> np.ndarray:
    """A 64-bit hash of each word: the same word has the same hash in every process."""
    out = np.empty(len(starts), np.uint64)
    if not len(starts):
        return out
    groups = np.flatnonzero(np.diff(starts // _CHUNK)) + 1
    for i, j in zip([0, *groups.tolist()], [*groups.tolist(), len(starts)]):
        low, high = int(starts[i]), int(ends[i:j].max())
        size = high - low
        up, down = _powers(1 << max(19, size.bit_length()))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum((fold[data[low:high]].astype(np.uint64) + np.uint64(1)) * up[:size], out=sums[1:])
        s = starts[i:j] - low
        out[i:j] = (sums[ends[i:j] - low] - sums[s]) * down[s]
    out = mix(out)
    # Some different words of a thousand letters and more share this sum, whatever its base.
    for i in np.flatnonzero(ends - starts > _LONG_WORD):
        out[i] = xxh64_intdigest(fold[data[starts[i]:ends[i]]].tobytes())
    return out


def row_words(column: pa.Array, separators: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the column, and for each row the index of its first word."""
    data, offsets = text_bytes(column)
    starts, ends, bounds = cut_words(data, offsets, separators)
    return hash_words(data, starts, ends), bounds


def keep_rows(documents: DataFrame, keep: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """The rows, with all their columns, whose text ``keep`` marks as true."""
    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.filter(pa.array(keep(batch.column("text")), pa.bool_()))
    return documents.mapInArrow(kept, documents.schema)
