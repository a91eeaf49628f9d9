"""Words of Arrow text columns as 64-bit hashes, without a Python loop per word.

A word is a maximal run of bytes outside a set of ASCII separators, with A-Z
in lower case if asked. Bytes of non-ASCII characters always belong to words. Two
different words share a hash with a probability of about 2^-56.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACES = bytes([0x20, *range(0x09, 0x0E)])
NOT_ALPHANUMERIC = bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


class Words(NamedTuple):
    hashes: np.ndarray  # one uint64 per word, in text order
    offsets: np.ndarray  # words of row i are offsets[i]:offsets[i + 1]
    starts: np.ndarray | None = None  # where each word begins in the bytes of all rows
    lengths: np.ndarray | None = None  # bytes of each word


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(32))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all rows one after another and each row's offsets; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def row_chunks(batch: pa.RecordBatch, text: str, max_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of whole rows with about ``max_bytes`` of text each, so that temporary arrays stay small."""
    column = batch.column(batch.schema.get_field_index(text)).cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    lo = 0
    while lo < len(column):
        hi = max(lo + 1, int(np.searchsorted(ends, ends[lo] + max_bytes, side="right")) - 1)
        yield batch.slice(lo, hi - lo)
        lo = hi


def words(texts: pa.Array, separators: bytes, lower: bool = True) -> Words:
    data, rows = text_bytes(texts)
    if not len(data):
        return Words(np.empty(0, np.uint64), np.zeros(len(rows), np.int64), *[np.empty(0, np.int64)] * 2)
    member = np.ones(256, bool)
    member[list(separators)] = False
    inside = member[data]
    cuts = rows[(rows > 0) & (rows < len(data))]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    first[cuts] = inside[cuts]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    last[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(first)
    lengths = np.flatnonzero(last) + 1 - starts
    if not len(starts):
        return Words(np.empty(0, np.uint64), np.zeros(len(rows), np.int64), *[np.empty(0, np.int64)] * 2)
    at = np.cumsum(lengths) - lengths
    letters = (_LOWER[data[inside]] if lower else data[inside]).astype(np.uint64) + np.uint64(1)
    place = np.arange(len(letters)) - np.repeat(at, lengths)
    # Unrelated factors: with powers of one number, words such as the Thue-Morse sequence and its complement are equal.
    factors = mix(np.arange(1, int(lengths.max()) + 1, dtype=np.uint64) * _BASE) | np.uint64(1)
    hashes = mix(np.add.reduceat(letters * factors[place], at) + lengths.astype(np.uint64))
    return Words(hashes, np.searchsorted(starts, rows), starts, lengths)


def shingles(found: Words, size: int) -> Words:
    """Hashes of every ``size`` consecutive words of a row; a row of fewer words, but not none, is one shingle."""
    hashes, offsets = found.hashes, found.offsets
    counts = np.diff(offsets)
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_offsets = np.concatenate(([0], np.cumsum(n)))
    if not out_offsets[-1]:
        return Words(np.empty(0, np.uint64), out_offsets)
    starts = np.arange(out_offsets[-1]) + np.repeat(offsets[:-1] - out_offsets[:-1], n)
    ends = np.repeat(offsets[1:], n)
    padded = np.concatenate((hashes, np.zeros(size, np.uint64)))
    out = np.zeros(len(starts), np.uint64)
    for k in range(size):
        out = mix(out * _BASE + np.where(starts + k < ends, padded[starts + k], np.uint64(0)) + np.uint64(1))
    return Words(out, out_offsets)


def numbered(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes, ascending, and each hash's place among them."""
    encoded = pa.array(hashes).dictionary_encode()
    distinct = encoded.dictionary.to_numpy()
    order = np.argsort(distinct)
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return distinct[order], place[encoded.indices.to_numpy()]
