"""Find benchmark passages in training documents with an FM-index per shard.

Each task gathers documents into shards of about a million words, builds an
FM-index over a shard's words, searches every benchmark window in it backwards
and locates the occurrences. Overlapping occurrences become one removal span.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.fm_index import FMIndex
from ledgerlens.llm.text import NOT_ALPHANUMERIC, numbered, row_chunks, words

SHARD_WORDS = 1 << 20
RESULT = "contamination"
RESULT_TYPE = "struct<n_words:bigint,n_hit:bigint,items:array<string>,spans:array<struct<start:bigint,end:bigint>>>"
_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_RESULT = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())), ("spans", pa.list_(_SPAN))])


class Windows(NamedTuple):
    patterns: np.ndarray  # word hashes, one window a row, at the right end
    lengths: np.ndarray
    items: np.ndarray  # for each window the place of its item in item_ids
    item_ids: list[str | None]


def benchmark_windows(items: pa.Table, size: int) -> Windows:
    """Every ``size`` consecutive words of each item; a shorter item is one window."""
    found = words(items.column("text").combine_chunks(), NOT_ALPHANUMERIC)
    counts = np.diff(found.offsets)
    lengths = np.minimum(counts, size)
    n = np.where(counts > 0, counts - lengths + 1, 0)
    item = np.repeat(np.arange(len(counts)), n)
    starts = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + found.offsets[:-1][item]
    place = np.arange(size) - (size - lengths[item])[:, None]
    patterns = found.hashes[np.where(place >= 0, starts[:, None] + place, 0)] if len(starts) else np.empty((0, size), np.uint64)
    return Windows(patterns, lengths[item], item, items.column("item").to_pylist())


def _spans(hit: np.ndarray) -> np.ndarray:
    edges = np.flatnonzero(np.diff(np.concatenate(([0], hit.view(np.int8), [0]))))
    return edges.reshape(-1, 2)


def _search_shard(found: list, windows: Windows) -> list[dict]:
    """The result of each document of a shard; ``found`` has the documents' word hashes."""
    n = len(found)
    if not n:
        return []
    lengths = np.array([len(h) for h in found])
    starts = np.cumsum(lengths + 1) - lengths - 1
    vocabulary, ids = numbered(np.concatenate(found))
    # Each document ends in a symbol of its own, the last one in 0.
    symbols = np.zeros(int(lengths.sum()) + n, np.int64)
    inside = np.ones(len(symbols), bool)
    inside[starts + lengths] = False
    symbols[inside] = ids + n
    symbols[starts + lengths] = np.arange(1, n + 1) % n
    hit, items = np.zeros(len(symbols) + 1, np.int64), [set() for _ in range(n)]
    place = np.searchsorted(vocabulary, windows.patterns)
    used = np.arange(windows.patterns.shape[1]) >= windows.patterns.shape[1] - windows.lengths[:, None]
    known = np.zeros(place.shape, bool) if not len(vocabulary) else vocabulary[np.minimum(place, len(vocabulary) - 1)] == windows.patterns
    possible = np.flatnonzero((known | ~used).all(axis=1))
    if len(possible):
        index = FMIndex.build(symbols)
        low, high = index.search(place[possible] + n, windows.lengths[possible])
        times = high - low
        window = np.repeat(possible, times)
        rows = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + np.repeat(low, times)
        at = index.locate(rows)
        np.add.at(hit, at, 1)
        np.add.at(hit, at + windows.lengths[window], -1)
        doc = np.searchsorted(starts, at, side="right") - 1
        for pair in np.unique(doc * len(windows.item_ids) + windows.items[window]).tolist():
            items[pair // len(windows.item_ids)].add(windows.item_ids[pair % len(windows.item_ids)])
    hit = np.cumsum(hit) > 0
    out = []
    for s, length, own in zip(starts.tolist(), lengths.tolist(), items, strict=True):
        spans = _spans(hit[s : s + length]) if own else np.empty((0, 2), np.int64)
        out.append({"n_words": length, "n_hit": int((spans[:, 1] - spans[:, 0]).sum()), "items": sorted(own - {None}), "spans": [{"start": a, "end": b} for a, b in spans.tolist()]})
    return out


def _join(old: dict | None, new: dict) -> dict:
    """Results of two parts of the benchmark for one document."""
    if not old or not old["spans"]:
        return new
    hit = np.zeros(new["n_words"], bool)
    for span in (*old["spans"], *new["spans"]):
        hit[span["start"] : span["end"]] = True
    return new | {"n_hit": int(hit.sum()), "items": sorted({*old["items"], *new["items"]}), "spans": [{"start": a, "end": b} for a, b in _spans(hit).tolist()]}


def _mark(batches: Iterator[pa.RecordBatch], text: str, windows: Windows) -> Iterator[pa.RecordBatch]:
    def finish(held: list[pa.RecordBatch], found: list) -> Iterator[pa.RecordBatch]:
        results = iter(_search_shard(found, windows))
        for batch in held:
            k = batch.schema.get_field_index(RESULT)
            old = batch.column(k).to_pylist() if k >= 0 else [None] * batch.num_rows
            new = pa.array([_join(o, next(results)) for o in old], _RESULT)
            yield batch.set_column(k, RESULT, new) if k >= 0 else batch.append_column(RESULT, new)

    held, found, total = [], [], 0
    for batch in batches:
        for part in row_chunks(batch, text, 1 << 19):
            hashes, offsets, *_ = words(part.column(part.schema.get_field_index(text)), NOT_ALPHANUMERIC)
            held.append(part)
            found += np.split(hashes, offsets[1:-1])
            total += len(hashes)
            if total >= SHARD_WORDS:
                yield from finish(held, found)
                held, found, total = [], [], 0
    yield from finish(held, found)


def mark_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text", window: int = 13, part_bytes: int = 8 << 20
) -> DataFrame:
    """The documents with a column ``contamination``: words in all, words inside
    benchmark passages, ids of the items found, and the spans to remove (word
    numbers, end exclusive).

    Words are runs of letters, digits and non-ASCII characters, A-Z in lower
    case. ``window`` consecutive words of an item count as a passage; an item of
    fewer words must occur whole. A benchmark larger than ``part_bytes`` is
    searched part by part, each in a pass of its own. Null and empty texts have no
    words; repeated rows each get a result; a column of docs with the result's
    name is replaced; items without an id count as hits but aren't listed.
    """
    bench = benchmark.select(F.col(item).cast("string").alias("item"), F.col(item_text).cast("string").alias("text"))
    size = bench.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, math.ceil(size / part_bytes))
    out = docs.drop(RESULT)
    schema = T.StructType([*out.schema.fields, T.StructField(RESULT, T._parse_datatype_string(RESULT_TYPE))])
    for k in range(parts):
        rows = bench if parts == 1 else bench.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == k)
        windows = benchmark_windows(rows.toArrow(), window)
        out = out.mapInArrow(lambda batches, windows=windows: _mark(batches, text, windows), schema)
    return out


def is_contaminated(least_share: float = 0.05) -> F.Column:
    """True where passages of the benchmark make up ``least_share`` of a document's words or more."""
    return (F.col(f"{RESULT}.n_hit") > 0) & (F.col(f"{RESULT}.n_hit") >= F.lit(least_share) * F.col(f"{RESULT}.n_words"))
