"""Join of documents whose word n-gram sets are similar, by MinHash banding.

Documents that agree on all rows of any band of their MinHash signature are
candidates. Candidates are linked into clusters by shuffles on band hashes;
inside a cluster the full n-gram sets are compared, block by block, so that a
link between two documents is never lost and never written out as a pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.shuffles import connected_components, salted_join
from ledgerlens.llm.text import NOT_ALPHANUMERIC, Words, mix, row_chunks, shingles, words

TILE = 1024


def bands_and_rows(similarity: float, recall: float, most_hashes: int = 128) -> tuple[int, int]:
    """The largest row count a band can have, and the bands it then takes, for
    pairs at ``similarity`` to share a band with probability ``recall``."""
    for rows in range(16, 0, -1):
        bands = int(np.ceil(np.log1p(-recall) / np.log1p(-(similarity**rows))))
        if bands * rows <= most_hashes:
            return bands, rows
    raise ValueError("no band and row counts reach this recall")


def _distinct(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of each row without repeats, and the row of each."""
    grams, offsets = found.hashes, found.offsets
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    order = np.lexsort((grams, row))
    grams, row = grams[order], row[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (row[1:] != row[:-1])
    return grams[new], row[new]


def _sign(batches: Iterator[pa.RecordBatch], size: int, bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    """For each document with words a hash of its n-gram set and a hash for each band of its signature."""
    rng = np.random.default_rng(7)
    factors = rng.integers(1, 1 << 32, bands * rows, np.uint32) | np.uint32(1)
    for batch in batches:
        for part in row_chunks(batch, "text", 1 << 19):
            grams, row = _distinct(shingles(words(part.column("text"), NOT_ALPHANUMERIC), size))
            if not len(grams):
                continue
            first = np.flatnonzero(np.diff(row, prepend=-1))
            short, hashes = (grams >> np.uint64(32)).astype(np.uint32), np.zeros((bands, len(first)), np.uint64)
            for k, factor in enumerate(factors):
                h = short * factor
                h ^= h >> np.uint32(15)
                h *= np.uint32(0x2C1B3C6D)
                h ^= h >> np.uint32(12)
                hashes[k // rows] = mix(hashes[k // rows] + np.minimum.reduceat(h, first) + np.uint64(k + 1))
            whole = [np.add.reduceat(mix(grams ^ np.uint64(seed)), first).view(np.int64) for seed in (1, 2)]
            ends = pa.array(np.arange(0, bands * len(first) + 1, bands, dtype=np.int32))
            signature = pa.ListArray.from_arrays(ends, pa.array(hashes.T.ravel().view(np.int64)))
            yield pa.record_batch([part.column("doc_id").take(pa.array(row[first])), pa.array(whole[0]), pa.array(whole[1]), signature], ["doc_id", "set_a", "set_b", "bands"])


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Give the classes of a[i] and b[i] one root, the smaller."""
    parent = np.arange(len(root))
    np.minimum.at(parent, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
    while (parent[parent] != parent).any():
        parent = parent[parent]
    return parent[root]


def _tile(codes: np.ndarray, row: np.ndarray, lo: int, hi: int) -> tuple[np.ndarray, np.ndarray]:
    span = slice(*np.searchsorted(row, (lo, hi)))
    return codes[span], row[span] - lo


def _compare(group: pa.Table, size: int, similarity: float) -> pa.Table:
    """Links among the documents of one block, or between two blocks, of a cluster."""
    group = group.sort_by("doc_id")
    weight, side = group.column("copies").to_numpy(), group.column("side").to_numpy()
    across = group.column("first_block")[0].as_py() != group.column("second_block")[0].as_py()
    parts = [_distinct(shingles(words(p.column("text"), NOT_ALPHANUMERIC), size)) for b in group.to_batches() for p in row_chunks(b, "text")]
    # row_chunks keeps the order of rows, so each part's rows follow those before it.
    counts = [p.num_rows for b in group.to_batches() for p in row_chunks(b, "text")]
    starts = np.cumsum([0, *counts])
    grams, row = np.concatenate([g for g, _ in parts]), np.concatenate([r + s for (_, r), s in zip(parts, starts, strict=False)])
    n = group.num_rows
    sizes = np.bincount(row, minlength=n)
    _, codes, seen = np.unique(grams, return_inverse=True, return_counts=True)
    shared = seen[codes] > 1
    codes, row = codes[shared], row[shared]
    links, root = np.zeros(n, np.int64), np.arange(n)
    for lo in range(0, n, TILE):
        hi = min(n, lo + TILE)
        left, left_row = _tile(codes, row, lo, hi)
        for lo2 in range(lo, n, TILE):
            hi2 = min(n, lo2 + TILE)
            right, right_row = _tile(codes, row, lo2, hi2)
            both = np.intersect1d(left, right)
            common = np.zeros((hi - lo, hi2 - lo2), np.float32)
            for k in range(0, len(both), 4096):
                part = both[k : k + 4096]
                a, b = np.zeros((hi - lo, len(part)), np.float32), np.zeros((hi2 - lo2, len(part)), np.float32)
                for matrix, own, at in ((a, left, left_row), (b, right, right_row)):
                    place = np.minimum(np.searchsorted(part, own), len(part) - 1)
                    found = part[place] == own
                    matrix[at[found], place[found]] = 1
                common += a @ b.T
            linked = common * (1 + similarity) >= similarity * (sizes[lo:hi, None] + sizes[None, lo2:hi2]) - 1e-3
            if across:
                linked &= side[lo:hi, None] != side[None, lo2:hi2]
            if lo == lo2:
                np.fill_diagonal(linked, False)
            links[lo:hi] += linked @ weight[lo2:hi2]
            if lo != lo2:
                links[lo2:hi2] += weight[lo:hi] @ linked
            while (open_ := linked & (root[lo:hi, None] != root[None, lo2:hi2])).any():
                some = np.flatnonzero(open_.any(axis=1))
                root = _merge(root, some + lo, open_[some].argmax(axis=1) + lo2)
    ids = group.column("doc_id").combine_chunks()
    return pa.table({"doc_id": ids, "root": ids.take(pa.array(root)), "links": links})


def link_similar(
    docs: DataFrame, text: str = "text", key: str = "doc_id", size: int = 5, similarity: float = 0.8, recall: float = 0.999, block_bytes: int = 48 << 20
) -> DataFrame:
    """One row per document: its key (as ``doc_id``), ``class_id`` (the smallest key
    among documents linked to it, directly or through others), and ``n_links`` (other
    documents whose n-gram sets have this Jaccard similarity or more).

    Words are runs of letters, digits and non-ASCII characters, A-Z in lower
    case; a text of fewer than ``size`` words is one n-gram. A pair at exactly
    ``similarity`` becomes a candidate with probability ``recall``, more alike
    ones with a higher one. Documents with equal n-gram sets are compared once and
    counted as often as they occur.

    Null, empty and wordless texts, and rows without a key, are classes of their
    own without links. Keys are whole numbers; of several rows with one key, one
    is compared. An empty table gives an empty result.
    """
    bands, rows = bands_and_rows(similarity, recall)
    own = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    signed = own.where("doc_id is not null").mapInArrow(
        lambda batches: _sign(batches, size, bands, rows), "doc_id bigint, set_a bigint, set_b bigint, bands array<bigint>"
    )
    signed = signed.checkpoint()
    sets = signed.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.min("bands").alias("bands"))
    sets = sets.checkpoint()

    banded = sets.select("first_id", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("first_id").alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n")
    edges = salted_join(banded, hubs, ["band"], "first_id").select(F.col("first_id").alias("a"), F.col("hub").alias("b"))
    clusters = connected_components(edges).withColumnRenamed("node", "doc_id").checkpoint()

    # A cluster's texts are compared in blocks; each block meets every other one and itself.
    members = clusters.join(own, "doc_id").dropDuplicates(["doc_id"]).join(sets.select(F.col("first_id").alias("doc_id"), "copies"), "doc_id")
    blocks = own.join(clusters, "doc_id").groupBy("component").agg(F.ceil(F.sum(F.octet_length("text")) / block_bytes).cast("int").alias("blocks"))
    placed = salted_join(members, blocks, ["component"], "doc_id").withColumn("side", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = met.withColumns({"first_block": F.least("side", "other"), "second_block": F.greatest("side", "other")})
    compared = (
        met.select("component", "first_block", "second_block", "side", "doc_id", "copies", "text")
        .groupBy("component", "first_block", "second_block")
        .applyInArrow(lambda group: _compare(group, size, similarity), "doc_id bigint, root bigint, links bigint")
        .checkpoint()
    )
    links = compared.groupBy("doc_id").agg(F.sum("links").alias("links"))
    roots = connected_components(compared.select(F.col("doc_id").alias("a"), F.col("root").alias("b")))

    classes = (
        sets.select("set_a", "set_b", "first_id", "copies")
        .join(links.withColumnRenamed("doc_id", "first_id"), "first_id", "left")
        .join(roots.withColumnRenamed("node", "first_id"), "first_id", "left")
        .select("set_a", "set_b", F.coalesce("component", "first_id").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    found = salted_join(signed.select("doc_id", "set_a", "set_b"), classes, ["set_a", "set_b"], "doc_id").select("doc_id", "class_id", "n_links")
    rest = own.select("doc_id").join(found.select("doc_id").distinct(), "doc_id", "left_anti")
    return found.union(rest.select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links")))
