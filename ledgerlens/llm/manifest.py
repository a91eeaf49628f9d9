"""A Merkle manifest of a table, and proofs that rows belong to it.

Each row is a leaf. The leaves of one source, in order of their keys, are the lowest
level of that source's tree; every 16 neighbours become one node of the next level. The
sources' top nodes are the leaves of one more tree, whose top node is the root.

Rows are checked in bunches. The proofs of one bunch need many nodes in common, and
others follow from its own leaves. So each bunch works out the smallest set of nodes
that it lacks, gets these at once, derives those in between, and takes each row's
proof from there.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.shuffles import salted_join

FAN = 16
SOURCES = -1  # the tree over all sources
_BLOCK = FAN**2  # neighbouring leaves that are checked in one bunch
_BUNCH = 5_000  # leaves in a bunch, about
_PROOF = ["key", "leaf", "subroot", "root", "proof_sha256", "folded_root"]


class Manifest(NamedTuple):
    leaves: DataFrame  # the given rows with ``tree`` (number of their source), ``place`` in it and its ``size``
    nodes: DataFrame  # ``tree``, ``level`` (0: leaves), ``place``, ``digest``
    sources: int
    rows: int


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 (hex) of a row's values, each written as its length in bytes, a colon and the value, or ``-`` if null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def node_digest(below: Iterable[str]) -> str:
    return hashlib.sha256("".join(below).encode()).hexdigest()


def _number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the sources of a sorted part (``run``), and the rows of each (``place``)."""
    part, run, place, last = TaskContext.get().partitionId(), -1, 0, None
    for batch in batches:
        runs, places = np.empty(batch.num_rows, np.int64), np.empty(batch.num_rows, np.int64)
        for k, source in enumerate(batch.column("source").to_pylist()):
            if run < 0 or source != last:
                run, place, last = run + 1, 0, source
            runs[k], places[k] = run, place
            place += 1
        numbers = [pa.array(np.full(batch.num_rows, part, np.int32)), pa.array(runs), pa.array(places)]
        yield pa.record_batch([*batch.columns, *numbers], [*batch.schema.names, "part", "run", "place"])


def _sort_leaves(rows: DataFrame) -> tuple[DataFrame, int]:
    """Add each leaf's ``tree``, ``place`` and ``size``; also returns the number of sources.

    One source may fill many tasks. The driver gets one row for each task, with the first and last source of it.
    """
    order = ["source", "key", "leaf", "_twin"]
    dealt = rows.withColumn("_twin", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order).drop("_twin")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in dealt.schema.fields)
    runs = dealt.mapInArrow(_number, f"{schema}, part int, run bigint, place bigint").checkpoint()

    end = F.struct("run", "place", F.sha2("source", 256).alias("source"))
    bases, trees, before, last = [], 0, 0, None
    for r in runs.groupBy("part").agg(F.min(end).alias("first"), F.max(end).alias("last")).orderBy("part").collect():
        goes_on = bool(bases) and r.first.source == last
        trees -= goes_on
        bases.append((r.part, trees, before if goes_on else 0))
        before = r["last"].place + 1 + (before if goes_on and not r["last"].run else 0)
        trees, last = trees + r["last"].run + 1, r["last"].source
    shift = F.broadcast(rows.sparkSession.createDataFrame(bases, "part int, first_tree bigint, before bigint"))  # one row for each task
    place = F.when(F.col("run") == 0, F.col("place") + F.col("before")).otherwise(F.col("place"))
    placed = runs.join(shift, "part").withColumn("place", place).withColumn("tree", F.col("first_tree") + F.col("run")).drop("part", "run", "first_tree", "before")
    return salted_join(placed, placed.groupBy("tree").agg(F.count("*").alias("size")), ["tree"], "place"), trees


def _levels(nodes: DataFrame, largest: int) -> Iterator[DataFrame]:
    """The levels above these nodes (``tree``, ``level``, ``place``, ``digest``, ``size`` of the level), one after another."""
    below = F.transform(F.array_sort(F.collect_list(F.struct("place", "digest"))), lambda n: n["digest"])
    while largest > 1:
        run = F.floor(F.col("place") / FAN).alias("above")
        nodes = nodes.where("size > 1").groupBy("tree", "level", run).agg(F.sha2(F.array_join(below, ""), 256).alias("digest"), F.ceil(F.first("size") / FAN).alias("size"))
        nodes = nodes.select("tree", (F.col("level") + 1).alias("level"), F.col("above").alias("place"), "digest", "size").checkpoint()
        yield nodes
        largest = -(-largest // FAN)


def build_manifest(rows: DataFrame) -> Manifest:
    """The trees over rows of ``source``, ``key`` and ``leaf`` (the row's digest); other columns are kept.

    The null source comes first, then sources and keys ascend; rows of one key are
    ordered by digest. An empty table has no nodes.
    """
    leaves, sources = _sort_leaves(rows.checkpoint())
    leaves = leaves.checkpoint()
    n, largest = leaves.agg(F.count("*"), F.max("size")).first()
    columns = ["tree", "level", "place", "digest", "size"]
    levels = [leaves.select("tree", F.lit(0).alias("level"), "place", F.col("leaf").alias("digest"), "size")]
    levels += _levels(levels[0], largest or 0)
    tops = [level.where("size = 1") for level in levels]
    subroots = tops[0]
    for top in tops[1:]:
        subroots = subroots.union(top)
    subroots = subroots.select(F.lit(SOURCES).cast("long").alias("tree"), F.lit(0).alias("level"), F.col("tree").alias("place"), "digest", F.lit(sources).cast("long").alias("size")).checkpoint()
    levels += [subroots, *_levels(subroots, sources)]
    nodes = levels[0].select(columns)
    for level in levels[1:]:
        nodes = nodes.union(level.select(columns))
    return Manifest(leaves, nodes.drop("size"), sources, n)


def _heights(sizes: dict[int, int], sources: int) -> Iterator[tuple[int, int]]:
    yield from sizes.items()
    yield SOURCES, sources


def missing_nodes(leaves: dict[int, set[int]], sizes: dict[int, int], sources: int) -> Iterator[tuple[int, int, int]]:
    """Tree, level and place of the fewest nodes that, with these leaves (places by tree), give all their proofs."""
    for tree, size in _heights(sizes, sources):
        level, known = 0, leaves[tree] if tree != SOURCES else set(leaves)
        while size > 1:
            runs = {place // FAN for place in known}
            for run in runs:
                yield from ((tree, level, place) for place in range(run * FAN, min(run * FAN + FAN, size)) if place not in known)
            level, known, size = level + 1, runs, -(-size // FAN)


def _lacking(table: pa.Table, sources: int) -> pa.Table:
    leaves: dict[int, set[int]] = defaultdict(set)
    for tree, place in zip(table["tree"].to_pylist(), table["place"].to_pylist(), strict=True):
        leaves[tree].add(place)
    sizes = dict(zip(table["tree"].to_pylist(), table["size"].to_pylist(), strict=True))
    found = list(missing_nodes(leaves, sizes, sources))
    columns = [pa.array([f[k] for f in found], kind) for k, kind in enumerate((pa.int64(), pa.int32(), pa.int64()))]
    return pa.table([pa.array([table["bunch"][0].as_py()] * len(found), pa.int64()), *columns], ["bunch", "tree", "level", "place"])


def _prove(table: pa.Table, fetched: pa.Table, sources: int) -> pa.Table:
    """Each leaf's proof, and the root that follows from it and the digest seen."""
    if not table.num_rows:
        return pa.table([table["key"], *[pa.array([], pa.string())] * 5], _PROOF)
    rows = table.select(["tree", "place", "size", "leaf", "seen"]).to_pylist()
    known: dict[tuple[int, int], dict[int, str]] = defaultdict(dict)  # digests by tree and level
    for tree, level, place, digest in zip(*(fetched[c].to_pylist() for c in ("tree", "level", "place", "digest")), strict=True):
        known[tree, level][place] = digest
    for r in rows:
        known[r["tree"], 0][r["place"]] = r["leaf"]
    neighbours: dict[tuple[int, int, int], list[str]] = {}
    for tree, size in _heights({r["tree"]: r["size"] for r in rows}, sources):
        level = 0
        while size > 1:
            own, above = known[tree, level], known[tree, level + 1]
            for run in {place // FAN for place in own}:
                below = [own.get(place) for place in range(run * FAN, min(run * FAN + FAN, size))]
                if None not in below:
                    neighbours[tree, level, run] = below
                    above[run] = node_digest(below)
            level, size = level + 1, -(-size // FAN)
        if tree != SOURCES:
            known[SOURCES, 0][tree] = known[tree, level][0]
        else:
            root = known[tree, level][0]
    out = []
    for r in rows:
        proof, now = [], r["seen"] or ""
        for tree, place, size in ((r["tree"], r["place"], r["size"]), (SOURCES, r["tree"], sources)):
            level = 0
            while size > 1:
                run, own = divmod(place, FAN)
                siblings = neighbours[tree, level, run]
                before, after = siblings[:own], siblings[own + 1 :]
                proof += before + after
                now = node_digest([*before, now, *after])
                level, place, size = level + 1, run, -(-size // FAN)
        out.append((r["leaf"], known[SOURCES, 0][r["tree"]], root, node_digest(proof), now))
    return pa.table([table["key"], *(pa.array(c, pa.string()) for c in zip(*out, strict=True))], _PROOF)


def check_rows(manifest: Manifest) -> DataFrame:
    """Whether the digests ``seen`` in a later copy of the table fit the manifest.

    The manifest's leaves must have kept the column ``seen``; they may be a part of all
    leaves. One row for each: ``key``, ``leaf``, ``subroot`` (of its source), ``root``,
    ``proof_sha256`` (digest of the proof: the other nodes of its run on each level, up to the root),
    ``folded_root`` (what the proof makes of the digest seen) and ``verified``. A null
    digest, of a row that is gone, is not verified.
    """
    sources = manifest.sources
    bunch = F.pmod(F.xxhash64("tree", F.floor(F.col("place") / _BLOCK)), F.lit(manifest.rows // _BUNCH + 1)).alias("bunch")
    leaves = manifest.leaves.select(bunch, "tree", "place", "size", "key", "leaf", "seen")
    nodes = ["tree", "level", "place"]
    wanted = leaves.select("bunch", "tree", "place", "size").groupBy("bunch").applyInArrow(lambda t: _lacking(t, sources), "bunch bigint, tree bigint, level int, place bigint").checkpoint()
    lowest = wanted.agg(F.min("level")).first()[0]  # if whole runs are checked, no leaf is looked up
    fetched = salted_join(wanted, manifest.nodes.where(F.col("level") >= F.lit(lowest)), nodes, "bunch")
    key = manifest.leaves.schema["key"].dataType.simpleString()
    schema = f"key {key}, " + ", ".join(f"{name} string" for name in _PROOF[1:])
    proofs = leaves.groupBy("bunch").cogroup(fetched.groupBy("bunch")).applyInArrow(lambda own, others: _prove(own, others, sources), schema)
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root"))
