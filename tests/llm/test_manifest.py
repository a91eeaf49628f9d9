"""Manifests against trees built plainly, on rows made up for the test."""

import hashlib
import random

import pytest

from ledgerlens.llm.manifest import build_manifest, check_rows, missing_nodes, row_digest
from ledgerlens.sources.workdir import shared_root
from pyspark.sql import functions as F


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(*values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def grow(level):
    """The top node, and for each leaf its proof."""
    proofs, at = [[] for _ in level], list(range(len(level)))
    while len(level) > 1:
        for proof, k in zip(proofs, at, strict=True):
            run = k // 16 * 16
            proof += [d for j, d in enumerate(level[run : run + 16], run) if j != k]
        at = [k // 16 for k in at]
        level = [digest(*level[k : k + 16]) for k in range(0, len(level), 16)]
    return level[0], proofs


@pytest.mark.parametrize("sizes", [{"a": 5000, None: 1, "é": 17, "z": 16, "Z": 257, "": 3}, {"only": 1}, {f"s{k}": 1 + k % 3 for k in range(300)}])
def test_same_as_plain_trees(spark, sizes):
    shared_root(spark)
    rng = random.Random(2)
    data = [(k * 7 - 50, source, rng.choice(["Text", "", None, "ß\x00"])) for source, n in sizes.items() for k in range(n)]
    if len(data) > 5000:
        data += [data[3], data[3], (None, "a", "no key"), (data[9][0], "a", "same key")]
    rng.shuffle(data)
    table = spark.createDataFrame(data, "doc_id bigint, source string, text string").repartition(6)
    leaf = row_digest("doc_id", "source", "text")
    changed = F.coalesce(F.col("doc_id") % 5 == 0, F.lit(False))
    seen = F.when(F.col("doc_id") == 6, None).when(changed, row_digest("doc_id", "source", F.lower("text"))).otherwise(leaf)
    found = check_rows(build_manifest(table.select("source", F.col("doc_id").alias("key"), leaf.alias("leaf"), seen.alias("seen")))).collect()

    by_source = {}
    for key, source, text in data:
        by_source.setdefault(source, []).append((key is not None, key or 0, leaf_of(key, source, text), key, text))
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: grow([r[2] for r in sorted(by_source[s], key=lambda r: r[:3])]) for s in order}
    root, tops = grow([trees[s][0] for s in order])
    want = []
    for source, top in zip(order, tops, strict=True):
        for (_, _, own, key, text), proof in zip(sorted(by_source[source], key=lambda r: r[:3]), trees[source][1], strict=True):
            intact = key != 6 and not (key is not None and key % 5 == 0 and text == "Text")
            want.append((str(key), own, trees[source][0], root, digest(*proof, *top), intact))
    assert sorted((str(r.key), r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in found) == sorted(want)


def test_some_rows_only(spark):
    shared_root(spark)
    rows = spark.range(3000).select(F.lit("s").alias("source"), F.col("id").alias("key"), row_digest("id").alias("leaf"), row_digest("id").alias("seen"))
    manifest = build_manifest(rows)
    found = check_rows(manifest._replace(leaves=manifest.leaves.where("key in (0, 7, 2999)"))).collect()
    assert sorted(r.key for r in found) == [0, 7, 2999] and all(r.verified for r in found)


def test_no_rows(spark):
    shared_root(spark)
    none = spark.createDataFrame([], "source string, key bigint, leaf string, seen string")
    assert check_rows(build_manifest(none)).count() == 0


def test_neighbours_are_not_fetched():
    assert list(missing_nodes({0: set(range(16))}, {0: 16}, 1)) == []
    assert sorted(missing_nodes({0: {0, 1}}, {0: 18}, 2)) == [(-1, 0, 1), *((0, 0, k) for k in range(2, 16)), (0, 1, 1)]
