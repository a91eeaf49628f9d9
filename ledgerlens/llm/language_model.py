"""Score documents with a context-tree model of the corpus, beside a word baseline.

Neither the byte contexts nor the words of a corpus fit in one task, so they are
counted and looked up by shuffles. Documents are first packed into blocks; each
block asks once for every distinct context and word that it has, and gets their
probabilities and counts back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import context_tree as tree
from ledgerlens.llm.text import SPACES, row_chunks, text_bytes, words
from ledgerlens.sources.workdir import new_work_dir

BLOCK_BYTES = 32 << 20
PART_BYTES = 1 << 19  # texts worked on at a time; temporary arrays take some fifty times as much
SENT_ROWS = 1 << 16
MERGED_KEYS = 1 << 20
# Byte contexts of two bytes and more are weighed in groups by their two nearest bytes,
# in more groups the more there are.
SPLIT = 2
GROUPS = 64
GROUP_KEYS = 1 << 17


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    held, size = [], 0

    def block() -> pa.RecordBatch:
        data = np.concatenate([d for d, _, _, _ in held])
        row = {
            "block": number,
            "keys": [k for _, _, keys, _ in held for k in keys],
            "trained": [t for _, _, _, trained in held for t in trained],
            "sizes": np.concatenate([s for _, s, _, _ in held]),
            "n_bytes": len(data),
            "texts": pa.compress(data, "zstd", asbytes=True),
        }
        schema = pa.schema([("block", pa.int64()), ("keys", pa.list_(pa.int64())), ("trained", pa.list_(pa.bool_())), ("sizes", pa.list_(pa.int64())), ("n_bytes", pa.int64()), ("texts", pa.binary())])
        return pa.RecordBatch.from_pylist([row], schema)

    for batch in batches:
        for part in row_chunks(batch, "body"):
            data, offsets = text_bytes(part.column("body"))
            held.append((data, np.diff(offsets), part.column("doc_id").to_pylist(), part.column("trained").to_pylist()))
            size += len(data)
            if size >= BLOCK_BYTES:
                yield block()
                held, size, number = [], 0, number + 1
    if held:
        yield block()


def _parts(row: dict) -> Iterator[tuple[int, int, pa.Array]]:
    """A block's texts again, some at a time, with the numbers of the first and the last."""
    offsets = np.concatenate(([0], np.cumsum(row["sizes"], dtype=np.int64)))
    texts = pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.decompress(row["texts"], row["n_bytes"], "zstd")])
    at = 0
    for part in row_chunks(pa.record_batch([texts], ["text"]), "text", PART_BYTES):
        for lo in range(0, part.num_rows, 1 << 15):
            some = part.column("text").slice(lo, 1 << 15)
            yield at, at + len(some), some
            at += len(some)


def _word_keys(hashes: np.ndarray) -> np.ndarray:
    """Words as integers below 0, so that they share a column with grams."""
    return ~(hashes >> np.uint64(2)).astype(np.int64)


def _counted(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[first], np.add.reduceat(counts, first)


def _block_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every distinct gram and word of a block, with its occurrences in training documents."""
    for batch in batches:
        for n in range(batch.num_rows):
            row = batch.slice(n, 1).to_pylist()[0]
            trained, keys, counts = np.array(row["trained"]), [], []
            for lo, hi, texts in _parts(row):
                data, offsets = text_bytes(texts)
                found = words(texts, SPACES)
                for own, lengths, sign in ((tree.grams_of(data, offsets[:-1]), np.diff(offsets), 0), (~_word_keys(found.hashes), np.diff(found.offsets), -1)):
                    if len(own):
                        # The lowest bit tells whether the document is for training; sorting keeps it beside its key.
                        own = own << 1 | np.repeat(trained[lo:hi], lengths)
                        own.sort()
                        first = np.flatnonzero(np.diff(own >> 1, prepend=-1))
                        keys.append((own[first] >> 1) ^ sign)
                        counts.append(np.add.reduceat(own & 1, first))
                if sum(map(len, keys[1:])) > MERGED_KEYS:
                    own, n_trained = _counted(np.concatenate(keys), np.concatenate(counts))
                    keys, counts = [own], [n_trained]
            if keys:
                own, n_trained = _counted(np.concatenate(keys), np.concatenate(counts))
                del keys, counts
                for k in range(0, len(own), SENT_ROWS):
                    some = own[k : k + SENT_ROWS]
                    yield pa.record_batch([pa.array(np.full(len(some), row["block"])), pa.array(some), pa.array(n_trained[k : k + SENT_ROWS])], ["block", "key", "n"])


def _roots(group: pa.Table) -> pa.Table:
    top = tree.levels(tree.deepest(group.column("key").to_numpy(), group.column("n").to_numpy()), tree.DEPTH, SPLIT)[0]
    return pa.table({"node": top.nodes, "zeros": top.zeros, "ones": top.ones, "weighted": top.weighted})


def _predict(group: pa.Table, top: list[tree.Level]) -> pa.Table:
    grams = group.column("key").to_numpy()
    below = tree.levels(tree.deepest(grams, group.column("n").to_numpy()), tree.DEPTH, SPLIT)
    return pa.table({"key": grams, "value": tree.log10_probability(grams, [*top, *below])})


def _score(blocks: pa.Table, values: pa.Table, n_tokens: float, n_distinct: float, n_ends: float) -> pa.Table:
    order = np.argsort(values.column("key").to_numpy())
    keys, value = values.column("key").to_numpy()[order], values.column("value").to_numpy()[order]
    out = []
    for row in blocks.to_pylist():
        for lo, hi, texts in _parts(row):
            data, offsets = text_bytes(texts)
            n = hi - lo
            grams = tree.grams_of(data, offsets[:-1]) << 15 | np.repeat(np.arange(n), np.diff(offsets))
            grams.sort()
            score = np.bincount(grams & 0x7FFF, value[np.searchsorted(keys, grams >> 15)], minlength=n)
            found = words(texts, SPACES)
            doc = np.repeat(np.arange(n), np.diff(found.offsets))
            count = value[np.searchsorted(keys, _word_keys(found.hashes))] if len(doc) else np.empty(0)
            each = np.log10((np.append(count, n_ends) + 0.1) / (n_tokens + 0.1 * (n_distinct + 1)))
            out.append(
                pa.table(
                    {
                        "doc_id": pa.array(row["keys"][lo:hi], pa.int64()),
                        "trained": row["trained"][lo:hi],
                        "n_tokens": np.diff(found.offsets) + 1,
                        "n_known": np.bincount(doc, count > 0, minlength=n).astype(np.int64) + (n_ends > 0),
                        "base_score": np.bincount(doc, each[:-1], minlength=n) + each[-1],
                        "score": score,
                        "n_bytes": np.diff(offsets),
                    }
                )
            )
    return pa.concat_tables(out)


def score_documents(docs: DataFrame, train: Column, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: its key (as ``doc_id``), ``trained``, ``n_tokens``,
    ``n_known``, ``train_tokens``, ``base_score``, ``score`` and ``bits_per_byte``.

    A text is scored as its words in lower case (A-Z only) with one space between
    and an end mark, which counts as a token. ``score`` is the log10 probability
    that the context-tree model gives to those bytes, and ``bits_per_byte`` the same
    as a code length. ``base_score`` adds log10((c + 0.1) / (N + 0.1 (V + 1))) over
    the tokens; c is a token's count in training documents, N that of all and V
    the number of distinct ones; ``n_known`` tokens have c > 0. Both models learn
    from the documents for which ``train`` is true (null: false).

    Null and empty texts are an end mark alone. Without training documents each
    bit has probability 1/2. Repeated rows each get a result; keys are whole numbers.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "language-model")
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    body = F.trim(F.regexp_replace(F.translate(F.coalesce(F.col(text), F.lit("")), upper, upper.lower()), r"[\x20\x09-\x0D]+", " "))
    packed = docs.select(F.col(key).cast("long").alias("doc_id"), F.coalesce(train, F.lit(False)).alias("trained"), F.concat(body, F.lit("\n")).alias("body"))
    schema = "block bigint, keys array<bigint>, trained array<boolean>, sizes array<bigint>, n_bytes bigint, texts binary"
    packed.mapInArrow(_pack, schema).write.parquet(f"{work}/blocks")
    blocks = spark.read.schema(schema).parquet(f"{work}/blocks")

    asked = blocks.mapInArrow(_block_keys, "block bigint, key bigint, n bigint")
    asked.groupBy("key").agg(F.sum("n").alias("n")).write.parquet(f"{work}/counts")
    counts = spark.read.schema("key bigint, n bigint").parquet(f"{work}/counts")
    known = counts.agg(F.expr("coalesce(sum(n) FILTER (WHERE key < 0), 0)"), F.expr("count_if(key < 0 AND n > 0)"), F.expr("count_if(key >= 0)")).first()
    ends = blocks.agg(F.coalesce(F.sum(F.size(F.filter("trained", lambda t: t))), F.lit(0))).first()[0]
    n_tokens, n_distinct = known[0] + ends, known[1] + (ends > 0)

    context = F.shiftright("key", 8).bitwiseAND(F.lit((1 << 8 * SPLIT) - 1))
    grams = counts.where("key >= 0").withColumn("part", F.pmod(F.xxhash64(context), F.lit(max(GROUPS, known[2] // GROUP_KEYS))))
    # Nodes of two context bytes: at most 2^24 whatever the corpus, and some ten thousand in practice.
    roots = grams.where("n > 0").groupBy("part").applyInArrow(_roots, "node bigint, zeros double, ones double, weighted double").toArrow()
    roots = tree.Level(*(roots.column(c).to_numpy() for c in ("node", "zeros", "ones", "weighted")), np.ones(roots.num_rows))
    top = tree.levels(roots, SPLIT, 0)[:SPLIT]
    values = grams.groupBy("part").applyInArrow(lambda group: _predict(group, top), "key bigint, value double")
    values = values.union(counts.where("key < 0").select("key", F.col("n").cast("double")))

    answers = asked.select("block", "key").join(values, "key").groupBy("block")
    scored = blocks.groupBy("block").cogroup(answers).applyInArrow(
        lambda own, found: _score(own, found, n_tokens, n_distinct, ends),
        "doc_id bigint, trained boolean, n_tokens bigint, n_known bigint, base_score double, score double, n_bytes bigint",
    )
    return scored.select(
        "doc_id", "trained", "n_tokens", "n_known", F.lit(n_tokens).cast("long").alias("train_tokens"), "base_score", "score", (-F.col("score") / F.log10(F.lit(2.0)) / F.col("n_bytes")).alias("bits_per_byte")
    )
