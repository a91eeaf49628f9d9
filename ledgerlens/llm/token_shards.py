"""Token ids of a corpus in compressed shard files that answer questions directly.

A shard holds the ids of consecutive documents as a wavelet matrix: one bit-plane
for each bit of an id. The planes give single tokens, counts and places of a token
without unpacking the rest. Files are Parquet with one row per shard:

    shard      bigint         order of the shards; documents ascend by key over all of them
    keys       array<bigint>  keys of the shard's documents
    lengths    array<int>     ids of each document, with the end id
    n_tokens   bigint         ids in the shard
    planes     binary         bit-planes, highest bit first, each in n_tokens / 64 + 1
                              little-endian 64-bit words (rounded down)
"""

from __future__ import annotations

import functools
import itertools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.pieces import read_file
from ledgerlens.llm.text import SPACES, numbered, row_chunks, text_bytes, words
from ledgerlens.llm.wavelet import WaveletMatrix

SHARD_TOKENS = 1 << 20
FORMAT = "shard bigint, keys array<bigint>, lengths array<int>, n_tokens bigint, planes binary"

# ASCII letters, then signs other than an apostrophe, which may begin a token with letters.
_LETTERS_THEN_SIGNS = re.compile(r"([A-Za-z]*)([!-&(-/:-@\[-`{-~]*)")


class Encoder:
    """Token ids of texts. If the tokenizer drops white space, each distinct word is
    encoded once and its ids are put in wherever it occurs."""

    def __init__(self, tokenizer: bytes, most_words: int = 2_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.own, self.most_words = Tokenizer.from_str(tokenizer.decode()), most_words
        apart, together = self._whole(["Ab", "c", ""]), self._whole(["Ab c", " Ab\n\tc ", " "])
        self.by_word = together == [apart[0] + apart[1]] * 2 + [[]]
        self.lower = self._whole(["AbC", "X"]) == self._whole(["abc", "x"])
        # Where the model alone gives the ids of letters before signs, it does so several times faster.
        probe = ["a", "the", "zyxwvutsrqponmlkjihgfedcba", "word,", "of.", "to%%%", "(", "].)"]
        self.tails, self.plain = {"": []}, True
        self.plain = self._whole(probe) == self._encode_words(probe)
        self.forget()

    def forget(self) -> None:
        """Words as ascending hashes, the number of each, and the ids of all in order of their numbers."""
        self.hashes, self.number = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.ids, self.ends = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def _whole(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.own.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, new: list[str]) -> list[list[int]]:
        parts = [_LETTERS_THEN_SIGNS.fullmatch(w) if self.plain else None for w in new]
        tails = list({p[2] for p in parts if p} - self.tails.keys())
        self.tails.update(zip(tails, self._whole(tails), strict=True))
        rest = iter(self._whole([w for w, p in zip(new, parts, strict=True) if not p]))
        tokenize = self.own.model.tokenize
        return [[t.id for t in tokenize(p[1].lower() if self.lower else p[1])] + self.tails[p[2]] if p else next(rest) for p in parts]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and how many each has."""
        if not self.by_word:
            ids = self._whole(texts.fill_null("").to_pylist())
            return np.fromiter(itertools.chain(*ids), np.uint32), np.array([len(i) for i in ids], np.int64)
        found = words(texts, SPACES, self.lower)
        if not len(found.hashes):
            return np.empty(0, np.uint32), np.zeros(len(texts), np.int64)
        distinct, codes = numbered(found.hashes)
        if len(self.hashes) + len(distinct) > self.most_words:
            self.forget()
        at = np.searchsorted(self.hashes, distinct)
        unknown = np.ones(len(distinct), bool)
        unknown[at < len(self.hashes)] = self.hashes[at[at < len(self.hashes)]] != distinct[at < len(self.hashes)]
        if unknown.any():
            place = np.empty(len(distinct), np.int64)
            place[codes] = np.arange(len(codes))
            data, place = text_bytes(texts)[0].tobytes(), place[unknown]
            spans = zip(found.starts[place].tolist(), (found.starts + found.lengths)[place].tolist(), strict=True)
            ids = self._encode_words([data[a:b].decode() for a, b in spans])
            self.number = np.insert(self.number, at[unknown], np.arange(len(ids)) + len(self.hashes))
            self.hashes = np.insert(self.hashes, at[unknown], distinct[unknown])
            self.ends = np.concatenate((self.ends, self.ends[-1] + np.cumsum([len(i) for i in ids])))
            self.ids = np.concatenate((self.ids, np.fromiter(itertools.chain(*ids), np.uint32)))
            at = np.searchsorted(self.hashes, distinct)
        word = self.number[at][codes]
        counts = self.ends[word + 1] - self.ends[word]
        before = np.concatenate(([0], np.cumsum(counts)))
        out = self.ids[np.arange(before[-1]) + np.repeat(self.ends[word] - before[:-1], counts)]
        return out, np.diff(before[found.offsets])


@functools.cache
def encoder(tokenizer: bytes) -> Encoder:
    """One encoder for as long as a Python worker lives."""
    return Encoder(tokenizer)


def _shard(number: int, keys: list[pa.Array], ids: list[np.ndarray], lengths: list[np.ndarray]) -> pa.RecordBatch:
    tokens, lengths = np.concatenate(ids), np.concatenate(lengths)
    small = tokens.astype(np.uint16) if tokens.max() < 1 << 16 else tokens
    one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
    planes = pa.array([WaveletMatrix.build(small).to_bytes()], pa.binary())
    return pa.record_batch([pa.array([number]), one(pa.concat_arrays(keys)), one(pa.array(lengths.astype(np.int32))), pa.array([len(tokens)]), planes], ["shard", "keys", "lengths", "n_tokens", "planes"])


def _write(batches: Iterator[pa.RecordBatch], tokenizer: bytes, end_id: int) -> Iterator[pa.RecordBatch]:
    own = encoder(tokenizer)
    number = TaskContext.get().partitionId() << 32
    keys, ids, lengths = [], [], []
    for batch in batches:
        for part in row_chunks(batch, "text"):
            tokens, counts = own.encode(part.column("text"))
            keys.append(part.column("key"))
            ids.append(np.insert(tokens, np.cumsum(counts), np.uint32(end_id)))
            lengths.append(counts + 1)
            if sum(map(len, ids)) >= SHARD_TOKENS:
                yield _shard(number, keys, ids, lengths)
                keys, ids, lengths, number = [], [], [], number + 1
    if keys:
        yield _shard(number, keys, ids, lengths)


def write_token_shards(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, text: str = "text", key: str = "doc_id") -> None:
    """Encode every document, end it with ``end_id`` and write all in ascending key order.

    Null and empty texts have the end id alone. Documents without a key come first;
    the order of rows with one key is open. Other columns aren't written.
    """
    tokenizer = read_file(docs.sparkSession, tokenizer_path)
    ordered = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).repartitionByRange("key").sortWithinPartitions("key")
    ordered.mapInArrow(lambda batches: _write(batches, tokenizer, end_id), FORMAT).write.option("compression", "zstd").parquet(path)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            one = {n: batch.column(n)[row] for n in batch.schema.names}
            tokens = WaveletMatrix.from_bytes(one["planes"].as_py(), one["n_tokens"].as_py()).all()
            lengths = one["lengths"].values.to_numpy()
            ends = np.cumsum(lengths, dtype=np.int64)
            offsets = pa.py_buffer(np.concatenate(([0], ends * 4)).astype(np.int32))
            ids = pa.Array.from_buffers(pa.binary(), len(lengths), [None, offsets, pa.py_buffer(tokens)])
            yield pa.record_batch([one["keys"].values, pa.array(one["start"].as_py() + ends - lengths), pa.array(lengths.astype(np.int64)), ids], ["doc_id", "start", "n_tokens", "ids"])


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers)."""
    shards = spark.read.schema(FORMAT).parquet(path)
    before = F.sum("n_tokens").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    starts = shards.select("shard", "n_tokens").select("shard", F.coalesce(before, F.lit(0)).alias("start"))
    if shards.count() <= 1_000_000:  # 16 bytes a shard
        starts = F.broadcast(starts)
    return shards.join(starts, "shard").mapInArrow(_read, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def find_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """Every occurrence of a token: ``doc_id`` and ``position`` in the document. Only its bits are followed."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                at = WaveletMatrix.from_bytes(row["planes"], row["n_tokens"]).positions(token)
                starts = np.cumsum([0, *row["lengths"]])
                doc = np.searchsorted(starts, at, side="right") - 1
                yield pa.record_batch([pa.array(row["keys"], pa.int64()).take(pa.array(doc)), pa.array(at - starts[doc])], ["doc_id", "position"])

    return spark.read.schema(FORMAT).parquet(path).mapInArrow(find, "doc_id bigint, position bigint")
