"""Phrases whose words occur together more often than chance explains.

Three scans of the texts. The first counts words. The second cuts all phrases by
hash into parts and keeps a Misra-Gries summary of each part: a table of counters
that may forget rare phrases, never one that occurs often enough. The third counts
those that survive exactly, by their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.shuffles import salted_join
from ledgerlens.llm.text import mix, row_chunks, text_bytes, words

PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
_SEPARATORS = b" \t" + PIECE_ENDS
_STEP = np.uint64(0x9E3779B97F4A7C15)
_KEY_BITS = 32  # of a phrase's hash inside its part
_HELD = 5_000_000  # phrase hashes sorted together; a worker needs some 40 bytes for each


def _phrases(texts: pa.Array, languages: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each length from 1 the phrases' hashes, their rows, and where they begin and end in the texts' bytes."""
    found = words(texts, _SEPARATORS)
    if not len(found.hashes):
        return
    data, _ = text_bytes(texts)
    ends = np.zeros(256, np.int64)
    ends[list(PIECE_ENDS)] = 1
    row = np.repeat(np.arange(len(texts)), np.diff(found.offsets))
    piece = np.cumsum(ends[data])[found.starts] + row
    stop = found.starts + found.lengths
    hashes, first = found.hashes ^ mix(languages[row]), np.arange(len(row))
    for size in range(1, longest + 1):
        if size > 1:
            whole = first + size - 1 < len(row)
            whole[whole] = piece[first[whole]] == piece[first[whole] + size - 1]
            first = first[whole]
            hashes = mix(hashes[whole] * _STEP + found.hashes[first + size - 1])
        yield hashes, row[first], found.starts[first], stop[first + size - 1]


def _texts_and_languages(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, pa.Array, np.ndarray]]:
    for batch in batches:
        for part in row_chunks(batch, "text"):
            yield part, part.column("text"), part.column("lang_hash").to_numpy().astype(np.int64).view(np.uint64)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in row_chunks(batch, "text"):
            counts = np.diff(words(part.column("text"), _SEPARATORS).offsets)
            yield pa.record_batch([part.column("lang"), pa.array(counts, pa.int64())], ["lang", "n"])


def _count_by_part(batches: Iterator[pa.RecordBatch], part_bits: int, longest: int) -> Iterator[pa.RecordBatch]:
    """Counts of phrases in some texts, one row for each part: sorted keys and their counts."""

    def counted(held: list[np.ndarray]) -> pa.RecordBatch:
        keys = np.concatenate(held)
        keys.sort()
        first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        counts = np.diff(np.append(first, len(keys))).astype(np.uint32)
        keys = keys[first]
        parts = np.arange(1 << part_bits, dtype=np.uint64)
        cuts = np.append(np.searchsorted(keys, parts << np.uint64(_KEY_BITS)), len(keys))
        keys, used = keys.astype(np.uint32), np.flatnonzero(np.diff(cuts))
        blobs = [pa.array([a[cuts[p] : cuts[p + 1]].tobytes() for p in used], pa.binary()) for a in (keys, counts)]
        return pa.record_batch([pa.array(used.astype(np.int32)), *blobs], ["part", "keys", "counts"])

    held, size = [], 0
    for _, texts, languages in _texts_and_languages(batches):
        for hashes, *_ in _phrases(texts, languages, longest):
            held.append(hashes >> np.uint64(64 - _KEY_BITS - part_bits))
            size += len(hashes)
        if size > _HELD:
            yield counted(held)
            held, size = [], 0
    if size:
        yield counted(held)


class Summary:
    """A Misra-Gries summary: counts that are too low by ``error`` at most, which stays below ``threshold``.

    It holds about ``capacity`` keys. With a capacity above the sum of all counts
    divided by the threshold, the error can't reach the threshold. If more is
    added than was expected, the summary grows rather than forget a frequent key.
    """

    def __init__(self, threshold: int, capacity: int):
        self.threshold, self.capacity, self.error = threshold, capacity, 0
        self.keys, self.counts = np.empty(0, np.uint32), np.empty(0, np.int64)

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        keys, counts = np.concatenate((self.keys, keys)), np.concatenate((self.counts, counts.astype(np.int64)))
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.empty(0, np.int64)
        self.keys, self.counts = keys[first], np.add.reduceat(counts, first) if len(first) else counts
        if len(self.keys) > self.capacity:
            cut = np.partition(self.counts, len(self.counts) - self.capacity - 1)[len(self.counts) - self.capacity - 1]
            cut = min(int(cut), self.threshold - 1 - self.error)
            kept = self.counts > cut
            self.keys, self.counts, self.error = self.keys[kept], self.counts[kept] - cut, self.error + cut

    def frequent(self) -> np.ndarray:
        """Every key with a sum of ``threshold`` or more, and maybe some others."""
        return self.keys[self.counts + self.error >= self.threshold]


def _survivors(batches: Iterator[pa.RecordBatch], threshold: int, capacity: int, bits: int) -> Iterator[pa.RecordBatch]:
    """Merge one part's counts; mark the keys that survive in a bitmap of ``bits``."""
    summary, held, size, part = Summary(threshold, capacity), [], 0, None

    def merge() -> None:
        summary.add(*(np.concatenate(a) for a in zip(*held, strict=True)))
        held.clear()

    for batch in batches:
        for part, keys, counts in zip(*(batch.column(k) for k in ("part", "keys", "counts")), strict=True):
            held.append((np.frombuffer(keys.as_buffer(), np.uint32), np.frombuffer(counts.as_buffer(), np.uint32)))
            size += len(held[-1][0])
            if size > max(1 << 20, capacity):
                merge()
                size = 0
    if held:
        merge()
    marks = np.zeros(bits, bool)
    marks[summary.frequent() & np.uint32(bits - 1)] = True
    yield pa.record_batch([pa.array([part.as_py()], pa.int32()), pa.array([np.packbits(marks).tobytes()])], ["part", "marks"])


class PhraseCounts:
    """Counts of phrases by their hashes. Each phrase is stored as text once, when it is first seen."""

    def __init__(self) -> None:
        self.known, self.place = np.empty(0, np.uint64), np.empty(0, np.int64)  # sorted hashes, and where their counts are
        self.counts = np.empty(0, np.int64)
        self.texts: list[pa.RecordBatch] = []

    def add(self, hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Add counts of distinct, sorted hashes; tell which are new. Their texts must follow, in the same order."""
        at = np.searchsorted(self.known, hashes)
        new = np.ones(len(hashes), bool)
        inside = at < len(self.known)
        new[inside] = self.known[at[inside]] != hashes[inside]
        places = np.empty(len(hashes), np.int64)
        places[~new] = self.place[at[~new]]
        places[new] = len(self.known) + np.arange(np.count_nonzero(new))
        self.known, self.place = np.insert(self.known, at[new], hashes[new]), np.insert(self.place, at[new], places[new])
        self.counts = np.concatenate((self.counts, np.zeros(np.count_nonzero(new), np.int64)))
        self.counts[places] += counts
        return new

    def rows(self) -> Iterator[pa.RecordBatch]:
        done = 0
        for texts in self.texts:
            counts = self.counts[done : done + len(texts)]
            done += len(texts)
            yield pa.record_batch([*texts.columns, pa.array(counts)], [*texts.schema.names, "n"])


def _count_survivors(batches: Iterator[pa.RecordBatch], marks: np.ndarray, part_bits: int, bits: int, longest: int, held: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """Counts of the marked phrases in a task's texts, by their words: one row for each phrase, unless there are more than ``held``."""
    found = PhraseCounts()
    for part, texts, languages in _texts_and_languages(batches):
        data = text_bytes(texts)[0].copy()
        data[(data > 0x40) & (data < 0x5B)] += 0x20
        data = data.tobytes()
        for size, (hashes, rows, starts, stops) in enumerate(_phrases(texts, languages, longest), 1):
            key = hashes >> np.uint64(64 - _KEY_BITS - part_bits)
            place = (key >> np.uint64(_KEY_BITS)) * np.uint64(bits) + (key & np.uint64(bits - 1))
            some = np.flatnonzero(marks[place >> np.uint64(3)] >> (np.uint64(7) - (place & np.uint64(7))).astype(np.uint8) & 1)
            if not len(some):
                continue
            distinct, first, counts = np.unique(hashes[some], return_index=True, return_counts=True)
            some = some[first][found.add(distinct, counts)]
            if not len(some):
                continue
            phrases = [data[a:b] for a, b in zip(starts[some].tolist(), stops[some].tolist(), strict=True)]
            if size > 1:
                phrases = [b" ".join(p.split()) if b"  " in p or b"\t" in p else p for p in phrases]
            found.texts.append(
                pa.record_batch(
                    [part.column("lang").take(pa.array(rows[some])), pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(np.full(len(some), size, np.int32))],
                    ["lang", "phrase", "size"],
                )
            )
        if len(found.known) > held:
            yield from found.rows()
            found = PhraseCounts()
    yield from found.rows()


def frequent_phrases(docs: DataFrame, threshold: int = 100, longest: int = 5, lang: str = "lang", text: str = "text", filter_bits: int = 28) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words that occur ``threshold`` times or more in
    their language (``lang``, ``phrase``, ``size``, ``n``), and the number of all
    words by language (``lang``, ``n``).

    Survivors are known to the last scan by a bitmap of two to the power of ``filter_bits`` bits,
    whatever their number. A fuller bitmap makes more phrases travel to be counted; it
    never changes the result.
    """
    spark = docs.sparkSession
    language = F.coalesce(F.col(lang).cast("string"), F.lit("und"))
    rows = docs.select(language.alias("lang"), F.xxhash64(language).alias("lang_hash"), F.col(text).alias("text")).where("text is not null")
    totals = rows.select("lang", "text").mapInArrow(_count_words, "lang string, n bigint").groupBy("lang").agg(F.sum("n").alias("n")).where("n > 0").checkpoint()
    most = (totals.agg(F.sum("n")).first()[0] or 0) * longest  # phrases
    # About 8 million phrases a part, in at most 4096 parts.
    part_bits = min(12, max(4, int(most // 8_000_000).bit_length()))
    capacity = 2 * most // (threshold << part_bits) + 1000
    bits = 1 << filter_bits - part_bits
    counted = rows.select("lang_hash", "text").mapInArrow(lambda batches: _count_by_part(batches, part_bits, longest), "part int, keys binary, counts binary")

    def survivors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _survivors(batches, threshold, capacity, bits)

    marks = np.zeros((1 << part_bits, bits // 8), np.uint8)
    for r in counted.groupBy("part").applyInArrow(survivors, "part int, marks binary").collect():
        marks[r.part] = np.frombuffer(r.marks, np.uint8)
    shared = spark.sparkContext.broadcast(marks.reshape(-1))
    exact = rows.mapInArrow(lambda batches: _count_survivors(batches, shared.value, part_bits, bits, longest), "lang string, phrase string, size int, n bigint")
    return exact.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).where(F.col("n") >= threshold), totals


def find_collocations(docs: DataFrame, most: int = 2000, threshold: int = 100, longest: int = 5, lang: str = "lang", text: str = "text", filter_bits: int = 28) -> DataFrame:
    """The ``most`` best phrases of each language: ``lang``, ``rank`` from 1, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    Words are separated by spaces and tabs, A-Z count as lower case, and no
    phrase crosses a line break or one of ``.,;:!?``. A phrase of two words or more with
    ``a`` >= ``threshold`` occurrences is cut in two parts, which occur ``l`` and ``r`` times
    among ``n`` words. ``score`` is 1000 * a * n / (l * r), rounded down, at the worst cut, the
    first of equal ones. A phrase that never occurs outside a longer one is left out.

    Null texts are empty, a null language is ``und``, and repeated rows count each
    time. Without frequent phrases, as in an empty table, there are no rows. Each
    text must fit in a worker's memory, about 40 times.
    """
    counts, totals = frequent_phrases(docs, threshold, longest, lang, text, filter_bits)
    counts = counts.checkpoint()
    several = counts.where("size > 1")

    # An occurrence of a phrase is one of its parts too, so the next longer phrases tell about all longer ones.
    words_of = several.where("size > 2").select("lang", F.split("phrase", " ").alias("words"), "size", "n")
    inside = F.explode(F.array(F.slice("words", F.lit(1), F.col("size") - 1), F.slice("words", F.lit(2), F.col("size") - 1))).alias("words")
    covered = words_of.select("lang", inside, "n").groupBy("lang", F.array_join("words", " ").alias("phrase")).agg(F.max("n").alias("longer"))
    own = several.join(covered, ["lang", "phrase"], "left").where("longer is null or longer < n").select("lang", "phrase", "size", F.col("n").alias("a"))

    split = F.split("phrase", " ")
    cuts = own.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    cuts = cuts.withColumn("head", F.array_join(F.slice(split, F.lit(1), F.col("cut")), " ")).withColumn("tail", F.array_join(F.slice(split, F.col("cut") + 1, F.col("size")), " "))
    for part, name in (("head", "l"), ("tail", "r")):
        cuts = salted_join(cuts, counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(name)), ["lang", part], "phrase")
    cuts = salted_join(cuts, totals, ["lang"], "phrase")
    wide = lambda c: f"cast({c} as decimal(18,0))"
    cuts = cuts.withColumn("score", F.expr(f"({wide('a')} * {wide('n')} * 1000) div ({wide('l')} * {wide('r')})"))
    worst = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("worst"))
    scored = worst.select("lang", "phrase", "a", "worst.l", "worst.r", "n", "worst.score")

    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of each share of a language's phrases first, so that no task sorts a whole language.
    share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*best)
    few = scored.withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= most)
    ranked = few.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).where(F.col("rank") <= most)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
