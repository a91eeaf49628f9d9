"""Language identification by the nearest of several centroids per language.

A text is a TF-IDF vector of its byte trigrams and pairs, hashed to a fixed
width and scaled to length 1. Each language's training texts are clustered, so
that different kinds of text get centroids of their own. A text far from all
centroids, compared with training texts of its length, is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.text import row_chunks, text_bytes

WIDTH = 1 << 12
UNKNOWN = "und"

# ASCII letters in lower case, all other ASCII as a space, other bytes as they are.
_LETTERS = np.arange(256, dtype=np.uint32)
_LETTERS[:128] = 0x20
_LETTERS[0x61:0x7B] = _LETTERS[0x41:0x5B] = np.arange(0x61, 0x7B)


class Centroids(NamedTuple):
    languages: list[str]  # one for each centroid
    vectors: np.ndarray
    idf: np.ndarray
    least: np.ndarray  # by the power of two of a text's bytes: a lower similarity is rejected


def gram_counts(texts: pa.Array, letters: np.ndarray = _LETTERS) -> np.ndarray:
    """Hashed counts of each text's byte pairs and trigrams; ``letters`` says what each byte counts as."""
    data, rows = text_bytes(texts)
    n = len(rows) - 1
    letters = letters[data]
    row = np.repeat(np.arange(n, dtype=np.uint32) * np.uint32(WIDTH), np.diff(rows))
    out = np.zeros(n * WIDTH, np.float32)
    gram = letters
    for size in (2, 3):
        if len(data) < size:
            continue
        gram = gram[:-1] * np.uint32(257) + letters[size - 1 :]
        place = ((gram * np.uint32(2654435761)) >> np.uint32(32 - WIDTH.bit_length() + 1)) + row[: len(gram)]
        out += np.bincount(place, minlength=n * WIDTH)
        # Take back the few that begin in one text and end in another.
        ends = np.unique(rows[1:-1, None] - np.arange(1, size))
        ends = ends[(ends >= 0) & (ends < len(gram))]
        np.subtract.at(out, place[ends[row[ends] != row[ends + size - 1]]], 1)
    return out.reshape(n, WIDTH)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=-1, keepdims=True), 1e-12)


def _vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return _unit(np.log1p(counts) * idf)


def _cluster(x: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Centres of up to k groups of unit vectors, by cosine; starts are the texts least like those chosen before."""
    centres = x[:1]
    while len(centres) < min(k, len(x)):
        centres = np.concatenate((centres, x[[(x @ centres.T).max(axis=1).argmin()]]))
    for _ in range(rounds):
        nearest = (x @ centres.T).argmax(axis=1)
        centres = _unit(np.stack([x[nearest == c].mean(axis=0) if (nearest == c).any() else centres[c] for c in range(len(centres))]))
    return centres


def fit_centroids(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", per_language: int = 400, clusters: int = 4, tolerance: float = 0.5, low: float = 0.01) -> Centroids:
    """Learn from at most ``per_language`` texts of each language, those with the smallest hashes of their keys.

    Rows without text or language are left out. A text is rejected if its
    similarity is below ``tolerance`` times the ``low`` quantile among all labelled texts of
    its length, by powers of two, that have a byte pair. A length without any takes the bound of
    the next shorter one; for texts shorter than all of those, the bound falls with the length.
    """
    rows = labelled.where(F.col(text).rlike(r"\p{L}") & F.col(lang).isNotNull()).select(F.col(key).alias("key"), F.col(lang).cast("string").alias("lang"), F.xxhash64(key).alias("order"))
    first = rows.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("order", "key"))).where(F.col("place") <= per_language)
    # At most per_language keys for each language: small enough for every task.
    chosen = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).cast("string").alias("lang")).join(F.broadcast(first.select("key", "lang", "order")), ["key", "lang"])
    # Clusters grow from the first text: in a fixed order the table's partitions don't matter.
    counts = chosen.mapInArrow(_count_batches, "order bigint, lang string, counts binary").toArrow().sort_by([("order", "ascending"), ("counts", "ascending")])
    languages = np.array(counts.column("lang").to_pylist(), object)
    if not len(languages):
        return Centroids([], np.zeros((0, WIDTH), np.float32), np.ones(WIDTH, np.float32), np.zeros(64))
    x = np.stack([np.frombuffer(b, np.uint16) for b in counts.column("counts").to_pylist()]).astype(np.float32)
    idf = np.log((1 + len(x)) / (1 + (x > 0).sum(axis=0))).astype(np.float32) + 1
    x = _vectors(x, idf)
    centres = {name: _cluster(x[languages == name], clusters) for name in sorted(set(languages))}
    vectors = np.concatenate(list(centres.values()))
    model = Centroids([n for n, c in centres.items() for _ in c], vectors, idf, np.zeros(64))
    paired = labelled.where(F.col(text).rlike(r"\p{L}") & F.col(lang).isNotNull() & (F.octet_length(text) > 1)).select(F.col(text).alias("text"))
    near = paired.mapInArrow(lambda batches: _similarities(batches, model), "length int, score double")
    bounds = dict(near.groupBy("length").agg(F.percentile_approx("score", low)).collect())
    if bounds:
        shortest = min(bounds)
        for k in range(64):
            model.least[k] = bounds[shortest] * 2.0 ** (k - shortest) if k < shortest else bounds.get(k, model.least[k - 1])
    return model._replace(least=model.least * tolerance)


def _length(texts: pa.Array) -> np.ndarray:
    return np.log2(np.diff(text_bytes(texts)[1]) + 1).astype(int)


def _similarities(batches: Iterator[pa.RecordBatch], model: Centroids) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in row_chunks(batch, "text"):
            for k in range(0, part.num_rows, 256):
                texts = part.slice(k, 256).column("text")
                score = (_vectors(gram_counts(texts), model.idf) @ model.vectors.T).max(axis=1)
                yield pa.record_batch([pa.array(_length(texts), pa.int32()), pa.array(score, pa.float64())], ["length", "score"])


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in row_chunks(batch, "text"):
            for k in range(0, part.num_rows, 256):
                rows = part.slice(k, 256)
                counts = np.minimum(gram_counts(rows.column("text")), 65535).astype(np.uint16)
                yield pa.record_batch([rows.column("order"), rows.column("lang"), pa.array([c.tobytes() for c in counts], pa.binary())], ["order", "lang", "counts"])


def _nearest(batches: Iterator[pa.RecordBatch], text: str, model: Centroids) -> Iterator[pa.RecordBatch]:
    names = pa.array(model.languages, pa.string())
    for batch in batches:
        for part in row_chunks(batch, text):
            for k in range(0, part.num_rows, 256):
                rows = part.slice(k, 256)
                texts = rows.column(rows.schema.get_field_index(text))
                near = _vectors(gram_counts(texts), model.idf) @ model.vectors.T
                best = near.argmax(axis=1)
                score = np.clip(near[np.arange(len(best)), best], 0, 1).astype(np.float64)
                lettered = rows.column(rows.schema.get_field_index("_lettered")).to_numpy(zero_copy_only=False)
                guess = names.take(pa.array(best)).to_numpy(zero_copy_only=False)
                out = rows.drop_columns(["_lettered"])
                yield (
                    out.append_column("lang_pred", pa.array(np.where(lettered, guess, UNKNOWN), pa.string()))
                    .append_column("score", pa.array(np.where(lettered, score, 0.0)))
                    .append_column("accepted", pa.array(lettered & (score >= model.least[_length(texts)])))
                )


def identify_language(docs: DataFrame, model: Centroids, text: str = "text") -> DataFrame:
    """The documents with ``lang_pred`` (the nearest centroid's language),
    ``score`` (cosine similarity, 0 to 1) and ``accepted`` (false if the text is
    too far from every centroid).

    A null text, or one without a letter, is ``und`` with score 0 and isn't
    accepted; so is every text if the model learned no language. Of equally near
    centroids the first language by name wins. Columns with the names of results
    are replaced.
    """
    results = {"lang_pred": T.StringType(), "score": T.DoubleType(), "accepted": T.BooleanType()}
    kept = docs.drop(*results)
    lettered: Column = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    if not model.languages:
        return kept.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0), "accepted": F.lit(False)})
    schema = T.StructType([*kept.schema.fields, *(T.StructField(n, t) for n, t in results.items())])
    return kept.withColumn("_lettered", lettered).mapInArrow(lambda batches: _nearest(batches, text, model), schema)
