"""Document quality by co-training: two classifiers with separate views teach each other.

One sees what a text is written with (its byte pairs and trigrams, and its layout),
the other facts about the page: source, language and length. In each round both
look at all unlabelled documents, and each labels those that it is surest of for the other one. At the end
both are calibrated together on labelled documents that neither has seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.language import WIDTH, gram_counts
from ledgerlens.llm.text import row_chunks, text_bytes

_BYTES = np.arange(256, dtype=np.uint32)
# Line breaks, spaces, digits, capitals, other ASCII signs.
_KINDS = [bytes([10]), bytes([32]), bytes(range(48, 58)), bytes(range(65, 91)), bytes([*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)])]
_KIND_OF = np.full(256, len(_KINDS), np.int64)
for _k, _signs in enumerate(_KINDS):
    _KIND_OF[list(_signs)] = _k
_NAMES = 32  # hashed values of source and language


class Model(NamedTuple):
    weights: np.ndarray
    bias: float
    mean: np.ndarray
    scale: np.ndarray

    def logit(self, x: np.ndarray) -> np.ndarray:
        weights = self.weights / self.scale
        return x @ weights + (self.bias - self.mean @ weights)


class QualityModel(NamedTuple):
    content: Model
    page: Model
    both: Model  # calibration: from the two logits to one


def content_view(texts: pa.Array) -> np.ndarray:
    """Byte pairs and trigrams of each text as a unit vector, and its shares of several kinds of signs."""
    counts = np.log1p(gram_counts(texts, _BYTES))
    counts /= np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1e-12)
    data, rows = text_bytes(texts)
    sizes, kinds = np.diff(rows), len(_KINDS) + 1
    signs = np.bincount(np.repeat(np.arange(len(counts)) * kinds, sizes) + _KIND_OF[data], minlength=len(counts) * kinds)
    layout = np.log((signs.reshape(-1, kinds)[:, :-1] + 1) / (sizes[:, None] + 20)).astype(np.float32)
    return np.concatenate((counts, layout), axis=1)


def page_view(texts: pa.Array, names: np.ndarray) -> np.ndarray:
    """The size of each text, and one column for each hashed name."""
    sizes = np.diff(text_bytes(texts)[1])
    out = np.zeros((len(sizes), 1 + _NAMES), np.float32)
    out[:, 0] = np.log1p(sizes)
    for column in names.T:
        out[np.arange(len(out)), 1 + column] = 1
    return out


def _fit(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 100) -> Model:
    """Logistic regression in which both classes weigh the same, by accelerated gradient steps."""
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-3
    z = (x - mean) / scale / np.sqrt(x.shape[1])
    share = np.where(y == 1, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1)).astype(np.float32)
    weights = ahead = np.zeros(x.shape[1] + 1, np.float32)
    z = np.concatenate((z, np.ones((len(z), 1), np.float32)), axis=1)
    pace = 4 / ((share[:, None] * z**2).sum() + penalty)
    for step in range(steps):
        slope = z.T @ (share * (1 / (1 + np.exp(-z @ ahead)) - y)) + penalty * ahead
        new = ahead - pace * slope
        ahead, weights = new + step / (step + 3) * (new - weights), new
    return Model(weights[:-1] / np.sqrt(x.shape[1]), float(weights[-1]), mean, scale)


def _batches_with_views(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in batches:
        for part in row_chunks(batch, "text"):
            for k in range(0, part.num_rows, rows):
                some = part.slice(k, rows)
                names = np.stack([some.column("source").to_numpy(), some.column("lang").to_numpy()], axis=1)
                yield some, content_view(some.column("text")), page_view(some.column("text"), names)


def _prepare(docs: DataFrame) -> DataFrame:
    name = lambda c: F.pmod(F.xxhash64(F.lit(c), F.col(c).cast("string")), F.lit(_NAMES))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text"), name("source").alias("source"), name("lang").alias("lang"))


def _views(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for some, content, page in _batches_with_views(batches):
        packed = [pa.array([r.tobytes() for r in view], pa.binary()) for view in (content.astype(np.float16), page.astype(np.float32))]
        yield pa.record_batch([some.column("doc_id"), *packed], ["doc_id", "content", "page"])


def _read_views(docs: DataFrame, chosen: DataFrame) -> tuple[pa.Table, list[np.ndarray]]:
    """Ids and both views of the chosen documents, in order of their ids; ``chosen`` has a bounded number of rows."""
    few = F.broadcast(chosen)
    rows = _prepare(docs).join(few.select("doc_id"), "doc_id", "left_semi").mapInArrow(_views, "doc_id bigint, content binary, page binary")
    table = rows.dropDuplicates(["doc_id"]).join(few, "doc_id").toArrow().sort_by("doc_id")
    unpack = lambda name, kind, width: np.frombuffer(b"".join(table.column(name).to_pylist()), kind).reshape(-1, width).astype(np.float32)
    return table, [unpack("content", np.float16, WIDTH + len(_KINDS)), unpack("page", np.float32, 1 + _NAMES)]


def _sure_ones(batches: Iterator[pa.RecordBatch], models: list[Model], sure: float) -> Iterator[pa.RecordBatch]:
    """Documents to which a view gives a class with certainty: ``doc_id``, ``view``, ``label`` and ``less``, the certainty below zero."""
    for some, *views in _batches_with_views(batches):
        for view, model in enumerate(models):
            chance = 1 / (1 + np.exp(-model.logit(views[view])))
            certain = np.maximum(chance, 1 - chance).astype(np.float64)
            found = np.flatnonzero(certain >= sure)
            columns = [np.full(len(found), view, np.int32), (chance[found] > 0.5).astype(np.int32), -certain[found]]
            yield pa.record_batch([some.column("doc_id").take(pa.array(found)), *map(pa.array, columns)], ["doc_id", "view", "label", "less"])


def cotrain(docs: DataFrame, labels: DataFrame, labelled: int = 2000, rounds: int = 4, sure: float = 0.95, each_round: int = 150) -> QualityModel:
    """Learn from at most ``labelled`` rows of labels (``doc_id``, ``quality`` 0 or 1),
    those whose ids have the smallest hashes, and from all unlabelled documents.

    In each round a view labels ``each_round`` documents of each class for the other one:
    the surest of all that it gives a probability of ``sure`` or more and that the other one has no label for. Every
    fourth labelled document is kept for calibration. Labels other than 0 and 1
    and those of unknown documents are left out. With one class or none among the
    labels, as in an empty table, the model gives every document the same score.
    """
    own = labels.where("quality in (0, 1) and doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality"))
    some = own.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(labelled).dropDuplicates(["doc_id"])
    table, views = _read_views(docs, some)
    y = table.column("quality").to_numpy().astype(np.float32)
    kept = np.arange(len(y)) % 4 == 3
    if len(set(y[~kept])) < 2:
        flat = [Model(np.zeros(v.shape[1], np.float32), 0.0, np.zeros(v.shape[1], np.float32), np.ones(v.shape[1], np.float32)) for v in views]
        return QualityModel(*flat, Model(np.zeros(2), 0.0, np.zeros(2), np.ones(2)))
    known = [(v[~kept], y[~kept]) for v in views]  # what each view learns from
    taught: set[tuple[int, int]] = set()  # (view, document)
    labelled_ids = own.select("doc_id").distinct()
    for _ in range(rounds):
        models, most = [_fit(*k) for k in known], each_round + len(taught)
        surest = _prepare(docs).where("doc_id is not null").mapInArrow(lambda batches, models=models: _sure_ones(batches, models, sure), "doc_id bigint, view int, label int, less double")
        # Only ids and numbers are shuffled, no texts.
        surest = surest.groupBy("doc_id", "view", "label").agg(F.min("less").alias("less")).join(labelled_ids, "doc_id", "left_anti").checkpoint()
        new: dict[int, dict[int, int]] = {0: {}, 1: {}}
        for view in (0, 1):
            for label in (0, 1):
                first = surest.where((F.col("view") == view) & (F.col("label") == label)).orderBy("less", "doc_id").limit(most).select("doc_id").collect()
                free = [r.doc_id for r in first if (1 - view, r.doc_id) not in taught]
                new[1 - view].update(dict.fromkeys(free[:each_round], label))
        if not any(new.values()):
            break
        ids = docs.sparkSession.createDataFrame([(k,) for k in sorted({*new[0], *new[1]})], "doc_id bigint")
        table, found = _read_views(docs, ids)
        place = {k: n for n, k in enumerate(table.column("doc_id").to_pylist())}
        for view, chosen in new.items():
            if chosen:
                rows = [place[k] for k in chosen]
                known[view] = (np.concatenate((known[view][0], found[view][rows])), np.concatenate((known[view][1], np.array(list(chosen.values()), np.float32))))
            taught |= {(view, k) for k in chosen}
    models = [_fit(*k) for k in known]
    logits = np.stack([m.logit(v) for m, v in zip(models, views, strict=True)], axis=1)
    seen = kept if len(set(y[kept])) == 2 else y >= 0
    return QualityModel(*models, _fit(logits[seen], y[seen], penalty=1e-2))


def _score(batches: Iterator[pa.RecordBatch], model: QualityModel) -> Iterator[pa.RecordBatch]:
    for some, content, page in _batches_with_views(batches):
        logits = np.stack([model.content.logit(content), model.page.logit(page)], axis=1)
        scores = 1 / (1 + np.exp(-np.concatenate((model.both.logit(logits)[:, None], logits), axis=1, dtype=np.float64)))
        yield pa.record_batch([some.column("doc_id"), *(pa.array(s) for s in scores.T)], ["doc_id", "quality", "content_quality", "page_quality"])


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """One row per document: ``doc_id``, ``quality`` (0 to 1, both views together) and
    the score of each view. The documents need ``doc_id``, ``text``, ``source`` and ``lang``.

    Null texts count as empty, null names as a name of their own; both get a score
    from what is known. Repeated rows each get a result.
    """
    return _prepare(docs).mapInArrow(lambda batches: _score(batches, model), "doc_id bigint, quality double, content_quality double, page_quality double")
