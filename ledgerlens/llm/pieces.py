"""SentencePiece encoding and decoding through a table of distinct chunks.

When no piece of a model has a white-space marker after another character, a
text can be cut before each run of markers and every chunk segmented alone.
Texts repeat their words, so each task segments a distinct chunk once and joins
the ids, and the decoded text, back by position.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerlens.llm.chunk_table import ChunkTable
from ledgerlens.llm.text import row_chunks

MARKER = "▁"


@functools.cache
def piece_table(model: bytes) -> ChunkTable:
    """Ids (as int32 bytes) and decoded text of chunks, kept while a Python worker lives.

    A chunk is given without its first marker: the model puts one before every text.
    """
    import sentencepiece

    own = sentencepiece.SentencePieceProcessor(model_proto=model)
    if any(MARKER in own.id_to_piece(i).lstrip(MARKER) for i in range(own.get_piece_size())):
        raise ValueError("pieces of this model cross white-space markers")
    if own.decode(own.encode(" a  b ")) != " a  b ":
        raise ValueError("this model changes white space, so its texts can't be cut at markers")
    marker = [own.piece_to_id(MARKER)]

    def segment(chunks: list[str]) -> list[tuple[bytes, str]]:
        # The model puts no marker before an empty text; here that stands for a lone marker.
        ids = [i if c else marker for c, i in zip(chunks, own.encode(chunks, num_threads=1), strict=True)]
        texts = own.decode(ids, num_threads=1)
        return [(np.array(i, np.int32).tobytes(), c if c == t or not c else t) for c, i, t in zip(chunks, ids, texts, strict=True)]

    return ChunkTable(segment)


def chunks(text: str) -> list[str]:
    """Cut before each run of markers; the first marker of each chunk is left out."""
    parts = text.replace(MARKER, " ").split(" ")
    if "" not in parts:
        return parts
    out, spaces = [], 0
    for k, part in enumerate(parts):
        if part or k == len(parts) - 1:
            out.append(" " * spaces + part)
            spaces = 0
        else:
            spaces += 1
    return out


def _encode(batches: Iterator[pa.RecordBatch], text: str, model: bytes) -> Iterator[pa.RecordBatch]:
    table = piece_table(model)
    for batch in batches:
        for part in row_chunks(batch, text):
            ids, decoded = [], []
            cut = [chunks(v) if v else [] for v in part.column(part.schema.get_field_index(text)).to_pylist()]
            table.learn(set().union(*cut))
            for own in cut:
                found = [table[c] for c in own]
                ids.append(b"".join([f[0] for f in found]))
                decoded.append(" ".join([f[1] for f in found]))
            ends = np.cumsum([0, *(len(i) // 4 for i in ids)]).astype(np.int32)
            tokens = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), np.int32)))
            out = part.drop_columns([c for c in ("ids", "decoded") if c in part.schema.names])
            yield out.append_column("ids", tokens).append_column("decoded", pa.array(decoded, pa.string()))


def read_file(spark: SparkSession, path: str) -> bytes:
    """A file's bytes, from any file system that Spark reads or the driver's own disk."""
    if os.path.exists(path):
        with open(path, "rb") as f:
            return f.read()
    return bytes(spark.read.format("binaryFile").load(path).first()["content"])


def encode_pieces(docs: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """The documents with ``ids`` (array<int>, as the model's own encoder gives
    them, without begin and end ids) and ``decoded`` (the text that these ids
    decode to).

    Null and empty texts have no ids and decode to an empty text. Repeated rows
    each get a result; columns named ids or decoded are replaced.
    """
    model = read_file(docs.sparkSession, model_path)
    kept = [f for f in docs.schema.fields if f.name not in ("ids", "decoded")]
    schema = T.StructType([*kept, T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())])
    return docs.mapInArrow(lambda batches: _encode(batches, text, model), schema)
