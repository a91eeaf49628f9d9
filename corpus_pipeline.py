"""From raw documents to token ids: the stages of corpus preparation, in order.

Each stage reads what the one before it kept. All but the last return rows with
the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm.decontaminate import RESULT, is_contaminated, mark_benchmark_passages
from ledgerlens.llm.exact_dedup import drop_duplicates
from ledgerlens.llm.language import fit_centroids, identify_language
from ledgerlens.llm.near_duplicates import link_similar
from ledgerlens.llm.pieces import encode_pieces
from ledgerlens.llm.queries import read_documents, tokenizer_file
from ledgerlens.sources.workdir import new_work_dir, shared_root


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those unlike every language that the labelled ones show."""
    return identify_language(docs, fit_centroids(docs)).where("accepted").select(docs.columns)


def keep_one_of_equal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    shared_root(spark)
    return drop_duplicates(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each class of similar documents keep the one with the smallest id."""
    shared_root(spark)
    return docs.join(link_similar(docs).where("class_id <> doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more repeats benchmark items."""
    marked = mark_benchmark_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return marked.where(~is_contaminated()).drop(RESULT)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to."""
    return encode_pieces(docs, tokenizer_file("piece_bpe_32k.model")).select("doc_id", "lang", "source", "ids", "decoded")


STAGES = [
    ("language identification", keep_known_languages),
    ("exact de-duplication", keep_one_of_equal),
    ("near-duplicate removal", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_copies),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each one's result is written and read again."""
    docs = read_documents(spark, sf_dir)
    work = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{work}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
