"""Jobs over a data folder's text tables, with the parameters used in production."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.collocations import find_collocations
from ledgerlens.llm.decontaminate import is_contaminated, mark_benchmark_passages
from ledgerlens.llm.exact_dedup import mark_duplicates
from ledgerlens.llm.language import fit_centroids, identify_language
from ledgerlens.llm.language_model import score_documents
from ledgerlens.llm.licenses import find_licenses
from ledgerlens.llm.near_duplicates import link_similar
from ledgerlens.llm.personal_data import KINDS, find_personal_data, span_text
from ledgerlens.llm.pieces import encode_pieces
from ledgerlens.llm.quality import cotrain, score_quality
from ledgerlens.llm.token_shards import read_token_shards, write_token_shards
from ledgerlens.sources.workdir import new_work_dir, shared_root


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    shared_root(spark)
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def in_fold(folds: int, key: str = "doc_id") -> Column:
    """Documents held out of training: one in ``folds``, by the checksum of their key's text."""
    return F.crc32(F.col(key).cast("string")) % folds == 0


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token shards and read back each one's place, size and checksum."""
    path = new_work_dir(spark, "token-shards")
    write_token_shards(read_documents(spark, data_dir), path, tokenizer_file("word_bpe_49k.json"), end_id=1)
    return read_token_shards(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode all documents; count and digest the ids and the decoded text."""
    docs = encode_pieces(read_documents(spark, data_dir).select("doc_id", "text"), tokenizer_file("piece_bpe_32k.model"))
    return docs.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat another one's text, and which of them stays."""
    return mark_duplicates(read_documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model that saw four fifths of them."""
    docs = read_documents(spark, data_dir)
    model = fit_centroids(docs.where(~in_fold(5)))
    return identify_language(docs.select("doc_id", "text"), model).select("doc_id", in_fold(5).alias("held_out"), "lang_pred", "score", "accepted")


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items."""
    docs = mark_benchmark_passages(read_documents(spark, data_dir).select("doc_id", "text"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    items = F.col("contamination.items")
    return docs.select(
        "doc_id",
        "contamination.n_words",
        "contamination.n_hit",
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
        "contamination.spans",
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and number of links of each document under 5-word Jaccard similarity of 0.8."""
    return link_similar(read_documents(spark, data_dir))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of each document under models of nine tenths of them."""
    scores = score_documents(read_documents(spark, data_dir), ~in_fold(10))
    return scores.select("doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices and texts in all documents."""
    return find_licenses(read_documents(spark, data_dir))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all documents, learned from the labels of four fifths of them."""
    docs = read_documents(spark, data_dir)
    model = cotrain(docs, spark.read.parquet(f"{data_dir}/labels.parquet").where(~in_fold(5)))
    return score_quality(docs, model).withColumn("held_out", in_fold(5))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents, by its form and by its surroundings."""
    found = find_personal_data(read_documents(spark, data_dir))
    number = lambda k: F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long")
    return found.select("doc_id", *(number(k).alias(f"n_{kind}") for k, kind in enumerate(KINDS)), F.sha2(span_text(F.col("base")), 256).alias("base_sha256"), span_text(F.col("spans")).alias("spans"))


def phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 best phrases of each language that occur 100 times or more."""
    return find_collocations(read_documents(spark, data_dir))
