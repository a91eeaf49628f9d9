"""Exact de-duplication by 128-bit content hash, with collisions ruled out by
comparing the texts inside each group."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.shuffles import salted_join

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normalised(text: str = "text") -> F.Column:
    """Each run of white space as one space; null as an empty text."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), WHITE_SPACE, " ")


def mark_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", digest: Callable[[F.Column], F.Column] = F.md5) -> DataFrame:
    """One row per document: its key (as ``doc_id``), ``keep_id`` (smallest key
    among equal texts), ``group_size``, ``kept`` and ``text_sha256`` of the
    normalised text.

    Texts are equal when they are the same after normalising white space; null
    counts as empty. Rows that repeat text and key are one document, and all of
    them count as kept if it is. A null key wins over no other; where a group has
    only null keys, all its rows stay. An empty table gives an empty result.

    Only texts whose hash occurs more than once are compared. They are grouped by
    hash and whole text, which compares bytes and collapses copies before the
    shuffle.
    """
    body = docs.select(F.col(key).alias("doc_id"), normalised(text).alias("body")).withColumn("hash", digest("body"))
    hashed = body.select("doc_id", "hash", F.sha2("body", 256).alias("text_sha256")).checkpoint()

    repeated = hashed.groupBy("hash").count().where("count > 1").select("hash")
    suspects = salted_join(body, repeated, ["hash"], "doc_id", "left_semi")
    groups = (
        suspects.groupBy("hash", "body")
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("size"))
        .where("size > 1")
        .select("hash", F.sha2("body", 256).alias("text_sha256"), "first_id", "size")
    )
    found = hashed.join(groups, ["hash", "text_sha256"], "left")
    keep = F.when(F.col("size").isNull(), F.col("doc_id")).otherwise(F.col("first_id"))
    return found.select("doc_id", keep.alias("keep_id"), F.coalesce("size", F.lit(1)).cast("long").alias("group_size"), F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256")


def drop_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The documents without those that repeat another one's text.

    Rows that repeat text and key leave one row; rows without a key all stay.
    """
    marks = mark_duplicates(docs, text, key).select(F.col("doc_id").alias(key), "kept").checkpoint()
    kept = docs.join(marks.where("not kept"), key, "left_anti")
    delivered_again = marks.where("kept").groupBy(key).count().where("count > 1")
    return kept.join(delivered_again, key, "left_anti").union(kept.join(delivered_again, key, "left_semi").dropDuplicates([key, text]))
