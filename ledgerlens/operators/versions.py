"""Versions of a transaction: last arrival wins per user and transaction id.

A transaction's identity is ``(user_id, transaction_id)``; a sender restarts its
ids, so re-sent messages and corrections reuse a pair. All operators here are
single ``groupBy`` aggregations, whose map-side partial aggregation absorbs a
pair (or a text) repeated millions of times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.parse import lenient_fields

KEY = ("user_id", "transaction_id")
VERSION_FIELDS = ("transaction_amount", "transaction_type", "dep_or_withdraw", "event_timestamp")
LATEST_COLUMNS = ["user_id", "transaction_id", "msg_seq", *VERSION_FIELDS, "versions"]


def latest_transactions(valid: DataFrame) -> DataFrame:
    """The current version of every pair among valid rows, with its count of
    versions (exact re-sends included)."""
    last = F.max(F.struct("msg_seq", *VERSION_FIELDS)).alias("last")
    return (
        valid.groupBy(*KEY)
        .agg(last, F.count(F.lit(1)).alias("versions"))
        .select(*KEY, "last.msg_seq", *[f"last.{c}" for c in VERSION_FIELDS], "versions")
    )


def correction_report(valid: DataFrame) -> DataFrame:
    """Pairs whose versions disagree on amount, type, direction or time, with
    the first and last amount and the number of distinct amounts."""
    content = F.struct(*VERSION_FIELDS)
    grouped = valid.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min(F.struct("msg_seq", "transaction_amount")).alias("first"),
        F.max(F.struct("msg_seq", "transaction_amount")).alias("last"),
        F.count_distinct("transaction_amount").alias("distinct_amounts"),
        F.min(content).alias("lo"),
        F.max(content).alias("hi"),
    )
    return grouped.filter(F.col("lo") != F.col("hi")).select(
        *KEY,
        "versions",
        F.col("first.msg_seq").alias("first_seq"),
        F.col("last.msg_seq").alias("last_seq"),
        F.col("first.transaction_amount").alias("first_amount"),
        F.col("last.transaction_amount").alias("last_amount"),
        "distinct_amounts",
    )


def duplicate_deliveries(messages: DataFrame) -> DataFrame:
    """Message texts delivered two or more times, compared exactly.

    The text is parsed once per group, after aggregation.
    """
    grouped = (
        messages.filter(F.col("msg_value").isNotNull())
        .groupBy("msg_value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min(F.struct("msg_seq", "msg_time")).alias("first"),
            F.max(F.struct("msg_seq", "msg_time")).alias("last"),
        )
        .filter(F.col("copies") >= 2)
    )
    user_id = lenient_fields(F.col("msg_value"))["user_id"]
    return grouped.select(
        F.col("first.msg_seq").alias("first_seq"),
        F.col("last.msg_seq").alias("last_seq"),
        "copies",
        user_id.alias("user_id"),
        (F.unix_millis(F.col("last.msg_time")) - F.unix_millis(F.col("first.msg_time"))).alias("span_ms"),
    )


def merge_batch(stored: DataFrame, valid_batch: DataFrame, high_water: int | None) -> DataFrame:
    """Merge one batch of valid rows into the stored table of current versions.

    Rows at or below ``high_water`` (the largest ``msg_seq`` merged so far)
    were merged before, so replaying a batch changes nothing. Per pair the
    larger ``msg_seq`` wins and ``versions`` adds the new rows.
    """
    fresh = valid_batch if high_water is None else valid_batch.filter(F.col("msg_seq") > F.lit(high_water))
    incoming = latest_transactions(fresh)
    both = stored.select(*LATEST_COLUMNS).unionByName(incoming.select(*LATEST_COLUMNS))
    last = F.max(F.struct("msg_seq", *VERSION_FIELDS)).alias("last")
    return (
        both.groupBy(*KEY)
        .agg(last, F.sum("versions").alias("versions"))
        .select(*KEY, "last.msg_seq", *[f"last.{c}" for c in VERSION_FIELDS], "versions")
    )


def latest_schema():
    """Columns of the table of current transactions."""
    from pyspark.sql import types as T

    return T.StructType(
        [
            T.StructField("user_id", T.IntegerType()),
            T.StructField("transaction_id", T.IntegerType()),
            T.StructField("msg_seq", T.LongType()),
            T.StructField("transaction_amount", T.DecimalType(18, 2)),
            T.StructField("transaction_type", T.StringType()),
            T.StructField("dep_or_withdraw", T.StringType()),
            T.StructField("event_timestamp", T.TimestampType()),
            T.StructField("versions", T.LongType()),
        ]
    )
