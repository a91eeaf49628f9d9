"""Exporting transactions as six-field JSON messages.

The message carries no key and no extra fields; the lenient parser reads it
back to the same user, transaction, amount, type, direction and event time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.timefmt import utc_time_text


def transactions_to_json(txns: DataFrame) -> DataFrame:
    """One ``value`` per transaction: ids and amount as JSON numbers (amount
    with two places), time as ``YYYY-MM-DD HH:MM:SS`` UTC."""
    body = F.struct(
        F.col("user_id").alias("user_id"),
        F.col("transaction_amount").cast("decimal(18,2)").alias("transaction_amount"),
        F.col("dep_or_withdraw").alias("dep_or_withdraw"),
        utc_time_text(F.col("event_timestamp")).alias("timestamp_str"),
        F.col("transaction_id").alias("transaction_id"),
        F.col("transaction_type").alias("transaction_type"),
    )
    return txns.select(F.to_json(body, {"ignoreNullFields": "false"}).alias("value"))


def publish_to_topic(messages: DataFrame, bootstrap_servers: str, topic: str, **options: str) -> None:
    """Send unkeyed messages to a Kafka topic (needs the Kafka connector on
    the classpath)."""
    (
        messages.select("value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .options(**options)
        .save()
    )
