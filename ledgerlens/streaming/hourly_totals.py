"""Hourly totals per type and direction, as a stream that keeps late rows.

An hour is published once event time has moved ``delay_seconds`` past its end.
Rows that come later still count: each batch publishes the hours that it closes
and publishes again those that its late rows revise.

A micro-batch stores its own sums under ``<root>/parts/batch_id=<n>`` and what it
publishes under ``<root>/published/batch_id=<n>``; a replayed batch replaces its
own folders. How far event time has come is kept beside the sums, so neither a
restart nor the split into batches changes a result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.operators.parse import valid_rows, validate
from ledgerlens.operators.quality import running_max_before
from ledgerlens.sources.tables import read_or_empty

HOUR = 3_600
KEY = ["hour_start", "transaction_type", "dep_or_withdraw"]
SUMS = {
    "n": "bigint", "total": "decimal(28,2)",
    "published_n": "bigint", "published_total": "decimal(28,2)", "late_n": "bigint",
}
PARTS_SCHEMA = (
    "hour_start timestamp, transaction_type string, dep_or_withdraw string, "
    + ", ".join(f"{name} {kind}" for name, kind in SUMS.items())
    + ", progress bigint, batch_id bigint"
)


def batch_totals(valid: DataFrame, earlier_progress: int | None, delay_seconds: int = 600) -> DataFrame:
    """One batch's sums per hour, type and direction, late rows counted apart.

    Progress is the largest event time (epoch seconds) of the rows that arrived
    before, leaving out times in the future of their own arrival.
    """
    event_time = F.unix_seconds("event_timestamp")
    rows = valid.select(
        "msg_seq", "transaction_type", "dep_or_withdraw", "transaction_amount",
        F.timestamp_seconds(F.floor(event_time / HOUR) * HOUR).alias("hour_start"),
        F.when(F.col("event_timestamp") <= F.col("msg_time"), event_time).alias("progress"),
    )
    before = F.greatest("prior_max", F.lit(earlier_progress).cast("bigint"))
    late = F.coalesce(before >= F.unix_seconds("hour_start") + HOUR + delay_seconds, F.lit(False))
    on_time = F.when(~F.col("late"), F.col("transaction_amount"))
    return (
        running_max_before(rows, "msg_seq", "progress")
        .withColumn("late", late)
        .groupBy(*KEY)
        .agg(
            F.count("*").alias("n"),
            F.sum("transaction_amount").cast(SUMS["total"]).alias("total"),
            F.count(on_time).alias("published_n"),
            F.coalesce(F.sum(on_time), F.lit(0)).cast(SUMS["published_total"]).alias("published_total"),
            F.count_if("late").alias("late_n"),
            F.max("progress").alias("progress"),
        )
    )


def read_parts(spark: SparkSession, root: str) -> DataFrame:
    return read_or_empty(spark, f"{root}/parts", PARTS_SCHEMA)


def hourly_totals(parts: DataFrame) -> DataFrame:
    """The totals so far, from the sums of all batches."""
    return parts.groupBy(*KEY).agg(*[F.sum(name).cast(kind).alias(name) for name, kind in SUMS.items()])


def newly_published(parts: DataFrame, batch_id: int, earlier_progress: int | None, delay_seconds: int = 600) -> DataFrame:
    """Totals of the hours that a batch closed, or revised after they were closed."""
    progress = parts.agg(F.max("progress")).first()[0]
    closes = F.unix_seconds("hour_start") + HOUR + delay_seconds
    closed_now = closes > F.lit(earlier_progress) if earlier_progress is not None else F.lit(True)
    totals = parts.groupBy(*KEY).agg(
        *[F.sum(name).cast(kind).alias(name) for name, kind in SUMS.items()], F.max("batch_id").alias("last_batch")
    )
    return totals.where((closes <= F.lit(progress)) & (closed_now | (F.col("last_batch") == batch_id))).drop("last_batch")


def start_hourly_totals(
    messages: DataFrame, root: str, checkpoint: str, delay_seconds: int = 600, trigger: dict | None = None
) -> StreamingQuery:
    """Start the stream; ``trigger`` defaults to one batch a minute."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        valid = valid_rows(validate(batch)).persist()
        try:
            progress = read_parts(spark, root).where(F.col("batch_id") < batch_id).agg(F.max("progress")).first()[0]
            sums = batch_totals(valid, progress, delay_seconds)
            sums.write.mode("overwrite").parquet(f"{root}/parts/batch_id={batch_id}")
        finally:
            valid.unpersist()
        parts = read_parts(spark, root).where(F.col("batch_id") <= batch_id)
        due = newly_published(parts, batch_id, progress, delay_seconds)
        due.write.mode("overwrite").parquet(f"{root}/published/batch_id={batch_id}")

    writer = messages.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "1 minute"})).start()
