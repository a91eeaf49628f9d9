"""Input-quality and timeliness reports over messages and archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.parse import computed_once, validate
from ledgerlens.functions.messages import parse_json_value, field_text
from ledgerlens.functions.timefmt import parse_event_time, utc_date_text


def quarantine_summary(validated: DataFrame) -> DataFrame:
    """Messages and distinct users per UTC arrival date and reject reason
    (``none`` for accepted messages)."""
    return (
        validated.select(
            utc_date_text(F.col("msg_time")).alias("dt"),
            F.coalesce(F.col("reject_reason"), F.lit("none")).alias("reason"),
            "user_id",
        )
        .groupBy("dt", "reason")
        .agg(F.count(F.lit(1)).alias("messages"), F.count_distinct("user_id").alias("users"))
    )


def typed_history_dedup(archive: DataFrame) -> DataFrame:
    """Distinct rows of the typed archive with their number of copies; nulls
    compare equal and rows differing in any column stay apart."""
    return archive.groupBy(*archive.columns).agg(F.count(F.lit(1)).alias("copies"))


def raw_history_payload(raw_archive: DataFrame, amount_text: bool = False) -> DataFrame:
    """The raw archive read from the original message text: the six fields,
    event time and ``strict_time`` come from ``raw_json`` (parsed as a topic
    message is); the stored copies are ignored. ``reject_reason`` says
    whether the row passes the message validation rules."""
    v = validate(raw_archive, value_col="raw_json", keep=("dt",), amount_text=amount_text)
    return v.select(
        "user_id",
        "transaction_amount",
        "dep_or_withdraw",
        "timestamp_str",
        "transaction_id",
        "transaction_type",
        "event_timestamp",
        "strict_time",
        F.col("msg_value").alias("raw_json"),
        "dt",
        "reject_reason",
        *(["amount_text"] if amount_text else []),
    )


def partition_audit(typed_archive: DataFrame, raw_archive: DataFrame) -> DataFrame:
    """Per archive and ingest date: rows, users, unreadable times, rows whose
    event date differs from the ingest date, and the event-time range."""
    typed = typed_archive.select(
        F.lit("archive_typed").alias("source"),
        "dt",
        "user_id",
        parse_event_time(F.col("timestamp_str")).alias("event_time"),
    )
    raw_text = field_text(parse_json_value(F.col("raw_json")), "timestamp_str")
    raw = raw_archive.select(
        F.lit("archive_raw").alias("source"),
        "dt",
        "user_id",
        parse_event_time(raw_text).alias("event_time"),
    )
    et = F.col("event_time")
    return (
        computed_once(typed.unionByName(raw))
        .groupBy("source", "dt")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("user_id").alias("users"),
            F.count(F.when(et.isNull(), 1)).alias("null_time_rows"),
            F.count(F.when(et.isNotNull() & (utc_date_text(et) != F.col("dt")), 1)).alias("off_date_rows"),
            F.min(et).alias("min_event_time"),
            F.max(et).alias("max_event_time"),
        )
    )


def event_latency(valid: DataFrame) -> DataFrame:
    """Arrival minus event time per valid message: fractional seconds, and
    whole seconds from the arrival truncated to the second."""
    arrive_ms = F.unix_millis(F.col("msg_time"))
    event_s = F.unix_seconds(F.col("event_timestamp"))
    return valid.select(
        "msg_seq",
        "user_id",
        "transaction_id",
        ((arrive_ms - event_s * 1000) / F.lit(1000.0)).alias("latency_sec"),
        (F.floor(arrive_ms / F.lit(1000)) - event_s).cast("bigint").alias("latency_whole_sec"),
    )


def running_max_before(
    df: DataFrame,
    order_col: str,
    value_col: str,
    rows_per_block: int = 1 << 17,
    bounds: DataFrame | None = None,
) -> DataFrame:
    """Add ``prior_max``: the largest ``value_col`` over rows with a smaller
    ``order_col`` (a unique arrival number).

    A single ordered window would run on one task. Instead rows are cut into
    contiguous blocks of the order column; each block computes its own running
    maximum in parallel, and a carry - the maximum of all earlier blocks -
    comes from a table with one row per block, which is broadcast because its
    size is bounded by the number of blocks. The block width is sized from one
    small aggregate (min, max, count) so that blocks hold about
    ``rows_per_block`` rows; ``bounds`` may name a cheaper frame holding the
    same ``order_col`` values (for example the unparsed source table).
    """
    stats = (df if bounds is None else bounds).agg(F.min(order_col), F.max(order_col), F.count(F.lit(1))).first()
    lo, hi, n = stats
    if not n:
        return df.withColumn("prior_max", F.lit(None).cast(df.schema[value_col].dataType))
    blocks = max(1, -(-n // rows_per_block))
    width = max(1, -(-(hi - lo + 1) // blocks))
    blk = F.floor((F.col(order_col) - F.lit(lo)) / F.lit(width)).cast("bigint")
    tagged = df.withColumn("_blk", blk)
    per_block = tagged.groupBy("_blk").agg(F.max(value_col).alias("_bmax"))
    carry = per_block.select(
        "_blk",
        F.max("_bmax").over(Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"),
    )
    inner = Window.partitionBy("_blk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    out = tagged.withColumn("_inner", F.max(value_col).over(inner)).join(F.broadcast(carry), "_blk")
    return out.withColumn("prior_max", F.greatest("_inner", "_carry")).drop("_blk", "_inner", "_carry")


def late_event_report(valid: DataFrame, bounds: DataFrame | None = None) -> DataFrame:
    """How far behind the stream's event-time progress each valid message is:
    lag against the largest earlier event time, and whether it exceeds the 5-
    and 10-minute allowed disorder."""
    rows = valid.select("msg_seq", "msg_time", "user_id", "event_timestamp")
    with_prior = running_max_before(rows, "msg_seq", "event_timestamp", bounds=bounds)
    lag = (F.unix_seconds("prior_max") - F.unix_seconds("event_timestamp")).cast("bigint")
    return with_prior.select(
        "msg_seq",
        "user_id",
        "event_timestamp",
        F.col("prior_max").alias("max_prior_time"),
        lag.alias("lag_seconds"),
        F.coalesce(lag > 300, F.lit(False)).alias("behind_5m"),
        F.coalesce(lag > 600, F.lit(False)).alias("behind_10m"),
        (F.col("event_timestamp") > F.col("msg_time")).alias("future"),
    )
