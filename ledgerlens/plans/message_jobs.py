"""Jobs over the message topic and the archives: parsing, validation,
versions and quality reports. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.timefmt import utc_date_text
from ledgerlens.operators import parse as P
from ledgerlens.operators import quality as QR
from ledgerlens.operators import versions as V
from ledgerlens.operators.field_report import message_fields
from ledgerlens.plans import sql_text as Q
from ledgerlens.sources.tables import read_messages, read_raw_archive, read_typed_archive


def parse_messages_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message as six typed fields plus event time; unreadable values are null."""
    return P.parse_lenient(read_messages(spark, data_dir))


def validate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message with its reject reason (null when valid) and whether its
    time is in the rolling job's format.

    The valid rows are written as the clean transaction table and the rest,
    with their text and reason, as the quarantine (under a new folder of the
    shared work root); the result is both tables read back.
    """
    from ledgerlens.sources.outputs import write_table
    from ledgerlens.sources.workdir import new_work_dir

    work = new_work_dir(spark, "validated")
    checked = P.validate(read_messages(spark, data_dir))
    clean = write_table(P.valid_rows(checked), f"{work}/transactions")
    quarantine = write_table(checked.filter(F.col("reject_reason").isNotNull()), f"{work}/quarantine")
    return clean.unionByName(quarantine)


def message_field_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, which fields the topic's and the raw archive's messages carry and in which JSON form, so that
    renamed or re-typed fields are seen before they turn indicators to zero."""
    live = read_messages(spark, data_dir).select(F.lit("txn_messages").alias("source"), utc_date_text("msg_time").alias("dt"), "msg_value")
    archived = read_raw_archive(spark, data_dir).select(F.lit("archive_raw").alias("source"), "dt", F.col("raw_json").alias("msg_value"))
    return message_fields(live.unionByName(archived), "source", "dt")


def valid_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.valid_rows(P.validate(read_messages(spark, data_dir)))


def parse_messages_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rolling job's reader; on the full topic this fails, as some
    messages are malformed."""
    return P.parse_strict(read_messages(spark, data_dir))


def event_time_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message's event time read leniently, strictly, and as epoch ms."""
    return P.event_time_report(read_messages(spark, data_dir))


def latest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of every transaction among valid messages."""
    return V.latest_transactions(valid_transactions(spark, data_dir))


def correction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions sent again with different content."""
    return V.correction_report(valid_transactions(spark, data_dir))


def duplicate_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message texts delivered more than once."""
    return V.duplicate_deliveries(read_messages(spark, data_dir))


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted and rejected messages per day and reason."""
    return QR.quarantine_summary(P.validate(read_messages(spark, data_dir)))


def event_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-to-arrival latency per valid message."""
    return QR.event_latency(valid_transactions(spark, data_dir))


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag of each valid message behind the stream's event-time progress."""
    messages = read_messages(spark, data_dir)
    return QR.late_event_report(P.valid_rows(P.validate(messages)), bounds=messages.select("msg_seq"))


def typed_history_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct typed-archive rows with their number of copies."""
    return QR.typed_history_dedup(read_typed_archive(spark, data_dir))


def raw_history_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw archive read from its original message text."""
    return QR.raw_history_payload(read_raw_archive(spark, data_dir)).drop("reject_reason")


def archive_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row, user and event-time counts per archive and ingest date."""
    return QR.partition_audit(read_typed_archive(spark, data_dir), read_raw_archive(spark, data_dir))


def transaction_export_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current transactions as six-field JSON message texts, written as one
    text line per message (the offline form of an unkeyed topic) and read
    back."""
    from ledgerlens.sources.export import transactions_to_json
    from ledgerlens.sources.outputs import write_text_lines
    from ledgerlens.sources.workdir import new_work_dir

    lines = write_text_lines(transactions_to_json(latest_transactions(spark, data_dir)), new_work_dir(spark, "export"))
    return lines.select(F.col("value"))


# Reference SQL (DuckDB, tables as views under their names) stating what the
# jobs above return.
_VALID = f"(SELECT * FROM {Q.validated()} WHERE reject_reason IS NULL)"

PARSE_MESSAGES_LENIENT_SQL = f"""
SELECT msg_seq, msg_time, user_id, transaction_amount, dep_or_withdraw, timestamp_str, transaction_id,
       transaction_type, event_timestamp
FROM {Q.parsed('txn_messages', 'msg_value', 'msg_seq, msg_time')}
"""

VALIDATE_MESSAGES_SQL = f"""
SELECT msg_seq, msg_time, user_id, transaction_amount, dep_or_withdraw, timestamp_str, transaction_id,
       transaction_type, event_timestamp, msg_value, reject_reason, strict_time
FROM {Q.validated()}
"""

EVENT_TIME_PARSE_SQL = f"""
SELECT msg_seq, timestamp_str, event_timestamp AS lenient_time,
       CASE WHEN strict_form THEN event_timestamp END AS strict_time,
       coalesce(epoch_ms(CASE WHEN strict_form THEN event_timestamp END), 0) AS event_time_millis
FROM {Q.parsed('txn_messages', 'msg_value', 'msg_seq')}
"""

LATEST_TRANSACTIONS_SQL = f"""
SELECT user_id, transaction_id, max(msg_seq) AS msg_seq,
       arg_max(transaction_amount, msg_seq) AS transaction_amount,
       arg_max(transaction_type, msg_seq) AS transaction_type,
       arg_max(dep_or_withdraw, msg_seq) AS dep_or_withdraw,
       arg_max(event_timestamp, msg_seq) AS event_timestamp,
       count(*) AS versions
FROM {_VALID} GROUP BY user_id, transaction_id
"""

CORRECTION_REPORT_SQL = f"""
SELECT user_id, transaction_id, count(*) AS versions, min(msg_seq) AS first_seq, max(msg_seq) AS last_seq,
       arg_min(transaction_amount, msg_seq) AS first_amount, arg_max(transaction_amount, msg_seq) AS last_amount,
       count(DISTINCT transaction_amount) AS distinct_amounts
FROM {_VALID} GROUP BY user_id, transaction_id
HAVING count(DISTINCT (transaction_amount, transaction_type, dep_or_withdraw, event_timestamp)) > 1
"""

DUPLICATE_DELIVERY_REPORT_SQL = f"""
SELECT d.first_seq, d.last_seq, d.copies, p.user_id, d.span_ms
FROM (
  SELECT msg_value, min(msg_seq) AS first_seq, max(msg_seq) AS last_seq, count(*) AS copies,
         epoch_ms(arg_max(msg_time, msg_seq)) - epoch_ms(arg_min(msg_time, msg_seq)) AS span_ms
  FROM txn_messages WHERE msg_value IS NOT NULL GROUP BY msg_value HAVING count(*) >= 2
) d
JOIN {Q.parsed('txn_messages', 'msg_value', 'msg_seq')} p ON p.msg_seq = d.first_seq
"""

QUARANTINE_SUMMARY_SQL = f"""
SELECT strftime(msg_time AT TIME ZONE 'UTC', '%Y-%m-%d') AS dt, coalesce(reject_reason, 'none') AS reason,
       count(*) AS messages, count(DISTINCT user_id) AS users
FROM {Q.validated()} GROUP BY ALL
"""

EVENT_LATENCY_SQL = f"""
SELECT msg_seq, user_id, transaction_id,
       (epoch_ms(msg_time) - epoch_ms(event_timestamp)) / 1000.0 AS latency_sec,
       (epoch_ms(msg_time) // 1000) - epoch(event_timestamp)::BIGINT AS latency_whole_sec
FROM {_VALID}
"""

LATE_EVENT_REPORT_SQL = f"""
SELECT msg_seq, user_id, event_timestamp, max_prior_time,
       epoch(max_prior_time)::BIGINT - epoch(event_timestamp)::BIGINT AS lag_seconds,
       coalesce(epoch(max_prior_time) - epoch(event_timestamp) > 300, false) AS behind_5m,
       coalesce(epoch(max_prior_time) - epoch(event_timestamp) > 600, false) AS behind_10m,
       epoch_ms(event_timestamp) > epoch_ms(msg_time) AS future
FROM (
  SELECT *, max(event_timestamp) OVER (ORDER BY msg_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_prior_time
  FROM {_VALID}
)
"""

TYPED_HISTORY_DEDUP_SQL = "SELECT *, count(*) AS copies FROM archive_typed GROUP BY ALL"

RAW_HISTORY_PAYLOAD_SQL = f"""
SELECT user_id, transaction_amount, dep_or_withdraw, timestamp_str, transaction_id, transaction_type,
       event_timestamp, strict_time, raw_json, dt
FROM {Q.validated('archive_raw', 'raw_json', 'raw_json, dt')}
"""

ARCHIVE_PARTITION_AUDIT_SQL = f"""
SELECT source, dt, count(*) AS rows, count(DISTINCT user_id) AS users,
       count(*) FILTER (WHERE et IS NULL) AS null_time_rows,
       count(*) FILTER (WHERE et IS NOT NULL AND strftime(et, '%Y-%m-%d') <> dt) AS off_date_rows,
       min(et) AS min_event_time, max(et) AS max_event_time
FROM (
  SELECT 'archive_typed' AS source, dt, user_id, {Q.event_time('timestamp_str')} AS et FROM archive_typed
  UNION ALL
  SELECT 'archive_raw', dt, user_id, event_timestamp FROM {Q.parsed('archive_raw', 'raw_json', 'dt, raw_json')}
) GROUP BY source, dt
"""


TOPIC_ARRIVAL_ORDER_SQL = """
SELECT row_number() OVER (ORDER BY msg_time, msg_partition, msg_offset, encode(msg_value) NULLS FIRST) AS arrival_no,
       msg_partition, msg_offset, msg_time, msg_value
FROM txn_messages
"""


def topic_arrival_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all messages 1, 2, 3, ... by arrival time, then partition, offset
    and text, from what a topic itself delivers.

    Messages are ranked within each minute; a table with one row per minute says
    how many came before.
    """
    minute = F.floor(F.unix_micros("msg_time") / F.lit(60_000_000))
    sent = read_messages(spark, data_dir).select("msg_partition", "msg_offset", "msg_time", "msg_value", minute.alias("minute"))
    earlier = F.sum("n").over(Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1))
    counts = sent.groupBy("minute").agg(F.count("*").alias("n")).select("minute", F.coalesce(earlier, F.lit(0)).alias("earlier"))
    order = Window.partitionBy("minute").orderBy("msg_time", "msg_partition", "msg_offset", F.col("msg_value").asc_nulls_first())
    ranked = sent.withColumn("rank", F.row_number().over(order)).join(counts, "minute")
    return ranked.select((F.col("earlier") + F.col("rank")).alias("arrival_no"), "msg_partition", "msg_offset", "msg_time", "msg_value")

MESSAGE_FIELD_REPORT_SQL = """
WITH sent AS (
  SELECT 'txn_messages' AS source, strftime(msg_time AT TIME ZONE 'UTC', '%Y-%m-%d') AS dt, msg_value AS value FROM txn_messages
  UNION ALL SELECT 'archive_raw', dt, raw_json FROM archive_raw
), objects AS (
  SELECT source, dt, value::JSON AS value FROM (SELECT * FROM sent WHERE json_valid(value)) WHERE json_type(value) = 'OBJECT'
), totals AS (SELECT source, dt, count(*) AS all_messages FROM objects GROUP BY ALL)
SELECT source, dt, field, json_type, count(*) AS messages, any_value(all_messages) AS all_messages
FROM (
  SELECT source, dt, e.key AS field,
         CASE e.type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                     WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type
  FROM objects, json_each(objects.value) AS e
) JOIN totals USING (source, dt)
GROUP BY source, dt, field, json_type
"""
