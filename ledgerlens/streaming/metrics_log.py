"""A table of what each micro-batch did: volume, rejects, latency, speed and running totals.

The figures are gathered inside the plan that processes the batch, so a batch is read once. When the
batch is done its row is stored under the batch's number. A batch that is repeated after a
failure replaces its own row, and totals go on from the row before it, whatever process wrote that.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.operators.parse import validate
from ledgerlens.sources.records import list_names, read_record, write_record
from ledgerlens.sources.tables import read_or_empty

METRICS_SCHEMA = (
    "batch_id bigint, batch_end timestamp, messages bigint, rejected bigint, total_messages bigint, "
    "latency_avg_sec double, latency_max_sec double, elapsed_sec double, messages_per_sec double"
)


def _row_path(log: str, batch_id: int) -> str:
    return f"{log}/batch-{batch_id:012d}.json"


def _messages_before(spark: SparkSession, log: str, batch_id: int) -> int:
    """All messages of earlier batches. Without a row of the last one, that of the one before it counts."""
    earlier = read_record(spark, _row_path(log, batch_id - 1)) if batch_id else None
    if earlier is None and batch_id:
        names = [n for n in list_names(spark, log) if n.startswith("batch-") and n < f"batch-{batch_id:012d}"]
        earlier = read_record(spark, f"{log}/{names[-1]}") if names else None
    return earlier["total_messages"] if earlier else 0


def logged(process: Callable[[DataFrame, int], None], log: str, batch_seconds: int = 3600) -> Callable[[DataFrame, int], None]:
    """A handler of micro-batches of validated messages that runs ``process`` and stores a row of metrics in ``log``.

    ``process`` must read all its rows at least once. ``batch_end`` is the end of the stretch of ``batch_seconds`` in
    which the batch's last message arrived. Latency is that of valid messages, from their event to their arrival.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark, begin = batch.sparkSession, time.perf_counter()
        valid = F.col("reject_reason").isNull()
        latency = F.when(valid, (F.unix_millis("msg_time") - F.unix_seconds("event_timestamp") * 1000) / F.lit(1000.0))
        seen = Observation()
        rows = batch.observe(
            seen,
            F.count(F.lit(1)).alias("messages"),
            F.count_if(~valid).alias("rejected"),
            F.avg(latency).alias("latency_avg_sec"),
            F.max(latency).alias("latency_max_sec"),
            F.max(F.unix_seconds("msg_time")).alias("last"),
        )
        process(rows, batch_id)
        found = seen.get
        if not found["messages"]:
            return
        end = found.pop("last") // batch_seconds * batch_seconds + batch_seconds
        elapsed = time.perf_counter() - begin
        write_record(
            spark,
            _row_path(log, batch_id),
            {
                "batch_id": batch_id,
                "batch_end": dt.datetime.fromtimestamp(end, dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"),
                **found,
                "total_messages": _messages_before(spark, log, batch_id) + found["messages"],
                "elapsed_sec": elapsed,
                "messages_per_sec": found["messages"] / elapsed,
            },
        )

    return handle


def read_metrics(spark: SparkSession, log: str) -> DataFrame:
    """All stored rows; none before the first batch."""
    return read_or_empty(spark, log, spark.createDataFrame([], METRICS_SCHEMA).schema, fmt="json", pathGlobFilter="batch-*.json")


def start_logged_stream(messages: DataFrame, process: Callable[[DataFrame, int], None], log: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Validate a stream of messages and hand each batch to ``process``, with a log of metrics."""
    writer = validate(messages).writeStream.foreachBatch(logged(process, log)).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "1 second"})).start()
