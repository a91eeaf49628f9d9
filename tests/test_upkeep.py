"""What long-running streams leave behind: merged archives, metrics and inserted batches. All rows are made up."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from ledgerlens.sources.tables import MESSAGE_SCHEMA, TYPED_ARCHIVE_SCHEMA
from ledgerlens.streaming.metrics_log import logged, read_metrics
from ledgerlens.operators.parse import validate

WHEN = dt.datetime(2025, 3, 1, 10, 0, tzinfo=dt.timezone.utc)


def archive_rows(spark, day, n):
    texts = ["", " a ", None, 'x,"y"\n', "é\\"]
    data = [(None if k % 4 == 0 else k, texts[k % 5], k % 3, None, texts[(k + 1) % 5], "dep", None if k % 7 == 0 else WHEN, day) for k in range(n)]
    return spark.createDataFrame([(None if a is None else Decimal(a), *r) for a, *r in data], TYPED_ARCHIVE_SCHEMA)


def messages(spark, first, n, hour):
    text = '{"user_id": 1, "transaction_amount": 2.5, "dep_or_withdraw": "dep", "timestamp_str": "2025-03-01 10:00:00", "transaction_id": %d, "transaction_type": "atm"}'
    at = WHEN + dt.timedelta(hours=hour, seconds=5)
    return spark.createDataFrame([(k, "t", 0, k, at, text % k if k % 3 else None) for k in range(first, first + n)], MESSAGE_SCHEMA)


def test_metrics_outlive_restarts_and_repeats(spark, tmp_path):
    log = f"{tmp_path}/log"
    assert read_metrics(spark, log).count() == 0
    for batch, (first, n, hour) in enumerate([(0, 6, 0), (6, 3, 1), (9, 0, 2), (9, 4, 3)]):
        # A new handler for each batch, as after a restart; each batch runs twice, the first time with fewer rows.
        for size in (n // 2, n):
            logged(lambda rows, _: rows.write.format("noop").mode("overwrite").save(), log)(validate(messages(spark, first, size, hour)), batch)
    rows = read_metrics(spark, log).orderBy("batch_id").collect()
    assert [(r.batch_id, r.messages, r.rejected, r.total_messages) for r in rows] == [(0, 6, 2, 6), (1, 3, 1, 9), (3, 4, 2, 13)]
    assert [r.latency_max_sec for r in rows] == [5, 3605, 3 * 3600 + 5]
    assert all(r.elapsed_sec > 0 and r.messages_per_sec == pytest.approx(r.messages / r.elapsed_sec) for r in rows)
