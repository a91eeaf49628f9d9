"""The message table as a folder of part files, and texts that go on after their end. The texts are made up for the test."""

import os

from pyspark.sql import functions as F

from ledgerlens.functions.messages import field_text, parse_json_value
from ledgerlens.functions.timefmt import parse_event_time
from ledgerlens.sources.tables import read_messages


def test_time_text_with_a_final_line_break_is_unreadable(spark):
    rows = spark.createDataFrame([("2024-01-03 00:00:00",), ("2024-01-03 00:00:00\n",), ("2024-01-03\r\n",)], "t string")
    found = rows.select(parse_event_time(F.col("t")).isNotNull(), parse_event_time(F.col("t"), strict=True).isNotNull()).collect()
    assert [tuple(r) for r in found] == [(True, True), (False, False), (False, False)]


def test_text_after_the_message_makes_it_unreadable(spark):
    good = '{"user_id": 7}'
    texts = [good, good + " ", good + " trailing", good + good, good + "}", "7", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "v string")
    found = [r[0] for r in rows.select(field_text(parse_json_value(F.col("v")), "user_id")).collect()]
    assert found == ["7", "7", None, None, None, None, None, None]
