"""Parsing of malformed and unusual messages. The messages are made up for the test."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.timefmt import ts_lit
from ledgerlens.operators import parse as P
from ledgerlens.sources.export import transactions_to_json

BASE = {
    "user_id": "12345678", "transaction_amount": "125.5", "dep_or_withdraw": '"dep"',
    "timestamp_str": '"2024-01-03 00:00:00"', "transaction_id": "1", "transaction_type": '"atm"',
}


def message(**change):
    fields = dict(BASE)
    for k, v in change.items():
        if v is None:
            fields.pop(k)
        else:
            fields[k] = v
    return "{" + ", ".join(f'"{k}": {v}' for k, v in fields.items()) + "}"


CASES = [
    ("{oops", {"user_id": None, "transaction_amount": None}, "unparsable"),
    (None, {"user_id": None}, "unparsable"),
    ("[1, 2]", {"user_id": None}, "unparsable"),
    (message(transaction_amount='"125.50"'), {"transaction_amount": D("125.50")}, None),
    (message(transaction_amount="1.005"), {"transaction_amount": D("1.01")}, None),
    (message(transaction_amount="-5"), {"transaction_amount": D("-5.00")}, None),
    (message(transaction_amount="7037954214279836.83"), {"transaction_amount": D("7037954214279836.83")}, None),
    (message(transaction_amount='"abc"'), {"transaction_amount": None}, "amount"),
    (message(transaction_amount=None), {"transaction_amount": None}, "amount"),
    (message(transaction_amount="1e20"), {"transaction_amount": None}, "amount"),
    (message(user_id=None), {"user_id": None}, "user_id"),
    (message(user_id="3000000000"), {"user_id": None}, "user_id"),
    (message(user_id='"9.2"'), {"user_id": None}, "user_id"),
    (message(user_id='"12345678"'), {"user_id": 12345678}, None),
    (message(user_id='"12345678\\n"'), {"user_id": None}, "user_id"),
    (message(transaction_amount='"125.50\\n"'), {"transaction_amount": None}, "amount"),
    (message(transaction_id=None), {"transaction_id": None}, "transaction_id"),
    (message(transaction_type="null"), {"transaction_type": None}, "type"),
    (message(dep_or_withdraw=None), {"dep_or_withdraw": None}, "direction"),
    (message(timestamp_str='"2024-02-30 00:00:00"'), {"event_timestamp": None}, "time"),
    (message(timestamp_str='"2024-01-01 27:00:00"'), {"event_timestamp": None}, "time"),
    (message(timestamp_str=None), {"event_timestamp": None}, "time"),
    (message(timestamp_str='"2024-1-1 1:2:3"'), {"event_timestamp": dt.datetime(2024, 1, 1, 1, 2, 3)}, None),
    (message(timestamp_str='"2024-01-01"'), {"event_timestamp": dt.datetime(2024, 1, 1)}, None),
    (message(timestamp_str='"2024-01-01T01:02:03Z"'), {"event_timestamp": dt.datetime(2024, 1, 1, 1, 2, 3)}, None),
    (message(timestamp_str='"2024-01-01 01:02:03+01:00"'), {"event_timestamp": None}, "time"),
    (message(transaction_type='"ATM"'), {"transaction_type": "ATM"}, None),
    (message(transaction_type='" check"'), {"transaction_type": " check"}, None),
    (message(memo='"a, \\"quoted\\" \\\\ tab\\t \\u00e9"'), {"transaction_amount": D("125.50")}, None),
]


@pytest.fixture(scope="module")
def validated(spark):
    rows = [(i, dt.datetime(2024, 1, 3, tzinfo=dt.timezone.utc), text) for i, (text, _, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "msg_seq bigint, msg_time timestamp, msg_value string")
    return {r["msg_seq"]: r for r in P.validate(df).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_lenient_fields_and_reason(validated, i):
    _, fields, reason = CASES[i]
    row = validated[i]
    for k, v in fields.items():
        assert row[k] == v, (k, row)
    assert row["reject_reason"] == reason


def test_strict_time_flag(validated):
    by_text = {r["timestamp_str"]: r["strict_time"] for r in validated.values() if r["timestamp_str"]}
    assert by_text["2024-1-1 1:2:3"] is True
    assert by_text["2024-01-01"] is False
    assert by_text["2024-01-01T01:02:03Z"] is False
    assert by_text["2024-02-30 00:00:00"] is False


def test_strict_reader_fails_on_malformed(spark):
    rows = [(1, dt.datetime(2024, 1, 3, tzinfo=dt.timezone.utc), message()), (2, dt.datetime(2024, 1, 3, tzinfo=dt.timezone.utc), "{oops")]
    df = spark.createDataFrame(rows, "msg_seq bigint, msg_time timestamp, msg_value string")
    with pytest.raises(Exception, match="msg_seq 2"):
        P.parse_strict(df).collect()
    good = P.parse_strict(df.filter("msg_seq = 1")).collect()
    assert good[0]["raw_json"] == message() and good[0]["dt"] == "2024-01-03"
    assert good[0]["transaction_amount"] == pytest.approx(125.5)


def test_strict_reader_accepts_quoted_numbers_and_null_type(spark):
    text = message(user_id='"12345678"', transaction_amount='"1.5"', transaction_type="null", timestamp_str='"bad"')
    df = spark.createDataFrame([(1, dt.datetime(2024, 1, 3, tzinfo=dt.timezone.utc), text)], "msg_seq bigint, msg_time timestamp, msg_value string")
    row = P.parse_strict(df).collect()[0]
    assert row["user_id"] == 12345678 and row["transaction_type"] is None and row["timestamp_str"] == "bad"


def test_export_reads_back(spark, validated):
    valid = [r for r in validated.values() if r["reject_reason"] is None]
    rows = [(i, dt.datetime(2024, 1, 3, tzinfo=dt.timezone.utc), text) for i, (text, _, _) in enumerate(CASES)]
    src = spark.createDataFrame(rows, "msg_seq bigint, msg_time timestamp, msg_value string")
    df = P.valid_rows(P.validate(src))
    exported = transactions_to_json(df).withColumnRenamed("value", "msg_value")
    back = P.parse_lenient(exported.selectExpr("0L AS msg_seq", "current_timestamp() AS msg_time", "msg_value")).collect()
    want = sorted((r["user_id"], r["transaction_id"], r["transaction_amount"], r["transaction_type"], r["dep_or_withdraw"], r["event_timestamp"]) for r in valid)
    got = sorted((r["user_id"], r["transaction_id"], r["transaction_amount"], r["transaction_type"], r["dep_or_withdraw"], r["event_timestamp"]) for r in back)
    assert got == want


@pytest.mark.parametrize("after", ["", " ", "\n", " junk", "{}", "}", ', {"user_id": 2}', "] junk", '],[{"a": 1}', ',"x": {"a": 1}', '},"x":{"a": 1}'])
def test_only_white_space_may_follow_the_object(spark, after):
    # Made-up message, followed by more text; its memo looks like the end of an object in a list.
    message = '{"user_id": 1, "memo": "a}, b}]", "more": [{"a": 1}, {"b": [2]}]}'
    row = P.parse_lenient(spark.createDataFrame([(1, None, message + after)], "msg_seq bigint, msg_time timestamp, msg_value string")).first()
    assert row.user_id == (1 if not after.strip() else None)


def test_clock_keeps_microseconds(spark):
    now = dt.datetime(2025, 3, 1, 10, 0, 0, 123457, tzinfo=dt.timezone.utc)
    assert spark.range(1).select(F.unix_micros(ts_lit(now))).first()[0] == int(now.timestamp()) * 1_000_000 + 123457


def test_fields_and_their_forms(spark):
    from ledgerlens.operators.field_report import message_fields

    sent = ['{"a":1,"a":"x","b":null}', '{"\\u0061":"y","A":1.5,"o":{"a":1},"l":[1],"t":true}', "{}", "[1]", '{"a":1} x', "{oops", None, '{"a":"x"}', '{"a":"x"}', '{"":12345678901234567890}']
    found = message_fields(spark.createDataFrame([("d", m) for m in sent], "dt string, msg_value string"), "dt").collect()
    assert {r.all_messages for r in found} == {6}
    assert {(r.field, r.json_type): r.messages for r in found} == {
        ("a", "string"): 4, ("b", "null"): 1, ("A", "number"): 1, ("o", "object"): 1, ("l", "array"): 1, ("t", "boolean"): 1, ("", "number"): 1,
    }


def test_last_value_of_a_repeated_key_counts(spark):
    rows = spark.createDataFrame([(1, None, '{"user_id":1,"user_id":2}')], "msg_seq bigint, msg_time timestamp, msg_value string")
    assert P.parse_lenient(rows).first()["user_id"] == 2
