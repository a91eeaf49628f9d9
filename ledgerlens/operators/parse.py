"""Turning raw topic messages into typed transactions.

Three readers share one JSON parse per message:

* :func:`parse_lenient` - the snapshot job's reader: unreadable values become
  null, extra fields are ignored.
* :func:`validate` - splits lenient rows into valid transactions and a
  quarantine, naming the first failing check.
* :func:`parse_strict` - the rolling job's reader: keeps the original text and
  the ingest date and fails the job on a malformed message.

Parsing runs as staged projections (variant, then field texts, then typed
values). Spark does not inline an expensive expression into several uses, so
each message is parsed once and each field extracted once, even when later
filters and aggregates refer to the results many times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import messages as M
from ledgerlens.functions.timefmt import (
    LENIENT_TIME_PATTERN,
    STRICT_TIME_PATTERN,
    event_time_millis,
    is_strict_text,
    parse_event_time,
    parse_time_parts,
    utc_date_text,
)

LENIENT_COLUMNS = [
    "user_id",
    "transaction_amount",
    "dep_or_withdraw",
    "timestamp_str",
    "transaction_id",
    "transaction_type",
    "event_timestamp",
]
VALIDATED_COLUMNS = [*LENIENT_COLUMNS, "msg_value", "reject_reason", "strict_time"]
STRICT_COLUMNS = [
    "user_id",
    "transaction_amount",
    "dep_or_withdraw",
    "timestamp_str",
    "transaction_id",
    "transaction_type",
    "raw_json",
    "dt",
]


def computed_once(df: DataFrame) -> DataFrame:
    """The same rows, with every column fixed before later filters run.

    Catalyst pushes a filter below the projections it reads from by copying
    their expressions into the predicate, and a predicate does not share
    common subexpressions; a filter on parsed fields would parse each message
    once per reference. Predicates are not pushed below a generator's output,
    so the parsed row goes through ``inline`` of a one-element array.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def lenient_fields(value: Column) -> dict[str, Column]:
    """The typed fields of a message under the lenient rules, as expressions.

    Meant for few rows (for example one per group); whole tables go through
    :func:`parse_lenient`, which parses each message only once.
    """
    parsed = M.parse_json_value(value)
    text = {name: M.field_text(parsed, name) for name in M.MESSAGE_FIELDS}
    return {
        "user_id": M.to_int32(text["user_id"]),
        "transaction_amount": M.to_amount(text["transaction_amount"]),
        "dep_or_withdraw": text["dep_or_withdraw"],
        "timestamp_str": text["timestamp_str"],
        "transaction_id": M.to_int32(text["transaction_id"]),
        "transaction_type": text["transaction_type"],
        "event_timestamp": parse_event_time(text["timestamp_str"]),
    }


def _lit(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def field_texts(df: DataFrame, value_col: str, keep: list[str]) -> DataFrame:
    """The message as a variant once, then each field's text and presence.

    Expressions are written in SQL so that each column costs one call to the
    JVM when the plan is built.
    """
    with M.last_of_repeated_keys(df.sparkSession):
        j = df.select(*keep, F.col(value_col).alias("_v"), M.parse_json_value(F.col(value_col)).alias("_j"))
    exprs = [f"coalesce(_j IS NOT NULL AND _v RLIKE {_lit(M.OBJECT_PATTERN)}, false) AS _obj"]
    for n in M.MESSAGE_FIELDS:
        exprs.append(f"try_variant_get(_j, {_lit(f'{M.MESSAGE_PATH}.{n}')}, 'string') AS _t_{n}")
        exprs.append(f"try_variant_get(_j, {_lit(f'{M.MESSAGE_PATH}.{n}')}, 'variant') IS NOT NULL AS _h_{n}")
    return j.selectExpr(*[f"`{k}`" for k in keep], "_v", *exprs)


def _part(i: int) -> str:
    return f"coalesce(CAST(try_element_at(_parts, {i}) AS INT), 0)"


def _typed(texts: DataFrame, keep: list[str], extra: list[str] = (), amount_text: bool = False) -> DataFrame:
    staged = texts.selectExpr(
        *[f"`{k}`" for k in [*keep, *extra]],
        *[f"_t_{n}" for n in M.MESSAGE_FIELDS],
        "split(_t_timestamp_str, '[-: TZ]') AS _parts",
    )
    whole = _lit(M.WHOLE_NUMBER_PATTERN)
    number = _lit(M.NUMBER_PATTERN)
    made = f"try_make_timestamp({', '.join(_part(i) for i in range(1, 7))}, 'UTC')"
    exprs = [
        f"CASE WHEN _t_user_id RLIKE {whole} THEN try_cast(_t_user_id AS INT) END AS user_id",
        f"CASE WHEN _t_transaction_amount RLIKE {number} THEN try_cast(_t_transaction_amount AS DECIMAL(18,2)) END AS transaction_amount",
        "_t_dep_or_withdraw AS dep_or_withdraw",
        "_t_timestamp_str AS timestamp_str",
        f"CASE WHEN _t_transaction_id RLIKE {whole} THEN try_cast(_t_transaction_id AS INT) END AS transaction_id",
        "_t_transaction_type AS transaction_type",
        f"CASE WHEN _t_timestamp_str RLIKE {_lit(LENIENT_TIME_PATTERN)} AND {_part(6)} < 60 THEN {made} END AS event_timestamp",
        f"coalesce(_t_timestamp_str RLIKE {_lit(STRICT_TIME_PATTERN)}, false) AS _strict_form",
    ]
    if amount_text:
        exprs.append("_t_transaction_amount AS amount_text")
    return staged.selectExpr(*[f"`{k}`" for k in [*keep, *extra]], *exprs)


def parse_lenient(
    messages: DataFrame, value_col: str = "msg_value", keep: tuple[str, ...] = ("msg_seq", "msg_time")
) -> DataFrame:
    """One typed row per message; a null or invalid message gives all nulls.

    ``keep`` names the message columns carried along (arrival order and time).
    """
    keep = list(keep)
    return computed_once(_typed(field_texts(messages, value_col, keep), keep).select(*keep, *LENIENT_COLUMNS))


def _reject_reason() -> Column:
    return (
        F.when(~F.col("_obj"), F.lit("unparsable"))
        .when(F.col("user_id").isNull(), F.lit("user_id"))
        .when(F.col("transaction_id").isNull(), F.lit("transaction_id"))
        .when(F.col("transaction_amount").isNull(), F.lit("amount"))
        .when(F.col("event_timestamp").isNull(), F.lit("time"))
        .when(F.col("transaction_type").isNull(), F.lit("type"))
        .when(F.col("dep_or_withdraw").isNull(), F.lit("direction"))
    )


def validate(
    messages: DataFrame,
    value_col: str = "msg_value",
    keep: tuple[str, ...] = ("msg_seq", "msg_time"),
    amount_text: bool = False,
) -> DataFrame:
    """Lenient rows plus ``msg_value``, ``reject_reason`` (null when valid) and
    ``strict_time`` (the time is in the rolling job's format and real).

    With ``amount_text`` the amount's text is kept too, for readers that need
    the number as a binary float.
    """
    keep = list(keep)
    typed = _typed(field_texts(messages, value_col, keep), keep, extra=["_v", "_obj"], amount_text=amount_text)
    return computed_once(typed.select(
        *keep,
        *LENIENT_COLUMNS,
        *(["amount_text"] if amount_text else []),
        F.col("_v").alias("msg_value"),
        _reject_reason().alias("reject_reason"),
        F.coalesce(F.col("_strict_form") & F.col("event_timestamp").isNotNull(), F.lit(False)).alias("strict_time"),
    ))


def valid_rows(validated: DataFrame) -> DataFrame:
    """The clean transaction table: rows that passed every check."""
    return validated.filter(F.col("reject_reason").isNull())


def strict_rows(messages: DataFrame, keep: tuple[str, ...] = ("msg_seq",)) -> DataFrame:
    """Every message with ``strict_ok`` and the strict reader's columns
    (``dt`` is the UTC date of ``msg_time``).

    A message passes when it is a JSON object with all six keys, whole 32-bit
    user and transaction ids and a numeric amount (quoted or not); the time
    text is not checked.
    """
    keep = list(keep)
    dated = messages.withColumn("_dt", utc_date_text(F.col("msg_time")))
    texts = field_texts(dated, "msg_value", [*keep, "_dt"])
    typed = texts.select(
        *keep,
        "_dt",
        "_v",
        "_obj",
        *[f"_h_{n}" for n in M.MESSAGE_FIELDS],
        M.to_int32(F.col("_t_user_id")).alias("user_id"),
        M.to_float32(F.col("_t_transaction_amount")).alias("transaction_amount"),
        F.col("_t_dep_or_withdraw").alias("dep_or_withdraw"),
        F.col("_t_timestamp_str").alias("timestamp_str"),
        M.to_int32(F.col("_t_transaction_id")).alias("transaction_id"),
        F.col("_t_transaction_type").alias("transaction_type"),
    )
    ok = F.col("_obj")
    for n in M.MESSAGE_FIELDS:
        ok = ok & F.col(f"_h_{n}")
    ok = ok & F.col("user_id").isNotNull() & F.col("transaction_id").isNotNull()
    ok = F.coalesce(ok & F.col("transaction_amount").isNotNull(), F.lit(False))
    return computed_once(typed.select(
        *keep,
        ok.alias("strict_ok"),
        "user_id",
        "transaction_amount",
        "dep_or_withdraw",
        "timestamp_str",
        "transaction_id",
        "transaction_type",
        F.col("_v").alias("raw_json"),
        F.col("_dt").alias("dt"),
    ))


def parse_strict(messages: DataFrame) -> DataFrame:
    """The rolling job's reader: fails the job when any message is malformed.

    The failure names a failing ``msg_seq``; otherwise one row per message.
    """
    rows = strict_rows(messages)
    guard = F.when(F.col("strict_ok"), F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit("malformed message at msg_seq "), F.col("msg_seq").cast("string")))
    )
    return rows.filter(guard).select("msg_seq", *STRICT_COLUMNS)


def event_time_report(messages: DataFrame) -> DataFrame:
    """Event time of each message read leniently, strictly, and as epoch ms."""
    texts = field_texts(messages, "msg_value", ["msg_seq"])
    staged = texts.select(
        "msg_seq", F.col("_t_timestamp_str").alias("timestamp_str"),
        F.split(F.col("_t_timestamp_str"), "[-: TZ]").alias("_parts"),
    )
    ts = F.col("timestamp_str")
    lenient = staged.select(
        "msg_seq", "timestamp_str",
        parse_time_parts(ts, F.col("_parts")).alias("lenient_time"),
        is_strict_text(ts).alias("_strict_form"),
    )
    strict = F.when(F.col("_strict_form"), F.col("lenient_time"))
    return lenient.select(
        "msg_seq",
        "timestamp_str",
        "lenient_time",
        strict.alias("strict_time"),
        event_time_millis(strict).alias("event_time_millis"),
    )
