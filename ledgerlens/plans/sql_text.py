"""Shared pieces of the DuckDB reference SQL that states what the jobs return.

The reference SQL restates the parsing and indicator rules in another engine:
messages are read with DuckDB's JSON functions (number literals are taken from
the text, so amounts stay exact), times through a pattern and
``make_timestamp``, and means with integer arithmetic on cents. Each job module
builds its own statement from these pieces as a top-level constant.
"""

from __future__ import annotations

from ledgerlens.spec import DEFAULT_SPEC, IndicatorSpec

LENIENT_RE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}( [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}|T[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}Z?)?$"
STRICT_RE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$"
WHOLE_RE = r"^[+-]?[0-9]+$"
NUMBER_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def field_text(value: str, name: str) -> str:
    """A field's text: a string's content or a number's literal."""
    number = (
        f"regexp_extract({value}, '\"{name}\"\\s*:\\s*(-?[0-9][0-9.eE+-]*)', 1)"
    )
    return (
        f"CASE WHEN json_type({value}, '$.{name}') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') "
        f"THEN {number} ELSE json_extract_string({value}, '$.{name}') END"
    )


def event_time(text: str) -> str:
    """Lenient event time of a text, as a UTC timestamp or null."""
    parts = f"string_split_regex({text}, '[-: TZ]')"
    p = [f"coalesce(TRY_CAST({parts}[{i}] AS INTEGER), 0)" for i in range(1, 7)]
    return (
        f"CASE WHEN regexp_full_match({text}, '{LENIENT_RE}') AND {p[5]} < 60 "
        f"THEN try(make_timestamp({p[0]}, {p[1]}, {p[2]}, {p[3]}, {p[4]}, {p[5]})) END"
    )


def whole_int(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '{WHOLE_RE}') THEN TRY_CAST({text} AS INTEGER) END"


def amount(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '{NUMBER_RE}') THEN TRY_CAST({text} AS DECIMAL(18,2)) END"


def parsed(source: str, value: str, keep: str) -> str:
    """A subquery with ``keep``, ``obj`` and the six lenient fields plus
    ``event_timestamp``, ``strict_time`` and ``amount_text``."""
    return f"""(
  SELECT {keep}, obj, {whole_int('t_user')} AS user_id, {amount('t_amount')} AS transaction_amount,
         t_dir AS dep_or_withdraw, t_ts AS timestamp_str, {whole_int('t_txn')} AS transaction_id,
         t_type AS transaction_type, {event_time('t_ts')} AS event_timestamp,
         coalesce(regexp_full_match(t_ts, '{STRICT_RE}'), false) AS strict_form, t_amount AS amount_text
  FROM (
    SELECT {keep}, obj,
           CASE WHEN obj THEN {field_text(value, 'user_id')} END AS t_user,
           CASE WHEN obj THEN {field_text(value, 'transaction_amount')} END AS t_amount,
           CASE WHEN obj THEN json_extract_string({value}, '$.dep_or_withdraw') END AS t_dir,
           CASE WHEN obj THEN json_extract_string({value}, '$.timestamp_str') END AS t_ts,
           CASE WHEN obj THEN {field_text(value, 'transaction_id')} END AS t_txn,
           CASE WHEN obj THEN json_extract_string({value}, '$.transaction_type') END AS t_type
    FROM (SELECT *, coalesce(json_valid({value}) AND regexp_matches({value}, '^\\s*\\{{'), false) AS obj FROM {source})
  )
)"""


def validated(source: str = "txn_messages", value: str = "msg_value", keep: str = "msg_seq, msg_time, msg_value") -> str:
    """``parsed`` plus ``reject_reason`` and ``strict_time``."""
    return f"""(
  SELECT *,
    CASE WHEN NOT obj THEN 'unparsable' WHEN user_id IS NULL THEN 'user_id'
         WHEN transaction_id IS NULL THEN 'transaction_id' WHEN transaction_amount IS NULL THEN 'amount'
         WHEN event_timestamp IS NULL THEN 'time' WHEN transaction_type IS NULL THEN 'type'
         WHEN dep_or_withdraw IS NULL THEN 'direction' END AS reject_reason,
    strict_form AND event_timestamp IS NOT NULL AS strict_time
  FROM {parsed(source, value, keep)}
)"""


def typed_history() -> str:
    """The typed archive with event time recomputed from its text."""
    return f"(SELECT * REPLACE ({event_time('timestamp_str')} AS event_timestamp) FROM archive_typed)"


def cell_stats(spec: IndicatorSpec = DEFAULT_SPEC, where: str = "TRUE") -> list[str]:
    """Aggregates ``s{i}``, ``n{i}``, ``hi{i}``, ``lo{i}`` per cell."""
    out = []
    for i, (t, d) in enumerate(spec.cells):
        cond = f"transaction_type = '{t}' AND dep_or_withdraw = '{d}' AND transaction_amount IS NOT NULL AND {where}"
        out += [
            f"sum(transaction_amount) FILTER (WHERE {cond}) AS s{i}",
            f"count(transaction_amount) FILTER (WHERE {cond}) AS n{i}",
            f"max(transaction_amount) FILTER (WHERE {cond}) AS hi{i}",
            f"min(transaction_amount) FILTER (WHERE {cond}) AS lo{i}",
        ]
    return out


def half_up_mean(s: str, n: str) -> str:
    """Mean rounded half-up to 6 places, then to cents, as decimal(18,2)."""
    cents = f"CAST(round({s} * 100) AS HUGEINT)"
    m6 = f"(sign({cents}) * ((2 * abs({cents}) * 10000 + {n}) // (2 * {n})))"
    c2 = f"(sign({m6}) * ((2 * abs({m6}) + 10000) // 20000))"
    return f"CAST(CAST({c2} AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2))"


def finish_cells(names: list[str], spec: IndicatorSpec = DEFAULT_SPEC, zero_when: str = "FALSE") -> list[str]:
    """Zero-filled, rounded indicator columns from ``cell_stats``."""
    out = []
    it = iter(names)
    for i in range(len(spec.cells)):
        empty = f"({zero_when} OR n{i} = 0)"
        out += [
            f"CASE WHEN {empty} THEN 0 WHEN abs(s{i}) > 9999999999999999.99 THEN NULL ELSE s{i} END::DECIMAL(18,2) AS {next(it)}",
            f"CASE WHEN {empty} THEN 0::DECIMAL(18,2) ELSE {half_up_mean(f's{i}', f'n{i}')} END AS {next(it)}",
            f"CASE WHEN {empty} THEN 0 ELSE hi{i} END::DECIMAL(18,2) AS {next(it)}",
            f"CASE WHEN {empty} THEN 0 ELSE lo{i} END::DECIMAL(18,2) AS {next(it)}",
        ]
    return out


def snapshot_names(spec: IndicatorSpec = DEFAULT_SPEC) -> list[str]:
    return spec.snapshot_columns()


def rolling_names(spec: IndicatorSpec = DEFAULT_SPEC) -> list[str]:
    return spec.rolling_columns()
