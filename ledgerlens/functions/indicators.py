"""Indicator cells: sum, average, maximum and minimum per type and direction.

The helpers build plain aggregate and arithmetic expressions, so both the
snapshot (one ``groupBy``) and the rolling windows reuse them and stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.spec import IndicatorSpec

AMOUNT = "decimal(18,2)"
SUM_TYPE = "decimal(28,2)"
MEAN_TYPE = "decimal(22,6)"


def finish_decimal(stat: str, value: Column) -> Column:
    """Zero-fill an empty cell, then round half-up to cents.

    A total too large for ``decimal(18,2)`` becomes null, as the fill comes
    before the cast.
    """
    return F.coalesce(value, F.lit(0)).try_cast(AMOUNT)



# Cents are summed as two 64-bit halves: sums of longs stay in fast generated
# code, where a decimal(28,2) sum would use arbitrary-precision arithmetic. Both
# halves are below 2^31 in size, so neither sum overflows before 2^32 rows.
_HALF = 31


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def cell_partials(spec: IndicatorSpec) -> list[Column]:
    """Per cell ``i``: summed cent halves ``_hi{i}``/``_lo{i}``, count
    ``_n{i}``, maximum ``_max{i}`` and minimum ``_min{i}``.

    Written as SQL expressions: one call to the JVM per aggregate instead of
    one per sub-expression.
    """
    out = []
    cents = "CAST(transaction_amount * 100 AS BIGINT)"
    for i, (t, d) in enumerate(spec.cells):
        cond = (
            f"transaction_type = {_sql_text(t)} AND dep_or_withdraw = {_sql_text(d)} "
            "AND transaction_amount IS NOT NULL"
        )
        out += [
            F.expr(f"sum(CASE WHEN {cond} THEN shiftright({cents}, {_HALF}) END) AS _hi{i}"),
            F.expr(f"sum(CASE WHEN {cond} THEN {cents} & {(1 << _HALF) - 1} END) AS _lo{i}"),
            F.expr(f"count(CASE WHEN {cond} THEN 1 END) AS _n{i}"),
            F.expr(f"max(CASE WHEN {cond} THEN transaction_amount END) AS _max{i}"),
            F.expr(f"min(CASE WHEN {cond} THEN transaction_amount END) AS _min{i}"),
        ]
    return out


def cell_index_sql(spec: IndicatorSpec) -> str:
    """SQL for the index of a row's cell in ``spec.cells`` (null for untracked
    categories and unknown amounts): rows can then travel as small integers."""
    whens = " ".join(
        f"WHEN transaction_type = {_sql_text(t)} AND dep_or_withdraw = {_sql_text(d)} THEN {i}"
        for i, (t, d) in enumerate(spec.cells)
    )
    return f"CASE WHEN transaction_amount IS NULL THEN NULL {whens} END"


def indexed_partials(i: int, condition: str) -> list[Column]:
    """The partial statistics of the ``_cents`` that meet a condition, named as
    cell ``i``; extremes are kept in cents."""
    return [
        F.expr(f"sum(CASE WHEN {condition} THEN shiftright(_cents, {_HALF}) END) AS _hi{i}"),
        F.expr(f"sum(CASE WHEN {condition} THEN _cents & {(1 << _HALF) - 1} END) AS _lo{i}"),
        F.expr(f"count(CASE WHEN {condition} THEN 1 END) AS _n{i}"),
        F.expr(f"max(CASE WHEN {condition} THEN _cents END) AS _maxc{i}"),
        F.expr(f"min(CASE WHEN {condition} THEN _cents END) AS _minc{i}"),
    ]


def merged_partials(i: int, condition: str) -> list[Column]:
    """The same from rows that were added up before into ``_hi``, ``_lo``, ``_n``, ``_maxc`` and ``_minc``."""
    part = lambda stat: f"CASE WHEN {condition} THEN {stat} END"
    return [
        F.expr(f"sum({part('_hi')}) AS _hi{i}"),
        F.expr(f"sum({part('_lo')}) AS _lo{i}"),
        F.expr(f"coalesce(sum({part('_n')}), 0) AS _n{i}"),
        F.expr(f"max({part('_maxc')}) AS _maxc{i}"),
        F.expr(f"min({part('_minc')}) AS _minc{i}"),
    ]


def indexed_cell_partials(spec: IndicatorSpec) -> list[Column]:
    """:func:`cell_partials` for rows reduced to ``_cell`` (see
    :func:`cell_index_sql`) and ``_cents``."""
    return [part for i in range(len(spec.cells)) for part in indexed_partials(i, f"_cell = {i}")]


def finished_cell_sql(i: int, zero_when: str = "false", extremes_in_cents: bool = False) -> dict[str, str]:
    """SQL for the zero-filled, rounded sum, average, maximum and minimum of
    cell ``i`` from its partials (see :func:`cell_partials`)."""
    empty = f"({zero_when} OR _n{i} = 0)"
    total = (
        f"CAST(CAST(_hi{i} AS DECIMAL(38,0)) * {1 << _HALF} + CAST(_lo{i} AS DECIMAL(38,0)) AS DECIMAL(38,0))"
        " * CAST(0.01 AS DECIMAL(2,2))"
    )
    mean = f"CAST(try_cast({total} AS {SUM_TYPE}) / CAST(_n{i} AS DECIMAL(20,0)) AS {MEAN_TYPE})"
    zero = f"CAST(0 AS {AMOUNT})"
    if extremes_in_cents:
        hi = f"CAST(CAST(_maxc{i} AS DECIMAL(20,0)) * CAST(0.01 AS DECIMAL(2,2)) AS {AMOUNT})"
        lo = f"CAST(CAST(_minc{i} AS DECIMAL(20,0)) * CAST(0.01 AS DECIMAL(2,2)) AS {AMOUNT})"
    else:
        hi, lo = f"_max{i}", f"_min{i}"
    return {
        "sum": f"CASE WHEN {empty} THEN {zero} ELSE try_cast({total} AS {AMOUNT}) END",
        "avg": f"CASE WHEN {empty} THEN {zero} ELSE try_cast({mean} AS {AMOUNT}) END",
        "max": f"CASE WHEN {empty} THEN {zero} ELSE {hi} END",
        "min": f"CASE WHEN {empty} THEN {zero} ELSE {lo} END",
    }
