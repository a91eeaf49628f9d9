"""Event-time parsing and UTC formatting as built-in column expressions.

Everything here is independent of ``spark.sql.session.timeZone``: text is read
as UTC with ``try_make_timestamp(..., 'UTC')`` and instants are turned into
UTC text through epoch arithmetic.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.spec import to_utc

_D = "[0-9]{1,2}"
# "$" alone also matches before a final line break.
_END = "$(?![^0])"
# Accepted event-time text: Y-M-D h:m:s with one- or two-digit fields, the same
# with a T and an optional Z, or the date alone.
LENIENT_TIME_PATTERN = (
    rf"^[0-9]{{4}}-{_D}-{_D}( {_D}:{_D}:{_D}|T{_D}:{_D}:{_D}Z?)?{_END}"
)
# The rolling job's format: Y-M-D h:m:s with a space and no zone.
STRICT_TIME_PATTERN = rf"^[0-9]{{4}}-{_D}-{_D} {_D}:{_D}:{_D}{_END}"


def _part(parts: Column, i: int) -> Column:
    return F.coalesce(F.try_element_at(parts, F.lit(i)).cast("int"), F.lit(0))


def split_time_text(text: Column) -> Column:
    """The numeric fields of a time text: year, month, day, hour, minute, second."""
    return F.split(text, "[-: TZ]")


def parse_time_parts(text: Column, parts: Column) -> Column:
    """UTC timestamp from a time text and its :func:`split_time_text` fields,
    or null when the text is not in :data:`LENIENT_TIME_PATTERN` or names an
    impossible date or clock.

    Splitting is a separate argument so a caller can compute it once in an
    earlier projection.
    """
    sec = _part(parts, 6)
    made = F.try_make_timestamp(
        _part(parts, 1),
        _part(parts, 2),
        _part(parts, 3),
        _part(parts, 4),
        _part(parts, 5),
        sec,
        F.lit("UTC"),
    )
    # make_timestamp turns second 60 into the next minute; here it is invalid.
    return F.when(text.rlike(LENIENT_TIME_PATTERN) & (sec < 60), made)


def is_strict_text(text: Column) -> Column:
    """True when the text has the rolling job's form (it may still name an
    impossible time); false for null."""
    return F.coalesce(text.rlike(STRICT_TIME_PATTERN), F.lit(False))


def parse_event_time(text: Column | str, strict: bool = False) -> Column:
    """Text to a UTC timestamp, or null for other forms and impossible times.

    ``strict=False`` accepts every form of :data:`LENIENT_TIME_PATTERN` (a date
    alone is midnight); ``strict=True`` only the space-separated form.
    """
    text = F.col(text) if isinstance(text, str) else text
    ts = parse_time_parts(text, split_time_text(text))
    return F.when(is_strict_text(text), ts) if strict else ts



def event_time_millis(strict_time: Column | str) -> Column:
    """Epoch milliseconds of a parsed time, 0 when it could not be read."""
    c = F.col(strict_time) if isinstance(strict_time, str) else strict_time
    return F.coalesce(F.unix_millis(c), F.lit(0).cast("bigint"))


def ts_lit(value: _dt.datetime | str) -> Column:
    """A timestamp literal for a UTC time to the microsecond, whatever the session time zone."""
    since_epoch = to_utc(value) - _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    return F.timestamp_micros(F.lit(since_epoch // _dt.timedelta(microseconds=1)).cast("bigint"))


def utc_date_text(ts: Column | str) -> Column:
    """``YYYY-MM-DD`` of an instant in UTC."""
    c = F.col(ts) if isinstance(ts, str) else ts
    days = F.floor(F.unix_seconds(c) / F.lit(86400)).cast("int")
    return F.date_from_unix_date(days).cast("string")


def utc_time_text(ts: Column | str) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` of an instant in UTC."""
    c = F.col(ts) if isinstance(ts, str) else ts
    secs = F.unix_seconds(c)
    sod = F.pmod(secs, F.lit(86400))

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    return F.concat(
        utc_date_text(c),
        F.lit(" "),
        two(F.floor(sod / 3600)),
        F.lit(":"),
        two(F.floor(F.pmod(sod, F.lit(3600)) / 60)),
        F.lit(":"),
        two(F.pmod(sod, F.lit(60))),
    )
