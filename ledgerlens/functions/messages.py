"""Reading the six transaction fields out of a JSON message.

A message is parsed once into a ``VARIANT`` (``try_parse_json``), which keeps
number literals exact, so an amount such as ``7037954214279836.83`` is not
squeezed through a double. Each field is then taken as text - a string's
content or a number's literal - and converted by explicit rules.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# The six fields of a transaction message, in wire order.
MESSAGE_FIELDS = (
    "user_id",
    "transaction_amount",
    "dep_or_withdraw",
    "timestamp_str",
    "transaction_id",
    "transaction_type",
)

# "$" alone also matches before a final line break.
_END = "$(?![^0])"
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+" + _END
# A JSON object starts with a brace, after optional white space.
OBJECT_PATTERN = r"^\s*\{"
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?" + _END


# Where a parsed message stands in its variant.
MESSAGE_PATH = "$[0]"


# Where a message may hold more than one value: a brace closes before a comma or a bracket.
SEVERAL_VALUES_PATTERN = r"\}\s*[,\]]"


@contextmanager
def last_of_repeated_keys(spark: SparkSession) -> Iterator[None]:
    """Plans built inside take the last value of a key that an object repeats; otherwise
    such an object can't be parsed."""
    name = "spark.sql.variant.allowDuplicateKeys"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def parse_json_value(value: Column) -> Column:
    """The message as the first element of a variant, or null when it is not one valid JSON value.

    The parser stops after the first whole value. Inside an array it has to read on
    to the end, so text after the message makes it fail, unless that text is a
    further element or closes the array. Neither can stand inside an object, so
    the few messages that may have such text are parsed as a field too.
    """
    as_field = F.try_parse_json(F.concat(F.lit('{"m":'), value, F.lit("}")))
    whole = ~value.rlike(SEVERAL_VALUES_PATTERN) | as_field.isNotNull()
    return F.when(whole, F.try_parse_json(F.concat(F.lit("["), value, F.lit("]"))))


def field_text(parsed: Column, name: str) -> Column:
    """A field as text; null when missing or JSON null."""
    return F.try_variant_get(parsed, f"{MESSAGE_PATH}.{name}", "string")


def to_int32(text: Column) -> Column:
    """Text as a 32-bit whole number; null for fractions, words or overflow."""
    return F.when(text.rlike(WHOLE_NUMBER_PATTERN), text.try_cast("int"))


def to_amount(text: Column) -> Column:
    """Text as a number rounded half-up to cents; null if not a number or
    beyond ``decimal(18,2)``."""
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("decimal(18,2)"))


def to_float32(text: Column) -> Column:
    """Text as the nearest 32-bit float; null if it is not a number."""
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("float"))


def to_float64(text: Column) -> Column:
    """Text as the nearest double; null if it is not a number."""
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
