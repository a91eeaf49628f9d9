"""Which fields messages carry, and in which JSON form."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import messages as M

# What Spark calls the type of a parsed value, and the JSON form it was sent in.
JSON_FORMS = {
    "STRING": "string",
    "BIGINT": "number",
    "DECIMAL": "number",
    "DOUBLE": "number",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "OBJECT": "object",
    "ARRAY": "array",
}


def message_fields(messages: DataFrame, *keys: str, value: str = "msg_value") -> DataFrame:
    """Per ``keys``, field and JSON form: how many messages have the field in that form, beside the
    number of all messages (``all_messages``).

    Only valid JSON objects count, repeated messages each time. A key repeated within a message counts
    once, with its last value. Objects without any field count in ``all_messages`` only.
    """
    forms = ", ".join(f"'{name}', '{form}'" for name, form in JSON_FORMS.items())
    with M.last_of_repeated_keys(messages.sparkSession):
        parsed = messages.select(*keys, M.parse_json_value(F.col(value)).alias("_j"))
    fields = parsed.select(*keys, F.expr(f"map_entries(try_variant_get(_j, '{M.MESSAGE_PATH}', 'map<string, variant>'))").alias("_fields"))
    # The entry without a name stands for the message itself.
    entries = f"""inline(concat(
        array(named_struct('field', CAST(NULL AS STRING), 'json_type', CAST(NULL AS STRING))),
        transform(_fields, f -> named_struct('field', f.key, 'json_type',
            element_at(map({forms}), regexp_extract(schema_of_variant(f.value), '^[A-Z]+', 0))))))"""
    counts = fields.select(*keys, F.expr(entries)).groupBy(*keys, "field", "json_type").agg(F.count(F.lit(1)).alias("messages"))
    # One small row for each field and form.
    of_all = F.max(F.when(F.col("field").isNull(), F.col("messages"))).over(Window.partitionBy(*keys))
    return counts.withColumn("all_messages", of_all).where("field IS NOT NULL")
