"""Recovery of orders from messages with formatting errors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    json_array_length,
    regexp_extract,
    try_validate_utf8,
    when,
)

from orderflow.functions.json_text import READ_OPTIONS
from orderflow.functions.text import is_non_empty, matches
from orderflow.functions.times import parse_time, parse_wire_time, format_wire_time
from orderflow.operators.decoding import with_json_fields
from orderflow.schemas import MESSAGE_FIELDS

_PLAIN_NUMBER = r"[0-9]+(\.[0-9]+)?"
_DATE_OR_ZONED_TIME = r"\d{4}-\d\d-\d\d(T\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d))?"


def repair_messages(messages: DataFrame) -> DataFrame:
    """Try to repair each `payload`, adding a `repaired` flag and, if valid, the order fields.

    Unwraps single-object arrays, casts quoted plain numbers, casts whole quantities such as 2.0
    to integers, and normalizes dates and timezone-aware timestamps to UTC. Values are never
    trimmed or imputed.
    """
    text = try_validate_utf8(col("payload").cast("string"))
    array_element = regexp_extract(text, r"(?s)\A\s*\[\s*(\{.*\})\s*\]\s*\z", 1)
    unwrapped = when(json_array_length(text) == 1, array_element).otherwise(text)
    numeric_fields = from_json("_text", "price double, quantity double", READ_OPTIONS)
    parsed = with_json_fields(
        messages.withColumn("_text", unwrapped).withColumn("_numbers", numeric_fields),
        "_text",
        dict.fromkeys(MESSAGE_FIELDS, "string"),
        labels=["order_id", "product_name"],
    )

    def parse_number(name: str) -> Column:
        quoted_number = when(matches(name, _PLAIN_NUMBER), col(name).try_cast("double"))
        return coalesce(col("_numbers")[name], quoted_number)

    utc_time = when(
        matches("timestamp", _DATE_OR_ZONED_TIME),
        format_wire_time(parse_time("timestamp")),
    )
    orders = parsed.withColumns(
        {
            "price": parse_number("price"),
            "quantity": when(
                parse_number("quantity") % 1 == 0,
                parse_number("quantity").try_cast("int"),
            ),
            "timestamp": utc_time.otherwise(col("timestamp")),
        }
    )
    is_valid = (
        is_non_empty("order_id")
        & is_non_empty("product_name")
        & (col("price") > 0)
        & (col("quantity") > 0)
        & parse_wire_time("timestamp").isNotNull()
    )
    return orders.withColumn("repaired", is_valid.eqNullSafe(True)).select(
        *messages.columns,
        "repaired",
        *(when(col("repaired"), col(name)).alias(name) for name in MESSAGE_FIELDS),
    )
