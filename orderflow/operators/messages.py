"""Encode, decode and validate the JSON order messages of the streaming pipeline."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, to_json, try_validate_utf8, when

from orderflow.functions.conversion import first_failed_rule
from orderflow.functions.json_text import WRITE_OPTIONS
from orderflow.functions.text import is_non_empty
from orderflow.functions.times import parse_wire_time
from orderflow.operators.decoding import with_json_fields
from orderflow.schemas import MESSAGE_FIELDS, MESSAGE_POSITION_COLUMNS


def encode_messages(
    orders: DataFrame, fields: Mapping[str, str] = MESSAGE_FIELDS
) -> DataFrame:
    """Serialize each row to a UTF-8 JSON `payload`, with timestamps in the wire format."""
    json_text = to_json(struct(*fields), WRITE_OPTIONS)
    return orders.select(json_text.cast("binary").alias("payload"))


def parse_messages(
    messages: DataFrame, fields: Mapping[str, str] = MESSAGE_FIELDS
) -> DataFrame:
    """Add the parsed payload fields and the `malformed` and `damaged` flags.

    Unlike in order files, numbers are not coerced: a quoted price or a quantity of 2.0 is null.
    """
    json_text = try_validate_utf8(col("payload").cast("string"))
    string_fields = [
        name for name, data_type in fields.items() if data_type == "string"
    ]
    return with_json_fields(messages, json_text, fields, string_fields)


def decode_messages(
    messages: DataFrame,
    keep: Sequence[str] = (),
    fields: Mapping[str, str] = MESSAGE_FIELDS,
) -> DataFrame:
    """Return the `keep` columns followed by the order fields, which are all null if malformed."""
    return parse_messages(messages, fields).select(*keep, *fields)


def decode_with_corrupt_payloads(messages: DataFrame) -> DataFrame:
    """Decode each message, keeping its position and, if it is corrupt, its raw payload."""
    return parse_messages(messages).select(
        *MESSAGE_POSITION_COLUMNS,
        *MESSAGE_FIELDS,
        "damaged",
        when(col("damaged"), col("payload")).alias("raw_payload"),
    )


def decode_fields(messages: DataFrame, *field_names: str) -> DataFrame:
    """Decode only the given order fields, keeping each message's position and broker time."""
    fields = {name: MESSAGE_FIELDS[name] for name in field_names}
    return decode_messages(messages, [*MESSAGE_POSITION_COLUMNS, "broker_time"], fields)


def decode_timestamped_orders(messages: DataFrame, *field_names: str) -> DataFrame:
    """Decode the given fields and add `ordered_at`; drop rows with no valid wire-format time."""
    orders = decode_fields(messages, "timestamp", *field_names)
    return orders.withColumn("ordered_at", parse_wire_time("timestamp")).dropna(
        subset="ordered_at"
    )


def decode_orders_without_clock_skew(
    messages: DataFrame, *field_names: str
) -> DataFrame:
    """Apply `decode_timestamped_orders` and drop orders timestamped after their broker time."""
    return decode_timestamped_orders(messages, *field_names).where(
        col("ordered_at") <= col("broker_time")
    )


def validate_messages(messages: DataFrame) -> DataFrame:
    """Add the payload fields and the first failed validation rule as `reason` (null if valid)."""
    reason = first_failed_rule(
        {
            "empty": is_non_empty("payload"),
            "malformed": ~col("malformed"),
            "order_id": is_non_empty("order_id"),
            "product_name": is_non_empty("product_name"),
            "price": col("price") > 0,
            "quantity": col("quantity") > 0,
            "timestamp": parse_wire_time("timestamp").isNotNull(),
        }
    )
    return (
        parse_messages(messages)
        .withColumn("reason", reason)
        .drop("malformed", "damaged")
    )
