"""Parse the batch pipeline's raw order files into typed silver rows."""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    posexplode,
    split,
    substr,
    when,
)

from orderflow.functions.conversion import convert, first_failed_rule
from orderflow.functions.text import BYTE_ORDER_MARK, is_blank, is_non_empty
from orderflow.operators.decoding import with_json_fields
from orderflow.schemas import ORDER_FIELDS, STATUSES, Field


def split_lines(files: DataFrame) -> DataFrame:
    """Split `body` into one `raw_line` per non-blank line. `line_no` is 1-based and counts blanks.

    If the input is already split into lines, this only drops the blank ones.
    """
    if "body" in files.columns:
        lines = files.select(
            "*", posexplode(split("body", "\n")).alias("line_no", "raw_line")
        )
        files = lines.drop("body").withColumn("line_no", col("line_no") + 1)
    return files.where(col("raw_line").startswith("{") | ~is_blank(_strip_bom()))


def parse_raw_orders(
    files: DataFrame, fields: Sequence[Field] = ORDER_FIELDS
) -> DataFrame:
    """Parse each line's order fields as strings and flag `malformed` lines."""
    raw_schema = {field.source: "string" for field in fields}
    string_fields = [field.source for field in fields if field.type == "string"]
    return with_json_fields(split_lines(files), _strip_bom(), raw_schema, string_fields)


def _strip_bom() -> Column:
    """Strip a leading byte order mark from `raw_line`; compaction can leave one mid-file."""
    line = col("raw_line")
    return when(line.startswith(BYTE_ORDER_MARK), substr(line, lit(2))).otherwise(line)


def conform_orders(
    raw_orders: DataFrame,
    fields: Sequence[Field] = ORDER_FIELDS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Rename and cast the order fields, dropping all other columns except those in `keep`.

    No row is dropped: a value that cannot be converted becomes null.
    """
    typed_cols = (
        convert(field.source, field.type).alias(field.target) for field in fields
    )
    return raw_orders.select(*typed_cols, *keep)


def with_run_timestamp(
    df: DataFrame, run_at: datetime | None = None, name: str = "processed_at"
) -> DataFrame:
    """Add a run timestamp column: `run_at` (UTC if naive), or the current timestamp by default."""
    if run_at is None:
        return df.withColumn(name, current_timestamp())
    return df.withColumn(
        name, lit(run_at if run_at.tzinfo else run_at.replace(tzinfo=timezone.utc))
    )


def validate_lines(files: DataFrame) -> DataFrame:
    """Return typed orders with their source line and a rejection `reason` (null if valid)."""
    orders = conform_orders(
        parse_raw_orders(files), keep=["file_name", "line_no", "raw_line", "malformed"]
    )
    reason = first_failed_rule(
        {
            "malformed": ~col("malformed"),
            "order_id": is_non_empty("order_uuid"),
            "customer_id": col("customer_id").isNotNull(),
            "product_name": is_non_empty("product_name"),
            "price": col("price") > 0,
            "status": col("status").isin(*STATUSES),
            "created_at": col("created_at").isNotNull(),
        }
    )
    return orders.withColumn("reason", reason).drop("malformed")
