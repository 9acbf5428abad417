"""Data quality checks for raw order files: schema discovery, field quality and ingestion gaps."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    explode,
    from_json,
    inline,
    lit,
    schema_of_variant,
    struct,
    substring_index,
    timestamp_seconds,
    when,
    zeroifnull,
)

from orderflow.functions.conversion import convert
from orderflow.functions.json_text import READ_OPTIONS
from orderflow.functions.times import HOUR, time_bucket, utc_date
from orderflow.operators.gaps import find_missing_ranges
from orderflow.operators.order_lines import parse_raw_orders, split_lines
from orderflow.schemas import ORDER_FIELDS, Field

# Field types and the variant types they accept. Inference picks the first that fits all values.
_FIELD_TYPES = {
    "bigint": ["BIGINT"],
    "double": ["BIGINT", "DECIMAL", "DOUBLE"],
    "boolean": ["BOOLEAN"],
    "struct": ["OBJECT"],
    "array": ["ARRAY"],
}


def discover_fields(files: DataFrame) -> DataFrame:
    """Return each top-level field's inferred type, non-null count and first landing time.

    The output has one row per field, so it scales to any number of fields. Fields with mixed types
    or only nulls are inferred as strings.
    """
    field_map = from_json("raw_line", "map<string, variant>", READ_OPTIONS)
    values = split_lines(files).select(
        "landed_at", explode(field_map).alias("field_name", "value")
    )
    # Strip the parameters from types such as DECIMAL(5,2) and ARRAY<STRING>.
    base_type = substring_index(
        substring_index(schema_of_variant("value"), "<", 1), "(", 1
    )
    type_stats = values.groupBy("field_name", base_type.alias("kind")).agg(
        count("*").alias("lines"), F.min("landed_at").alias("landed_at")
    )

    def when_populated(value: Column) -> Column:
        return when(col("kind") != "VOID", value)

    candidate_types = (
        when(bool_and(when_populated(col("kind").isin(allowed_types))), name)
        for name, allowed_types in _FIELD_TYPES.items()
    )
    return type_stats.groupBy("field_name").agg(
        coalesce(*candidate_types, lit("string")).alias("field_type"),
        zeroifnull(F.sum(when_populated(col("lines")))).alias("filled_lines"),
        F.min(when_populated(col("landed_at"))).alias("first_landed_at"),
    )


def compute_field_quality(
    files: DataFrame, fields: Sequence[Field] = ORDER_FIELDS
) -> DataFrame:
    """Count malformed, missing, unconvertible and usable values per landing date and field."""

    def build_quality_counts(field: Field) -> Column:
        malformed_count = count_if("malformed")
        non_null_count = count(field.source)
        usable_count = count(convert(field.source, field.type))
        return struct(
            lit(field.source).alias("field_name"),
            malformed_count.alias("malformed"),
            (count("*") - malformed_count - non_null_count).alias("missing"),
            (non_null_count - usable_count).alias("unconvertible"),
            usable_count.alias("usable"),
        )

    return (
        parse_raw_orders(files, fields)
        .groupBy(utc_date("landed_at").alias("landing_date"))
        .agg(array(*(build_quality_counts(field) for field in fields)).alias("fields"))
        .select("landing_date", inline("fields"))
    )


def find_landing_gaps(files: DataFrame) -> DataFrame:
    """Return ranges of UTC hours in which no file landed, with the next hour's file count."""
    hourly_counts = files.groupBy(time_bucket("landed_at", HOUR).alias("hour")).count()
    return find_missing_ranges(hourly_counts, [], "hour").select(
        timestamp_seconds(col("first_missing") * HOUR).alias("gap_start"),
        timestamp_seconds(col("hour") * HOUR).alias("gap_end"),
        col("missing_count").alias("missed_hours"),
        col("count").alias("files_after"),
    )
