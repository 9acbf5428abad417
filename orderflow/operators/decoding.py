"""Parse JSON text into columns, for both batch and streaming DataFrames."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, when

from orderflow.functions import ColumnOrName
from orderflow.functions.json_text import (
    CORRUPT_RECORD_COLUMN,
    is_object,
    parse_as_array,
)


def with_json_fields(
    df: DataFrame,
    text: ColumnOrName,
    fields: Mapping[str, str],
    labels: Sequence[str] = (),
) -> DataFrame:
    """Add the top-level `fields` (name to type) of the JSON object in `text`, plus two error flags.

    `malformed` is true if the text is not a JSON object, in which case all fields are null.
    `damaged` also covers type mismatches, which null only the affected field. Numbers in the
    `labels` fields keep their exact source text.
    """
    # Explode a single-element array so predicate pushdown cannot duplicate the parse per filter.
    parsed = df.withColumn("_json", explode(parse_as_array(text, fields, labels)))
    record = col("_json")
    corrupt_record = record[CORRUPT_RECORD_COLUMN]
    # Reparse only the few corrupt records, without types, to check for valid JSON syntax.
    is_malformed = record.isNull() | (
        corrupt_record.isNotNull() & ~is_object(corrupt_record)
    )
    is_well_formed = ~col("malformed")
    return parsed.withColumn("malformed", is_malformed).select(
        *df.columns,
        *(when(is_well_formed, record[name]).alias(name) for name in fields),
        "malformed",
        (record.isNull() | corrupt_record.isNotNull()).alias("damaged"),
    )
