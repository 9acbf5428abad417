"""JSON options and parsing helpers for order files and messages."""

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    from_json,
    regexp_replace,
    transform,
    try_parse_json,
    when,
)

from orderflow.functions import ColumnOrName, as_column
from orderflow.functions.text import matches
from orderflow.functions.times import WIRE_TIME_FORMAT

# Holds the raw text of records that could not be fully parsed.
CORRUPT_RECORD_COLUMN = "_rejected_text"

READ_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
    "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
}

WRITE_OPTIONS = {
    "timestampFormat": WIRE_TIME_FORMAT,
    "timestampNTZFormat": WIRE_TIME_FORMAT,
    "timeZone": "UTC",
    "ignoreNullFields": "false",
}

_NUMBER = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"


def build_read_schema(fields: Mapping[str, str]) -> str:
    """Build a DDL schema from a name-to-type mapping, adding the corrupt record column."""
    columns = {**fields, CORRUPT_RECORD_COLUMN: "string"}
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def parse_as_array(
    text: ColumnOrName, fields: Mapping[str, str], verbatim_fields: Sequence[str]
) -> Column:
    """Parse JSON into an array of one struct of `fields` and `CORRUPT_RECORD_COLUMN`.

    Blank input yields an array containing one null.

    `verbatim_fields` are string fields where numbers must keep their original formatting. The parser
    would turn 1.50 into 1.5, so the rare records at risk are reparsed with the number quoted.
    """
    schema = build_read_schema(fields)
    parsed = array(from_json(text, schema, READ_OPTIONS))
    if not verbatim_fields:
        return parsed
    field_pattern = "|".join(map(re.escape, verbatim_fields))
    unquoted_pattern = rf'("(?:{field_pattern})"\s*:\s*)({_NUMBER})(?=\s*[,}}])'
    reparsed = from_json(
        regexp_replace(text, unquoted_pattern, '$1"$2"'), schema, READ_OPTIONS
    )

    def preserve_number_format(record: Column) -> Column:
        needs_reparse = reduce(
            or_, (_may_be_reformatted_number(record[name]) for name in verbatim_fields)
        )
        return when(needs_reparse, reparsed).otherwise(record)

    return transform(parsed, preserve_number_format)


def is_object(text: ColumnOrName) -> Column:
    """Check whether the text is a well-formed JSON object."""
    return as_column(text).rlike(r"\A\s*\{") & try_parse_json(text).isNotNull()


def _may_be_reformatted_number(text: Column) -> Column:
    return (text == "0") | (text.contains(".") & matches(text, _NUMBER))
