"""String predicates and normalization."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    collate,
    lit,
    lower,
    nullif,
    octet_length,
    reflect,
    regexp_replace,
    trim,
)

from orderflow.functions import ColumnOrName, as_column

BYTE_ORDER_MARK = "\ufeff"

_WHITE_SPACE = r"\p{IsWhite_Space}"


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string matches the Java regular expression."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the string is empty or contains only whitespace."""
    return matches(text, _WHITE_SPACE + "*")


def is_non_empty(text: ColumnOrName) -> Column:
    """Check whether the value is neither null nor empty. Never returns null."""
    return coalesce(octet_length(text) > 0, lit(False))


def normalize_name(name: ColumnOrName) -> Column:
    """Normalize to Unicode NFC, lowercase, and collapse and trim whitespace; null if empty."""
    # Spark has no normalization function, but ships ICU for its collations.
    composed = reflect(
        lit("com.ibm.icu.text.Normalizer"),
        lit("compose"),
        coalesce(name, lit("")),
        lit(False),
    )
    # Use the root collation so case mapping does not depend on the system locale.
    lowercased = collate(lower(collate(composed, "UNICODE")), "UTF8_BINARY")
    return nullif(trim(regexp_replace(lowercased, _WHITE_SPACE + "+", " ")), lit(""))
