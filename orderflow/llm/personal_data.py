"""PII detection for email addresses, IP addresses, card numbers and phone numbers."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    forall,
    length,
    lit,
    lower,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from orderflow.llm.columns import let, find_match_spans, total


class _PiiDetector(NamedTuple):
    """A substring that every match contains (used as a prefilter), a regex and a match validator."""

    marker: str
    pattern: str
    is_valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _is_ip_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card_number(value: Column) -> Column:
    def compute_luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    def validate_digits(digits: Column) -> Column:
        checksum = total(transform(split(reverse(digits), ""), compute_luhn_term))
        return when(length(digits).between(12, 19), checksum % 10 == 0).otherwise(False)

    return let(_extract_digits(value), validate_digits)


def _is_phone_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


# The lookbehinds and possessive quantifiers do not affect what matches. They keep matching linear
# and prevent stack overflows on runs of a million letters or digits.
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_PII_DETECTORS = {
    "email": _PiiDetector(
        "@",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    "ip": _PiiDetector(
        ".", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip_address
    ),
    "card": _PiiDetector("", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    "phone": _PiiDetector("+", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone_number),
}
PII_KINDS = tuple(_PII_DETECTORS)


def find_mentions(text: Column) -> Column:
    """Return the PII mentions in a text, sorted by `start` and then by `PII_KINDS` order.

    Each mention has a `kind`, `start` and `end` offsets in code points, and an `entity` normalized
    to ignore number formatting and address case. Each kind is matched independently, leftmost
    first, so different kinds may overlap. A match that fails validation is dropped entirely.
    """
    mentions = sort_array(
        concat(*(_find_mentions_of_kind(text, kind) for kind in PII_KINDS))
    )
    return when(text.rlike("[0-9@]"), mentions).otherwise(array())


def _find_mentions_of_kind(text: Column, kind: str) -> Column:
    marker, pattern, is_valid = _PII_DETECTORS[kind]
    normalize = _extract_digits if kind in ("card", "phone") else lower
    mentions = transform(
        F.filter(
            find_match_spans(text, pattern), lambda match: is_valid(match["value"])
        ),
        lambda match: struct(
            match["start"].alias("start"),
            lit(PII_KINDS.index(kind)).alias("precedence"),
            match["end"].alias("end"),
            lit(kind).alias("kind"),
            concat(lit(f"{kind}:"), normalize(match["value"])).alias("entity"),
        ),
    )
    return when(text.contains(marker), mentions).otherwise(array())
