"""Quality rules that filter a text line by line and reject it if too little remains.

All rules are per-row column expressions, so there are no shuffles or Python UDFs.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    btrim,
    concat_ws,
    exists,
    flatten,
    get,
    greatest,
    length,
    lit,
    lower,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from orderflow.llm.columns import (
    WORD_PATTERN,
    let,
    find_matches,
    total,
    text_or_empty,
    expand_struct,
    split_words,
)

RULES = ("navigation", "boilerplate", "punctuation")

_SYMBOL = r"[#*$%&|<>]"
_SENTENCE_END = r"""[.!?…]["'”’»)\]]?(?:\s|$)|[。！？।؟]|:\s*+$"""
_STACKED_MARKS = r"[!?]{2,}"
_MENU_SEPARATOR = r"[|>»›·•](?<=\s.)\s"

# Common link and button labels, matched against the whole line.
NAVIGATION_LABELS = (
    "home",
    "menu",
    "search",
    "next",
    "previous",
    "back to top",
    "read more",
    "click here",
    "skip to content",
    "sign in",
    "sign up",
    "log in",
    "log out",
    "contact us",
    "share this",
)

# Phrases found in legal notices, consent banners and placeholder text.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "licensed under",
    "released under the",
    "terms of use",
    "terms of service",
    "privacy policy",
    "cookie policy",
    "uses cookies",
    "use cookies",
    "enable javascript",
    "subscribe to our newsletter",
    "lorem ipsum",
)


@dataclass(frozen=True)
class QualityRules:
    """Line and document thresholds. Shares are fractions of words (characters for `max_lost_share`)."""

    max_separator_share: float = 0.15
    max_noise_share: float = 0.3
    max_notice_words: int = 30
    navigation_labels: tuple[str, ...] = NAVIGATION_LABELS
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_share: float = 0.4


def clean_lines(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Remove failing lines from each `text` and evaluate document quality. Adds these columns:

    - `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (lines that contain a word and duplicate
      an earlier line) and `n_repeat_words` (words covered by a repeated trigram), all measured
      before cleaning, and `base_failed`, which flags texts that are too short or too repetitive.
    - `n_navigation_lines`, `n_boilerplate_lines` and `n_punctuation_lines`: counts of removed
      lines by the first rule they fail. Lines with no words always pass.
    - `clean_text`, and `lost_share`, the fraction of line characters that were removed.
    - `kept`: true unless `base_failed` is set or `lost_share` exceeds `max_lost_share`.

    A value exactly at a threshold passes. A null or empty text has all-zero metrics and fails as
    too short. Rows are evaluated independently, including duplicates, in O(n log n) for n words.
    """

    def evaluate_document(analysis: Column) -> Column:
        metrics = analysis["base"]
        lines = analysis["lines"]
        too_repetitive = (
            100 * metrics["n_repeat_words"]
            > rules.max_repeat_percent * metrics["n_words"]
        )
        base_failed = (metrics["n_words"] < rules.min_words) | too_repetitive
        valid_lines = F.filter(lines, lambda line: line["failed"].isNull())
        total_chars = total(lines["size"])
        lost_share = (total_chars - total(valid_lines["size"])) / greatest(
            total_chars, lit(1)
        )
        metric_names = [
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ]
        return struct(
            *(metrics[name].alias(name) for name in metric_names),
            base_failed.alias("base_failed"),
            (~base_failed & (lost_share <= rules.max_lost_share)).alias("kept"),
            *(
                _count_equal(lines["failed"], rule).alias(f"n_{rule}_lines")
                for rule in RULES
            ),
            lost_share.alias("lost_share"),
            array_join(valid_lines["line"], "\n").alias("clean_text"),
        )

    def analyze_text(text: Column) -> Column:
        lines = transform(
            split(text, "\n"),
            lambda line: struct(
                line.alias("line"),
                length(line).alias("size"),
                _first_failed_rule(line, rules).alias("failed"),
            ),
        )
        return struct(_compute_text_metrics(text).alias("base"), lines.alias("lines"))

    return expand_struct(
        docs, let(let(text_or_empty(), analyze_text), evaluate_document)
    )


def _first_failed_rule(line: Column, rules: QualityRules) -> Column:
    """Return the name of the first rule the line fails, or null if it passes all of them."""

    def count_matches(pattern: str) -> Column:
        return size(find_matches(line, pattern))

    def to_string_array(values: tuple[str, ...]) -> Column:
        return lit(list(values)).cast("array<string>")

    def classify_line(n_words: Column) -> Column:
        is_short = n_words <= rules.max_notice_words
        label = lower(btrim(line, lit(" \t\r.…:<>«»")))
        is_label = is_short & array_contains(
            to_string_array(rules.navigation_labels), label
        )
        is_menu = count_matches(_MENU_SEPARATOR) > rules.max_separator_share * n_words
        is_notice = is_short & let(
            lower(line),
            lambda lowered: exists(
                to_string_array(rules.boilerplate_phrases),
                lambda phrase: lowered.contains(phrase),
            ),
        )
        is_noise = (
            count_matches(_SYMBOL) + count_matches(_STACKED_MARKS)
            > 1 + rules.max_noise_share * n_words
        )
        return (
            when(n_words == 0, lit(None))
            .when(is_label | is_menu, "navigation")
            .when(is_notice, "boilerplate")
            .when(~line.rlike(_SENTENCE_END) | is_noise, "punctuation")
        )

    return let(size(split_words(line)), classify_line)


def _compute_text_metrics(text: Column) -> Column:
    lines_with_words = F.filter(
        split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )

    def build_metrics(words: Column) -> Column:
        metrics = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": size(find_matches(text, _SYMBOL)),
            "n_dup_lines": let(
                lines_with_words,
                lambda lines: size(lines) - size(array_distinct(lines)),
            ),
            "n_repeat_words": when(
                size(words) > 3, _count_repeated_trigram_words(words)
            ).otherwise(0),
        }
        return struct(
            *(value.cast("bigint").alias(name) for name, value in metrics.items())
        )

    return let(split_words(text), build_metrics)


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Sorting makes duplicate trigrams adjacent. Integers sort quickly, so each trigram is first packed
    into one, with its hash in the high bits and its position in the low bits. Only the few trigrams
    that share a hash are then sorted by their words.
    """

    def get_trigram(position: Column) -> list[Column]:
        return [words[position], words[position + 1], words[position + 2]]

    def unpack_trigram(entry: Column) -> Column:
        position = entry.bitwiseAND(0xFFFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *get_trigram(position)).alias("words"), position.alias("at")
        )

    packed_trigrams = transform(
        sequence(lit(0), size(words) - 3),
        lambda position: shiftleft(xxhash64(*get_trigram(position)), 32) + position,
    )
    candidates = _filter_to_duplicate_keys(
        packed_trigrams, lambda entry: shiftright(entry, 32)
    )
    duplicates = _filter_to_duplicate_keys(
        transform(candidates, unpack_trigram), lambda entry: entry["words"]
    )
    covered_positions = transform(
        duplicates["at"], lambda start: array(start, start + 1, start + 2)
    )
    return size(array_distinct(flatten(covered_positions)))


def _filter_to_duplicate_keys(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the entries whose key occurs more than once. Entries must naturally sort by `key`."""

    def filter_sorted(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: key(entry).isin(
                key(get(sorted_entries, i - 1)), key(get(sorted_entries, i + 1))
            ),
        )

    return let(sort_array(entries), filter_sorted)


def _count_equal(values: Column, target: str) -> Column:
    return size(F.filter(values, lambda value: value == target)).cast("bigint")
