"""Column expressions over texts and arrays. All of them run inside the JVM."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    call_function,
    coalesce,
    col,
    concat,
    crc32,
    explode,
    get,
    greatest,
    length,
    lit,
    log2,
    make_valid_utf8,
    regexp_extract_all,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(name: str = "text") -> Column:
    """The column as valid UTF-8, with null read as empty."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit("")))


def find_matches(text: Column, pattern: str) -> Column:
    """All leftmost, non-overlapping matches of the pattern."""
    return regexp_extract_all(text, lit(pattern), 0)


def split_words(text: Column) -> Column:
    """The matches of `WORD`, found several times faster than by the pattern."""
    for white_space in "\t\n\v\f\r":
        text = replace(text, lit(white_space), lit(" "))
    return array_remove(split(text, " "), "")


def assign_fold(doc_id: Column, folds: int) -> Column:
    """The fold, from 0, that a document belongs to when some are held out; null without an id."""
    return crc32(doc_id.cast("string")) % folds


def document_key(*others: str) -> Column:
    """A join key that is never null and that only repeats of one document share."""
    return struct("doc_id", *others, xxhash64(text_or_empty()).alias("digest"))


def unique_column_name(rows: DataFrame, name: str) -> str:
    """A name for a working column that none of the caller's columns has."""
    taken = {column.lower() for column in rows.columns}
    while name in taken:
        name = f"_{name}"
    return name


def expand_struct(rows: DataFrame, result: Column) -> DataFrame:
    """Add the fields of a struct as columns, in place of any with the same names.

    The struct passes through a generator, or each field and filter would compute it again.
    """
    name = unique_column_name(rows, "result")
    packed = rows.withColumn(name, explode(array(result)))
    return (
        packed.drop(*packed.schema[name].dataType.names)
        .select("*", f"{name}.*")
        .drop(name)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)`, with the value computed once even if lambdas in the body refer to it."""
    return transform(array(value), lambda bound: body(bound))[0]


def total(numbers: Column) -> Column:
    """The sum of an array of integers."""
    return aggregate(
        numbers, lit(0).cast("bigint"), lambda so_far, number: so_far + number
    )


def running_totals(numbers: Column) -> Column:
    """The sums of an array up to each element. Doubling the reach takes n log n steps, not n²."""

    def widen(sums: Column, step: Column) -> Column:
        reach = call_function("shiftleft", lit(1), step)
        return transform(
            sums, lambda it, at: it + coalesce(get(sums, at - reach), lit(0))
        )

    def scan(values: Column) -> Column:
        last_step = log2(greatest(size(values), lit(1))).cast("int")
        return aggregate(sequence(lit(0), last_step), values, widen)

    return let(numbers, scan)


def find_match_spans(text: Column, pattern: str) -> Column:
    """The `start`, `end` and `value` of each match, in code points from 0, the end exclusive."""

    def place(found: Column) -> Column:
        before = F.slice(split(text, pattern), 1, size(found))
        steps = zip_with(before, found, lambda gap, value: length(gap) + length(value))
        placed = zip_with(
            found,
            running_totals(steps),
            lambda value, end: struct(
                (end - length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )
        return when(size(found) > 0, placed).otherwise(array())

    return let(find_matches(text, pattern), place)


def split_around_spans(text: Column, spans: Column) -> Column:
    """The n + 1 pieces of text before, between and after n spans of code points.

    Spans may overlap or nest; the piece between two that do is empty.
    """
    froms = concat(array(lit(0)), sort_array(spans["end"]))
    untils = concat(sort_array(spans["start"]), array(length(text)))

    def cut(characters: Column) -> Column:
        return zip_with(
            froms,
            untils,
            lambda start, end: array_join(
                F.slice(characters, start + 1, greatest(end - start, lit(0))), ""
            ),
        )

    # Unlike a UTF-8 string, an array of characters need not be walked from its start for each cut.
    return when(size(spans) > 0, let(split(text, ""), cut)).otherwise(array(text))
