"""Build a training mix: language filter, deduplication, decontamination, PII redaction, mixing.

Each stage takes the full output of the previous stage and returns the retained documents with the
columns in `DOCUMENT_COLUMNS`; any other input column is dropped. Null ids, languages and sources
pass through, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from orderflow.llm.decontamination import find_contamination
from orderflow.llm.language_id import (
    UNDETERMINED,
    identify_language,
    train_language_profiles,
)
from orderflow.llm.queries import read, standard_mix
from orderflow.llm.sanitising import sanitise
from orderflow.llm.simhash import drop_near_duplicates
from orderflow.sources.scratch import materialize

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
MIN_LANGUAGE_SCORE = 0.65


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently classified as a language seen in the labelled documents.

    Drops texts that are null, empty or contain no letters, as well as ties between languages. If no
    document has a `lang` label, there are no known languages and the result is empty.
    """
    predictions = identify_language(
        docs.select(DOCUMENT_COLUMNS), train_language_profiles(docs)
    )
    is_confident = (col("lang_pred") != UNDETERMINED) & (
        col("score") >= MIN_LANGUAGE_SCORE
    )
    return predictions.where(is_confident).select(DOCUMENT_COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the smallest id per cluster.

    All texts with no words, including nulls, form a single cluster.
    """
    return drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), shingle_words=4, max_distance=4
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a passage from the `benchmark` table; null texts are kept.

    The whole document is dropped because the text around a question tends to leak its answer.
    """
    contamination = find_contamination(
        docs.select(DOCUMENT_COLUMNS), read(spark, sf_dir, "benchmark")
    )
    return contamination.where(col("n_hit") == 0).select(DOCUMENT_COLUMNS)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII and terms that reveal it, and recompute `n_chars` for the modified texts.

    No rows are dropped. Rows without PII, including those with null or empty text, are unchanged.
    """
    n_chars = when(size("spans") > 0, length("sanitised")).otherwise(col("n_chars"))
    redacted = sanitise(docs.select(DOCUMENT_COLUMNS))
    column_updates = {"text": col("sanitised"), "n_chars": n_chars}
    return redacted.withColumns(column_updates).select(DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents with the standard mix: one row per draw, with its `epoch` and `position`.

    Texts with no words are never sampled, and null is treated as a separate source.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    return standard_mix(docs).documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_contaminated),
    ("pii", hide_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each stage's output is materialized as Parquet on the cluster's shared storage, so losing an
    executor only requires recomputing part of one stage.
    """
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
