"""Queries that run each operator with production settings and return compact result columns.

The data directory contains `documents` (doc_id, text, lang, source, n_chars), `benchmark` (item_id,
text), `labels` (doc_id, quality, toxic) and `pages` (page_id, url, html), each as `<name>.parquet`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    broadcast,
    col,
    concat_ws,
    count_if,
    greatest,
    length,
    lit,
    lower,
    lpad,
    pmod,
    sha2,
    size,
    transform,
    xxhash64,
)

from orderflow.llm.columns import assign_fold
from orderflow.llm.decontamination import find_contamination
from orderflow.llm.language_id import identify_language, train_language_profiles
from orderflow.llm.language_model import score_texts, train_language_model
from orderflow.llm.line_rules import clean_lines
from orderflow.llm.main_text import extract_main_text
from orderflow.llm.mixing import Mix, plan_mix
from orderflow.llm.personal_data import PII_KINDS
from orderflow.llm.repeats import remove_duplicate_substrings
from orderflow.llm.resampling import learn_log_ratios, resample
from orderflow.llm.sanitising import sanitise
from orderflow.llm.simhash import near_duplicate_groups
from orderflow.sources.shop import get_table_path


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(get_table_path(data_dir, name))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by kind and its redaction spans as `kind:start:end`."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return sanitise(read(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PII_KINDS
        ),
        sha2(format_spans(filter_spans(*PII_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def standard_mix(docs: DataFrame) -> Mix:
    """Plan a mix of 1.5x the corpus, with source weights cycling 3, 1, 2 and at most two epochs."""
    return plan_mix(docs, weights=(3, 1, 2), budget_share=1.5, max_epochs=2)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, its source's size and target, and the words sampled."""
    return standard_mix(read(spark, data_dir, "documents")).by_document()


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained with a 10% holdout."""
    docs = read(spark, data_dir, "documents")
    held_out = assign_fold(col("doc_id"), 10).eqNullSafe(0)
    model = train_language_model(docs.where(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and line metrics, the lines removed, and whether it is kept."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return clean_lines(docs).drop("text", "clean_text")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained with a 25% holdout."""
    docs = read(spark, data_dir, "documents")
    held_out = assign_fold(col("doc_id"), 4).eqNullSafe(2)
    predictions = identify_language(
        docs, train_language_profiles(docs.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def importance_sample(
    spark: SparkSession,
    data_dir: str,
    share: float | None = None,
    max_targets: int = 1_000_000,
) -> DataFrame:
    """Score and sample documents by similarity to those labelled high quality and non-toxic.

    `share` is the fraction of the corpus to mark as selected. It defaults to the fraction of labels
    that are high quality, or 1 if there are no labels. `score` is the log weight per feature. The
    raw model is fitted on all documents. The target model is fitted on a hash-based sample of at
    most `max_targets` labelled documents, whose ids are broadcast to avoid shuffling the text.
    """
    docs = read(spark, data_dir, "documents")
    labels = read(spark, data_dir, "labels")
    is_high_quality = col("quality") == 1
    is_target = is_high_quality & ~col("toxic").eqNullSafe(1)
    n_targets, quality_share = labels.agg(
        count_if(is_target), avg(is_high_quality.cast("int"))
    ).first()
    if share is None:
        share = 1 if quality_share is None else quality_share
    is_sampled = pmod(xxhash64("doc_id"), lit(max(n_targets, 1))) < max_targets
    target_ids = (
        labels.where(is_target & is_sampled)
        .select("doc_id")
        .orderBy("doc_id")
        .limit(max_targets)
    )
    target = docs.join(broadcast(target_ids), "doc_id", "left_semi")
    sample = resample(docs, learn_log_ratios(target, docs), round(share * docs.count()))
    return sample.withColumn(
        "score", col("log_weight") / greatest("n_features", lit(1))
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and summarise the matched items."""
    docs = read(spark, data_dir, "documents")
    benchmark = read(spark, data_dir, "benchmark")
    return find_contamination(docs.select("doc_id", "text"), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes duplicated from earlier documents, and hash the remainder."""
    return remove_duplicate_substrings(read(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in characters."""
    texts = extract_main_text(read(spark, data_dir, "pages"))
    return texts.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )
