"""Mixing sources to target weights with weighted fair queueing.

Each source is a queue of its documents in shuffled order, repeated once per epoch. A document's
virtual finish time is the cumulative word count of its queue, including the document, divided by
the source's weight. Serving all queues in finish-time order keeps every prefix of the mix close to
the target weights, and an exhausted queue's share is redistributed to the others.

Only DataFrame operations are used. All running totals use range-partitioned sorts, so neither a
heavily skewed source nor a large number of sources ends up in a single task.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from orderflow.llm.columns import (
    WORD_PATTERN,
    document_key,
    find_matches,
    unique_column_name,
    text_or_empty,
)
from orderflow.operators.joins import lookup_join
from orderflow.operators.ranking import (
    get_first_per_group,
    with_global_rank,
    with_running_total,
)
from orderflow.sources.scratch import materialize

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class Mix:
    """A sampling plan for a data mix.

    `sizes` has one row per document and `sources` has one per source. `schedule` has one row for
    each time a document is sampled, with its `epoch` and `position` (the number of preceding words).
    """

    sizes: DataFrame
    sources: DataFrame
    schedule: DataFrame

    def by_document(self) -> DataFrame:
        """Return `doc_id`, `size`, `source_size`, `target`, `taken` and `source` per input row."""
        sampled_words = self.schedule.groupBy("row").agg(F.sum("size").alias("taken"))
        return lookup_join(
            self.sizes.join(sampled_words, "row", "left"), self.sources, ["source"]
        ).select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            zeroifnull("taken").alias("taken"),
            "source",
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return each row of `docs` once per time it is sampled, with `epoch` and `position` added.

        Sort by `position` to get the training order.
        """
        key_col = unique_column_name(docs, "key")
        # Materialized fields are all nullable. Cast before the join to avoid shuffling the texts twice.
        join_key = document_key("source").cast(self.schedule.schema["key"].dataType)
        keyed_docs = docs.drop("epoch", "position").withColumn(key_col, join_key)
        samples = self.schedule.select(col("key").alias(key_col), "epoch", "position")
        return (
            get_first_per_group(keyed_docs, [key_col], [col(key_col)])
            .join(samples, key_col)
            .drop(key_col)
        )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget_share: float,
    max_epochs: int,
    seed: int = 0,
) -> Mix:
    """Plan a mix of `budget_share` times the total words, using each document up to `max_epochs` times.

    If `weights` is a mapping, sources missing from it are excluded. If it is a sequence, weights
    are assigned round-robin to the sources in code point order, nulls last. A source's `target` is
    its weighted share of the budget, capped at `max_epochs` times its size, with any excess
    redistributed. Documents are never split, so a source may miss its target by about one document.

    A null `source` is treated as a regular source. A null or empty `text` has size 0 and is never
    sampled. Duplicate rows and rows with a null `doc_id` are queued like any other. Finish-time ties
    are broken by source order. Documents are ordered by a seeded hash, so reruns are deterministic.
    """
    sizes = materialize(
        docs.select(
            monotonically_increasing_id().alias("row"),
            document_key("source").alias("key"),
            col("source").cast("string").alias("source"),
            F.size(find_matches(text_or_empty(), WORD_PATTERN))
            .cast("bigint")
            .alias("size"),
        ),
        "sizes",
    )
    sources, budget = _compute_source_targets(sizes, weights, budget_share, max_epochs)
    queued = _with_finish_times(sizes, sources, max_epochs, seed)
    order = [asc("finish_time"), asc_nulls_last("source")]
    served, _ = with_running_total(queued, order, col("size"), "served")
    # Include the document that crosses the budget if at least half of it fits.
    schedule = served.where(col("served") - col("size") / 2 <= budget).select(
        "row", "key", "size", "epoch", (col("served") - col("size")).alias("position")
    )
    return Mix(sizes, sources.drop("words_before"), schedule)


def _compute_source_targets(
    sizes: DataFrame, weights: Weights, budget_share: float, max_epochs: int
) -> tuple[DataFrame, float]:
    """Return each source's size, weight, target and starting word offset, along with the budget."""
    source_order = [asc_nulls_last("source")]
    size = col("source_size")
    ranked = with_global_rank(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size")), source_order
    )
    sources, total_words = with_running_total(
        ranked, source_order, size, "words_through"
    )
    sources = sources.select(
        "source",
        "source_size",
        _source_weight(weights).cast("double").alias("weight"),
        (col("words_through") - size).alias("words_before"),
    )
    budget = budget_share * total_words
    capacity = max_epochs * size
    level = _solve_water_filling(
        sources.where("weight > 0").select("weight", capacity.alias("most")), budget
    )
    target = least(capacity.cast("double"), col("weight") * level)
    return materialize(sources.withColumn("target", target), "sources"), budget


def _source_weight(weights: Weights) -> Column:
    if not isinstance(weights, Mapping):
        weight_index = ((col("rank_no") - 1) % len(weights)).cast("int")
        return lit([float(weight) for weight in weights])[weight_index]
    cases = [
        when(col("source").eqNullSafe(name), weight) for name, weight in weights.items()
    ]
    return coalesce(*cases, lit(0))


def _solve_water_filling(sources: DataFrame, budget: float) -> float:
    """Return the words per unit of `weight` that fill the budget, with each source capped at `most`.

    Sources saturate in order of capacity / weight. Each breakpoint gives a candidate level, assuming
    that only the sources before it are saturated. No candidate exceeds the true level and one is
    exact, so the maximum is the solution.
    """
    weight, capacity = col("weight"), col("most")
    breakpoints = sources.groupBy((capacity / weight).alias("dry_at")).agg(
        F.sum(weight).alias("weight"), F.sum(capacity).alias("most")
    )
    breakpoints, _ = with_running_total(breakpoints, [asc("dry_at")], capacity, "given")
    breakpoints, _ = with_running_total(
        breakpoints, [desc("dry_at")], weight, "weight_left"
    )
    level = (budget - (col("given") - capacity)) / col("weight_left")
    return breakpoints.agg(F.max(level)).first()[0] or 0.0


def _with_finish_times(
    sizes: DataFrame, sources: DataFrame, max_epochs: int, seed: int
) -> DataFrame:
    """Compute virtual finish times from one global running total minus each source's start offset."""
    epochs = explode(sequence(lit(1), lit(max_epochs)))
    doc_epochs = sizes.where("size > 0").withColumn("epoch", epochs)
    sort_hash = xxhash64(lit(seed), "epoch", "key")
    order = [asc_nulls_last("source"), asc("epoch"), sort_hash, asc("key"), asc("row")]
    running_totals, _ = with_running_total(doc_epochs, order, col("size"), "lined_up")
    source_running_total = col("lined_up") - max_epochs * col("words_before")
    finish_time = (source_running_total / col("weight")).alias("finish_time")
    weighted = lookup_join(running_totals, sources.where("weight > 0"), ["source"])
    return weighted.select("row", "key", "source", "size", "epoch", finish_time)
