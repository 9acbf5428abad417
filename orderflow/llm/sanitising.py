"""Information-theoretic sanitisation: redact PII and the terms that could re-identify it.

Masking an address does little if a nearby name occurs only with that address. Following Sánchez
and Batet, "C-sanitized: a privacy model for document redaction and sanitization" (2016), a term t
discloses the fraction PMI(e; t) / IC(e) of an entity e, where

    IC(e) = -log p(e)    and    PMI(e; t) = log(p(e | t) / p(e)).

This score is 1 if the term never occurs without the entity, and 0 if the two are independent.
Probabilities are relative document frequencies. A single co-occurrence may be chance, so for such
a pair p(e | t) is smoothed towards p(e). The implementation uses only DataFrame operations.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_position,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    flatten,
    greatest,
    least,
    lit,
    log,
    lower,
    map_from_entries,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from orderflow.llm.columns import (
    split_around_spans,
    let,
    find_matches,
    find_match_spans,
    unique_column_name,
    text_or_empty,
    expand_struct,
)
from orderflow.llm.personal_data import PII_KINDS, find_mentions
from orderflow.operators.joins import lookup_join
from orderflow.sources.scratch import materialize

TERM_KIND = "term"

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, replacement: string>>"


@dataclass(frozen=True)
class DisclosurePolicy:
    """Thresholds and smoothing that determine when a term counts as revealing.

    A term and an entity co-occur if they are in the same document, at any distance. A term is
    generalised once its disclosure score reaches `generalise_at`, and removed once it reaches
    `remove_at`. For a pair seen once, p(e) has the weight `chance_weight` in p(e | t). By default,
    a term and an entity unique to one document still count as revealing, provided the corpus has
    at least two documents.
    """

    chance_weight: float = 0.25
    generalise_at: float = 0.8
    remove_at: float = 0.95


def sanitise(
    docs: DataFrame,
    policy: DisclosurePolicy = DisclosurePolicy(),
    taxonomy: DataFrame | None = None,
) -> DataFrame:
    """Add the `spans` to redact in each `text`, and the resulting `sanitised` text.

    A span has a `kind`, a `start` and `end` in code points, and a `replacement`. PII is always
    replaced by its kind, as in `[email]`. A revealing term gets spans of the kind `term` in every
    document that mentions the entity. It is generalised to `[name]`, `[number]` or `[word]`, or to
    its broader term in `taxonomy` (lower-case `term`, `broader`).

    Documents without PII, including null and empty ones, are returned unchanged and are never
    shuffled. Duplicate rows count as separate documents, and `doc_id` is not read. Spans with the
    same start are ordered by kind; where spans overlap, all their replacements appear.
    """
    row_id_col, mentions_col, risks_col = (
        unique_column_name(docs, name) for name in ("row", "mentions", "risks")
    )
    annotated = expand_struct(
        docs, struct(let(text_or_empty(), find_mentions).alias(mentions_col))
    )
    has_mentions = size(mentions_col) > 0
    pii_docs = annotated.where(has_mentions).withColumn(
        row_id_col, monotonically_increasing_id()
    )
    pii_docs = materialize(pii_docs, "exposed")

    entities = _entities_by_row(pii_docs, col(row_id_col), col(mentions_col))
    terms = _terms_by_row(docs, pii_docs, col(row_id_col), col(mentions_col))
    revealing_terms = _find_revealing_terms(entities, terms, docs.count(), policy)
    row_risks = _risks_by_row(revealing_terms, taxonomy).toDF(row_id_col, risks_col)
    spans = _build_redaction_spans(
        col("text"), col(mentions_col), col(risks_col), policy
    )
    redacted_docs = expand_struct(
        pii_docs.join(row_risks, row_id_col, "left"), let(spans, _with_sanitised_text)
    )
    passthrough = struct(
        array().cast(_SPANS_SCHEMA).alias("spans"), col("text").alias("sanitised")
    )
    clean_docs = expand_struct(annotated.where(~has_mentions), passthrough)
    return clean_docs.union(redacted_docs.drop(row_id_col, risks_col)).drop(
        mentions_col
    )


def _extract_terms(text: Column) -> Column:
    return find_matches(lower(text), _TERM_PATTERN)


def _entities_by_row(
    pii_docs: DataFrame, row_id: Column, mentions: Column
) -> DataFrame:
    """Return (`row`, `entity`) pairs with the entity's document frequency, `with_entity`.

    Entities that occur in exactly the same documents have identical disclosure scores, so only one
    representative is kept. This stops a list of n names and n addresses from producing n² pairs.
    """
    row_entities = pii_docs.select(
        row_id.alias("row"), explode(array_distinct(mentions["entity"])).alias("entity")
    )
    representatives = (
        row_entities.groupBy("entity")
        .agg(
            count("*").alias("with_entity"),
            F.min("row").alias("first_row"),
            bit_xor(xxhash64("row")).alias("rows_digest"),
        )
        .groupBy("with_entity", "first_row", "rows_digest")
        .agg(F.min("entity").alias("entity"))
    )
    return lookup_join(
        row_entities, representatives.select("entity", "with_entity"), ["entity"]
    )


def _terms_by_row(
    docs: DataFrame, pii_docs: DataFrame, row_id: Column, mentions: Column
) -> DataFrame:
    """Return distinct (`row`, `term`) pairs with the corpus document frequency, `with_term`."""
    full_text_terms = array_distinct(_extract_terms(text_or_empty()))
    # A mention may truncate a term, e.g. when a card number follows a name without a space.
    fragment_terms = flatten(
        transform(split_around_spans(text_or_empty(), mentions), _extract_terms)
    )
    row_terms = pii_docs.select(
        row_id.alias("row"),
        full_text_terms.alias("whole"),
        fragment_terms.alias("between"),
    )
    row_terms = row_terms.select(
        "row", "whole", array_except("between", "whole").alias("cut")
    )
    row_terms = materialize(row_terms, "terms")
    doc_frequencies = (
        docs.select(explode(full_text_terms).alias("term"))
        .union(row_terms.select(explode("cut")))
        .groupBy("term")
        .agg(count("*").alias("with_term"))
    )
    terms = row_terms.select("row", explode(concat("whole", "cut")).alias("term"))
    return lookup_join(terms, doc_frequencies, ["term"])


def _find_revealing_terms(
    entities: DataFrame, terms: DataFrame, n_docs: int, policy: DisclosurePolicy
) -> DataFrame:
    """Return each (`row`, `entity`, `term`) whose `disclosure` score meets a policy threshold."""
    threshold = min(policy.generalise_at, policy.remove_at)
    # A pair's co-occurrence count lies between 1 and the smaller of its two document frequencies.
    count_bounds = lit(1), least("with_entity", "with_term")
    max_score = greatest(
        *(_disclosure_score(pair_count, n_docs, policy) for pair_count in count_bounds)
    )
    pairs = materialize(
        terms.join(entities, "row").where(max_score >= threshold), "pairs"
    )
    revealing_pairs = (
        pairs.groupBy("entity", "term", "with_entity", "with_term")
        .agg(_disclosure_score(count("*"), n_docs, policy).alias("disclosure"))
        .where(col("disclosure") >= threshold)
        .select("entity", "term", "disclosure")
    )
    return lookup_join(
        pairs.select("row", "entity", "term"), revealing_pairs, ["entity", "term"]
    )


def _disclosure_score(
    pair_count: Column, n_docs: int, policy: DisclosurePolicy
) -> Column:
    """Compute PMI / IC from the co-occurrence count and the `with_entity` and `with_term` counts."""
    prior = col("with_entity") / n_docs
    prior_weight = when(pair_count == 1, policy.chance_weight).otherwise(0.0)
    posterior = (1 - prior_weight) * pair_count / col(
        "with_term"
    ) + prior_weight * prior
    information_content = -log(prior)
    # An entity in every document has zero information content, so no term can disclose it.
    return try_divide(information_content + log(posterior), information_content)


def _risks_by_row(risks: DataFrame, taxonomy: DataFrame | None) -> DataFrame:
    """For each `row`, map its revealing terms to their highest `disclosure` and `broader` term."""
    if taxonomy is None:
        risks = risks.withColumn("broader", lit(None).cast("string"))
    else:
        broader_terms = taxonomy.groupBy("term").agg(F.min("broader").alias("broader"))
        risks = lookup_join(risks, broader_terms, ["term"], "left")
    max_risk = F.max(struct("disclosure", "broader")).alias("risk")
    by_term = risks.repartition("row").groupBy("row", "term").agg(max_risk)
    return by_term.groupBy("row").agg(
        map_from_entries(collect_list(struct("term", "risk")))
    )


def _build_redaction_spans(
    text: Column, mentions: Column, risks: Column, policy: DisclosurePolicy
) -> Column:
    """Build the sorted spans for PII mentions and the revealing terms between them."""

    def build_span(
        kind: Column, start: Column, end: Column, replacement: Column
    ) -> Column:
        precedence = array_position(lit([*PII_KINDS, TERM_KIND]), kind)
        fields = struct(
            kind.alias("kind"),
            start.alias("start"),
            end.alias("end"),
            replacement.alias("replacement"),
        )
        return struct(
            start.alias("start"), precedence.alias("precedence"), fields.alias("span")
        )

    def find_term_spans(fragment: Column, offset: Column) -> Column:
        def get_risk(term: Column) -> Column:
            return try_element_at(risks, lower(term["value"]))

        return transform(
            F.filter(
                find_match_spans(fragment, _TERM_PATTERN),
                lambda term: get_risk(term).isNotNull(),
            ),
            lambda term: build_span(
                lit(TERM_KIND),
                offset + term["start"],
                offset + term["end"],
                _replacement(term["value"], get_risk(term), policy),
            ),
        )

    mention_spans = transform(
        mentions,
        lambda m: build_span(
            m["kind"], m["start"], m["end"], _format_placeholder(m["kind"])
        ),
    )
    offsets = concat(array(lit(0)), sort_array(mentions["end"]))
    term_spans = flatten(
        zip_with(split_around_spans(text, mentions), offsets, find_term_spans)
    )
    all_spans = sort_array(concat(mention_spans, term_spans))
    return when(risks.isNull(), mention_spans).otherwise(all_spans)["span"]


def _replacement(term: Column, risk: Column, policy: DisclosurePolicy) -> Column:
    fallback_label = (
        when(term.rlike(r"\p{N}"), "number")
        .when(term.rlike(r"^\p{Lu}"), "name")
        .otherwise("word")
    )
    placeholder = _format_placeholder(coalesce(risk["broader"], fallback_label))
    return when(risk["disclosure"] >= policy.remove_at, "").otherwise(placeholder)


def _format_placeholder(label: Column) -> Column:
    return concat(lit("["), label, lit("]"))


def _with_sanitised_text(spans: Column) -> Column:
    fragments = zip_with(
        split_around_spans(col("text"), spans),
        spans["replacement"],
        lambda fragment, replacement: concat_ws("", fragment, replacement),
    )
    return struct(spans.alias("spans"), array_join(fragments, "").alias("sanitised"))
