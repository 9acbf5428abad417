"""Market basket analysis: product pairs, frequent itemsets and product families."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    when,
    xxhash64,
)

from orderflow.operators.baskets import BASKET_KEYS, Baskets
from orderflow.operators.graphs import connected_components
from orderflow.operators.joins import lookup_join, spread
from orderflow.settings import get_hot_key_threshold
from orderflow.sources.scratch import materialize


def pairs_with_lift(baskets: Baskets, min_baskets: int = 3) -> DataFrame:
    """Return pairs found in at least `min_baskets` baskets, with `lift` (observed / expected)."""
    marginal_product = col("baskets_a").cast("double") * col("baskets_b")
    names_sorted = col("name_a") < col("name_b")
    return baskets.pairs(lit(min_baskets)).select(
        least("name_a", "name_b").alias("product_a"),
        greatest("name_a", "name_b").alias("product_b"),
        "pair_baskets",
        when(names_sorted, col("baskets_a"))
        .otherwise(col("baskets_b"))
        .alias("baskets_a"),
        when(names_sorted, col("baskets_b"))
        .otherwise(col("baskets_a"))
        .alias("baskets_b"),
        (col("pair_baskets") * float(baskets.count) / marginal_product).alias("lift"),
    )


def find_product_families(
    baskets: Baskets, min_baskets: int = 2, one_in: int = 20
) -> DataFrame:
    """Label each product with the size and smallest product name of its connected component.

    Two products share an edge if they co-occur in at least `min_baskets` baskets and their Jaccard
    similarity is at least 1 / `one_in`.
    """
    # Each product's basket count is a lower bound on the union size, which prunes the search.
    pairs = baskets.pairs(greatest(lit(min_baskets), ceil(col("baskets") / one_in)))
    union_size = col("baskets_a") + col("baskets_b") - col("pair_baskets")
    edges = pairs.where(col("pair_baskets") * one_in >= union_size).select("a", "b")
    components = connected_components(edges).toDF("product", "family")
    members = materialize(
        baskets.products.join(components, "product", "left").select(
            "product_name", coalesce("family", "product").alias("family")
        ),
        "families",
    )
    summaries = members.groupBy("family").agg(
        F.min("product_name").alias("family_name"), count("*").alias("family_size")
    )
    return lookup_join(members, summaries, ["family"]).drop("family")


def find_frequent_itemsets(
    baskets: Baskets, min_baskets: int = 3, one_in: int = 2000, max_size: int = 4
) -> DataFrame:
    """Find frequent itemsets of up to `max_size` products.

    An itemset must appear in at least `min_baskets` baskets and have support of at least
    1 / `one_in`. As in Apriori, itemsets grow one product at a time, and only where their subsets
    are frequent. FP-growth has no itemset size limit and would not finish given a few large,
    similar baskets.
    """
    min_count = max(min_baskets, -(-baskets.count // one_in))
    pairs = baskets.pairs(lit(min_count)).select(
        array("a").alias("prefix"),
        col("b").alias("last"),
        col("pair_baskets").alias("basket_count"),
    )
    levels = [materialize(pairs, "sets")]
    occurrences = _build_singleton_occurrences(baskets, levels[0])
    while len(levels) + 1 < max_size:
        occurrences = _extend_occurrences(occurrences, levels[-1])
        if len(levels) + 2 < max_size:
            occurrences = materialize(occurrences, "occurrences")
        counts = (
            occurrences.select("prefix", explode("rest").alias("last"), "copies")
            .groupBy("prefix", "last")
            .agg(F.sum("copies").alias("basket_count"))
        )
        levels.append(
            materialize(counts.where(col("basket_count") >= min_count), "sets")
        )
    return (
        reduce(DataFrame.unionByName, levels)
        .withColumn("product", explode(array_append("prefix", col("last"))))
        .join(baskets.products, "product")
        .groupBy("prefix", "last", "basket_count")
        .agg(sort_array(collect_list("product_name")).alias("products"))
        .select(
            "products",
            size("products").alias("set_size"),
            "basket_count",
            (col("basket_count") / baskets.count).alias("support"),
        )
    )


def _build_singleton_occurrences(baskets: Baskets, pairs: DataFrame) -> DataFrame:
    """Explode baskets into single-product `prefix` rows, with candidate extensions in `rest`.

    Only products in frequent pairs are kept. Their number is bounded by the mean basket size
    divided by the minimum support, so it does not grow with the data. Identical baskets are
    deduplicated and counted in `copies`.
    """
    pair_products = pairs.select(
        explode(array_append("prefix", col("last"))).alias("product")
    )
    products = baskets.products.join(pair_products.distinct(), "product", "left_semi")
    distinct_baskets = (
        baskets.members(products.select("product_name", "product"))
        .groupBy(*BASKET_KEYS)
        .agg(sort_array(collect_list("product")).alias("rest"))
        .where(size("rest") > 2)
        .groupBy("rest")
        .agg(count("*").alias("copies"))
    )
    empty_prefix = array().cast("array<bigint>")
    return _expand_prefixes(
        spread(materialize(distinct_baskets, "baskets"), "rest").withColumn(
            "prefix", empty_prefix
        )
    )


def _extend_occurrences(
    occurrences: DataFrame, frequent_itemsets: DataFrame
) -> DataFrame:
    """Extend each occurrence with every product in its `rest` that forms a frequent itemset."""
    num_salts = ceil(
        F.sum("basket_count") / get_hot_key_threshold(frequent_itemsets.sparkSession)
    )
    prefix_aggs = [collect_list("last").alias("endings"), num_salts.alias("lots")]
    extensions = materialize(
        frequent_itemsets.groupBy("prefix").agg(*prefix_aggs), "endings"
    )

    def prune_candidates(df: DataFrame, join_key: str, min_size: int) -> DataFrame:
        # Exploding a single-element array stops the filter from re-evaluating the intersection.
        rest = explode(array(array_intersect("rest", "endings"))).alias("rest")
        return (
            lookup_join(
                df, extensions.withColumnRenamed("prefix", join_key), [join_key]
            )
            .select("prefix", rest, "copies", "lots")
            .where(size("rest") >= min_size)
        )

    # Repartitioning by prefix splits wide baskets across tasks and co-locates rows that are
    # aggregated together. Hot prefixes (best sellers) are salted to avoid skew.
    salt = pmod(xxhash64("rest"), "lots")
    deduplicated = (
        spread(
            prune_candidates(occurrences, "prefix", min_size=2).withColumn("lot", salt),
            "prefix",
            "lot",
        )
        .groupBy("prefix", "lot", "rest")
        .agg(F.sum("copies").alias("copies"))
    )
    # The next product must also form a frequent itemset with the prefix minus its first item.
    extended = _expand_prefixes(deduplicated).withColumn(
        "suffix", F.slice("prefix", 2, size("prefix"))
    )
    return prune_candidates(extended, "suffix", min_size=1).drop("lots")


def _expand_prefixes(occurrences: DataFrame) -> DataFrame:
    """Emit one row per product in the sorted `rest` array, except the last.

    Each row appends that product to `prefix` and keeps only the products after it in `rest`.
    """
    next_items = posexplode(F.slice("rest", 1, size("rest") - 1)).alias("place", "next")
    return occurrences.select("*", next_items).select(
        array_append("prefix", col("next")).alias("prefix"),
        F.slice("rest", col("place") + 2, size("rest")).alias("rest"),
        "copies",
    )
