"""Product co-occurrence in baskets. A basket is what one customer ordered on one UTC day.

A guest account's basket grows with total order volume, and enumerating its pairs would take
quadratic time. Pairs are therefore fully enumerated only for narrow baskets, whose size is bounded.
Wide baskets are still counted, but mostly by looking up known candidate pairs:

* A product whose wide-basket count is below the pair threshold can only qualify in pairs that also
  occur in a narrow basket. Its few wide baskets are probed for just those pairs.
* The remaining products, which are frequent in wide baskets, are paired in bounded-size tiles
  distributed across all tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from orderflow.functions.times import utc_date
from orderflow.operators.customers import filter_attributable_orders
from orderflow.operators.joins import lookup_join, spread, with_surrogate_ids
from orderflow.sources.scratch import materialize

BASKET_KEYS = ["customer_id", "order_date"]

# Maximum products in a narrow basket, and the approximate tile width. Only affects performance.
MAX_NARROW_BASKET_SIZE = 128


@dataclass(frozen=True)
class Baskets:
    """Baskets built from a set of orders, with surrogate ids for product names."""

    items: DataFrame
    """One row per basket and `product_name`."""

    products: DataFrame
    """`product_name`, its surrogate id `product`, and the number of `baskets` containing it."""

    wide: DataFrame | None
    """Keys of the baskets with more than `narrow_limit` products, or None if there are none."""

    count: int
    narrow_limit: int

    @classmethod
    def of(
        cls, orders: DataFrame, narrow_limit: int = MAX_NARROW_BASKET_SIZE
    ) -> Baskets:
        """Build baskets from orders, skipping rows without a customer, timestamp or product."""
        valid_orders = filter_attributable_orders(orders).where(
            col("product_name").isNotNull()
        )
        dated_orders = valid_orders.withColumn("order_date", utc_date("created_at"))
        items = materialize(
            dated_orders.select(*BASKET_KEYS, "product_name").distinct(), "basket-items"
        )
        product_counts = items.groupBy("product_name").agg(
            F.count("*").alias("baskets")
        )
        products = materialize(
            with_surrogate_ids(product_counts, "product_name", "product"), "products"
        )
        # One row per wide basket, plus a null-key row that counts all narrow baskets.
        wide_key = when(col("count") > narrow_limit, struct(*BASKET_KEYS)).alias("wide")
        basket_counts = materialize(
            items.groupBy(*BASKET_KEYS).count().groupBy(wide_key).count(), "census"
        )
        count, wide_count = basket_counts.agg(
            zeroifnull(F.sum("count")), F.count("wide")
        ).first()
        wide = basket_counts.dropna().select("wide.*") if wide_count else None
        return cls(items, products, wide, count, narrow_limit)

    def members(self, products: DataFrame) -> DataFrame:
        """Join basket items to `products` on `product_name`, then drop the join key."""
        return self.items.join(products, "product_name").drop("product_name")

    def pairs(self, min_baskets: Column) -> DataFrame:
        """Return all product pairs whose co-occurrence count meets both products' thresholds.

        `min_baskets` is the threshold, as an expression over a product's `baskets` column. Each
        pair has ids `a` < `b`, the exact `pair_baskets` count, and each product's basket count and
        name (`baskets_a`, `name_a`, `baskets_b`, `name_b`).
        """
        eligible = self.products.withColumn("needed", min_baskets).where(
            "baskets >= needed"
        )
        items = self.members(eligible.select("product_name", "product", "needed"))
        if self.wide is None:
            counts = _count_pairs(_build_narrow_basket_tiles(items))
        else:
            counts = self._count_with_wide_baskets(items)
        product_stats = eligible.select("product", "product_name", "baskets", "needed")
        return (
            counts.join(product_stats.toDF("a", "name_a", "baskets_a", "needed_a"), "a")
            .join(product_stats.toDF("b", "name_b", "baskets_b", "needed_b"), "b")
            .where(col("pair_baskets") >= col("needed_a"))
            .where(col("pair_baskets") >= col("needed_b"))
            .drop("needed_a", "needed_b")
        )

    def _count_with_wide_baskets(self, items: DataFrame) -> DataFrame:
        """Count pairs across all baskets. Counts are exact for pairs that can meet both thresholds."""
        wide_items = materialize(
            items.join(self.wide, BASKET_KEYS, "left_semi"), "wide-members"
        )
        wide_counts = materialize(
            wide_items.groupBy("product", "needed").count(), "wide-presence"
        )
        frequent_products = wide_counts.where(col("count") >= col("needed"))
        tiles = _build_narrow_basket_tiles(
            items.join(self.wide, BASKET_KEYS, "left_anti")
        ).unionByName(
            _build_chunked_tiles(
                wide_items.join(frequent_products, "product", "left_semi"),
                self.narrow_limit,
            )
        )
        tile_pairs = materialize(_count_pairs(tiles), "pairs")
        wide_pairs = _count_wide_basket_pairs(
            tile_pairs, wide_items.select(*BASKET_KEYS, "product"), wide_counts
        )
        return tile_pairs.join(wide_pairs, ["a", "b"], "left").select(
            "a", "b", (col("pair_baskets") + zeroifnull("count")).alias("pair_baskets")
        )


def _build_narrow_basket_tiles(items: DataFrame) -> DataFrame:
    """Build one diagonal tile per narrow basket, with its products on both sides."""
    baskets = items.groupBy(*BASKET_KEYS).agg(collect_list("product").alias("left"))
    tile_cols = ["left", col("left").alias("right"), lit(True).alias("diagonal")]
    return baskets.where(size("left") > 1).select(*tile_cols)


def _build_chunked_tiles(items: DataFrame, chunk_size: int) -> DataFrame:
    """Split each basket into chunks of about `chunk_size` products, with one tile per chunk pair."""
    chunk_counts = items.groupBy(*BASKET_KEYS).agg(
        ceil(F.count("*") / chunk_size).alias("chunks")
    )
    chunks = (
        lookup_join(items, chunk_counts, BASKET_KEYS)
        .groupBy(
            *BASKET_KEYS, "chunks", pmod(xxhash64("product"), "chunks").alias("chunk")
        )
        .agg(collect_list("product").alias("products"))
    )

    def replicate_chunks(first: Column, last: Column) -> DataFrame:
        return chunks.select(
            *BASKET_KEYS, "chunk", explode(sequence(first, last)), "products"
        )

    tile_keys = [*BASKET_KEYS, "row", "column"]
    left = replicate_chunks(col("chunk"), col("chunks") - 1).toDF(
        *BASKET_KEYS, "row", "column", "left"
    )
    right = replicate_chunks(lit(0), col("chunk")).toDF(
        *BASKET_KEYS, "column", "row", "right"
    )
    diagonal = (col("row") == col("column")).alias("diagonal")
    return (
        spread(left, *tile_keys)
        .join(spread(right, *tile_keys), tile_keys)
        .select("left", "right", diagonal)
    )


def _count_pairs(tiles: DataFrame) -> DataFrame:
    """Count product pairs across each tile's two sides, aggregating map-side before the shuffle."""
    return (
        tiles.select(explode("left").alias("a"), "right", "diagonal")
        .select("a", explode("right").alias("b"), "diagonal")
        .where(~col("diagonal") | (col("a") < col("b")))
        .groupBy(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .agg(F.count("*").alias("pair_baskets"))
    )


def _count_wide_basket_pairs(
    pairs: DataFrame, wide_items: DataFrame, wide_counts: DataFrame
) -> DataFrame:
    """Count wide baskets for pairs that the chunked tiles skipped and that can still qualify."""
    wide_a, wide_b = col("wide_a"), col("wide_b")
    both_frequent = (wide_a >= col("needed_a")) & (wide_b >= col("needed_b"))
    upper_bound = col("pair_baskets") + least(wide_a, wide_b)
    candidates = (
        pairs.join(wide_counts.toDF("a", "needed_a", "wide_a"), "a")
        .join(wide_counts.toDF("b", "needed_b", "wide_b"), "b")
        .where(~both_frequent & (upper_bound >= greatest("needed_a", "needed_b")))
        .select(
            "a",
            "b",
            when(wide_a <= wide_b, col("a")).otherwise(col("b")).alias("rarer"),
            when(wide_a <= wide_b, col("b")).otherwise(col("a")).alias("partner"),
        )
    )
    return (
        spread(candidates, "a", "b")
        .join(wide_items.withColumnRenamed("product", "rarer"), "rarer")
        .join(
            wide_items.withColumnRenamed("product", "partner"),
            [*BASKET_KEYS, "partner"],
            "left_semi",
        )
        .groupBy("a", "b")
        .count()
    )
