"""Product recommendations based on popularity and each customer's category affinity."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    inline,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    try_element_at,
    zeroifnull,
)

from orderflow.functions.times import utc_day_start
from orderflow.operators.customers import filter_attributable_orders
from orderflow.operators.joins import lookup_join
from orderflow.operators.ranking import (
    ranking_order,
    with_global_rank,
    get_top_n_per_group,
)
from orderflow.sources.scratch import materialize

# Smoothing: the global category prior has the weight of this many purchased products.
PRIOR_PRODUCTS = 4.0


def recommend(
    orders: DataFrame, catalog: DataFrame, cutoff: date, top_n: int = 10
) -> DataFrame:
    """Return each customer's `top_n` catalog products, excluding those purchased before `cutoff`.

    The score is the customer's smoothed category share times the product's share of that
    category's buyers. The ranking within a category is thus the same for all customers, so only
    the most popular products, overall or in the customer's purchased categories, can qualify.
    Scoring just these candidates gives the same result as scoring the full cross join.
    """
    history = filter_attributable_orders(orders).where(
        col("created_at") < utc_day_start(cutoff)
    )
    catalog_orders = history.join(catalog, "product_name", "left_semi")
    purchases = materialize(
        catalog_orders.select("customer_id", "product_name").distinct(), "bought"
    )
    products = materialize(_rank_by_popularity(purchases, catalog), "popularity")
    product_count, total_buyers = products.agg(count("*"), F.sum("buyers")).first()

    prior = PRIOR_PRODUCTS / (total_buyers or 1)
    customers = _candidates_from_purchased_categories(purchases, products, prior, top_n)
    candidates = (
        _with_best_sellers(customers, product_count, prior, top_n)
        .select("customer_id", "bar", inline("offers"))
        .withColumn("product", explode("products"))
        .join(products, "product")
        .withColumn("score", col("buyers") * col("liking"))
        .where(col("score") >= col("bar"))
    )
    ranked = get_top_n_per_group(
        candidates, ["customer_id"], ranking_order("score", ["product"]), top_n
    )
    return ranked.select("customer_id", "rank_no", "product_name")


def _rank_by_popularity(purchases: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rank catalog products by their `buyers` count, using the rank as the `product` id."""
    buyer_counts = catalog.join(
        purchases.groupBy("product_name").count(), "product_name", "left"
    ).select("product_name", "category", zeroifnull("count").alias("buyers"))
    return with_global_rank(buyer_counts, ranking_order("buyers")).withColumnRenamed(
        "rank_no", "product"
    )


def _candidates_from_purchased_categories(
    purchases: DataFrame, products: DataFrame, prior: float, top_n: int
) -> DataFrame:
    """Return each customer's purchases (`owned`) and top candidates in those categories (`offers`).

    `bar` is a score threshold that `top_n` products from a single category already meet, so lower
    scores can be pruned. Array sizes are bounded by the catalog size, regardless of order volume.
    """
    category_rankings = products.groupBy("category").agg(
        sort_array(collect_list("product")).alias("shelf"),
        sort_array(collect_list("buyers"), asc=False).alias("shelf_buyers"),
        F.sum("buyers").alias("category_buyers"),
    )
    customer_categories = (
        purchases.join(products, "product_name")
        .repartition("customer_id")
        .groupBy("customer_id", "category")
        .agg(collect_list("product").alias("owned"))
    )
    max_rank = size("owned") + top_n
    affinity = size("owned") / col("category_buyers") + prior
    candidates = _build_candidate_struct(
        _top_unpurchased(F.slice("shelf", 1, max_rank), top_n), affinity
    )
    min_score = zeroifnull(try_element_at("shelf_buyers", max_rank) * affinity)
    return (
        lookup_join(customer_categories, category_rankings, ["category"])
        .select(
            "customer_id", "owned", candidates.alias("offer"), min_score.alias("bar")
        )
        .groupBy("customer_id")
        .agg(
            flatten(collect_list("owned")).alias("owned"),
            collect_list("offer").alias("offers"),
            F.max("bar").alias("bar"),
        )
    )


def _with_best_sellers(
    customers: DataFrame, product_count: int, prior: float, top_n: int
) -> DataFrame:
    """Add overall best sellers as candidates from categories the customer has not purchased."""
    max_rank = least(size("owned") + top_n, lit(product_count)).cast("bigint")
    best_sellers = _top_unpurchased(sequence(lit(1), max_rank), top_n)
    candidates = _build_candidate_struct(
        array_except(best_sellers, flatten("offers.products")), lit(prior)
    )
    return customers.withColumn("offers", concat("offers", array(candidates)))


def _top_unpurchased(ranked_products: Column, top_n: int) -> Column:
    return F.slice(array_except(ranked_products, "owned"), 1, top_n)


def _build_candidate_struct(products: Column, affinity: Column) -> Column:
    return struct(products.alias("products"), affinity.alias("liking"))
