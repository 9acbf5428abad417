"""Product, pricing and market basket reports."""

from pyspark.sql import DataFrame, SparkSession

from orderflow.models.elasticity import fit_elasticities
from orderflow.operators import affinity, products, sketches
from orderflow.operators.baskets import Baskets
from orderflow.sources import shop


def revenue_by_clean_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by product name after normalizing case, whitespace and Unicode form."""
    return products.aggregate_revenue_by_clean_name(shop.order_history(spark, data_dir))


def product_lineage_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by product, rolling replaced products up to their current successor."""
    orders = shop.order_history(spark, data_dir)
    return products.aggregate_revenue_by_successor(
        orders, shop.product_catalog(spark, data_dir)
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by cumulative revenue share."""
    return products.assign_abc_classes(shop.order_history(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose price is an outlier relative to the product's median price."""
    return products.find_price_outliers(shop.order_history(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's price range, with approximate median and upper percentiles."""
    return sketches.materialize_sketches(
        sketches.estimate_price_percentiles(shop.order_history(spark, data_dir))
    )


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of demand for each catalog product."""
    streamed_orders = shop.streamed_orders(spark, data_dir)
    return fit_elasticities(streamed_orders, shop.product_catalog(spark, data_dir))


def approx_product_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's order count and approximate distinct customer count."""
    return sketches.materialize_sketches(
        sketches.estimate_product_buyers(shop.order_history(spark, data_dir))
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs ordered by the same customer on the same day, with their lift."""
    return affinity.pairs_with_lift(Baskets.of(shop.order_history(spark, data_dir)))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four products as bundle candidates."""
    return affinity.find_frequent_itemsets(
        Baskets.of(shop.order_history(spark, data_dir))
    )


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into families, the connected components of the co-purchase graph."""
    return affinity.find_product_families(
        Baskets.of(shop.order_history(spark, data_dir))
    )


def next_purchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products by PageRank over transitions between each customer's consecutive orders."""
    return products.compute_next_purchase_scores(shop.order_history(spark, data_dir))
