"""Product analytics: name variants, successors, price outliers, ABC classes and PageRank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when, zeroifnull

from orderflow.functions.money import cents, decimal_cents
from orderflow.functions.text import normalize_name
from orderflow.operators.graphs import find_terminal_nodes, page_rank
from orderflow.operators.joins import lookup_join
from orderflow.operators.ordered_groups import OrderedGroups
from orderflow.operators.quantiles import compute_exact_percentiles
from orderflow.operators.ranking import ranking_order, with_running_total
from orderflow.operators.revenue import aggregate_revenue, rollup_measures
from orderflow.sources.scratch import materialize


def aggregate_revenue_by_clean_name(orders: DataFrame) -> DataFrame:
    """Aggregate revenue by `clean_name` and count each name's distinct raw `spellings`.

    Pre-aggregates so that names are normalized once per spelling rather than once per order.
    """
    return (
        aggregate_revenue(orders)
        .withColumn("clean_name", normalize_name("product_name"))
        .groupBy("clean_name")
        .agg(count("product_name").alias("spellings"), *rollup_measures())
    )


def aggregate_revenue_by_successor(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Aggregate revenue by the `current_product` at the end of each replacement chain.

    A product whose chain leads into a cycle keeps its own name.
    """
    edges = catalog.select(
        col("product_name").alias("node"), col("replaced_by").alias("next")
    )
    successors = find_terminal_nodes(edges.dropna()).withColumnRenamed(
        "node", "product_name"
    )
    return (
        aggregate_revenue(orders)
        .join(successors, "product_name", "left")
        .groupBy(coalesce("end", "product_name").alias("current_product"))
        .agg(
            count("product_name").alias("source_names"),
            F.max(zeroifnull("steps")).cast("int").alias("max_steps"),
            *rollup_measures(),
        )
    )


def find_price_outliers(
    orders: DataFrame, factor: int = 3, min_samples: int = 5
) -> DataFrame:
    """Return orders priced more than `factor` times above or below their product's `usual_price`.

    `usual_price` is the lower median of the product's positive prices. Products with fewer than
    `min_samples` positive prices are skipped.
    """
    priced_orders = orders.select("order_uuid", "product_name", "price").where(
        col("product_name").isNotNull() & col("price").isNotNull()
    )
    medians = compute_exact_percentiles(
        priced_orders.where(col("price") > 0),
        ["product_name"],
        "price",
        {"usual_price": 50},
    )
    baselines = materialize(
        medians.where(col("value_count") >= min_samples).drop("value_count")
    )
    price = cents("price")
    median_price = cents("usual_price")
    too_high = price > factor * median_price
    too_low = factor * price < median_price
    direction = when(too_high, "high").when(too_low, "low")
    flagged = lookup_join(priced_orders, baselines, ["product_name"]).withColumn(
        "direction", direction
    )
    return flagged.where(col("direction").isNotNull())


def assign_abc_classes(
    orders: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Assign an ABC class to each product with positive revenue.

    A product is class A if the cumulative revenue share of higher-ranked products is below
    `a_percent`, class B if it is below `b_percent`, and class C otherwise.
    """
    product_revenue = (
        aggregate_revenue(orders).where(col("total_revenue") > 0).drop("total_orders")
    )
    revenue_cents = decimal_cents("total_revenue")
    cumulative, total_cents = with_running_total(
        product_revenue, ranking_order(), revenue_cents, "cumulative"
    )
    preceding_cents = col("cumulative") - revenue_cents
    return cumulative.select(
        *product_revenue.columns,
        (col("cumulative").cast("double") / float(total_cents)).alias(
            "cumulative_share"
        ),
        when(100 * preceding_cents < a_percent * total_cents, "A")
        .when(100 * preceding_cents < b_percent * total_cents, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def count_purchase_transitions(orders: DataFrame) -> DataFrame:
    """Count how often (`weight`) a customer ordered `source` and then `target` next.

    `source` is null for a customer's first order. Timestamp ties are broken by product name, and
    duplicate rows count once.
    """
    purchases = orders.select("customer_id", "created_at", "product_name").dropna()
    sort_cols = ["created_at", "product_name"]
    return (
        OrderedGroups.of(
            purchases, ["customer_id"], sort_cols, settle_ties=DataFrame.distinct
        )
        .with_previous("source", "product_name")
        .rows()
        .groupBy("source", col("product_name").alias("target"))
        .agg(count("*").alias("weight"))
    )


def compute_next_purchase_scores(orders: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each product's PageRank `score` over purchase transitions, excluding self-loops."""
    transitions = materialize(count_purchase_transitions(orders), "transitions")
    products = transitions.select(col("target").alias("node"))
    edges = transitions.where(col("source") != col("target"))
    return page_rank(products, edges, iterations).withColumnRenamed(
        "node", "product_name"
    )
