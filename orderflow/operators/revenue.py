"""Revenue reports.

The reports share two measures. `total_revenue` sums all amounts regardless of status, and is null
if every amount is null. `total_orders` counts non-null order ids, including duplicates. Grouping
keys match exactly, and null keys form their own group. Every report uses partial aggregation
before the shuffle, so best-selling products do not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    grouping_id,
    inline,
    lit,
    struct,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from orderflow.functions import ColumnOrName
from orderflow.functions.money import decimal_cents, from_cents, money_sum
from orderflow.functions.times import (
    month_number,
    parse_wire_time,
    period_start,
    utc_date,
    utc_hour,
    utc_month,
)
from orderflow.operators.joins import lookup_join
from orderflow.schemas import CANCELLED, STATUSES


def revenue_measures(
    amount: ColumnOrName = "price", order_id: str = "order_uuid"
) -> list[Column]:
    """Return the `total_revenue` and `total_orders` aggregate expressions for order rows."""
    return [
        money_sum(amount).alias("total_revenue"),
        count(order_id).alias("total_orders"),
    ]


def rollup_measures() -> list[Column]:
    """Return expressions that roll up revenue and order count from a finer-grained report."""
    return [
        money_sum("total_revenue").alias("total_revenue"),
        F.sum("total_orders").alias("total_orders"),
    ]


def aggregate_revenue(
    orders: DataFrame,
    keys: Sequence[ColumnOrName] = ("product_name",),
    amount: ColumnOrName = "price",
    order_id: str = "order_uuid",
) -> DataFrame:
    """Aggregate revenue and order count by `keys`, for batch or streaming input."""
    return orders.groupBy(*keys).agg(*revenue_measures(amount, order_id))


def aggregate_daily_revenue(orders: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate revenue and order count by UTC `order_date`. Null timestamps get a null date."""
    return aggregate_revenue(
        orders, [utc_date("created_at").alias("order_date"), *keys]
    )


def aggregate_revenue_by_period(
    orders: DataFrame,
    grains: Sequence[str] = ("hour", "day", "week", "month"),
    time_col: str = "created_at",
    keys: Sequence[str] = (),
) -> DataFrame:
    """Aggregate revenue and order count by `grain` and `period_start` in a single scan."""
    hourly = aggregate_revenue(orders, [utc_hour(time_col).alias("hour"), *keys])
    periods = (
        struct(
            lit(grain).alias("grain"), period_start("hour", grain).alias("period_start")
        )
        for grain in grains
    )
    return (
        hourly.select("*", inline(array(*periods)))
        .groupBy("grain", "period_start", *keys)
        .agg(*rollup_measures())
    )


def aggregate_revenue_by_status(orders: DataFrame) -> DataFrame:
    """Pivot each product's revenue by exact status and compute its cancellation rate."""
    status = col("status")
    status_filters = {name.lower(): status == name for name in STATUSES}
    status_filters["other"] = status.isNull() | ~status.isin(*STATUSES)
    return orders.groupBy("product_name").agg(
        *(
            zeroifnull(money_sum(when(condition, col("price")))).alias(
                f"{name}_revenue"
            )
            for name, condition in status_filters.items()
        ),
        (count_if(status == CANCELLED) / count("*")).alias("cancel_rate"),
    )


def build_revenue_cube(orders: DataFrame) -> DataFrame:
    """Build a cube of revenue and order count over product, status and month.

    `rolled_up` is the grouping id, a bitmask that distinguishes subtotal nulls from null keys:
    4 for product, 2 for status and 1 for month. Orders are pre-aggregated so that the cube
    expands only the aggregated rows.
    """
    dimensions = ["product_name", "status", "order_month"]
    base_agg = aggregate_revenue(
        orders.withColumn("order_month", utc_month("created_at")), dimensions
    )
    return (
        base_agg.cube(*dimensions)
        .agg(grouping_id().cast("int").alias("rolled_up"), *rollup_measures())
        .select("rolled_up", *base_agg.columns)
    )


def unit_measures() -> list[Column]:
    """Return revenue and unit aggregates for stream orders, where `price` is the unit price."""
    return [
        money_sum(col("price") * col("quantity")).alias("total_revenue"),
        F.sum("quantity").alias("total_units"),
    ]


def aggregate_unit_revenue(stream_orders: DataFrame) -> DataFrame:
    """Aggregate stream orders into revenue (price * quantity), units and orders per product."""
    return stream_orders.groupBy("product_name").agg(
        *unit_measures(), count("order_id").alias("total_orders")
    )


def aggregate_combined_daily_revenue(
    batch_orders: DataFrame, stream_orders: DataFrame
) -> DataFrame:
    """Aggregate daily product revenue across batch and stream, preferring batch for shared ids."""
    shared_ids = (
        stream_orders.select("order_id", lit(False).alias("in_batch"))
        .union(batch_orders.select("order_uuid", lit(True)))
        .where(col("order_id").isNotNull())
        .groupBy("order_id")
        .agg((F.min("in_batch") != F.max("in_batch")).alias("in_both"))
        .where("in_both")
    )
    batch_amounts = batch_orders.select(
        utc_date("created_at").alias("order_date"),
        "product_name",
        col("price").alias("amount"),
        "order_uuid",
    )
    stream_amounts = lookup_join(
        stream_orders, shared_ids, ["order_id"], "left_anti"
    ).select(
        utc_date(parse_wire_time("order_time")).alias("order_date"),
        "product_name",
        (col("price") * col("quantity")).alias("amount"),
        "order_id",
    )
    return (
        batch_amounts.unionByName(stream_amounts, allowMissingColumns=True)
        .groupBy("order_date", "product_name")
        .agg(
            money_sum("amount").alias("total_revenue"),
            count("order_uuid").alias("batch_orders"),
            count("order_id").alias("stream_orders"),
        )
    )


def compute_category_growth(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute each category's monthly revenue, revenue share and month-over-month growth factor.

    Products without a catalog category are grouped under null. A ratio is null if either operand
    is missing or the denominator is zero.
    """
    by_product = aggregate_revenue(
        orders.where(col("created_at").isNotNull()),
        ["product_name", utc_month("created_at").alias("order_month")],
    )
    by_category = (
        by_product.join(
            catalog.select("product_name", "category"), "product_name", "left"
        )
        .groupBy("category", "order_month")
        .agg(*rollup_measures())
    )
    revenue = F.sum(decimal_cents("total_revenue"))
    category_window = Window.partitionBy("category").orderBy(
        month_number("order_month")
    )
    prev_month_revenue = from_cents(revenue.over(category_window.rangeBetween(-1, -1)))
    month_window = Window.partitionBy("order_month")
    return by_category.select(
        "*",
        try_divide("total_revenue", from_cents(revenue.over(month_window))).alias(
            "month_share"
        ),
        try_divide("total_revenue", prev_month_revenue).alias("growth_factor"),
    )


def compute_rolling_revenue(orders: DataFrame) -> DataFrame:
    """Compute daily, rolling seven-calendar-day and cumulative revenue per product.

    The windows run over daily totals, so partition size is bounded by the number of days.
    """
    daily = aggregate_daily_revenue(
        orders.where(col("created_at").isNotNull()), ["product_name"]
    )
    product_window = Window.partitionBy("product_name").orderBy(unix_date("order_date"))

    def sum_revenue_since(day_offset: int) -> Column:
        total = F.sum(decimal_cents("total_revenue"))
        return from_cents(total.over(product_window.rangeBetween(day_offset, 0)))

    return daily.select(
        "product_name",
        "order_date",
        col("total_revenue").alias("day_revenue"),
        sum_revenue_since(-6).alias("week_revenue"),
        sum_revenue_since(Window.unboundedPreceding).alias("running_revenue"),
    )
