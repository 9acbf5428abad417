"""Order versioning: deduplication, change data capture (CDC) and status history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    datediff,
    desc,
    desc_nulls_last,
    explode,
    lit,
    sequence,
    stack,
    struct,
    when,
    zeroifnull,
)

from orderflow.functions.money import money_sum
from orderflow.functions.times import utc_date
from orderflow.operators.joins import lookup_join
from orderflow.operators.order_lines import conform_orders, parse_raw_orders
from orderflow.operators.ordered_groups import OrderedGroups
from orderflow.operators.ranking import get_first_per_group
from orderflow.schemas import PENDING

UPDATE = "UPDATE"
DELETE = "DELETE"

# Age bands for open orders, mapped to their inclusive upper bound in days.
_AGE_BANDS = {"0-1": 1, "2-7": 7, "8-30": 30, "31+": float("inf")}


def filter_orders_with_id(orders: DataFrame) -> DataFrame:
    """Return rows with a non-null order id."""
    return orders.where(col("order_uuid").isNotNull())


def get_latest_versions(orders: DataFrame) -> DataFrame:
    """Return the last processed row per order id, breaking ties by the other columns ascending."""
    tiebreakers = ("status", "price", "created_at", "customer_id", "product_name")
    newest_first = [
        desc("processed_at"),
        *(asc_nulls_last(name) for name in tiebreakers),
    ]
    return get_first_per_group(
        filter_orders_with_id(orders), ["order_uuid"], newest_first
    )


def get_latest_landed_orders(files: DataFrame) -> DataFrame:
    """Return the last landed line per order id, using its landing time as `processed_at`."""
    sort_cols = ["landed_at", "file_name", "line_no"]
    lines = filter_orders_with_id(
        conform_orders(parse_raw_orders(files), keep=sort_cols)
    )
    latest = get_first_per_group(
        lines, ["order_uuid"], [desc(name) for name in sort_cols]
    )
    return latest.withColumnRenamed("landed_at", "processed_at").drop(
        "file_name", "line_no"
    )


def compute_net_changes(changes: DataFrame) -> DataFrame:
    """Reduce batch or streaming changes to one net change per order, regardless of arrival order.

    Any delete is final. Otherwise `status` and `price` take the latest non-null update, ordered by
    time and then change id, and are null if no update set them.
    """
    change_kind = col("change_kind")
    is_deleted = bool_or(change_kind == DELETE)

    def get_latest_value(name: str) -> Column:
        update = when(col(name).isNotNull(), struct("changed_at", "change_id", name))
        return when(~is_deleted, F.max(update)[name]).alias(name)

    return (
        changes.where(change_kind.isin(UPDATE, DELETE))
        .groupBy("order_uuid")
        .agg(
            is_deleted.alias("deleted"),
            get_latest_value("status"),
            get_latest_value("price"),
            F.max("changed_at").alias("last_changed_at"),
        )
    )


def get_changed_rows(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the affected rows with a `deleted` flag and a `new` struct of status and price."""
    net_changes = compute_net_changes(changes).select(
        "order_uuid", "deleted", struct("status", "price").alias("new")
    )
    new_values = (
        coalesce(f"new.{name}", name).alias(name) for name in ("status", "price")
    )
    return lookup_join(
        filter_orders_with_id(orders), net_changes, ["order_uuid"]
    ).withColumn("new", struct(*new_values))


def build_status_periods(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with `valid_from` and `valid_to` for each order status period.

    Statuses come from both loads and updates. Timestamp ties are broken by the highest change id,
    then the smallest status. The current period has a null `valid_to`.
    """
    observations = _get_status_observations(orders, changes)

    def deduplicate_by_timestamp(df: DataFrame) -> DataFrame:
        precedence = [desc_nulls_last("change_id"), asc("status")]
        return get_first_per_group(df, ["order_uuid", "valid_from"], precedence)

    return (
        OrderedGroups.of(
            observations, ["order_uuid"], ["valid_from"], deduplicate_by_timestamp
        )
        .with_previous("earlier_status", "status")
        .where(~col("status").eqNullSafe(col("earlier_status")))
        .with_preceding("earlier_periods", F.sum, lit(1))
        .with_following("valid_to", F.min, "valid_from")
        .rows()
        .withColumn("version_no", (zeroifnull("earlier_periods") + 1).cast("int"))
        .select("order_uuid", "version_no", "status", "valid_from", "valid_to")
    )


def compute_pending_by_day(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Count orders pending at the end of each UTC day, from the first observation to the last.

    Each pending period emits +1 on its start date and -1 on its end date. The deltas are summed
    per day first, so the running total processes only one row per date.
    """
    pending = build_status_periods(orders, changes).where(col("status") == PENDING)
    events = stack(
        lit(2), utc_date("valid_from"), lit(1), utc_date("valid_to"), lit(-1)
    )
    dates = sequence(
        utc_date(F.min("valid_from")), utc_date(F.max("valid_from"))
    ).alias("days")
    date_spine = (
        _get_status_observations(orders, changes)
        .agg(dates)
        .select(explode("days"), lit(0))
    )
    deltas = (
        pending.select(events.alias("report_date", "step")).dropna().union(date_spine)
    )
    running_total = F.sum("step").over(Window.orderBy("report_date"))
    daily_deltas = deltas.groupBy("report_date").agg(F.sum("step").alias("step"))
    return daily_deltas.select("report_date", running_total.alias("open_orders"))


def _get_status_observations(orders: DataFrame, changes: DataFrame) -> DataFrame:
    loads = orders.select(
        "order_uuid", "status", col("processed_at").alias("valid_from")
    )
    updates = changes.where(col("change_kind") == UPDATE).select(
        "order_uuid", "status", col("changed_at").alias("valid_from"), "change_id"
    )
    observations = loads.unionByName(updates, allowMissingColumns=True)
    return filter_orders_with_id(observations).where(col("status").isNotNull())


def compute_pending_by_age(orders: DataFrame) -> DataFrame:
    """Compute the count and amount of open orders per `age_band`, as of the table's latest load.

    An order is open if all rows in its own latest load are pending. Its amount is the highest
    price among those rows, and its age is measured from their earliest creation date.
    """
    loads = (
        filter_orders_with_id(orders)
        .groupBy("order_uuid", "processed_at")
        .agg(
            bool_and(col("status").eqNullSafe(PENDING)).alias("is_open"),
            F.max("price").alias("amount"),
            F.min("created_at").alias("created_at"),
        )
    )
    open_orders = get_first_per_group(
        loads, ["order_uuid"], [desc("processed_at")]
    ).where("is_open")
    as_of_date = orders.agg(utc_date(F.max("processed_at"))).scalar()
    with_age = open_orders.withColumn(
        "age", datediff(as_of_date, utc_date("created_at"))
    )
    bands = (
        when(col("age") <= max_days, name) for name, max_days in _AGE_BANDS.items()
    )
    return with_age.groupBy(coalesce(*bands, lit("unknown")).alias("age_band")).agg(
        count("*").alias("open_orders"), money_sum("amount").alias("open_amount")
    )
