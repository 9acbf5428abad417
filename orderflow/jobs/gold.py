"""Gold reports that are kept current without going over old orders again.

Each change is committed together with its name, so one that is offered again is skipped.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from orderflow.functions.money import money_sum
from orderflow.operators.joins import lookup_join
from orderflow.operators.order_versions import get_changed_rows
from orderflow.operators.revenue import (
    aggregate_daily_revenue,
    revenue_measures,
    aggregate_revenue,
    rollup_measures,
)
from orderflow.sources.scratch import staged
from orderflow.sources.versioned import TOMBSTONE_COLUMN, Load, VersionedTable

# The keys with which to open the table of each report.
REVENUE_KEYS = ("product_name",)
DAILY_KEYS = ("order_date",)
STATUS_KEYS = ("product_name", "status")

_IS_NEW = "_is_new"


def add_to_revenue(
    report: VersionedTable, orders: DataFrame, load: Load, order_id: str = "order_uuid"
) -> None:
    """Add a load of orders to the revenue per product, writing only the products that it holds."""
    if not report.holds(load):
        _upsert_totals(
            report,
            aggregate_revenue(orders, REVENUE_KEYS, order_id=order_id),
            rollup_measures(),
            load,
        )


def restate_days(report: VersionedTable, orders: DataFrame, load: Load) -> None:
    """Add a load of new or late orders to the daily revenue, replacing only the days it touches.

    Each day notes the `last_load` that touched it, and its `earlier_revenue` before that load.
    """
    if not report.holds(load):
        earlier = money_sum(when(~col(_IS_NEW), col("total_revenue")))
        last_load = lit(load.name).alias("last_load")
        totals = [earlier.alias("earlier_revenue"), *rollup_measures(), last_load]
        _upsert_totals(report, aggregate_daily_revenue(orders), totals, load)


def build_status_report(report: VersionedTable, orders: DataFrame) -> None:
    """Store the revenue per product and status in a form that can be corrected later.

    `row_count` and `priced_rows` tell when a group has lost its last row or its last price.
    """
    counts = [count("*").alias("row_count"), count("price").alias("priced_rows")]
    report.replace(orders.groupBy(*STATUS_KEYS).agg(*revenue_measures(), *counts))


def apply_changes_to_status_report(
    report: VersionedTable, orders: DataFrame, changes: DataFrame, feed: Load
) -> None:
    """Take each changed row out of the report as it was, and put it back as it is now.

    `orders` is silver as the report counts it, so correct the report before changing silver. A
    report that does not exist yet is built first.
    """
    if report.holds(feed):
        return
    if not report.exists():
        build_status_report(report, orders)
    taken_out = struct("status", "price", lit(-1).alias("sign"))
    put_back = struct("new.status", "new.price", lit(1).alias("sign"))
    entries = when(col("deleted"), array(taken_out)).otherwise(
        array(taken_out, put_back)
    )
    sign = col("sign")
    differences = (
        get_changed_rows(orders, changes)
        .select("product_name", inline(entries))
        .groupBy(*STATUS_KEYS)
        .agg(
            money_sum(sign * col("price")).alias("total_revenue"),
            F.sum(sign).alias("total_orders"),
            F.sum(sign).alias("row_count"),
            F.sum(when(col("price").isNotNull(), sign).otherwise(0)).alias(
                "priced_rows"
            ),
        )
    )
    totals = [
        when(F.sum("priced_rows") > 0, money_sum("total_revenue")).alias(
            "total_revenue"
        ),
        *(
            F.sum(name).alias(name)
            for name in ("total_orders", "row_count", "priced_rows")
        ),
        (F.sum("row_count") == 0).alias(TOMBSTONE_COLUMN),
    ]
    _upsert_totals(report, differences, totals, feed)


def _upsert_totals(
    report: VersionedTable, additions: DataFrame, totals: Sequence[Column], load: Load
) -> None:
    """Merge in the `totals` over the additions, one for each key, and those keys' stored rows."""
    rows = additions.withColumn(_IS_NEW, lit(True))
    if not report.exists():
        report.merge(rows.groupBy(*report.keys).agg(*totals), load)
        return
    # Once their size is known, few additions are broadcast and the report needs no shuffle.
    with staged(rows) as rows:
        touched = lookup_join(report.read(), rows.select(*report.keys), report.keys)
        both = rows.unionByName(
            touched.select(*additions.columns, lit(False).alias(_IS_NEW))
        )
        report.merge(both.groupBy(*report.keys).agg(*totals), load)
