"""Gold-layer star schema: order facts and dimensions with surrogate keys stable across loads.

    facts/load_no=<n>             order_uuid, product_key, customer_key, date_key, price, status
    products, customers, days     one row per key; key 0 is the unknown (null) member
    _working/<dimension>          versioned dimension tables, used to assign keys

All but the last are plain Parquet. A load is committed once its facts are published, so a load that
fails before then can simply be retried.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    day,
    least,
    lit,
    month,
    trunc,
    weekday,
    when,
    year,
    zeroifnull,
)

from orderflow.functions.times import utc_date
from orderflow.operators.joins import lookup_join
from orderflow.operators.ranking import with_global_rank
from orderflow.sources.folders import Folder
from orderflow.sources.scratch import materialize
from orderflow.sources.tables import replace_table
from orderflow.sources.versioned import VersionedTable

# Maps each dimension to its key column.
DIMENSIONS = {
    "products": "product_key",
    "customers": "customer_key",
    "days": "date_key",
}

_FACT_COLUMNS = ["order_uuid", *DIMENSIONS.values(), "price", "status"]


def load_star(orders: DataFrame, catalog: DataFrame, star: str, load_no: int) -> None:
    """Upsert the dimensions, then append a load of silver orders to the fact table.

    New products and customers get keys above all existing ones. A committed load is skipped.
    """
    spark = orders.sparkSession
    facts_folder = Folder(spark, f"{star}/facts")
    partition_name = f"load_no={load_no}"
    if facts_folder.exists(partition_name):
        return
    with_date = orders.withColumn("order_date", utc_date("created_at"))
    # Add an all-null row so each dimension gets its unknown member (key 0).
    dim_source = with_date.unionByName(
        spark.range(1, numPartitions=1).select(), allowMissingColumns=True
    )
    working_tables = {
        dimension: VersionedTable(spark, f"{star}/_working/{dimension}", [key])
        for dimension, key in DIMENSIONS.items()
    }
    working_tables["products"].merge(
        _build_product_dimension(dim_source, catalog, working_tables["products"])
    )
    working_tables["customers"].merge(
        _build_customer_dimension(dim_source, working_tables["customers"])
    )
    working_tables["days"].merge(_build_date_dimension(dim_source))
    dimensions = {
        name: replace_table(table.read(), f"{star}/{name}")
        for name, table in working_tables.items()
    }

    with_product = lookup_join(
        with_date, dimensions["products"], ["product_name"], "left"
    )
    facts = lookup_join(with_product, dimensions["customers"], ["customer_id"], "left")
    with facts_folder.drafting(partition_name) as staging_path:
        staged_facts = replace_table(
            facts.withColumn("date_key", _date_key()).select(_FACT_COLUMNS),
            staging_path,
        )
        _check(staged_facts, dimensions)


def read_star(spark: SparkSession, star: str) -> DataFrame:
    """Read all facts joined to their three dimensions."""
    df = spark.read.parquet(f"{star}/facts")
    for dimension, key in DIMENSIONS.items():
        df = lookup_join(df, spark.read.parquet(f"{star}/{dimension}"), [key])
    return df


def _build_product_dimension(
    orders: DataFrame, catalog: DataFrame, table: VersionedTable
) -> DataFrame:
    products = _assign_surrogate_keys(
        orders.select("product_name").distinct(), table, "product_name"
    )
    enriched = products.join(catalog, "product_name", "left")
    return enriched.select("product_key", "product_name", "category")


def _build_customer_dimension(orders: DataFrame, table: VersionedTable) -> DataFrame:
    order_date = when(col("customer_id").isNotNull(), col("order_date"))
    customers = orders.groupBy("customer_id").agg(
        F.min(order_date).alias("first_order_date")
    )
    if table.exists():
        existing = table.read().select(
            "customer_id", col("first_order_date").alias("earlier")
        )
        customers = lookup_join(customers, existing, ["customer_id"], "left").select(
            "customer_id",
            least("first_order_date", "earlier").alias("first_order_date"),
        )
    return _assign_surrogate_keys(customers, table, "customer_id")


def _build_date_dimension(orders: DataFrame) -> DataFrame:
    return (
        orders.select("order_date")
        .distinct()
        .select(
            _date_key().alias("date_key"),
            "order_date",
            trunc("order_date", "month").alias("order_month"),
            (weekday("order_date") + 1).alias("iso_weekday"),
        )
    )


def _date_key() -> Column:
    order_date = col("order_date")
    return zeroifnull(
        year(order_date) * 10_000 + month(order_date) * 100 + day(order_date)
    )


def _assign_surrogate_keys(
    members: DataFrame, table: VersionedTable, name: str
) -> DataFrame:
    """Look up each member's surrogate key by the natural key `name`, or assign the next unused one."""
    [key], max_key = table.keys, 0
    keyed = members.withColumn(key, lit(None).cast("bigint"))
    if table.exists():
        keyed = lookup_join(members, table.read().select(name, key), [name], "left")
        max_key = table.read().agg(F.max(key)).first()[0]
    keyed = materialize(keyed, "members")
    is_new = col(key).isNull() & col(name).isNotNull()
    new_members = with_global_rank(keyed.where(is_new), [asc(name)]).withColumn(
        key, col("rank_no") + max_key
    )
    return keyed.where(~is_new).fillna(0, key).unionByName(new_members.drop("rank_no"))


def _check(facts: DataFrame, dimensions: dict[str, DataFrame]) -> None:
    """Check referential integrity: raise unless every fact matches exactly one row per dimension."""

    def find_violations(dimension: str, key: str) -> DataFrame:
        unique_keys = (
            dimensions[dimension].groupBy(key).count().where(col("count") == 1)
        )
        unmatched = facts.select(key).distinct().join(unique_keys, key, "left_anti")
        return unmatched.select(lit(dimension), key)

    violation = reduce(
        DataFrame.union, (find_violations(*item) for item in DIMENSIONS.items())
    ).first()
    if violation:
        raise RuntimeError(
            f"{violation[0]} does not have exactly one row for the key {violation[1]}"
        )
