"""SparkSession factory with defaults tuned for orderflow jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from orderflow.settings import (
    SKETCH_AGGREGATION_CONF,
    ROCKSDB_STATE_STORE_CONF,
    get_unset_defaults,
)

# These defaults do not affect results, so the library also works with externally created sessions.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike INT96, this type has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    **ROCKSDB_STATE_STORE_CONF,
    **SKETCH_AGGREGATION_CONF,
}


def get_session(
    name: str = "orderflow", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Defaults never override the deployment config or `settings`.

    The master, object-store endpoints and credentials always come from the deployment.
    """
    spark = (
        SparkSession.builder.appName(name)
        .config(map=dict(settings or {}))
        .getOrCreate()
    )
    for key, value in get_unset_defaults(spark, SQL_DEFAULTS).items():
        spark.conf.set(key, value)
    return spark
