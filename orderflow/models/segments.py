"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    datediff,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from orderflow.functions.money import money_sum
from orderflow.functions.times import utc_date
from orderflow.operators.customers import filter_attributable_orders
from orderflow.sources.scratch import materialize


def segment_customers(
    orders: DataFrame, as_of_date: date, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return each paying customer's recency, row count, revenue and zero-based k-means `segment`.

    Features are log-transformed and standardized so that neither their units nor a few very large
    accounts dominate the clustering.
    """
    recency_days = datediff(lit(as_of_date), utc_date(F.max("created_at")))
    customers = materialize(
        filter_attributable_orders(orders)
        .where(col("price") > 0)
        .groupBy("customer_id")
        .agg(
            greatest(recency_days, lit(0)).alias("recency_days"),
            count("*").alias("row_count"),
            money_sum("price").alias("total_revenue"),
        ),
        "customers",
    )
    features = [log1p(name) for name in ("recency_days", "row_count", "total_revenue")]
    moments = array(*map(avg, features)), array(*map(stddev_pop, features))
    means, stds = customers.agg(*moments).first()
    if not any(stds):
        return customers.withColumn("segment", lit(0))
    scaled = (
        (feature - mean) / (std or 1)
        for feature, mean, std in zip(features, means, stds)
    )
    features_df = customers.withColumn("features", array_to_vector(array(*scaled)))
    k_means = KMeans(
        k=num_segments, seed=seed, maxIter=100, tol=0.01, predictionCol="segment"
    )
    return k_means.fit(features_df).transform(features_df).drop("features")
