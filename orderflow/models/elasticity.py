"""Price elasticity of demand."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, log, regr_intercept, regr_slope


def fit_elasticities(
    stream_orders: DataFrame, catalog: DataFrame, min_rows: int = 10
) -> DataFrame:
    """Fit a least-squares regression of log quantity on log price for each catalog product.

    `elasticity` is the slope and `base_quantity` is the predicted quantity at list price. A product
    needs at least `min_rows` orders with positive price and quantity, and both must vary. The fit
    uses map-side partial aggregation and is computed before the catalog join.
    """
    log_price = log("price")
    log_quantity = log("quantity")
    has_variance = (F.min("price") < F.max("price")) & (
        F.min("quantity") < F.max("quantity")
    )
    regressions = (
        stream_orders.where((col("price") > 0) & (col("quantity") > 0))
        .groupBy("product_name")
        .agg(
            count("*").alias("row_count"),
            has_variance.alias("varies"),
            regr_slope(log_quantity, log_price).alias("elasticity"),
            regr_intercept(log_quantity, log_price).alias("intercept"),
        )
        .where(col("varies") & (col("row_count") >= min_rows))
    )
    base_quantity = exp(col("intercept") + col("elasticity") * log("list_price"))
    return regressions.join(
        catalog.where(col("list_price") > 0), "product_name"
    ).select(
        "product_name", "row_count", "elasticity", base_quantity.alias("base_quantity")
    )
