"""Model predictions as of a historical cutoff date, for backtesting against actual outcomes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderflow.models.cancellation import score_cancellations
from orderflow.models.forecast import forecast_revenue
from orderflow.models.recommendations import recommend
from orderflow.models.repeat_purchase import score_repeat_purchases
from orderflow.sources import shop

# Start of the last month of order history, which is held out from training.
HOLDOUT_START_DATE = date(2026, 6, 1)


def cancellation_risk(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Return the cancellation probability and actual status of each holdout order."""
    predictions = score_cancellations(shop.order_history(spark, data_dir), cutoff)
    return predictions.select(
        "order_uuid", "created_at", "status", "cancel_probability"
    )


def repeat_purchase_score(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Return each customer's 30-day repeat purchase probability and the actual outcome."""
    return score_repeat_purchases(shop.order_history(spark, data_dir), cutoff)


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Recommend ten catalog products per customer, excluding those already ordered."""
    orders = shop.order_history(spark, data_dir)
    return recommend(orders, shop.product_catalog(spark, data_dir), cutoff)


def revenue_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2026, 6, 17)
) -> DataFrame:
    """Return forecast and actual daily revenue per category over a two-week horizon."""
    orders = shop.order_history(spark, data_dir)
    return forecast_revenue(orders, shop.product_catalog(spark, data_dir), start)
