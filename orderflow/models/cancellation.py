"""Order cancellation probability model."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    lit,
    log1p,
    pmod,
    zeroifnull,
)

from orderflow.functions.times import HOUR, utc_day_start, time_bucket
from orderflow.models.logistic import fit_probability
from orderflow.schemas import CANCELLED, COMPLETED
from orderflow.sources.scratch import materialize

_FOLDS = 5

# Smoothing: a product's or customer's own rate gets 50% weight at this many training orders.
_PRIOR_ORDERS = 20

_TARGET_ENCODING_KEYS = ("product_name", "customer_id")


def score_cancellations(orders: DataFrame, cutoff: date) -> DataFrame:
    """Return orders created on or after `cutoff` with a predicted `cancel_probability`.

    Trains a logistic regression on earlier orders, using price, time of day, and target encodings
    of the product and customer. The status of a scored order is never used.
    """
    train_df = orders.where(
        (col("created_at") < utc_day_start(cutoff))
        & col("status").isin(COMPLETED, CANCELLED)
    ).withColumns(
        {
            "cancelled": col("status") == CANCELLED,
            "fold": pmod(F.hash("order_uuid", "created_at"), lit(_FOLDS)),
        }
    )
    score_df = orders.where(col("created_at") >= utc_day_start(cutoff)).withColumn(
        "fold", lit(_FOLDS)
    )
    base_rate = train_df.agg((count_if("cancelled") + 1) / (count("*") + 2)).first()[0]
    for key in _TARGET_ENCODING_KEYS:
        encodings = materialize(
            _compute_target_encoding(train_df, key, base_rate), "records"
        )
        train_df = train_df.join(encodings, key, "left")
        score_df = score_df.join(encodings, key, "left")

    hour_bucket = pmod(time_bucket("created_at", 3 * HOUR), lit(8))
    features = [
        *(
            zeroifnull(col(f"{key}_record")[col("fold")])
            for key in _TARGET_ENCODING_KEYS
        ),
        log1p(greatest("price", lit(0.0))),
        (zeroifnull("price") <= 0).cast("int"),
        *((hour_bucket == bucket).cast("int") for bucket in range(1, 8)),
    ]
    probability = fit_probability(train_df, features, col("cancelled"))
    return score_df.select(*orders.columns, probability.alias("cancel_probability"))


def _compute_target_encoding(
    train_df: DataFrame, key: str, base_rate: float
) -> DataFrame:
    """Compute each key's smoothed cancellation log odds relative to the base rate.

    Array element i excludes fold i to prevent target leakage. The last element uses all folds and
    is for scoring new orders.
    """

    def encode_out_of_fold(fold: int) -> Column:
        out_of_fold = col("fold") != fold
        cancelled = count_if(out_of_fold & col("cancelled")) / (
            _PRIOR_ORDERS * base_rate
        )
        completed = count_if(out_of_fold & ~col("cancelled")) / (
            _PRIOR_ORDERS * (1 - base_rate)
        )
        return log1p(cancelled) - log1p(completed)

    encodings = array(*(encode_out_of_fold(fold) for fold in range(_FOLDS + 1)))
    return train_df.groupBy(key).agg(encodings.alias(f"{key}_record"))
