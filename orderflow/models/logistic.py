"""Logistic regression over column expressions."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, exp, lit

from orderflow.sources.scratch import materialize

# A small L2 penalty keeps the coefficients finite on small, perfectly separable datasets.
_PENALTY = 1e-3


def fit_probability(
    examples: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a logistic regression on the boolean `label` and return the probability expression.

    Features must be non-null. The examples are scanned once, and those with identical features are
    aggregated into one weighted row. If either class is missing, returns a constant probability
    from Laplace's rule of succession.
    """
    feature_names = [f"feature_{index}" for index in range(len(features))]
    label_counts = materialize(
        examples.select(*(feature.cast("double") for feature in features), label)
        .toDF(*feature_names, "outcome")
        .groupBy(*feature_names)
        .agg(count("*").alias("trials"), count_if("outcome").alias("successes")),
        "examples",
    )
    trials, successes = (
        label_counts.agg(F.sum("trials"), F.sum("successes")).fillna(0).first()
    )
    if successes in (0, trials):
        return lit((successes + 1) / (trials + 2))
    train_df = label_counts.select(
        array_to_vector(array(*feature_names)).alias("features"),
        (col("successes") / col("trials")).alias("label"),
        # Normalize weights: large ones make the solver's initial estimate extreme enough to diverge.
        (col("trials") / trials).alias("weight"),
    )
    model = GeneralizedLinearRegression(
        family="binomial", weightCol="weight", regParam=_PENALTY, tol=1e-3
    ).fit(train_df)
    terms = (
        coef * feature for coef, feature in zip(model.coefficients.tolist(), features)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
