"""Logistic regression that returns the fitted model as a plain column expression."""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, exp, lit, log1p, when

from tillhouse.session import run_concurrently


def fit_log_odds(
    examples: DataFrame, features: Sequence[Column], outcome: str
) -> Column:
    """Fit a boolean outcome and return its log-odds as an expression on the features, which must be finite.

    If either class has no examples, no model is fitted and the log-odds are constant.
    """
    num_positive, num_negative = examples.agg(
        count_if(outcome), count_if(~col(outcome))
    ).first()
    if not num_positive or not num_negative:
        return lit(math.log((num_positive + 1) / (num_negative + 1)))
    numeric_features = [feature.cast("double") for feature in features]
    train_df = examples.select(
        array_to_vector(array(*numeric_features)).alias("features"),
        col(outcome).cast("double").alias("label"),
    )
    # Regularisation prevents perfect separation on small samples and weakens as the sample grows.
    model = LogisticRegression(
        regParam=1 / (num_positive + num_negative), tol=1e-4
    ).fit(train_df)
    terms = (
        column * float(weight)
        for column, weight in zip(numeric_features, model.coefficients.toArray())
    )
    return sum(terms, lit(model.intercept))


def fit_best_log_odds(
    examples: DataFrame, feature_sets: Sequence[Sequence[Column]], outcome: str
) -> Column:
    """Run `fit_log_odds` on each feature set and return the fit with the lowest Bayesian information criterion.

    A feature is therefore used only if there are enough examples to show that it helps.
    """
    fits = run_concurrently(
        examples.sparkSession,
        [partial(fit_log_odds, examples, cols, outcome) for cols in feature_sets],
    )
    deviance_exprs = [
        2 * F.sum(log1p(exp(when(col(outcome), -fit).otherwise(fit)))) for fit in fits
    ]
    count, *deviances = examples.agg(F.count("*"), *deviance_exprs).first()
    if not count:
        return fits[0]
    bic_scores = [
        deviance + len(features) * math.log(count)
        for deviance, features in zip(deviances, feature_sets)
    ]
    return fits[bic_scores.index(min(bic_scores))]


def probability(log_odds: Column) -> Column:
    """Convert log-odds to a probability with the sigmoid function."""
    return 1 / (1 + exp(-log_odds))
