"""Repeat purchase prediction."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    count_if,
    datediff,
    explode,
    lit,
    log1p,
    when,
)

from tillhouse.functions.time import utc_date
from tillhouse.learning.logistic import fit_best_log_odds, probability
from tillhouse.plans.customers import BUSINESS_KEY
from tillhouse.scratch import materialize

NON_RECENCY_FEATURES = ("frequency", "tenure_days", "recent_lines")


def repeat_purchase(
    sales: DataFrame, customers: DataFrame, cutoff: date, horizon_days: int = 90
) -> DataFrame:
    """Return each customer's probability of buying again within the horizon, with the actual outcome.

    Only customers who bought before the cutoff are scored. The model is trained on a snapshot from one
    horizon earlier, so all its labels are known at the cutoff. Recency is the strongest predictor; the
    other features are used only if the training data shows that they improve the model.
    """
    training_cutoff = cutoff - timedelta(days=horizon_days)
    features_df = _build_customer_features(
        sales, [training_cutoff, cutoff], horizon_days
    ).join(customers.select(BUSINESS_KEY), BUSINESS_KEY)
    features_df = materialize(features_df, "buying-habits")
    train_df = features_df.where(col("cutoff") == training_cutoff)
    recency_features = [col("recency_days"), log1p("recency_days")]
    feature_sets = [
        recency_features,
        recency_features + [log1p(name) for name in NON_RECENCY_FEATURES],
    ]
    log_odds = fit_best_log_odds(train_df, feature_sets, "bought_again")
    return features_df.where(col("cutoff") == cutoff).select(
        BUSINESS_KEY,
        "recency_days",
        "frequency",
        "bought_again",
        probability(log_odds).alias("probability"),
    )


def _build_customer_features(
    sales: DataFrame, cutoffs: list[date], horizon_days: int
) -> DataFrame:
    """Compute purchase history features and the `bought_again` label per customer and cutoff in one scan."""
    days_before = col("days_before")
    return (
        sales.withColumn("order_date", utc_date("order_datetime"))
        .withColumn("cutoff", explode(lit(cutoffs)))
        .withColumn("days_before", datediff("cutoff", "order_date"))
        .groupBy(col("customer_id").alias(BUSINESS_KEY), "cutoff")
        .agg(
            F.min(when(days_before > 0, days_before)).alias("recency_days"),
            count_distinct(when(days_before > 0, col("order_number"))).alias(
                "frequency"
            ),
            F.max(days_before).alias("tenure_days"),
            count_if(days_before.between(1, horizon_days)).alias("recent_lines"),
            bool_or(days_before.between(1 - horizon_days, 0)).alias("bought_again"),
        )
        .where(col("recency_days").isNotNull())
    )
