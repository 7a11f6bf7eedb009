"""Cancellation and return risk prediction for business orders."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
    try_divide,
)

from tillhouse.functions.numbers import zero_if_null
from tillhouse.functions.time import timestamp_literal
from tillhouse.learning.logistic import fit_log_odds, probability
from tillhouse.operators.skew import lookup_join
from tillhouse.plans.business import is_lost

# Each account's loss rate is smoothed with this many pseudo-orders at the expected rate.
PRIOR_ORDERS = 8

# Order amounts are clipped to these quantiles of the training set.
AMOUNT_CLIP_QUANTILES = (0.005, 0.995)


def predict_cancel_return_risk(orders: DataFrame, cutoff: date) -> DataFrame:
    """Return the cancellation or return probability and the actual outcome for each order from the cutoff on.

    A logistic regression on the order amount gives the baseline odds for an unseen account. These are then
    scaled by the odds ratio of the account's observed loss rate to the rate expected by that model.
    """
    labelled = orders.withColumn("is_lost", is_lost())
    is_before_cutoff = col("created_at") < timestamp_literal(cutoff)
    train_df = labelled.where(is_before_cutoff)

    log_amount = log(col("order_amount").cast("double"))
    low, high = train_df.agg(
        percentile_approx(log_amount, AMOUNT_CLIP_QUANTILES)
    ).first()[0] or (0.0, 0.0)
    features = [least(greatest(log_amount, lit(low)), lit(high)), log_amount.isNull()]
    base_log_odds = fit_log_odds(train_df, features, "is_lost")

    expected_rate = avg(probability(base_log_odds))
    smoothed_rate = (count_if("is_lost") + PRIOR_ORDERS * expected_rate) / (
        count("*") + PRIOR_ORDERS
    )
    odds_ratio = try_divide(
        smoothed_rate * (1 - expected_rate), expected_rate * (1 - smoothed_rate)
    )
    account_effects = train_df.groupBy("ret_customer_id").agg(
        log(odds_ratio).alias("account_effect")
    )

    return lookup_join(
        labelled.where(~is_before_cutoff), account_effects, "ret_customer_id", "left"
    ).select(
        "order_id",
        "ret_customer_id",
        "order_amount",
        "is_lost",
        probability(base_log_odds + zero_if_null("account_effect")).alias(
            "probability"
        ),
    )
