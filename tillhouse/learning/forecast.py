"""Daily revenue forecasting: trend * weekday factor * current level, blended with the recent mean."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    date_add,
    datediff,
    exp,
    floor,
    greatest,
    lit,
    log,
    median,
    percentile,
    pmod,
    try_divide,
)

from tillhouse.functions.numbers import is_finite, zero_if_null
from tillhouse.scratch import materialize, temporary

TREND_HALF_LIFE_DAYS = 365
LEVEL_HALF_LIFE_DAYS = 56
BACKTEST_HALF_LIFE_DAYS = 7
BLEND_WEIGHTS = (0.0, 0.25, 0.5, 0.75, 1.0)


def forecast_revenue(
    daily_revenue: DataFrame, start: date, horizon_days: int = 28
) -> DataFrame:
    """Return the forecast, actual and baseline revenue for `horizon_days` dates from `start`.

    `daily_revenue` holds the `total_revenue` per `order_date`. Only dates before `start` are used for training.
    The baseline is the mean daily revenue over the `horizon_days` before `start`.
    """
    revenue = daily_revenue.select(
        datediff("order_date", lit(start)).alias("day"),
        col("total_revenue").alias("revenue"),
    )
    revenue = materialize(revenue, "daily-revenue")
    train_df = revenue.where(col("day") < 0)
    baseline = (
        train_df.where(col("day") >= -horizon_days)
        .agg(zero_if_null(F.sum("revenue")) / horizon_days)
        .scalar()
    )
    horizon = daily_revenue.sparkSession.range(0, horizon_days, numPartitions=1).select(
        col("id").cast("int").alias("day")
    )
    return horizon.join(revenue, "day", "left").select(
        date_add(lit(start), col("day")).alias("order_date"),
        zero_if_null("revenue").alias("actual_revenue"),
        baseline.alias("baseline_revenue"),
        _fit_forecast(train_df, horizon_days).alias("forecast_revenue"),
    )


def _fit_forecast(train_df: DataFrame, horizon_days: int) -> Column:
    """Fit the forecast and return it as an expression on `day`. Medians make it robust to outlier orders."""
    day = col("day")
    weekday = pmod("day", lit(7))
    sales_days = train_df.where(is_finite(col("revenue")) & (col("revenue") > 0))
    trend = _fit_trend(sales_days, horizon_days)
    if trend is None:
        return lit(0.0)

    # Include every date since the first sale, filling missing revenue with 0.
    first_day = sales_days.agg(F.min("day")).first()[0]
    calendar = train_df.sparkSession.range(first_day, 0).select(
        col("id").cast("int").alias("day")
    )
    trading_weeks = sales_days.select(
        (day - weekday).alias("week"), lit(True).alias("is_trading")
    ).distinct()
    filled = (
        calendar.join(train_df, "day", "left")
        .withColumns({"revenue": zero_if_null("revenue"), "week": day - weekday})
        .where(is_finite(col("revenue")))
        .join(trading_weeks, "week", "left")
    )
    with temporary(
        filled.withColumn("ratio", try_divide("revenue", trend)), "revenue-ratios"
    ) as history:
        # Weeks with no sales lower the level, but carry no information about weekday seasonality.
        factors = dict(
            history.where("is_trading")
            .groupBy(weekday)
            .agg(zero_if_null(median("ratio")))
            .collect()
        )
        factor = lit([factors.get(weekday_index, 1.0) for weekday_index in range(7)])[
            weekday
        ]
        weight = floor(1_000_000 * _decay_weight(LEVEL_HALF_LIFE_DAYS))
        level = history.agg(
            percentile(try_divide("ratio", factor), 0.5, weight)
        ).first()[0]
        return _blend_with_recent_mean(
            greatest(trend * factor * (level or 0.0), lit(0.0)),
            history.where(day >= -horizon_days),
        )


def _blend_with_recent_mean(forecast: Column, recent_df: DataFrame) -> Column:
    """Return the blend of the forecast and the recent mean with the lowest backtest error on recent days.

    The latest days have the most weight, so the blend shifts to the mean after a level shift that the
    long-term median has not picked up yet.
    """
    mean = max(recent_df.agg(zero_if_null(avg("revenue"))).first()[0], 0.0)
    blends = [
        forecast * blend_weight + mean * (1 - blend_weight)
        for blend_weight in BLEND_WEIGHTS
    ]
    weight = _decay_weight(BACKTEST_HALF_LIFE_DAYS)
    errors = recent_df.agg(
        *[
            zero_if_null(F.sum(weight * F.abs(blend - col("revenue"))))
            for blend in blends
        ]
    ).first()
    return blends[errors.index(min(errors))]


def _fit_trend(train_df: DataFrame, horizon_days: int) -> Column | None:
    """Fit a log-linear trend by weighted least squares, shrinking the slope if history is short for the horizon."""
    x = col("day").cast("double")
    y = log("revenue")
    weight = _decay_weight(TREND_HALF_LIFE_DAYS)
    means = [
        try_divide(F.sum(weight * term), F.sum(weight)) for term in (x, y, x * x, x * y)
    ]
    mean_x, mean_y, mean_xx, mean_xy = train_df.agg(*means).first()
    if mean_x is None:
        return None
    slope = (mean_xy - mean_x * mean_y) / (mean_xx - mean_x**2 + horizon_days**2)
    return exp(mean_y + slope * (x - mean_x))


def _decay_weight(half_life_days: int) -> Column:
    return F.pow(lit(2.0), col("day") / half_life_days)
