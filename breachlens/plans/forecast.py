"""Forecast monthly breach and ransomware counts.

Monthly counts are adjusted for reporting lag and deseasonalized with indices pooled across
industries. A linear trend is then fitted per industry, giving more weight to recent and complete
months. The full history is used, but years with almost no reports, such as those between an outlier
date and the start of reporting, get near-zero weight.
"""

from datetime import date
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    month,
    percentile,
    sequence,
    sign,
    sqrt,
    struct,
    when,
)

from breachlens.functions.numbers import ratio_or_zero
from breachlens.operators.series import months_before
from breachlens.plans.late_reports import month_age, nowcast_counts
from breachlens.scratch import materialize

HORIZON_MONTHS = 6
# Nominal coverage of the prediction intervals.
COVERAGE = 0.9
# Half-life of the exponentially decaying weights in the trend fit.
HALF_LIFE_MONTHS = 12


def forecast_counts(
    cleaned: DataFrame,
    as_of: date,
    horizon: int = HORIZON_MONTHS,
    coverage: float = COVERAGE,
) -> DataFrame:
    """Forecast breach and ransomware counts per industry and month, with prediction intervals.

    Only reports ingested by the as-of date are used, so an earlier date gives a true backtest.
    """
    if horizon < 1 or not 0 < coverage < 1:
        raise ValueError(
            "The horizon must be at least 1, and the coverage between 0 and 1"
        )
    history = materialize(
        _with_activity_share(nowcast_counts(cleaned, as_of)), "monthly-history"
    )
    seasonal_indices = _compute_seasonal_indices(history)
    future = (
        _fit_linear_trends(_with_seasonal_index(history, seasonal_indices), as_of)
        .withColumn("months_ahead", explode(sequence(lit(1), lit(horizon))))
        .withColumn(
            "period_start", add_months(lit(months_before(as_of, 0)), "months_ahead")
        )
    )
    breaches, ransomware = _extrapolate_trend("breach", coverage), _extrapolate_trend(
        "ransomware", coverage
    )
    # Ransomware is a subset of all breaches, so cap it at the breach forecast.
    ransomware = {
        name: least(value, breaches[name]) for name, value in ransomware.items()
    }
    return _with_seasonal_index(future, seasonal_indices).select(
        "period_start",
        "industry",
        "months_ahead",
        *(value.alias(f"breach_{name}") for name, value in breaches.items()),
        *(value.alias(f"ransomware_{name}") for name, value in ransomware.items()),
    )


def _with_activity_share(history: DataFrame) -> DataFrame:
    """Add ``activity``: the share of the trailing twelve months with at least one report."""
    months = history.groupBy("period_start").agg(
        sign(F.sum("breach_reported")).alias("any")
    )
    activity = avg("any").over(Window.orderBy("period_start").rowsBetween(-11, 0))
    return history.join(
        months.select("period_start", activity.alias("activity")), "period_start"
    )


def _compute_seasonal_indices(history: DataFrame) -> DataFrame:
    """Compute each calendar month's median ratio of breaches to the centred moving average.

    Each ratio is weighted by the number of breaches in the surrounding year.
    """
    totals = history.groupBy("period_start").agg(
        F.sum("breach_expected").alias("total")
    )
    # A 12-month window has no middle month, so average the two closest (a 2x12 moving average).
    early, late = (
        Window.orderBy("period_start").rowsBetween(-lag, 11 - lag) for lag in (6, 5)
    )
    has_full_windows = (F.count("total").over(early) == 12) & (
        F.count("total").over(late) == 12
    )
    moving_avg = (avg("total").over(early) + avg("total").over(late)) / 2
    # Add-one smoothing prevents a seasonal index of 0 when the history is sparse.
    ratio = when(has_full_windows, (col("total") + 1) / (moving_avg + 1))
    ratios = totals.select(
        month("period_start").alias("calendar_month"),
        ratio.alias("ratio"),
        ceil(12 * moving_avg).alias("breaches"),
    )
    seasonal_index = percentile("ratio", 0.5, col("breaches"))
    return ratios.groupBy("calendar_month").agg(seasonal_index.alias("season"))


def _with_seasonal_index(df: DataFrame, seasonal_indices: DataFrame) -> DataFrame:
    keyed = df.withColumn("calendar_month", month("period_start"))
    return keyed.join(seasonal_indices, "calendar_month", "left").fillna(
        1.0, ["season"]
    )


def _fit_linear_trends(history: DataFrame, as_of: date) -> DataFrame:
    """Fit a weighted least-squares trend, with residual variance, per industry and measure."""
    time = -month_age(as_of)
    weight = col("activity") * col("known_share") * F.pow(2.0, time / HALF_LIFE_MONTHS)

    def mean(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    def covariance(x: Column, y: Column) -> Column:
        return mean(x * y) - mean(x) * mean(y)

    def fit_trend(measure: str) -> Column:
        count = col(f"{measure}_expected") / col("season")
        slope = ratio_or_zero(covariance(time, count), covariance(time, time))
        variance = covariance(count, count) - slope * covariance(time, count)
        fields = (
            mean(count).alias("level"),
            slope.alias("slope"),
            variance.alias("variance"),
        )
        return struct(*fields).alias(measure)

    return history.groupBy("industry").agg(
        mean(time).alias("mean_time"),
        covariance(time, time).alias("time_variance"),
        (F.sum(weight) ** 2 / F.sum(weight**2)).alias("effective_months"),
        fit_trend("breach"),
        fit_trend("ransomware"),
    )


def _extrapolate_trend(measure: str, coverage: float) -> dict[str, Column]:
    """Return the reseasonalized forecast at ``months_ahead`` and its prediction interval."""
    trend = col(measure)
    seasonal_index = col("season")
    distance = col("months_ahead") - col("mean_time")
    expected = (
        greatest(trend["level"] + trend["slope"] * distance, lit(0.0)) * seasonal_index
    )
    # Use Poisson variance plus an overdispersion term that grows with the expected count.
    overdispersion = ratio_or_zero(
        trend["variance"] - trend["level"], trend["level"] ** 2
    )
    variance = expected + greatest(overdispersion, lit(0.0)) * expected**2
    # The trend's estimation error adds to the monthly variance and grows with the distance.
    leverage = (1 + ratio_or_zero(distance**2, "time_variance")) / col(
        "effective_months"
    )
    margin = sqrt(variance * (1 + leverage)) * NormalDist().inv_cdf((1 + coverage) / 2)
    lower_bound = greatest(expected - margin, lit(0.0))
    return {"forecast": expected, "low": lower_bound, "high": expected + margin}
