"""Trends in breach frequency and severity, and their correlation with vulnerability pressure.

Breaches are aggregated to monthly counts first, so window functions never run on event-level rows.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lead,
    lit,
    regr_count,
    regr_slope,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    struct,
    try_divide,
    when,
)

from breachlens.functions.dates import month_index
from breachlens.operators.series import (
    HISTORY_MONTHS,
    fill_missing_months,
    months_before,
)
from breachlens.plans.industry import count_monthly_breaches

MONTHS_PER_YEAR = 12
# A spike must exceed the baseline mean by this many standard deviations, and the baseline must
# have a minimum number of active months (months with at least one breach).
SPIKE_STDDEV_THRESHOLD = 3
SPIKE_MIN_ACTIVE_MONTHS = 6

PRESSURE_SIGNALS = ("kev_added_count", "kev_added_30d", "avg_cvss_recent")
MAX_LAG_MONTHS = 3
MIN_CORRELATION_PAIRS = 3


def compute_trend_changes(staged: DataFrame, as_of: date) -> DataFrame:
    """Compute gap-filled month-over-month, year-over-year and trailing-year metrics by industry."""
    counts = count_monthly_breaches(staged, "industry")
    series = fill_missing_months(
        counts, as_of, HISTORY_MONTHS + MONTHS_PER_YEAR, ["industry"]
    )
    window = Window.partitionBy("industry").orderBy("period_start")
    trailing = {
        name: F.sum(f"{name}_count").over(window.rowsBetween(1 - MONTHS_PER_YEAR, 0))
        for name in ("breach", "ransomware", "mega")
    }
    count = col("breach_count")
    return series.select(
        "period_start",
        "industry",
        count,
        (count - F.lag(count).over(window)).alias("month_change"),
        try_divide(count, F.lag(count, MONTHS_PER_YEAR).over(window)).alias(
            "year_ratio"
        ),
        trailing["breach"].alias("trailing_count"),
        try_divide(trailing["ransomware"], trailing["breach"]).alias(
            "trailing_ransomware_share"
        ),
        try_divide(trailing["mega"], trailing["breach"]).alias("trailing_mega_rate"),
    ).filter(col("period_start") >= months_before(as_of, HISTORY_MONTHS))


def compute_trend_slopes(staged: DataFrame, as_of: date) -> DataFrame:
    """Fit monthly least-squares slopes of breach count, ransomware share and mega breach rate.

    Returns one row per industry. Months without breaches count as 0 for the count slope and are
    excluded from the other two.
    """
    recent = staged.filter(col("event_date") >= months_before(as_of, HISTORY_MONTHS))
    series = fill_missing_months(
        count_monthly_breaches(recent, "industry"), as_of, group=["industry"]
    )
    month_offset = month_index(col("period_start")) - month_index(lit(as_of))
    count = col("breach_count")
    slopes = series.groupBy("industry").agg(
        count_if(count > 0).cast("int").alias("active_months"),
        regr_slope(count, month_offset).alias("count_slope"),
        regr_slope(try_divide("ransomware_count", count), month_offset).alias(
            "ransomware_slope"
        ),
        regr_slope(try_divide("mega_count", count), month_offset).alias("mega_slope"),
    )
    return slopes.filter(col("active_months") > 0)


def detect_spikes(staged: DataFrame) -> DataFrame:
    """Detect spikes in monthly breach counts per industry against a prior 12-month baseline."""
    baseline_window = (
        Window.partitionBy("industry")
        .orderBy(month_index(col("period_start")))
        .rangeBetween(-MONTHS_PER_YEAR, -1)
    )
    count = col("breach_count").cast("decimal(15,0)")
    total = F.sum(count).over(baseline_window)
    # Scale to integers so rounding error cannot flag a count exactly at the threshold as a spike.
    monthly_stats = count_monthly_breaches(staged, "industry").withColumns(
        {
            "active_months": F.count("*").over(baseline_window),
            "total": total,
            "excess": count * MONTHS_PER_YEAR - total,
            "spread": F.sum(count * count).over(baseline_window) * MONTHS_PER_YEAR
            - total * total,
        }
    )
    excess = col("excess")
    scaled_variance = col("spread")
    is_outlier = (
        excess * excess * (MONTHS_PER_YEAR - 1)
        > scaled_variance * MONTHS_PER_YEAR * SPIKE_STDDEV_THRESHOLD**2
    )
    is_spike = (
        (col("active_months") >= SPIKE_MIN_ACTIVE_MONTHS) & (excess > 0) & is_outlier
    )
    return monthly_stats.filter(is_spike).select(
        "period_start",
        "industry",
        "breach_count",
        (col("total").cast("double") / MONTHS_PER_YEAR).alias("baseline_mean"),
        sqrt(
            scaled_variance.cast("double") / (MONTHS_PER_YEAR * (MONTHS_PER_YEAR - 1))
        ).alias("baseline_stddev"),
    )


def compute_pressure_correlation(staged: DataFrame, pressure: DataFrame) -> DataFrame:
    """Compute Pearson correlations of pressure signals with breach outcomes 0 to 3 months later."""
    outcomes = {
        "breach_count": coalesce("breach_count", lit(0.0)),
        "ransomware_share": col("ransomware_count") / col("breach_count"),
        "mega_breach_rate": col("mega_count") / col("breach_count"),
    }
    # An unpartitioned window is safe: the pressure mart has one row for each of 37 consecutive
    # months.
    window = Window.orderBy("period_start")
    lead_outcomes = [
        struct(
            lit(name).alias("outcome_name"),
            lit(lag).alias("lag_months"),
            lead(outcome, lag).over(window).alias("y"),
        )
        for name, outcome in outcomes.items()
        for lag in range(MAX_LAG_MONTHS + 1)
    ]
    pairs = (
        pressure.join(count_monthly_breaches(staged), "period_start", "left")
        .withColumn("outcomes", array(*lead_outcomes))
        .unpivot("outcomes", list(PRESSURE_SIGNALS), "signal_name", "x")
        .select("signal_name", "x", inline("outcomes"))
    )
    pair_count = regr_count("y", "x")
    sum_squares_product = regr_sxx("y", "x") * regr_syy("y", "x")
    correlation = try_divide(regr_sxy("y", "x"), sqrt(sum_squares_product))
    return pairs.groupBy("signal_name", "outcome_name", "lag_months").agg(
        pair_count.cast("int").alias("pair_count"),
        when(pair_count >= MIN_CORRELATION_PAIRS, correlation).alias("correlation"),
    )
