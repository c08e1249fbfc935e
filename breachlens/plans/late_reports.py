"""Nowcast final monthly counts by adjusting for late-arriving reports.

Reporting lag means that recent months are always undercounted. The chain-ladder method uses older
months to estimate the share of a month's reports received at each age. The estimate is pooled
across industries, since small ones have too few breaches for their own. After one pass over the
breaches, every step works on a few rows per industry and month.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    dayofmonth,
    explode,
    greatest,
    least,
    lit,
    product,
    sequence,
    try_divide,
    when,
)

from breachlens.functions.dates import month_index, utc_day
from breachlens.functions.numbers import null_to_zero
from breachlens.operators.series import fill_missing_months, months_before
from breachlens.plans.industry import count_monthly_breaches
from breachlens.scratch import materialize

# A development factor gets full credibility if its source months hold this share of all breaches.
# Below that, credibility falls quadratically, so that outlier dates in the distant past, which all
# look like late reports, don't bias the estimate.
MIN_REPORTED_SHARE = 0.2


def month_age(as_of: date) -> Column:
    """Return the number of months from ``period_start`` to the as-of month."""
    return month_index(lit(as_of)) - month_index(col("period_start"))


def nowcast_counts(cleaned: DataFrame, as_of: date) -> DataFrame:
    """Return counts reported by the as-of date and expected final counts, per industry and month.

    The series has no gaps from the earliest breach onward. ``known_share`` is the estimated share
    of a month's reports received so far; where it is 0, the expected counts are null.
    """
    triangle = materialize(
        _build_reporting_triangle(cleaned, as_of), "reporting-triangle"
    )
    reported = triangle.groupBy("industry", "period_start").agg(
        F.sum("breach_count").alias("breach_reported"),
        F.sum("ransomware_count").alias("ransomware_reported"),
    )
    max_age, total = triangle.agg(
        null_to_zero(F.max(month_age(as_of))), F.sum("breach_count")
    ).first()
    series = fill_missing_months(reported, as_of, max_age, ["industry"])
    return series.join(
        _estimate_reported_shares(triangle, as_of, total or 1), "period_start"
    ).select(
        "period_start",
        "industry",
        "known_share",
        "breach_reported",
        try_divide("breach_reported", "known_share").alias("breach_expected"),
        "ransomware_reported",
        try_divide("ransomware_reported", "known_share").alias("ransomware_expected"),
    )


def _build_reporting_triangle(cleaned: DataFrame, as_of: date) -> DataFrame:
    """Count breaches ingested by the as-of date, grouped by month, industry and ``lag``.

    Lag periods end on the as-of day of each month, so that a partial month is compared with the
    same portion of earlier months.
    """
    ingest_date = utc_day(col("ingested_at"))
    is_month_end = (as_of + timedelta(days=1)).day == 1
    is_after_cutoff = dayofmonth(ingest_date) > (31 if is_month_end else as_of.day)
    lag = (
        month_index(ingest_date)
        - month_index(col("event_date"))
        + is_after_cutoff.cast("int")
    )
    reported = cleaned.filter((col("event_date") <= as_of) & (ingest_date <= as_of))
    return count_monthly_breaches(
        reported.withColumn("lag", greatest(lag, lit(0))), "industry", "lag"
    )


def _estimate_reported_shares(
    triangle: DataFrame, as_of: date, total: int
) -> DataFrame:
    age, count = col("age"), col("breach_count")
    # For each age, use older months to compare cumulative counts at that age and one month later.
    is_older = month_age(as_of) > age
    count_at_age = F.sum(when(is_older & (col("lag") <= age), count))
    count_at_next_age = F.sum(when(is_older & (col("lag") <= age + 1), count))
    credibility = (
        least(F.sum(when(is_older, count)) / (MIN_REPORTED_SHARE * total), lit(1)) ** 2
    )
    unreported_share = credibility * (
        1 - null_to_zero(count_at_age) / count_at_next_age
    )
    completion_factors = (
        triangle.withColumn("age", explode(sequence(lit(0), month_age(as_of))))
        .groupBy("age")
        .agg((1 - null_to_zero(unreported_share)).alias("step"))
    )
    return completion_factors.select(
        add_months(lit(months_before(as_of, 0)), -age).alias("period_start"),
        product("step").over(Window.orderBy(age.desc())).alias("known_share"),
    )
