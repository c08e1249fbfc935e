"""Vulnerability pressure time series, and the training sets that join them to breaches.

Breaches and vulnerabilities share no key, so they are joined by date. The catalog is first
aggregated to daily totals, and every window is computed from those. A ``catalog`` may be the raw or
the staged table unless a function says otherwise.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    datediff,
    explode,
    greatest,
    inline,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from breachlens.functions.dates import month_start, utc_day
from breachlens.functions.numbers import null_to_zero
from breachlens.functions.risk import mean_score, score_tenths
from breachlens.operators.broadcasts import broadcast_if_small
from breachlens.operators.series import (
    HISTORY_MONTHS,
    Windows,
    fill_missing_months,
    months_before,
    sum_monthly_windows,
)
from breachlens.plans.industry import with_month

SHORT_WINDOW_DAYS = 30
LONG_WINDOW_DAYS = 90

# Mart windows look forward from the first day of the month.
MART_WINDOWS = {
    "kev_added_count": None,
    "kev_added_30d": range(SHORT_WINDOW_DAYS),
    "kev_added_90d": range(LONG_WINDOW_DAYS),
}
# Same columns, but the 30- and 90-day windows end before the month and precede all its breaches.
TRAILING_MART_WINDOWS = MART_WINDOWS | {
    "kev_added_30d": range(-SHORT_WINDOW_DAYS, 0),
    "kev_added_90d": range(-LONG_WINDOW_DAYS, 0),
}
WINDOWS_BY_DIRECTION = {"forward": MART_WINDOWS, "trailing": TRAILING_MART_WINDOWS}
FORWARD_AND_TRAILING_WINDOWS = {
    "forward_30d": range(SHORT_WINDOW_DAYS),
    "forward_90d": range(LONG_WINDOW_DAYS),
    "trailing_30d": range(-SHORT_WINDOW_DAYS, 0),
    "trailing_90d": range(-LONG_WINDOW_DAYS, 0),
}

_BREACH_FEATURES = (
    "event_id",
    "event_date",
    "industry",
    "breach_type",
    "ransomware_flag",
)


def get_latest_listings(catalog: DataFrame) -> DataFrame:
    """Return the latest ``date_added`` for each CVE."""
    return catalog.groupBy("cve_id").agg(F.max("date_added").alias("date_added"))


def get_first_listings(raw_catalog: DataFrame) -> DataFrame:
    """Return the earliest ``date_added`` for each CVE."""
    return raw_catalog.groupBy("cve_id").agg(F.min("date_added").alias("date_added"))


def compute_window_counts(
    catalog: DataFrame, as_of: date, windows: Windows = MART_WINDOWS
) -> DataFrame:
    """Count the CVEs whose latest listing falls in each window, per month through ``as_of``."""
    # Skip listings before the earliest window: they are either out of range or superseded.
    min_offset_days = min(
        [0, *(offsets.start for offsets in windows.values() if offsets)]
    )
    start_date = months_before(as_of, HISTORY_MONTHS) + timedelta(days=min_offset_days)
    recent_listings = catalog.filter(col("date_added") >= start_date)
    daily_counts = get_latest_listings(recent_listings).groupBy("date_added").count()
    return fill_missing_months(
        sum_monthly_windows(daily_counts, "date_added", "count", windows), as_of
    )


def update_window_counts(
    counts: DataFrame,
    catalog: DataFrame,
    new_listings: DataFrame,
    windows: Windows = MART_WINDOWS,
) -> DataFrame:
    """Incrementally update a catalog's ``compute_window_counts`` result with new listings.

    A CVE that is relisted on a later date is subtracted from the count for its previous date.
    """
    incoming = get_latest_listings(new_listings)
    previous = (
        get_latest_listings(catalog)
        .join(incoming, "cve_id", "left_semi")
        .toDF("cve_id", "former")
    )
    changed = incoming.join(previous, "cve_id", "left").filter(
        "former IS NULL OR former < date_added"
    )
    deltas = changed.selectExpr("stack(2, date_added, 1, former, -1) AS (day, step)")
    daily_deltas = deltas.groupBy("day").agg(F.sum("step").alias("step"))
    window_deltas = sum_monthly_windows(daily_deltas, "day", "step", windows)
    return counts.join(window_deltas, "period_start", "left").select(
        "period_start",
        *(
            (counts[name] + null_to_zero(window_deltas[name])).alias(name)
            for name in windows
        ),
    )


def monthly_pressure(
    catalog: DataFrame,
    enriched_df: DataFrame,
    as_of: date,
    windows: Windows = MART_WINDOWS,
) -> DataFrame:
    """Return ``compute_window_counts`` with the mean CVSS score of CVEs published each month."""
    published_month = month_start(utc_day(col("published_date"))).alias("period_start")
    severity = enriched_df.groupBy(published_month).agg(
        mean_score(col("cvss_base_score")).alias("avg_cvss_recent")
    )
    return compute_window_counts(catalog, as_of, windows).join(
        severity, "period_start", "left"
    )


def with_pressure(breaches: DataFrame, pressure: DataFrame) -> DataFrame:
    """Join ``monthly_pressure`` output to breaches by month; missing counts become 0."""
    # Deduplicating on the join key lets Spark eliminate the join when no pressure column is used.
    monthly_pressure = broadcast_if_small(pressure).dropDuplicates(["period_start"])
    joined = with_month(breaches).join(monthly_pressure, "period_start", "left")
    return joined.fillna(0, list(MART_WINDOWS))


def training_set(staged_df: DataFrame, pressure: DataFrame) -> DataFrame:
    """Return each breach with its monthly pressure features and the high-impact label.

    The windows extend past the breach date; see ``point_in_time_training_set`` for features
    without look-ahead leakage.
    """
    return with_pressure(staged_df, pressure).select(
        *_BREACH_FEATURES,
        "kev_added_30d",
        "kev_added_90d",
        "avg_cvss_recent",
        col("mega_breach").alias("target_high_impact"),
    )


def point_in_time_training_set(
    staged_df: DataFrame, raw_catalog: DataFrame, enriched_df: DataFrame
) -> DataFrame:
    """Return each breach with pressure features for the prior 30 and 90 days, and the label.

    Each CVE is counted on its first listing date, so later listings don't change existing rows.
    """
    listings = get_first_listings(raw_catalog).select(
        col("date_added").alias("day"), "cve_id"
    )
    scores = enriched_df.select(
        utc_day(col("published_date")).alias("day"),
        score_tenths(col("cvss_base_score")).alias("tenths"),
    )
    daily_totals = (
        listings.unionByName(scores, allowMissingColumns=True)
        .groupBy("day")
        .agg(
            count("cve_id").alias("listed"),
            count("tenths").alias("scored"),
            F.sum("tenths").alias("tenths"),
        )
    )

    def sum_short_window(col_name: str) -> Column:
        return F.sum(when(col("age") <= SHORT_WINDOW_DAYS, col(col_name)))

    trailing_features = (
        daily_totals.withColumn("age", explode(sequence(lit(1), lit(LONG_WINDOW_DAYS))))
        .groupBy(date_add("day", "age").alias("event_date"))
        .agg(
            sum_short_window("listed").alias("kev_prior_30d"),
            F.sum("listed").alias("kev_prior_90d"),
            try_divide(
                sum_short_window("tenths"), sum_short_window("scored") * 10
            ).alias("avg_cvss_prior_30d"),
        )
    )
    return staged_df.join(
        broadcast_if_small(trailing_features), "event_date", "left"
    ).select(
        *_BREACH_FEATURES,
        null_to_zero("kev_prior_30d").alias("kev_prior_30d"),
        null_to_zero("kev_prior_90d").alias("kev_prior_90d"),
        "avg_cvss_prior_30d",
        col("mega_breach").alias("target_high_impact"),
    )


def compute_daily_pressure(staged_catalog: DataFrame, as_of: date) -> DataFrame:
    """Count additions, rolling additions and fixes not yet overdue, per day through ``as_of``.

    Each measure counts a listing over a date interval. Emitting +1 on the interval's first day and
    -1 on the day after its last lets a running sum over the dates compute all measures at once.
    """
    start_date = months_before(as_of, HISTORY_MONTHS)
    durations = {
        "added_count": lit(1),
        "rolling_30d": lit(SHORT_WINDOW_DAYS),
        "rolling_90d": lit(LONG_WINDOW_DAYS),
        "open_count": greatest(datediff("due_date", "date_added") + 1, lit(0)),
    }
    boundaries = [
        struct(
            lit(measure).alias("measure"),
            greatest(date_add("date_added", offset), lit(start_date)).alias(
                "calendar_day"
            ),
            (col("count") * sign).alias("step"),
        )
        for measure, days in durations.items()
        for offset, sign in ((lit(0), 1), (days, -1))
    ]
    listing_counts = staged_catalog.groupBy("date_added", "due_date").count()
    deltas = listing_counts.select(inline(array(*boundaries)))
    day_count = (as_of + timedelta(days=1) - start_date).days
    date_spine = staged_catalog.sparkSession.range(
        0, day_count, numPartitions=1
    ).select(date_add(lit(start_date), col("id").cast("int")).alias("calendar_day"))
    delta_cols = (
        when(col("measure") == name, col("step")).otherwise(0) for name in durations
    )
    daily_deltas = (
        deltas.filter(col("calendar_day") <= as_of)
        .unionByName(date_spine, allowMissingColumns=True)
        .groupBy("calendar_day")
        .agg(*(F.sum(delta).alias(name) for name, delta in zip(durations, delta_cols)))
    )
    # An unpartitioned window is safe: one row per day for three years, regardless of catalog size.
    cumulative_window = Window.orderBy("calendar_day")
    return daily_deltas.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in durations}
    )
