"""Reconciliation of portal disclosures with stored reports to avoid double-counting breaches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    desc,
    isnotnull,
    last,
    least,
    lit,
    struct,
    when,
)

from breachlens.functions.dates import lenient_date
from breachlens.functions.evaluation import prevent_pushdown
from breachlens.functions.numbers import lenient_count, null_to_zero
from breachlens.functions.text import slug
from breachlens.operators.skew import Salting
from breachlens.plans.organizations import filter_named_breaches

MAX_GAP_DAYS = 30


def reconcile(
    archive: DataFrame, cleaned_df: DataFrame, max_gap_days: int = MAX_GAP_DAYS
) -> DataFrame:
    """Match each dated disclosure to its organization's nearest report within ``max_gap_days``.

    Unmatched disclosures are kept. Ties go to the earlier report, then to the smallest ID. To avoid
    a range join, disclosures are unioned with one report per day, and window functions find the
    previous and next report. Skewed organizations are salted, with their reports replicated to
    every salt bucket.
    """
    disclosures = archive.select(
        "row_no",
        slug(col("name_of_covered_entity")).alias("organization_key"),
        prevent_pushdown(lenient_date(col("breach_submission_date"))).alias(
            "event_date"
        ),
        null_to_zero(lenient_count(col("individuals_affected"))).alias(
            "records_affected"
        ),
    ).filter(isnotnull("event_date"))
    salting = Salting.measure(disclosures, ["organization_key"])
    daily_reports = (
        filter_named_breaches(cleaned_df)
        .groupBy("organization_key", "event_date")
        .agg(
            F.min(struct("event_id", "event_date", "records_affected")).alias("report")
        )
        .withColumn("salt", salting.every_salt())
    )
    timeline = daily_reports.unionByName(
        disclosures.withColumn("salt", salting.salt("row_no")), allowMissingColumns=True
    )
    matched = _with_nearest_report(timeline, max_gap_days).filter(isnotnull("row_no"))
    same_size = col("records_affected").eqNullSafe(col("nearest.records_affected"))
    return matched.select(
        "row_no",
        "event_date",
        col("nearest.event_id").alias("matched_event_id"),
        datediff("event_date", "nearest.event_date").alias("gap_days"),
        when(isnotnull("nearest"), same_size).alias("same_size"),
    )


def _with_nearest_report(timeline: DataFrame, max_gap_days: int) -> DataFrame:
    organization_window = Window.partitionBy("organization_key", "salt")
    last_report = last("report", ignorenulls=True)
    candidates = timeline.withColumns(
        {
            "before": last_report.over(organization_window.orderBy("event_date")),
            "after": last_report.over(organization_window.orderBy(desc("event_date"))),
        }
    )
    days_since_previous = datediff("event_date", "before.event_date")
    days_until_next = datediff("after.event_date", "event_date")
    use_previous = days_since_previous <= least(days_until_next, lit(max_gap_days))
    nearest = when(use_previous, col("before")).when(
        days_until_next <= max_gap_days, col("after")
    )
    return candidates.withColumn("nearest", nearest)
