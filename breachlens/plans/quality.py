"""Source data quality metrics: constraint violations, missing values and reporting lag."""

import functools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, isnull, lit

from breachlens.functions.dates import month_index, utc_day
from breachlens.functions.text import UNKNOWN, has_text, null_to_unknown
from breachlens.operators.constraints import count_violations
from breachlens.plans.catalog import get_all_entries, flatten_feeds
from breachlens.plans.industry import with_month
from breachlens.plans.loads import cast_load_columns
from breachlens.tables import RAW_BREACHES, RAW_CATALOG, STAGED_CATALOG


def count_source_violations(
    loads: DataFrame, feeds: DataFrame, raw_breaches: DataFrame, raw_catalog: DataFrame
) -> DataFrame:
    """Count constraint violations that would block writing each source as is to the next layer."""
    entries = get_all_entries(flatten_feeds(feeds))
    checks = {
        "breach_loads": (
            cast_load_columns(loads),
            RAW_BREACHES.key,
            ["event_id", "event_date"],
        ),
        "kev_feeds": (entries, RAW_CATALOG.key, RAW_CATALOG.key),
        "breach_events": (raw_breaches, [], ["event_date"]),
        "kev_entries": (raw_catalog, STAGED_CATALOG.key, []),
    }
    results = (
        count_violations(df, key_cols, required_cols).select(
            lit(source).alias("source_table"), "*"
        )
        for source, (df, key_cols, required_cols) in checks.items()
    )
    return functools.reduce(DataFrame.union, results)


def compute_data_quality(raw_breaches: DataFrame) -> DataFrame:
    """Count raw breaches with a missing or implausible date, type, size or name, per industry."""
    size = col("records_affected")
    failure_conditions = {
        "undated_count": isnull("event_date"),
        "future_dated_count": col("event_date") > utc_day(col("ingested_at")),
        "untyped_count": null_to_unknown(col("breach_type")) == UNKNOWN,
        "null_size_count": size.isNull(),
        "zero_size_count": size == 0,
        "negative_size_count": size < 0,
        "unnamed_count": ~has_text(col("organization")),
    }
    return raw_breaches.groupBy(null_to_unknown(col("industry")).alias("industry")).agg(
        count("*").alias("row_count"),
        *(
            count_if(condition).alias(name)
            for name, condition in failure_conditions.items()
        ),
    )


def compute_reporting_lag(cleaned_df: DataFrame) -> DataFrame:
    """Count each month's breaches by ingestion lag in months, with cumulative counts and shares."""
    lag = month_index(utc_day(col("ingested_at"))) - month_index(col("event_date"))
    counts = (
        with_month(cleaned_df)
        .groupBy("period_start", greatest(lag, lit(0)).alias("months_late"))
        .agg(count("*").alias("breach_count"))
    )
    month_window = Window.partitionBy("period_start")
    cumulative_count = F.sum("breach_count").over(month_window.orderBy("months_late"))
    return counts.withColumns(
        {
            "known_count": cumulative_count,
            "known_share": cumulative_count / F.sum("breach_count").over(month_window),
        }
    )
