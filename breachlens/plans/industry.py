"""Build the monthly industry mart in full, or restate it incrementally where breaches changed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from breachlens.functions.dates import month_start
from breachlens.functions.numbers import null_to_zero
from breachlens.functions.risk import is_mega_breach
from breachlens.operators.merging import filter_by_batch_keys
from breachlens.operators.quantiles import compute_percentile_bounds, rounded
from breachlens.plans.staging import clean_breaches
from breachlens.tables import INDUSTRY_MART, RAW_BREACHES, SIZE_COUNTS

_GROUP_COLUMNS = list(INDUSTRY_MART.key)


def with_month(breaches: DataFrame) -> DataFrame:
    """Add ``period_start``, the first day of each breach's month."""
    return breaches.withColumn("period_start", month_start(col("event_date")))


def breach_count_aggregates() -> dict[str, Column]:
    """Return aggregate expressions counting total, ransomware and mega breaches in staged rows."""
    return {
        "breach_count": F.count("*"),
        "ransomware_count": count_if("ransomware_flag"),
        "mega_count": count_if("mega_breach"),
    }


def count_monthly_breaches(staged: DataFrame, *group_columns: str) -> DataFrame:
    """Count total, ransomware and mega breaches by month and ``group_columns``.

    Months with no breaches are omitted.
    """
    counts = (count.alias(name) for name, count in breach_count_aggregates().items())
    return with_month(staged).groupBy("period_start", *group_columns).agg(*counts)


def with_ransomware_share(counts: DataFrame) -> DataFrame:
    """Add ``ransomware_share`` to aggregated breach counts."""
    return counts.withColumn(
        "ransomware_share", col("ransomware_count") / col("breach_count")
    )


def industry_time_metrics(staged: DataFrame) -> DataFrame:
    """Compute counts, ransomware share, exact median size and mega rate per month and industry."""
    breaches = with_month(staged)
    stats = compute_percentile_bounds(
        breaches, _GROUP_COLUMNS, "records_affected", [50], **breach_count_aggregates()
    )
    return _build_mart_rows(stats)


def compute_size_counts(
    added: DataFrame, removed: DataFrame | None = None
) -> DataFrame:
    """Compute net ``SIZE_COUNTS`` from raw breaches: ``added`` minus ``removed``."""
    deltas = added.select(*RAW_BREACHES.columns, lit(1).alias("step"))
    if removed is not None:
        deltas = deltas.union(removed.select(*RAW_BREACHES.columns, lit(-1)))
    size = {
        "has_size": isnotnull("records_affected"),
        "size": null_to_zero("records_affected"),
    }
    return (
        with_month(clean_breaches(deltas))
        .withColumns(size)
        .groupBy(*SIZE_COUNTS.key)
        .agg(
            F.sum("step").alias("breach_count"),
            F.sum(col("step") * col("ransomware_flag").cast("int")).alias(
                "ransomware_count"
            ),
        )
        .filter("breach_count != 0 OR ransomware_count != 0")
    )


def apply_count_deltas(counts: DataFrame, deltas: DataFrame) -> DataFrame:
    """Return the affected ``SIZE_COUNTS`` rows after applying the deltas, including zero counts."""
    combined = filter_by_batch_keys(counts, deltas, SIZE_COUNTS.key).unionByName(deltas)
    return combined.groupBy(*SIZE_COUNTS.key).agg(
        *(F.sum(n).alias(n) for n in SIZE_COUNTS.values)
    )


def compute_restatements(old: DataFrame, counts: DataFrame) -> DataFrame:
    """Compute inserts, updates and deletes from the given groups' mart rows and new size counts."""
    is_mega = is_mega_breach(col("size")).cast("int")
    sizes = counts.filter("breach_count > 0").withColumn(
        "size", expr("if(has_size, size, NULL)")
    )
    totals = {name: F.sum(name) for name in SIZE_COUNTS.values}
    totals["mega_count"] = F.sum(col("breach_count") * is_mega)
    new = _build_mart_rows(
        compute_percentile_bounds(
            sizes, _GROUP_COLUMNS, "size", [50], "breach_count", **totals
        )
    )
    measures = struct(*INDUSTRY_MART.values)
    joined = old.select(*_GROUP_COLUMNS, measures.alias("old")).join(
        new.select(*_GROUP_COLUMNS, measures.alias("new")), _GROUP_COLUMNS, "full"
    )
    change_kind = (
        when(isnull("old"), "inserted")
        .when(isnull("new"), "deleted")
        .otherwise("updated")
    )
    return joined.filter(~col("old").eqNullSafe(col("new"))).select(
        *_GROUP_COLUMNS,
        change_kind.alias("change_kind"),
        null_to_zero("old.breach_count").alias("old_breach_count"),
        "new.*",
    )


def apply_restatements(mart: DataFrame, restatements: DataFrame) -> DataFrame:
    """Apply the output of ``compute_restatements`` to the mart, leaving other rows unchanged."""
    upserts = restatements.filter(col("change_kind") != "deleted").select(*mart.columns)
    return mart.join(restatements, _GROUP_COLUMNS, "left_anti").unionByName(upserts)


def _build_mart_rows(stats: DataFrame) -> DataFrame:
    return with_ransomware_share(stats).select(
        *_GROUP_COLUMNS,
        "breach_count",
        "ransomware_count",
        "ransomware_share",
        rounded(col("p50")).alias("median_records"),
        (col("mega_count") / col("breach_count")).alias("mega_breach_rate"),
    )
