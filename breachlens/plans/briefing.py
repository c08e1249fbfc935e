"""Executive briefing: each industry's trailing twelve months compared with the prior twelve."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from breachlens.functions.numbers import null_to_zero
from breachlens.operators.series import months_before


def compute_year_over_year(
    industry_mart: DataFrame, pressure_mart: DataFrame, scored: DataFrame, as_of: date
) -> DataFrame:
    """Return yearly counts and expected mega breaches per industry with a breach in either year.

    The current year runs through the end of the as-of month. ``scored`` is the scored training
    mart. Catalog addition counts are global, so they repeat in every row.
    """
    prior_start, current_start, end = (
        months_before(as_of, months) for months in (23, 11, -1)
    )

    def filter_to_comparison_years(mart: DataFrame, date_column: str) -> DataFrame:
        recent = mart.filter(
            (col(date_column) >= prior_start) & (col(date_column) < end)
        )
        return recent.withColumn("is_current", col(date_column) >= current_start)

    def sum_by_year(name: str) -> list[Column]:
        filters = {name: col("is_current"), f"prior_{name}": ~col("is_current")}
        return [
            null_to_zero(F.sum(when(cond, col(name)))).alias(n)
            for n, cond in filters.items()
        ]

    breaches = filter_to_comparison_years(scored, "event_date").select(
        "industry",
        "is_current",
        col("target_high_impact").cast("bigint").alias("mega_count"),
        col("p_high_impact").alias("expected_mega_count"),
    )
    monthly_metrics = filter_to_comparison_years(industry_mart, "period_start")
    pressure = filter_to_comparison_years(pressure_mart, "period_start")
    additions = pressure.agg(*sum_by_year("kev_added_count")).first()
    return (
        monthly_metrics.unionByName(breaches, allowMissingColumns=True)
        .groupBy("industry")
        .agg(
            *sum_by_year("breach_count"),
            *sum_by_year("ransomware_count"),
            *sum_by_year("mega_count"),
            sum_by_year("expected_mega_count")[0],
        )
        .withColumns(
            {name: lit(n).cast("bigint") for name, n in additions.asDict().items()}
        )
    )
