"""Distribution of breaches, ransomware and mega breaches by industry and other dimensions.

Industry, breach type and region have low cardinality regardless of the number of breaches, so
shares and ranks are computed over their aggregated totals.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, grouping_id, rank, try_divide, year

from breachlens.functions.numbers import null_to_zero, widen_to_decimal
from breachlens.functions.text import null_to_unknown
from breachlens.plans.industry import breach_count_aggregates

FACTORS = ("industry", "breach_type", "location", "ransomware_flag")
# Placeholder values for rolled-up dimensions in the cube's subtotal rows.
SUBTOTAL_PLACEHOLDERS = {"event_year": 0, "industry": "ALL", "breach_type": "ALL"}

_TOTAL_COLUMNS = ("breach_count", "ransomware_count", "mega_count", "records_total")


def sector_ranking(staged_df: DataFrame) -> DataFrame:
    """Return each industry's all-time totals and its ranks by breach and ransomware count."""
    breach_count = col("breach_count")
    return _aggregate_totals(staged_df, "industry").select(
        "industry",
        breach_count,
        (breach_count / F.sum(breach_count).over(Window.partitionBy())).alias(
            "breach_share"
        ),
        "ransomware_count",
        (col("ransomware_count") / breach_count).alias("ransomware_share"),
        "mega_count",
        _records_total(),
        rank().over(Window.orderBy(breach_count.desc())).alias("breach_rank"),
        rank().over(Window.orderBy(desc("ransomware_count"))).alias("ransomware_rank"),
    )


def compute_mega_breach_lift(staged_df: DataFrame) -> DataFrame:
    """Compute the mega-breach rate for each factor value and its lift over the overall rate."""
    string_factors = {
        factor: null_to_unknown(col(factor).cast("string")) for factor in FACTORS
    }
    count_cols = ["breach_count", "mega_count"]
    value_counts = (
        _aggregate_totals(staged_df, *FACTORS)
        .withColumns(string_factors)
        .unpivot(count_cols, list(FACTORS), "factor", "factor_value")
        .groupBy("factor", "factor_value")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )
    # Each factor's values cover all breaches, so summing within a factor gives the overall totals.
    factor_window = Window.partitionBy("factor")
    overall_rate = F.sum("mega_count").over(factor_window) / F.sum("breach_count").over(
        factor_window
    )
    rate = col("mega_count") / col("breach_count")
    return value_counts.withColumns(
        {"mega_rate": rate, "lift": try_divide(rate, overall_rate)}
    )


def build_summary_cube(staged_df: DataFrame) -> DataFrame:
    """Aggregate totals by year, industry and breach type, including all subtotals.

    ``summed_over`` is a bitmask of rolled-up dimensions: 4 for year, 2 for industry, 1 for type.
    """
    base_totals = _aggregate_totals(
        staged_df.withColumn("event_year", year("event_date")), *SUBTOTAL_PLACEHOLDERS
    )
    cube = base_totals.cube(*SUBTOTAL_PLACEHOLDERS).agg(
        grouping_id().cast("int").alias("summed_over"),
        *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS),
    )
    return cube.fillna(SUBTOTAL_PLACEHOLDERS).select(
        "summed_over", *SUBTOTAL_PLACEHOLDERS, *_TOTAL_COLUMNS[:-1], _records_total()
    )


def _aggregate_totals(staged_df: DataFrame, *group_cols: str) -> DataFrame:
    return staged_df.groupBy(*group_cols).agg(
        *(expr.alias(name) for name, expr in breach_count_aggregates().items()),
        F.sum(widen_to_decimal(col("records_affected"))).alias("records_total"),
    )


def _records_total() -> Column:
    """Cast ``records_total`` to bigint, returning 0 if all sizes are null and null on overflow."""
    return null_to_zero("records_total").try_cast("bigint").alias("records_total")
