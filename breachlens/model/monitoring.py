"""Performance monitoring of a saved model on breaches ingested after training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnotnull,
    max_by,
    min_by,
    struct,
    trunc,
    when,
)

from breachlens.functions.dates import utc_day
from breachlens.functions.risk import is_mega_breach
from breachlens.model.linear import LinearModel
from breachlens.model.metrics import compute_metrics
from breachlens.operators.merging import filter_by_batch_keys
from breachlens.plans.loads import LOAD_ORDER
from breachlens.plans.pressure import with_pressure
from breachlens.plans.staging import clean_breaches
from breachlens.scratch import materialize


def compute_weekly_quality(
    model: LinearModel, reports: DataFrame, stored: DataFrame, pressure: DataFrame
) -> DataFrame:
    """Compute model metrics per ingestion week for reported breaches that aren't stored yet.

    Each breach is scored on its first report with an event date, because that is when an alert
    would be raised. Its label comes from the size in its latest report. ``unseen_count`` is the
    number of breaches with an industry or breach type that the model has no weight for.
    """
    position = struct(*LOAD_ORDER)
    report = struct(
        "ingested_at", "event_date", "industry", "breach_type", "records_affected"
    )
    breaches = reports.groupBy("event_id").agg(
        min_by(report, when(isnotnull("event_date"), position)).alias("first"),
        is_mega_breach(max_by("records_affected", position)).cast("int").alias("label"),
    )
    breaches = materialize(
        breaches.select("event_id", "first.*", "label"), "first-reports"
    )
    new_breaches = breaches.join(
        filter_by_batch_keys(stored, breaches, ["event_id"]), "event_id", "left_anti"
    )
    slot = model.encoding.slot
    is_unseen = slot("industry").isNull() | slot("breach_type").isNull()
    counts = {
        "unseen_count": count_if(is_unseen),
        "first_positives": count_if("mega_breach"),
    }
    week_start = trunc(utc_day(col("ingested_at")), "week").alias("week_start")
    score_counts = (
        model.score(with_pressure(clean_breaches(new_breaches), pressure))
        .groupBy(week_start, "label", "p_high_impact")
        .agg(
            F.count("*").alias("row_count"),
            *(count.alias(n) for n, count in counts.items()),
        )
    )
    score_counts = materialize(score_counts, "weekly-cells")
    probability = col("p_high_impact")
    squared_error = (probability - col("label")) ** 2
    weekly_metrics = compute_metrics(
        score_counts,
        ["week_start"],
        mean_probability=probability,
        brier_score=squared_error,
    )
    totals = score_counts.groupBy("week_start").agg(
        *(F.sum(name).alias(name) for name in counts)
    )
    return weekly_metrics.join(totals, "week_start").select(
        "week_start",
        col("test_rows").alias("scored_count"),
        *counts,
        col("positives").alias("final_positives"),
        "mean_probability",
        "brier_score",
        "auc",
    )
