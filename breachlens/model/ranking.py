"""Risk ranking of the most recent breaches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from breachlens.model.linear import LinearModel
from breachlens.operators.ordering import rank_top_rows

RECENT_EVENTS_LIMIT = 2_000
TOP_RISK_EVENTS_LIMIT = 25


def get_recent_events(
    training_set: DataFrame, limit: int = RECENT_EVENTS_LIMIT
) -> DataFrame:
    """Return the most recent breaches by event date, breaking ties by event ID."""
    return training_set.orderBy(desc("event_date"), "event_id").limit(limit)


def top_risk_events(
    model: LinearModel,
    training_set: DataFrame,
    candidate_limit: int = RECENT_EVENTS_LIMIT,
    limit: int = TOP_RISK_EVENTS_LIMIT,
) -> DataFrame:
    """Score recent breaches and rank them by high-impact probability, breaking ties by event ID."""
    scored = model.score(get_recent_events(training_set, candidate_limit)).select(
        "event_id",
        "event_date",
        "industry",
        "breach_type",
        "ransomware_flag",
        "target_high_impact",
        "p_high_impact",
    )
    return rank_top_rows(
        scored, [desc("p_high_impact"), "event_id"], limit, "risk_rank"
    )
