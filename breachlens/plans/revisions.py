"""Version history (SCD Type 2) of each breach's date, industry, type and size."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, struct

from breachlens.operators.ordering import with_group_position, with_previous_state
from breachlens.plans.loads import LOAD_ORDER
from breachlens.scratch import materialize

# A change in one of these columns starts a new version.
VERSIONED_COLUMNS = ("event_date", "industry", "breach_type", "records_affected")


def build_initial_versions(raw_breaches: DataFrame) -> DataFrame:
    """Return each stored breach as version 1, marked as current."""
    return raw_breaches.select(
        "event_id",
        lit(1).alias("version_no"),
        *VERSIONED_COLUMNS,
        col("ingested_at").alias("valid_from"),
        lit(True).alias("is_current"),
    )


def build_version_history(existing_df: DataFrame, reports: DataFrame) -> DataFrame:
    """Build the history of each ID in ``reports``, starting from its stored first version, if any.

    ``reports`` must contain distinct, typed load rows. A row that differs from the previous one
    starts a new version, even if it reverts to older values. ``first_position`` is that row's
    position in load order.
    """
    changes = reports.select(
        "event_id",
        *VERSIONED_COLUMNS,
        col("ingested_at").alias("valid_from"),
        struct(*LOAD_ORDER).alias("first_position"),
        *LOAD_ORDER,
    )
    initial_versions = existing_df.select("event_id", *VERSIONED_COLUMNS, "valid_from")
    timeline = with_previous_state(
        changes, initial_versions, ["event_id"], LOAD_ORDER, VERSIONED_COLUMNS
    )
    is_new_version = ~col("previous").eqNullSafe(struct(*VERSIONED_COLUMNS))
    versions = materialize(timeline.filter(is_new_version).drop("previous"), "versions")
    return with_group_position(
        versions, ["event_id"], LOAD_ORDER, ["valid_from"]
    ).select(
        "event_id",
        col("position").cast("int").alias("version_no"),
        *VERSIONED_COLUMNS,
        "valid_from",
        col("next.valid_from").alias("valid_to"),
        isnull("next").alias("is_current"),
        "first_position",
    )
