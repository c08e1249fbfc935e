"""Staging tables: raw rows cleaned, flagged and deduplicated to one per breach or vulnerability."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from breachlens.functions.risk import (
    TRUTHY_VALUES,
    is_mega_breach,
    is_ransomware,
    is_yes,
)
from breachlens.functions.text import null_to_unknown
from breachlens.operators.merging import get_latest_per_key
from breachlens.tables import STAGED_BREACHES, STAGED_CATALOG


def clean_breaches(raw_breaches: DataFrame) -> DataFrame:
    """Drop undated breaches, fill null categories, and add the ransomware and mega-breach flags."""
    return raw_breaches.filter(isnotnull("event_date")).withColumns(
        {
            "industry": null_to_unknown(col("industry")),
            "breach_type": null_to_unknown(col("breach_type")),
            "ransomware_flag": is_ransomware(col("breach_type")),
            "mega_breach": is_mega_breach(col("records_affected")),
        }
    )


def stage_breaches(raw_breaches: DataFrame) -> DataFrame:
    """Apply ``clean_breaches`` and select only the columns used to build the marts."""
    return clean_breaches(raw_breaches).select("event_id", *STAGED_BREACHES.values)


def stage_catalog(
    raw_catalog: DataFrame, truthy_values: Sequence[str] = TRUTHY_VALUES
) -> DataFrame:
    """Return the latest listing for each CVE, with its ransomware use parsed as a boolean.

    Add ``known`` to ``truthy_values`` for a catalog that uses ``Known`` and ``Unknown``.
    """
    ransomware_col = "known_ransomware_campaign_use"
    latest = get_latest_per_key(raw_catalog, ["cve_id"], ["date_added"])
    return latest.withColumn(
        ransomware_col, is_yes(col(ransomware_col), truthy_values)
    ).select("cve_id", *STAGED_CATALOG.values)
