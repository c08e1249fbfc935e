"""Record linkage for reports of the same incident, organization name variants and related CVEs.

To avoid comparing all pairs, each plan builds a sparse edge set that has the same connected
components as the full match graph.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode,
    length,
    lit,
    min_by,
    regexp_extract_all,
    struct,
    unix_date,
)

from breachlens.functions.text import letters_and_digits
from breachlens.operators.components import (
    connected_components,
    build_proximity_edges,
    with_component_aggregates,
)
from breachlens.operators.skew import Salting
from breachlens.operators.typos import build_typo_edges
from breachlens.plans.organizations import filter_named_breaches
from breachlens.scratch import materialize

# Maximum gap in days for linking two reports with the same organization and breach size.
SAME_INCIDENT_DAYS = 7
# Shorter names that differ by one character are more likely distinct organizations than typos.
MIN_TYPO_LENGTH = 8
# Matches CVE references in the notes of a catalog listing.
CVE_ID_PATTERN = r"CVE-[0-9]{4}-[0-9]+"


def cluster_incidents(cleaned_df: DataFrame) -> DataFrame:
    """Return each report with its incident's ID, report count and earliest date.

    Reports that name an organization are linked if they share a notice URL, or have the same
    organization and positive breach size within a week. Each connected component is one incident.
    """
    aggregates = {
        "incident_id": (F.min, col("event_id")),
        "report_count": (F.sum, lit(1)),
        "first_date": (F.min, col("event_date")),
    }
    reports = cleaned_df.select("event_id", "event_date")
    clustered = with_component_aggregates(
        reports, "event_id", _build_incident_edges(cleaned_df), aggregates
    )
    return clustered.select("event_id", *aggregates)


def get_first_reports(cleaned_df: DataFrame) -> DataFrame:
    """Return the earliest report per incident (see ``cluster_incidents``), breaking ties by ID."""
    components = connected_components(
        _build_incident_edges(cleaned_df)
    ).withColumnRenamed("node", "event_id")
    first_reports = (
        cleaned_df.join(components, "event_id")
        .groupBy("component")
        .agg(min_by("event_id", struct("event_date", "event_id")).alias("event_id"))
    )
    duplicates = materialize(
        components.join(first_reports, "event_id", "left_anti"), "repeated-reports"
    )
    return cleaned_df.join(duplicates, "event_id", "left_anti")


def resolve_organization_aliases(
    raw_breaches: DataFrame, archive: DataFrame
) -> DataFrame:
    """Map each normalized name to the most frequent spelling among its transitive typo matches."""
    names = raw_breaches.select("organization").union(
        archive.select("name_of_covered_entity")
    )
    name_counts = materialize(
        names.groupBy("organization")
        .count()
        .groupBy(letters_and_digits(col("organization")).alias("name_key"))
        .agg(F.sum("count").alias("mention_count")),
        "spellings",
    ).filter(col("name_key") != "")
    edges = build_typo_edges(
        name_counts.filter(length("name_key") >= MIN_TYPO_LENGTH), "name_key"
    )
    aggregates = {
        "main": (F.min, struct((-col("mention_count")).alias("rarity"), "name_key")),
        "alias_count": (F.sum, lit(1)),
    }
    return with_component_aggregates(name_counts, "name_key", edges, aggregates).select(
        "name_key",
        "mention_count",
        col("main.name_key").alias("main_key"),
        "alias_count",
    )


def group_related_cves(staged_catalog: DataFrame) -> DataFrame:
    """Assign each CVE to a connected component based on cross-references in the catalog notes."""
    mentions = array_distinct(regexp_extract_all("notes", lit(CVE_ID_PATTERN), 0))
    uses_ransomware = col("known_ransomware_campaign_use")
    listings = materialize(
        staged_catalog.select("cve_id", uses_ransomware, mentions.alias("mentions")),
        "mentions",
    )
    candidate_edges = listings.select(
        col("cve_id").alias("a"), explode("mentions").alias("b")
    )
    catalog_ids = listings.select(col("cve_id").alias("b"))
    edges = Salting.measure(candidate_edges, ["b"]).join(
        candidate_edges, catalog_ids, spread_by="a"
    )
    aggregates = {
        "group_id": (F.min, col("cve_id")),
        "group_size": (F.sum, lit(1)),
        "group_ransomware": (F.max, uses_ransomware),
    }
    return with_component_aggregates(listings, "cve_id", edges, aggregates).select(
        "cve_id", *aggregates
    )


def _build_incident_edges(cleaned_df: DataFrame) -> DataFrame:
    named_breaches = filter_named_breaches(cleaned_df)
    url_edges = build_proximity_edges(
        named_breaches.filter(col("source_url") != ""), "event_id", ["source_url"]
    )
    size_edges = build_proximity_edges(
        named_breaches.filter(col("records_affected") > 0),
        "event_id",
        ["records_affected", "organization_key"],
        unix_date("event_date"),
        SAME_INCIDENT_DAYS,
    )
    return url_edges.union(size_edges)
