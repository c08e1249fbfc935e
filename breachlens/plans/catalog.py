"""Parse exploited-vulnerability catalog feeds and detect added or changed entries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    max_by,
    min_by,
    posexplode_outer,
    size,
    struct,
    when,
)

from breachlens.functions.dates import DATE_FORMATS, lenient_date
from breachlens.functions.text import empty_to_null
from breachlens.operators.broadcasts import broadcast_if_small
from breachlens.operators.ordering import with_previous_state
from breachlens.scratch import materialize
from breachlens.sources.json_documents import parse_json_document
from breachlens.tables import RAW_CATALOG

# Maps each feed entry field to its catalog column.
ENTRY_FIELDS = {
    "cveID": "cve_id",
    "vendorProject": "vendor_project",
    "product": "product",
    "vulnerabilityName": "vulnerability_name",
    "dateAdded": "date_added",
    "shortDescription": "short_description",
    "requiredAction": "required_action",
    "dueDate": "due_date",
    "knownRansomwareCampaignUse": "known_ransomware_campaign_use",
    "notes": "notes",
}

FEED_ORDER = ("fetched_at", "feed_id")
ENTRY_ORDER = (*FEED_ORDER, "entry_no")

_ENTRY_SCHEMA = ", ".join(f"{name}: string" for name in ENTRY_FIELDS)
_FEED_SCHEMA = f"vulnerabilities: array<struct<{_ENTRY_SCHEMA}>>"


def flatten_feeds(
    feeds: DataFrame, date_formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Explode feeds into one typed row per entry.

    A feed with no entries yields one row with a null ``entry_no``. ``outcome`` indicates whether
    the feed was ``unreadable``, ``empty`` or ``loaded``.
    """
    entries = col("document.vulnerabilities")
    outcome = (
        when(isnull("document"), "unreadable")
        .when(size(entries) > 0, "loaded")
        .otherwise("empty")
    )
    exploded = parse_json_document(feeds, "body", _FEED_SCHEMA).select(
        *FEED_ORDER,
        "source_url",
        outcome.alias("outcome"),
        entries.alias("entries"),
    )
    exploded = exploded.select(
        "*", posexplode_outer("entries").alias("entry_no", "entry")
    )
    flattened = exploded.withColumns(
        {column: col("entry")[field] for field, column in ENTRY_FIELDS.items()}
    )
    return flattened.drop("entries", "entry").withColumns(
        {
            "cve_id": empty_to_null(col("cve_id")),
            "date_added": lenient_date(col("date_added"), date_formats),
            "due_date": lenient_date(col("due_date"), date_formats),
            "written_date_added": col("date_added"),
            "ingested_at": col("fetched_at"),
        }
    )


def get_all_entries(flattened: DataFrame) -> DataFrame:
    """Return all entry rows from the output of ``flatten_feeds``, valid or not."""
    return flattened.filter(isnotnull("entry_no"))


def get_accepted_entries(flattened: DataFrame) -> DataFrame:
    """Return entries that have a CVE id and a valid ``date_added``."""
    return flattened.filter(_has_key())


def get_rejected_entries(flattened: DataFrame) -> DataFrame:
    """Return entries that lack a CVE id or a valid ``date_added``."""
    return get_all_entries(flattened).filter(~_has_key())


def get_unreadable_feeds(flattened: DataFrame, feeds: DataFrame) -> DataFrame:
    """Return the raw feeds whose body is not a single well-formed JSON object."""
    unreadable_ids = flattened.filter(col("outcome") == "unreadable").select("feed_id")
    return feeds.join(broadcast_if_small(unreadable_ids), "feed_id", "left_semi")


def summarize_feeds(existing: DataFrame, feeds: DataFrame) -> DataFrame:
    """Return each feed's outcome and counts of entries, rejections, distinct keys and new keys."""
    key = list(RAW_CATALOG.key)
    # Materialize this small aggregate so that the JSON is parsed only once.
    entry_counts = materialize(
        flatten_feeds(feeds)
        .groupBy(*FEED_ORDER, "outcome", *key)
        .agg(count("entry_no").alias("entries")),
        "feed-keys",
    )
    feed_stats = entry_counts.groupBy("feed_id", "outcome").agg(
        F.sum("entries").alias("entry_count"),
        F.sum(when(_has_key(), 0).otherwise(col("entries"))).alias("rejected"),
        count_if(_has_key()).alias("key_count"),
    )
    new_key_counts = (
        get_accepted_entries(entry_counts)
        .groupBy(*key)
        .agg(min_by("feed_id", struct(*FEED_ORDER)).alias("feed_id"))
        .join(existing, key, "left_anti")
        .groupBy("feed_id")
        .agg(count("*").alias("new_keys"))
    )
    return feed_stats.join(new_key_counts, "feed_id", "left").fillna(0, ["new_keys"])


def detect_catalog_changes(existing: DataFrame, feeds: DataFrame) -> DataFrame:
    """Return the entries each feed added, and those whose due date or ransomware use it changed."""
    key = list(RAW_CATALOG.key)
    tracked_columns = ["due_date", "known_ransomware_campaign_use"]
    latest_entries = materialize(
        get_accepted_entries(flatten_feeds(feeds))
        .groupBy(*key, *FEED_ORDER)
        .agg(max_by(struct(*tracked_columns), "entry_no").alias("last"))
        .select(*key, *FEED_ORDER, "last.*"),
        "feed-entries",
    )
    history = with_previous_state(
        latest_entries,
        existing.select(*key, *tracked_columns),
        key,
        FEED_ORDER,
        tracked_columns,
    )
    has_changed = ~col("previous").eqNullSafe(struct(*tracked_columns))
    return history.filter(isnotnull("feed_id") & has_changed).select(
        "feed_id",
        *key,
        when(isnull("previous"), "added").otherwise("changed").alias("change_kind"),
        col("previous.due_date").alias("old_due_date"),
        col("due_date").alias("new_due_date"),
        col("previous.known_ransomware_campaign_use").alias("old_ransomware_use"),
        col("known_ransomware_campaign_use").alias("new_ransomware_use"),
    )


def _has_key() -> Column:
    return isnotnull("cve_id") & isnotnull("date_added")
