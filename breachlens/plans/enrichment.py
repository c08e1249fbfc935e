"""Enrich catalog vulnerabilities with severity data from scoring service responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    get,
    isnotnull,
    isnull,
    lit,
    max_by,
    size,
    struct,
    when,
)

from breachlens.functions.dates import lenient_timestamp
from breachlens.functions.numbers import null_to_zero
from breachlens.functions.text import empty_to_null
from breachlens.operators.merging import upsert_rows
from breachlens.operators.ordering import with_group_position_by_block, rank_top_rows
from breachlens.sources.json_documents import parse_json_document
from breachlens.tables import ENRICHED_CVES

# Transient HTTP errors: rate limiting and server errors.
RETRYABLE_STATUSES = (429, 500, 502, 503, 504)
# Maximum number of CVE ids to request in a limited run.
WORKLIST_LIMIT = 2_000

RESPONSE_ORDER = ("fetched_at", "response_id")

_V3_METRICS_SCHEMA = """array<struct<
    cvssData: struct<baseScore: decimal(3,1), baseSeverity: string, attackVector: string>>>"""
_V2_METRICS_SCHEMA = """array<struct<
    baseSeverity: string,
    cvssData: struct<baseScore: decimal(3,1), baseSeverity: string, accessVector: string>>>"""
_RESPONSE_SCHEMA = f"""vulnerabilities: array<struct<cve: struct<
    published: string,
    lastModified: string,
    metrics: struct<
        cvssMetricV31: {_V3_METRICS_SCHEMA}, cvssMetricV30: {_V3_METRICS_SCHEMA}, cvssMetricV2: {_V2_METRICS_SCHEMA}>,
    weaknesses: array<struct<description: array<struct<value: string>>>>>>>"""


def get_catalog_ids(catalog: DataFrame, limit: int | None = None) -> DataFrame:
    """Return the catalog's distinct CVE ids, or the first ``limit`` in lexicographic order."""
    ids = catalog.select("cve_id").distinct()
    return ids if limit is None else ids.orderBy("cve_id").limit(limit)


def build_worklist(catalog: DataFrame, limit: int | None = WORKLIST_LIMIT) -> DataFrame:
    """Return the CVE ids to request, numbered in lexicographic order. ``None`` means no limit."""
    if limit is not None:
        return rank_top_rows(
            get_catalog_ids(catalog), ["cve_id"], limit, "list_position"
        )
    numbered = with_group_position_by_block(get_catalog_ids(catalog), [], ["cve_id"])
    return numbered.select(col("position").cast("int").alias("list_position"), "cve_id")


def read_responses(responses: DataFrame) -> DataFrame:
    """Parse each response body, replacing it with an ``outcome`` and severity columns.

    ``failed`` responses are retryable and ``skipped`` responses contain no data. The severity
    columns are only valid for ``ok`` responses. Malformed bodies never raise an error.
    """
    status = col("status")
    masked = responses.withColumn("body", when(status < 400, col("body")))
    entries = col("document.vulnerabilities")
    outcome = (
        when(status.isNull() | status.isin(*RETRYABLE_STATUSES), "failed")
        .when(status >= 400, "skipped")
        .when(isnull("document"), "failed")
        .when(size(entries) > 0, "ok")
        .otherwise("skipped")
    )
    parsed = parse_json_document(masked, "body", _RESPONSE_SCHEMA)
    with_cve = parsed.withColumns({"outcome": outcome, "cve": get(entries, 0)["cve"]})
    first_weakness = get(get("cve.weaknesses", 0)["description"], 0)
    flattened = with_cve.withColumns(
        {
            "published_date": lenient_timestamp(col("cve.published")),
            "last_modified": lenient_timestamp(col("cve.lastModified")),
            **_select_cvss_metrics(col("cve.metrics")),
            "cwe_id": first_weakness["value"],
        }
    )
    return flattened.drop("document", "cve")


def flatten_responses(responses: DataFrame) -> DataFrame:
    """Return the severity data of each ``ok`` response, deduplicating repeated deliveries."""
    columns = ["response_id", "cve_id", *ENRICHED_CVES.values, "cvss_version"]
    return read_responses(responses).filter(is_ok()).select(*columns).distinct()


def is_ok() -> Column:
    """Return whether a row from ``read_responses`` contains severity data."""
    return col("outcome") == "ok"


def aggregate_fetch_state(parsed_responses: DataFrame) -> DataFrame:
    """Aggregate the output of ``read_responses`` to one row per CVE id.

    Each row holds the response count; the timestamp, outcome and status of the latest response; the
    timestamp of the first ``ok`` response; and the timestamp and severity data of the latest ``ok``
    response. Row size does not grow with the number of retries.
    """
    order = struct(*RESPONSE_ORDER)
    fetch_metadata = struct(
        col("fetched_at").alias("last_fetched_at"),
        col("outcome").alias("last_outcome"),
        col("status").alias("last_status"),
    )
    severity_data = struct(col("fetched_at").alias("last_ok_at"), *ENRICHED_CVES.values)
    state = parsed_responses.groupBy("cve_id").agg(
        count("*").alias("response_count"),
        max_by(fetch_metadata, order).alias("last"),
        F.min(when(is_ok(), col("fetched_at"))).alias("first_ok_at"),
        max_by(severity_data, when(is_ok(), order)).alias("data"),
    )
    return state.select("cve_id", "response_count", "last.*", "first_ok_at", "data.*")


def join_fetch_state(ids: DataFrame, responses: DataFrame) -> DataFrame:
    """Left join distinct CVE ids to ``aggregate_fetch_state``. Ids with no response get nulls."""
    state = aggregate_fetch_state(read_responses(responses)).drop("response_count")
    return ids.join(state, "cve_id", "left")


def get_lookup_outcomes(lookups: DataFrame) -> DataFrame:
    """Return the latest fetch outcome per CVE id. Ids with no response count as ``failed``."""
    status_text = (
        when(isnull("last_outcome"), "no_response")
        .when(isnull("last_status"), "timeout")
        .otherwise(col("last_status").cast("string"))
    )
    outcome = coalesce("last_outcome", lit("failed"))
    return lookups.select(
        "cve_id", outcome.alias("outcome"), status_text.alias("status_text")
    )


def get_retryable_lookups(lookups: DataFrame) -> DataFrame:
    """Return the CVE ids to retry, with the status of their latest fetch."""
    return (
        get_lookup_outcomes(lookups).filter(col("outcome") == "failed").drop("outcome")
    )


def count_outcomes(lookups: DataFrame) -> DataFrame:
    """Count CVE ids by the outcome and status of their latest fetch."""
    grouped = get_lookup_outcomes(lookups).groupBy("outcome", "status_text")
    return grouped.agg(count("*").alias("cve_count"))


def build_enrichment_upserts(existing: DataFrame, lookups: DataFrame) -> DataFrame:
    """Build the enrichment row to upsert for each CVE id with an ``ok`` response."""
    updates = lookups.filter(isnotnull("last_ok_at")).withColumnRenamed(
        "first_ok_at", "updated_at"
    )
    return upsert_rows(existing, updates, ENRICHED_CVES, ["last_ok_at"])


def detect_score_changes(existing: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return existing CVEs whose score is raised, lowered, added or removed by the lookups."""
    old = col("old.cvss_base_score")
    new = col("new.cvss_base_score")
    change_kind = (
        when(old.isNull(), "scored")
        .when(new.isNull(), "unscored")
        .when(new > old, "raised")
        .otherwise("lowered")
    )
    joined = existing.alias("old").join(
        lookups.filter(isnotnull("last_ok_at")).alias("new"), "cve_id"
    )
    return joined.filter(~old.eqNullSafe(new)).select(
        "cve_id",
        change_kind.alias("change_kind"),
        old.alias("old_score"),
        new.alias("new_score"),
        col("old.cvss_severity").alias("old_severity"),
        col("new.cvss_severity").alias("new_severity"),
    )


def get_enrichment_backlog(
    catalog: DataFrame, existing: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return catalog CVE ids still unscored after applying the responses, with the reason."""
    catalog_cves = catalog.groupBy("cve_id").agg(
        F.max("date_added").alias("date_added")
    )
    prior_state = existing.select(
        "cve_id", isnotnull("cvss_base_score").alias("was_scored")
    )
    attempts = responses.groupBy("cve_id").agg(
        count_distinct("response_id").alias("attempts")
    )
    has_ok_fetch = isnotnull("last_ok_at")
    is_scored = when(has_ok_fetch, isnotnull("cvss_base_score")).otherwise(
        col("was_scored")
    )
    reason = coalesce(
        when(is_scored.isNotNull(), "unscored"), "last_outcome", lit("never_requested")
    )
    return (
        join_fetch_state(catalog_cves, responses)
        .join(prior_state, "cve_id", "left")
        .filter(~is_scored.eqNullSafe(True))
        .join(attempts, "cve_id", "left")
        .select(
            "cve_id",
            "date_added",
            reason.alias("reason"),
            null_to_zero("attempts").alias("response_count"),
            "last_fetched_at",
        )
    )


def _select_cvss_metrics(metrics: Column) -> dict[str, Column]:
    """Select the score, severity and attack vector, all from the newest available CVSS version.

    Also falls back to v2 when the v3 entry has no score.
    """
    v31, v30, v2 = (
        metrics[name] for name in ("cvssMetricV31", "cvssMetricV30", "cvssMetricV2")
    )
    v3_data = get(when(size(v31) > 0, v31).otherwise(v30), 0)["cvssData"]
    v2_entry = get(v2, 0)
    v2_data = v2_entry["cvssData"]
    candidates = {
        "cvss_base_score": (v3_data["baseScore"], v2_data["baseScore"]),
        "cvss_severity": (
            v3_data["baseSeverity"],
            coalesce(empty_to_null(v2_entry["baseSeverity"]), v2_data["baseSeverity"]),
        ),
        "attack_vector": (v3_data["attackVector"], v2_data["accessVector"]),
        "cvss_version": (
            when(size(v31) > 0, "3.1").when(size(v30) > 0, "3.0"),
            lit("2.0"),
        ),
    }
    use_v2 = v3_data["baseScore"].isNull() & (size(v2) > 0)
    return {
        name: when(use_v2, v2_value).otherwise(v3_value)
        for name, (v3_value, v2_value) in candidates.items()
    }
