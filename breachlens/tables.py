"""Warehouse table definitions: schemas, primary keys, required columns and defaults."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, current_timestamp, lit

Columns = Mapping[str, str]


def to_ddl(columns: Columns) -> str:
    """Format column names and types as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True, eq=False)
class Table:
    """A warehouse table definition.

    Attributes:
        name: Qualified name in the form ``layer.table``.
        columns: Column names and Spark types, in schema order.
        key: Primary key columns, which are non-nullable.
        required: Additional non-nullable columns.
        defaults: Default values for columns that a writer omits.
        stamp: Timestamp column recording when a row was first inserted; defaults to the write time.
        position: Spark type of a row's source position, for writers that track their progress.
            If set, the first and last source positions of each key can be stored with its row.
        remembered: Columns whose original, pre-streaming values are also stored.
    """

    name: str
    columns: Columns
    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    defaults: Mapping[str, object] = field(default_factory=dict)
    stamp: str | None = None
    position: str | None = None
    remembered: tuple[str, ...] = ()

    @property
    def values(self) -> list[str]:
        """The columns that an upsert overwrites."""
        return [name for name in self.columns if name not in (*self.key, self.stamp)]

    @property
    def never_null(self) -> list[str]:
        """The non-nullable columns: the primary key, required columns and insert timestamp."""
        return [
            name
            for name in self.columns
            if name in (*self.key, *self.required, self.stamp)
        ]

    @property
    def stored_columns(self) -> Columns:
        """The storage schema: declared columns plus any position and ``original_`` columns."""
        position_columns = ("first_position", "last_position") if self.position else ()
        original_columns = {
            f"original_{name}": self.columns[name] for name in self.remembered
        }
        return {
            **self.columns,
            **dict.fromkeys(position_columns, self.position),
            **original_columns,
        }

    def conform(self, df: DataFrame, *extra_columns: Column) -> DataFrame:
        """Cast ``df`` to the storage schema, filling missing columns with their default or null."""
        input_columns = set(df.columns)

        def resolve_column(name: str) -> Column:
            if name in input_columns:
                return col(name)
            return (
                current_timestamp()
                if name == self.stamp
                else lit(self.defaults.get(name))
            )

        typed_columns = (
            resolve_column(name).cast(data_type).alias(name)
            for name, data_type in self.stored_columns.items()
        )
        return df.select(*typed_columns, *extra_columns)


RAW_BREACHES = Table(
    "raw.breach_events",
    {
        "event_id": "string",
        "event_date": "date",
        "organization": "string",
        "industry": "string",
        "breach_type": "string",
        "records_affected": "bigint",
        "location": "string",
        "description": "string",
        "source_url": "string",
        "ingested_at": "timestamp",
    },
    key=("event_id",),
    stamp="ingested_at",
    position="struct<load_id: bigint, line_no: bigint>",
    remembered=("records_affected",),
)

RAW_CATALOG = Table(
    "raw.kev_cves",
    {
        "cve_id": "string",
        "vendor_project": "string",
        "product": "string",
        "vulnerability_name": "string",
        "date_added": "date",
        "short_description": "string",
        "required_action": "string",
        "due_date": "date",
        "known_ransomware_campaign_use": "string",
        "notes": "string",
        "source_url": "string",
        "ingested_at": "timestamp",
    },
    key=("cve_id", "date_added"),
    stamp="ingested_at",
    position="struct<fetched_at: timestamp, feed_id: bigint, entry_no: int>",
)

STAGED_BREACHES = Table(
    "staging.breach_events",
    {
        "event_id": "string",
        "event_date": "date",
        "industry": "string",
        "breach_type": "string",
        "records_affected": "bigint",
        "location": "string",
        "ransomware_flag": "boolean",
        "mega_breach": "boolean",
        "source_url": "string",
        "updated_at": "timestamp",
    },
    key=("event_id",),
    required=("event_date", "ransomware_flag", "mega_breach"),
    defaults={"ransomware_flag": False, "mega_breach": False},
    stamp="updated_at",
)

STAGED_CATALOG = Table(
    "staging.kev_cves",
    {
        "cve_id": "string",
        "vendor_project": "string",
        "product": "string",
        "vulnerability_name": "string",
        "date_added": "date",
        "due_date": "date",
        "known_ransomware_campaign_use": "boolean",
        "notes": "string",
        "source_url": "string",
        "updated_at": "timestamp",
    },
    key=("cve_id",),
    stamp="updated_at",
)

ENRICHED_CVES = Table(
    "staging.cve_enriched",
    {
        "cve_id": "string",
        "published_date": "timestamp",
        "last_modified": "timestamp",
        "cvss_base_score": "decimal(3,1)",
        "cvss_severity": "string",
        "attack_vector": "string",
        "cwe_id": "string",
        "updated_at": "timestamp",
    },
    key=("cve_id",),
    stamp="updated_at",
)

INDUSTRY_MART = Table(
    "mart.industry_time_metrics",
    {
        "period_start": "date",
        "industry": "string",
        "breach_count": "bigint",
        "ransomware_count": "bigint",
        "ransomware_share": "double",
        "median_records": "bigint",
        "mega_breach_rate": "double",
    },
    key=("period_start", "industry"),
    required=(
        "breach_count",
        "ransomware_count",
        "ransomware_share",
        "mega_breach_rate",
    ),
)

# Breach counts by month, industry and size, used to recompute industry mart rows.
SIZE_COUNTS = Table(
    "staging.breach_size_counts",
    {
        "period_start": "date",
        "industry": "string",
        "has_size": "boolean",
        "size": "bigint",
        "breach_count": "bigint",
        "ransomware_count": "bigint",
    },
    key=("period_start", "industry", "has_size", "size"),
)

PRESSURE_MART = Table(
    "mart.kev_pressure",
    {
        "period_start": "date",
        "kev_added_count": "bigint",
        "kev_added_30d": "bigint",
        "avg_cvss_recent": "double",
    },
    key=("period_start",),
    required=("kev_added_count", "kev_added_30d"),
)

TRAINING_MART = Table(
    "mart.model_training_set",
    {
        "event_id": "string",
        "event_date": "date",
        "industry": "string",
        "breach_type": "string",
        "ransomware_flag": "boolean",
        "kev_added_30d": "bigint",
        "kev_added_90d": "bigint",
        "avg_cvss_recent": "double",
        "target_high_impact": "boolean",
    },
    key=("event_id",),
    required=(
        "event_date",
        "ransomware_flag",
        "kev_added_30d",
        "kev_added_90d",
        "target_high_impact",
    ),
)

CORE_TABLES = (
    RAW_BREACHES,
    RAW_CATALOG,
    STAGED_CATALOG,
    STAGED_BREACHES,
    ENRICHED_CVES,
    INDUSTRY_MART,
    PRESSURE_MART,
    TRAINING_MART,
)
