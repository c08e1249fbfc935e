"""Access to a folder containing stored tables and landed input as ``<name>.parquet``.

If the folder is also a warehouse, stored tables are read from the warehouse.
"""

from pyspark.sql import DataFrame, SparkSession

from breachlens.scratch import scratch_folder
from breachlens.settings import Settings
from breachlens.sources import inputs
from breachlens.sources.warehouse import Warehouse
from breachlens.tables import ENRICHED_CVES, RAW_BREACHES, RAW_CATALOG

STORED_TABLES = {
    "breach_events": RAW_BREACHES,
    "kev_entries": RAW_CATALOG,
    "cve_enriched": ENRICHED_CVES,
}

DATASET_COLUMNS = {
    **{name: table.columns for name, table in STORED_TABLES.items()},
    "portal_files": inputs.PORTAL_FILES,
    "portal_archive": inputs.PORTAL_ARCHIVE,
    "breach_loads": inputs.BREACH_LOADS,
    "kev_feeds": inputs.KEV_FEEDS,
    "nvd_responses": inputs.NVD_RESPONSES,
}


class Dataset:
    """Read-only access to the tables of ``DATASET_COLUMNS`` in one folder."""

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = Settings()
    ):
        self.spark = spark
        self.folder = str(folder)
        self.settings = settings
        self.warehouse = Warehouse(spark, self.folder, settings)

    def read(self, name: str) -> DataFrame:
        """Read a table as a batch DataFrame."""
        if self._is_in_warehouse(name):
            return self.warehouse.read(STORED_TABLES[name])
        return inputs.read_table(self.spark, self._path(name), DATASET_COLUMNS[name])

    def stream(self, name: str) -> DataFrame:
        """Read a landed input table as a file stream."""
        return inputs.stream_table(self.spark, self._path(name), DATASET_COLUMNS[name])

    def working_copy(self, *names: str) -> Warehouse:
        """Create a scratch warehouse with shallow clones of the named stored tables."""
        clone = Warehouse(
            self.spark, scratch_folder(self.spark, "warehouse"), self.settings
        )
        for name in names:
            if self._is_in_warehouse(name):
                clone.share(STORED_TABLES[name], self.warehouse)
            else:
                clone.attach(STORED_TABLES[name], self._path(name))
        return clone

    def _is_in_warehouse(self, name: str) -> bool:
        return name in STORED_TABLES and self.warehouse.exists(STORED_TABLES[name])

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
