"""Streaming conversion of portal exports."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from breachlens.jobs.rejects import UNUSABLE_EXPORTS
from breachlens.plans import portal
from breachlens.session import run_concurrently
from breachlens.sources.csv_documents import CsvTexts
from breachlens.sources.warehouse import Warehouse
from breachlens.streaming.runner import start_stream
from breachlens.streaming.tables import CONVERTED_DISCLOSURES, EXPORT_LEDGER


def convert_exports(
    warehouse: Warehouse, portal_files: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append each export's converted rows and its ledger entry exactly once."""
    warehouse.create(CONVERTED_DISCLOSURES, EXPORT_LEDGER)

    def write_batch(batch_df: DataFrame) -> None:
        exports = CsvTexts(batch_df)
        disclosures_df, unusable_df = portal.parse_exports(
            exports, warehouse.settings.date_formats
        )
        dfs_by_table = {
            CONVERTED_DISCLOSURES: portal.convert_disclosures(disclosures_df),
            EXPORT_LEDGER: portal.export_ledger(exports, disclosures_df),
            UNUSABLE_EXPORTS: unusable_df,
        }
        append_tasks = (
            partial(warehouse.append, table, df) for table, df in dfs_by_table.items()
        )
        run_concurrently(warehouse.spark, append_tasks)

    return start_stream(
        warehouse, "portal_exports", portal_files, write_batch, interval
    )
