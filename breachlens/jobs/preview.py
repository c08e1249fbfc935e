"""Preview a settings change on a copy of the warehouse before applying it."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame

from breachlens.jobs.marts import REBUILT_TABLES
from breachlens.jobs.refresh import LandedInput, full_refresh
from breachlens.operators.differences import column_differences
from breachlens.scratch import scratch_folder
from breachlens.session import run_concurrently
from breachlens.settings import Settings
from breachlens.sources.warehouse import Warehouse
from breachlens.tables import ENRICHED_CVES, RAW_BREACHES, RAW_CATALOG


def preview_settings(
    source: Warehouse,
    landed: LandedInput,
    proposed: Settings,
    as_of: date,
    output_path: str,
) -> DataFrame:
    """Refresh with the current and the proposed settings, and diff the five rebuilt tables.

    Both refreshes start from shallow clones of the source tables, which are never modified. The
    result for the proposed settings is kept as a new warehouse at ``output_path``.
    """
    spark = source.spark
    old = Warehouse(spark, scratch_folder(spark, "present-settings"), source.settings)
    new = Warehouse(spark, output_path, proposed)
    for table in filter(source.exists, (RAW_BREACHES, RAW_CATALOG, ENRICHED_CVES)):
        old.share(table, source)
        new.share(table, source)
    run_concurrently(
        spark, (partial(full_refresh, clone, landed, as_of) for clone in (old, new))
    )
    diff_tasks = (
        partial(column_differences, old.read(t), new.read(t), t) for t in REBUILT_TABLES
    )
    return reduce(DataFrame.union, run_concurrently(spark, diff_tasks))
