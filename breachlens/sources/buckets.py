"""Read and write Parquet folders bucketed by a table's key.

Spark stores bucketing metadata only in its catalog, so each folder is also registered as an
external table named after the folder.
"""

from pyspark.sql import DataFrame, SparkSession

from breachlens.filesystem import qualify_path
from breachlens.tables import Table, to_ddl


def write(rows: DataFrame, path: str, table: Table, bucket_count: int) -> None:
    """Write a new bucketed folder. Each task writes one sorted file per bucket it has rows for."""
    writer = (
        rows.write.format("parquet")
        .bucketBy(bucket_count, *table.key)
        .sortBy(*table.key)
    )
    writer.saveAsTable(
        _catalog_table_name(path), path=qualify_path(rows.sparkSession, path)
    )


def read(spark: SparkSession, path: str, table: Table, bucket_count: int) -> DataFrame:
    """Read a bucketed folder as a table that Spark can join on its key without shuffling it."""
    table_name = _catalog_table_name(path)
    key_columns = ", ".join(table.key)
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {table_name} ({to_ddl(table.stored_columns)}) USING parquet
        CLUSTERED BY ({key_columns}) SORTED BY ({key_columns}) INTO {bucket_count:d} BUCKETS LOCATION :path""",
        {"path": qualify_path(spark, path)},
    )
    return spark.table(table_name)


def _catalog_table_name(path: str) -> str:
    return "breachlens_" + path.rpartition("/")[2].replace("-", "_")
