"""Plain Parquet tables with atomic commits, so an interrupted job never leaves a partial table.

A batch job writes a new snapshot, validates it, and then publishes a small pointer to its folder.
Reading a snapshot is a plain scan. A stream can't rewrite a large table in every micro-batch, so it
appends changed rows to separate folders, which the next batch write merges in. Nothing is
overwritten or deleted. Each table supports one writer at a time.
"""

import dataclasses
import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from breachlens import filesystem
from breachlens.operators.constraints import enforce_constraints
from breachlens.operators.merging import (
    get_latest_per_key,
    filter_by_batch_keys,
    apply_upserts,
)
from breachlens.scratch import materialize
from breachlens.settings import Settings
from breachlens.sources import buckets
from breachlens.tables import Table, to_ddl

log = logging.getLogger(__name__)

_BATCH = "_batch"
_COMPRESSION = "zstd"


@dataclass(frozen=True)
class _SnapshotPointer:
    """The location and metadata of a table snapshot.

    Attributes:
        number: The version number, incremented on each publish.
        folder: A subfolder of the table's folder, or the full path of shared files. None if empty.
        buckets: The number of buckets, if the folder is bucketed by the table's key.
        shared_changes: For a shallow clone, the change folders inherited from the source table.
        basis: The ``state`` of the upstream table, if the writer provided it.
    """

    number: int = 0
    folder: str | None = None
    buckets: int | None = None
    shared_changes: list[str] = field(default_factory=list)
    basis: str | None = None


class Warehouse:
    """The tables under one storage root, each in ``<root>/<layer>/<table>``."""

    def __init__(self, spark: SparkSession, root: str, settings: Settings = Settings()):
        self.spark = spark
        self.root = root.rstrip("/")
        self.settings = settings

    def exists(self, table: Table) -> bool:
        """Return whether the table has been created or written."""
        return self._pointer(table).number > 0

    def create(self, *tables: Table) -> None:
        """Create an empty table for each of the given tables that doesn't exist."""
        for table in tables:
            if not self.exists(table):
                self._publish(table, _SnapshotPointer(1))

    def attach(self, table: Table, path: str) -> None:
        """Create a table over immutable Parquet files that already satisfy its constraints."""
        filesystem.require_input(self.spark, path)
        self._start(
            table, _SnapshotPointer(1, filesystem.qualify_path(self.spark, path))
        )

    def share(self, table: Table, source: "Warehouse") -> None:
        """Shallow-clone a table from another warehouse without copying any data."""
        pointer = source._existing_pointer(table)
        folder = pointer.folder and source._path(table, pointer.folder)
        self._start(
            table,
            _SnapshotPointer(
                1, folder, pointer.buckets, source._changes(table, pointer)
            ),
        )

    def read(
        self, table: Table, with_positions: bool = False, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the table's current contents. Later writes don't affect the returned DataFrame.

        If ``keys`` is given, with a subset of the key columns, only matching rows are returned.
        """
        pointer = self._existing_pointer(table)
        df = self._published_rows(table, pointer)
        if keys is not None:
            df = filter_by_batch_keys(
                df, keys, keys.columns, _count_rows_for_join(pointer, keys)
            )
        if change_folders := self._changes(table, pointer):
            changes = self._appended_rows(table, change_folders)
            count = _count_rows_for_join(pointer, changes) if keys is None else 0
            changes = (
                changes
                if keys is None
                else filter_by_batch_keys(changes, keys, keys.columns)
            )
            df = apply_upserts(
                df,
                _deduplicate_appended(table, changes, len(change_folders)),
                table.key,
                count,
            )
        return df.select(*(table.stored_columns if with_positions else table.columns))

    def replace(self, table: Table, df: DataFrame, basis: str | None = None) -> int:
        """Replace the table's contents with ``df`` and return the row count."""
        name = filesystem.generate_unique_name("rows")
        count = self._write_checked(table, table.conform(df), self._path(table, name))
        self._publish(
            table, _SnapshotPointer(self._pointer(table).number + 1, name, basis=basis)
        )
        log.info("%s now holds %d rows", table.name, count)
        return count

    def upsert(self, table: Table, df: DataFrame) -> int:
        """Upsert ``df`` by key, rewriting the table, and return the number of upserted rows.

        Only incoming rows are validated. A bucketed table is merged without being shuffled; for
        other tables, little more than the replaced rows is shuffled.
        """
        pointer = self._pointer(table)
        change_folders = self._changes(table, pointer)
        if not (pointer.folder or change_folders):
            return self.replace(table, df)
        df = materialize(table.conform(df), "upserted")
        if count := enforce_constraints(df, table):
            changes, change_count = df, count
            if change_folders:
                appended = self._appended_rows(table, change_folders)
                changes = apply_upserts(
                    _deduplicate_appended(table, appended, len(change_folders)),
                    df,
                    table.key,
                    count,
                )
                change_count += appended.count()
            if pointer.buckets:
                changes = changes.repartition(pointer.buckets, *table.key)
                change_count = 0
            merged = apply_upserts(
                self._published_rows(table, pointer), changes, table.key, change_count
            )
            self._rewrite(table, merged, pointer.buckets, is_in_buckets=True)
        return count

    def append(self, table: Table, df: DataFrame) -> int:
        """Append a micro-batch as merge-on-read upserts and return its row count.

        The table isn't rewritten, and retrying a batch is idempotent.
        """
        self.create(table)
        pointer = self._pointer(table)
        batch_number = len(self._changes(table, pointer))
        folder = self._path(table, f"changes-{pointer.number}")
        with filesystem.passing_folder(self.spark, folder, "draft") as staging_path:
            batch_df = table.conform(df, lit(batch_number).alias(_BATCH))
            if count := self._write_checked(table, batch_df, staging_path):
                filesystem.rename(
                    self.spark, staging_path, f"{folder}/batch-{batch_number:08d}"
                )
        return count

    def compact(self, table: Table, bucket_count: int | None = None) -> int:
        """Compact the snapshot and appended changes into one folder and return the row count.

        If ``bucket_count`` is set, the table is bucketed by key and upserts preserve the bucketing.
        """
        bucket_count = bucket_count or self._pointer(table).buckets
        self._rewrite(table, self.read(table, with_positions=True), bucket_count)
        return self.read(table).count()

    def state(self, table: Table) -> str:
        """Return a version token for the table's contents that changes with every write."""
        pointer = self._existing_pointer(table)
        return f"{pointer.folder}+{len(self._changes(table, pointer))}"

    def basis(self, table: Table) -> str | None:
        """Return the upstream state passed to ``replace``, or None if this table changed since."""
        pointer = self._pointer(table)
        return None if self._changes(table, pointer) else pointer.basis

    def unused_folders(self, table: Table) -> list[str]:
        """List folders from old versions and failed writes, deletable once no job is running."""
        pointer = self._pointer(table)
        names = set(filesystem.list_names(self.spark, self._folder(table)))
        data_folders = {
            name for name in names if name.startswith(("rows-", "changes-"))
        }
        unused = sorted(data_folders - {pointer.folder, f"changes-{pointer.number}"})
        return [self._path(table, name) for name in unused]

    def _folder(self, table: Table) -> str:
        return f"{self.root}/{table.name.replace('.', '/')}"

    def _path(self, table: Table, name: str) -> str:
        path = name if "/" in name else f"{self._folder(table)}/{name}"
        return filesystem.qualify_path(self.spark, path)

    def _pointer(self, table: Table) -> _SnapshotPointer:
        _, record = filesystem.read_latest_version(self.spark, self._folder(table))
        return _SnapshotPointer(**record or {})

    def _existing_pointer(self, table: Table) -> _SnapshotPointer:
        pointer = self._pointer(table)
        if pointer.number == 0:
            raise FileNotFoundError(f"Table {table.name} does not exist in {self.root}")
        return pointer

    def _start(self, table: Table, pointer: _SnapshotPointer) -> None:
        if self.exists(table):
            raise FileExistsError(f"Table {table.name} already exists in {self.root}")
        self._publish(table, pointer)

    def _publish(self, table: Table, pointer: _SnapshotPointer) -> None:
        record = dataclasses.asdict(pointer)
        filesystem.publish_version(
            self.spark, self._folder(table), pointer.number, record
        )

    def _published_rows(self, table: Table, pointer: _SnapshotPointer) -> DataFrame:
        if not pointer.folder:
            return table.conform(self.spark.range(0).filter(lit(False)))
        path = self._path(table, pointer.folder)
        if pointer.buckets:
            return buckets.read(self.spark, path, table, pointer.buckets)
        return self.spark.read.schema(to_ddl(table.stored_columns)).parquet(path)

    def _changes(self, table: Table, pointer: _SnapshotPointer) -> list[str]:
        folder = self._path(table, f"changes-{pointer.number}")
        names = filesystem.list_names(self.spark, folder)
        return pointer.shared_changes + [
            f"{folder}/{n}" for n in names if n.startswith("batch-")
        ]

    def _appended_rows(self, table: Table, change_folders: list[str]) -> DataFrame:
        schema = to_ddl({**table.stored_columns, _BATCH: "int"})
        return self.spark.read.schema(schema).parquet(*change_folders)

    def _write_checked(self, table: Table, df: DataFrame, path: str) -> int:
        df.write.parquet(path, compression=_COMPRESSION)
        return enforce_constraints(
            self.spark.read.schema(df.schema).parquet(path), table
        )

    def _rewrite(
        self,
        table: Table,
        df: DataFrame,
        bucket_count: int | None,
        is_in_buckets: bool = False,
    ) -> None:
        """Write and publish a new snapshot from rows that already satisfy the constraints."""
        name = filesystem.generate_unique_name("rows")
        if bucket_count:
            df = df if is_in_buckets else df.repartition(bucket_count, *table.key)
            buckets.write(df, self._path(table, name), table, bucket_count)
        else:
            df.write.parquet(self._path(table, name), compression=_COMPRESSION)
        self._publish(
            table, _SnapshotPointer(self._pointer(table).number + 1, name, bucket_count)
        )


def _count_rows_for_join(pointer: _SnapshotPointer, df: DataFrame) -> int:
    """Count the rows in ``df``, or return 0 if the table is empty or bucketed (never shuffled)."""
    return df.count() if pointer.folder and not pointer.buckets else 0


def _deduplicate_appended(
    table: Table, appended: DataFrame, batch_count: int
) -> DataFrame:
    """Return the latest appended row for each key. Keys are already unique within a batch."""
    latest = (
        appended
        if batch_count == 1
        else get_latest_per_key(appended, table.key, [_BATCH])
    )
    return latest.drop(_BATCH)
