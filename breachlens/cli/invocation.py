"""Execution context for a CLI command: Spark session, parsed options and I/O helpers."""

from argparse import Namespace
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession

from breachlens.jobs.refresh import LandedInput
from breachlens.model.examples import Holdout
from breachlens.model.linear import LinearModel
from breachlens.model.registry import default_model_path
from breachlens.plans.portal import validate_exports
from breachlens.settings import Settings
from breachlens.sources import csv_documents, inputs, landed_files
from breachlens.sources.csv_documents import (
    CsvDocuments,
    CsvFiles,
    CsvTexts,
    parse_breach_loads,
)
from breachlens.sources.warehouse import Warehouse
from breachlens.tables import TRAINING_MART, Table

# Maps each streaming source to its Parquet schema and the reader for its native file format.
_STREAM_SOURCES = {
    "exports": (inputs.PORTAL_FILES, landed_files.stream_exports),
    "loads": (inputs.BREACH_LOADS, csv_documents.stream_loads),
    "feeds": (inputs.KEV_FEEDS, landed_files.stream_feeds),
    "responses": (inputs.NVD_RESPONSES, landed_files.stream_responses),
}


@dataclass(frozen=True)
class Invocation:
    """Context passed to command handlers. Input paths ending in ``.parquet`` are read as tables."""

    spark: SparkSession
    options: Namespace

    @property
    def settings(self) -> Settings:
        """The default settings with CLI overrides applied."""
        overrides = {
            field.name: getattr(self.options, field.name, None)
            for field in fields(Settings)
        }
        return Settings(**{name: value for name, value in overrides.items() if value})

    @property
    def warehouse(self) -> Warehouse:
        """The warehouse at the ``--warehouse`` path."""
        return Warehouse(self.spark, self.options.warehouse, self.settings)

    def read(self, table: Table) -> DataFrame:
        """Read a warehouse table."""
        return self.warehouse.read(table)

    def exports(self, path: str) -> CsvDocuments:
        """Read portal exports from a Parquet table or CSV files."""
        if _is_parquet_path(path):
            documents = CsvTexts(
                inputs.read_table(self.spark, path, inputs.PORTAL_FILES)
            )
        else:
            documents = self._csv_files(path)
        if self.options.strict:
            validate_exports(documents)
        return documents

    def loads(self, path: str) -> DataFrame:
        """Read unified breach loads from a Parquet table or CSV files."""
        if _is_parquet_path(path):
            return inputs.read_table(self.spark, path, inputs.BREACH_LOADS)
        return parse_breach_loads(self._csv_files(path))

    def feeds(self, path: str) -> DataFrame:
        """Read KEV catalog feeds from a Parquet table or JSON files."""
        if _is_parquet_path(path):
            return inputs.read_table(self.spark, path, inputs.KEV_FEEDS)
        return landed_files.read_feeds(self.spark, path, self.options.feed_url)

    def responses(self, path: str) -> DataFrame:
        """Read NVD responses from a Parquet table or JSON Lines files."""
        if _is_parquet_path(path):
            return inputs.read_table(self.spark, path, inputs.NVD_RESPONSES)
        return landed_files.read_responses(self.spark, path)

    def landed(self) -> LandedInput:
        """Read all inputs specified on the command line."""
        options = self.options
        return LandedInput(
            exports=self.exports(options.exports) if options.exports else None,
            breach_loads=self.loads(options.loads) if options.loads else None,
            feeds=self.feeds(options.feeds) if options.feeds else None,
            responses=self.responses(options.responses) if options.responses else None,
            portal_url=options.portal_url,
        )

    def landing(self, option: str) -> str:
        """Return the landing directory set by ``option``, or raise ``ValueError`` if unset."""
        if not (path := getattr(self.options, option)):
            raise ValueError(f"This stream needs --{option}")
        return path

    def stream(self, option: str) -> DataFrame:
        """Return a streaming DataFrame over the landing directory set by ``option``."""
        path, (schema, read_stream) = self.landing(option), _STREAM_SOURCES[option]
        if not _is_parquet_path(path):
            return read_stream(self.spark, path, self.options.files_per_batch)
        return inputs.stream_table(
            self.spark, path, schema, self.options.files_per_batch
        )

    def holdout(self) -> Holdout:
        """Split the training mart into train and test sets with the configured fraction and seed."""
        return Holdout(
            self.read(TRAINING_MART), self.options.test_share, self.options.seed
        )

    def model_path(self, default_name: str = "high_impact") -> str:
        """Return the ``--model`` path, falling back to the default path in the warehouse."""
        return self.options.model or default_model_path(
            self.options.warehouse, default_name
        )

    def model(self) -> LinearModel:
        """Load the saved model."""
        return LinearModel.load(self.spark, self.model_path())

    def emit(self, df: DataFrame) -> None:
        """Write the DataFrame to Parquet if ``--output`` is set; otherwise print its first rows."""
        if self.options.output:
            df.write.parquet(self.options.output)
        else:
            df.show(self.options.show, truncate=False)

    def _csv_files(self, path: str) -> CsvFiles:
        return CsvFiles(self.spark, path, multi_line=not self.options.single_line)


def _is_parquet_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")
