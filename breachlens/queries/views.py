"""Staging tables and marts for read-only queries.

If the folder is a warehouse that contains a mart, the stored mart is read. Otherwise it is computed
from the raw tables on the fly.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breachlens.jobs import training
from breachlens.model.examples import Holdout
from breachlens.model.registry import default_model_path, has_model
from breachlens.plans import industry, pressure, staging
from breachlens.queries.defaults import AS_OF
from breachlens.scratch import scratch_folder
from breachlens.sources.dataset import Dataset
from breachlens.tables import INDUSTRY_MART, PRESSURE_MART, TRAINING_MART, Table


class Views(Dataset):
    """A dataset that also exposes its derived tables."""

    def cleaned_breaches(self) -> DataFrame:
        """Return breaches that have a date, with their flags and all raw columns."""
        return staging.clean_breaches(self.read("breach_events"))

    def staged_breaches(self) -> DataFrame:
        """Return the staged breach table."""
        return staging.stage_breaches(self.read("breach_events"))

    def staged_catalog(self) -> DataFrame:
        """Return the staged KEV catalog."""
        return staging.stage_catalog(
            self.read("kev_entries"), self.settings.ransomware_words
        )

    def industry_mart(self) -> DataFrame:
        """Return the industry mart."""
        if self.holds(INDUSTRY_MART):
            return self.warehouse.read(INDUSTRY_MART)
        return industry.industry_time_metrics(self.staged_breaches())

    def industry_counts(self) -> DataFrame:
        """Return the industry mart's counts and ransomware share without computing medians."""
        if self.holds(INDUSTRY_MART):
            return self.warehouse.read(INDUSTRY_MART)
        counts = industry.count_monthly_breaches(self.staged_breaches(), "industry")
        return industry.with_ransomware_share(counts)

    def pressure(self, as_of: date) -> DataFrame:
        """Compute monthly pressure from raw tables, including the 90-day count the mart omits."""
        catalog = self.read("kev_entries")
        enriched = self.read("cve_enriched")
        windows = pressure.WINDOWS_BY_DIRECTION[self.settings.window_direction]
        return pressure.monthly_pressure(catalog, enriched, as_of, windows)

    def pressure_mart(self, as_of: date | None) -> DataFrame:
        """Return the pressure mart. With no date, use the stored mart or fall back to ``AS_OF``."""
        if self.holds(PRESSURE_MART, as_of):
            return self.warehouse.read(PRESSURE_MART)
        return self.pressure(as_of or AS_OF)

    def training_set(self, as_of: date | None) -> DataFrame:
        """Return the training mart. With no date, use the stored mart or fall back to ``AS_OF``."""
        if self.holds(TRAINING_MART, as_of):
            return self.warehouse.read(TRAINING_MART)
        return pressure.training_set(
            self.staged_breaches(), self.pressure(as_of or AS_OF)
        )

    def holds(self, mart: Table, as_of: date | None = None) -> bool:
        """Return whether the mart exists and, if ``as_of`` is set, the marts end in that month."""
        if as_of is None:
            return self.warehouse.exists(mart)
        if not (self.holds(mart) and self.holds(PRESSURE_MART)):
            return False
        (last_month,) = (
            self.warehouse.read(PRESSURE_MART).agg(F.max("period_start")).first()
        )
        return last_month == as_of.replace(day=1)

    def model_path(self, explicit_path: str | None, as_of: date | None) -> str:
        """Return the explicit or warehouse model path, falling back to training a new model."""
        if explicit_path or has_model(self.spark, default_model_path(self.folder)):
            return explicit_path or default_model_path(self.folder)
        path = scratch_folder(self.spark, "model")
        training.train(Holdout(self.training_set(as_of)), path)
        return path

    def point_in_time_training_set(self) -> DataFrame:
        """Return a training set with point-in-time features to avoid look-ahead bias."""
        return pressure.point_in_time_training_set(
            self.staged_breaches(), self.read("kev_entries"), self.read("cve_enriched")
        )
