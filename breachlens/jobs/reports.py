"""Dashboard reports that depend only on the stored marts and the saved model."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from breachlens.model.linear import LinearModel
from breachlens.model.ranking import top_risk_events
from breachlens.plans import dashboards
from breachlens.plans.briefing import compute_year_over_year
from breachlens.sources.warehouse import Warehouse
from breachlens.tables import INDUSTRY_MART, PRESSURE_MART, TRAINING_MART


@dataclass(frozen=True)
class Reports:
    """Dashboard queries. None of them reads a raw table or fits a model.

    Each method raises ``FileNotFoundError`` if a required mart or model is missing.
    """

    warehouse: Warehouse
    model_path: str
    as_of: date

    def industries(self) -> DataFrame:
        """Return the industries available in the trend report."""
        return dashboards.list_industries(self.warehouse.read(INDUSTRY_MART))

    def industry_trends(self, industries: Sequence[str] | None = None) -> DataFrame:
        """Return monthly counts and median sizes for ``industries`` (default: the first five)."""
        return dashboards.industry_trends(
            self.warehouse.read(INDUSTRY_MART), industries
        )

    def ransomware_leaders(self) -> DataFrame:
        """Return the top ten industries by ransomware share in the latest month."""
        return dashboards.ransomware_leaders(self.warehouse.read(INDUSTRY_MART))

    def ransomware_trend(self) -> DataFrame:
        """Return the monthly ransomware share for each industry."""
        return dashboards.ransomware_trend(self.warehouse.read(INDUSTRY_MART))

    def pressure_trend(self) -> DataFrame:
        """Return monthly catalog additions and mean severity."""
        return dashboards.pressure_trend(self.warehouse.read(PRESSURE_MART))

    def top_risks(self) -> DataFrame:
        """Return the 25 highest-risk breaches among the 2,000 most recent."""
        return top_risk_events(self._model(), self.warehouse.read(TRAINING_MART))

    def scores(self) -> DataFrame:
        """Return the training mart with a model score for each breach."""
        return self._model().score(self.warehouse.read(TRAINING_MART))

    def briefing(self) -> DataFrame:
        """Compare each industry year over year and against the model's predictions."""
        marts = map(self.warehouse.read, (INDUSTRY_MART, PRESSURE_MART))
        return compute_year_over_year(*marts, self.scores(), self.as_of)

    def _model(self) -> LinearModel:
        return LinearModel.load(self.warehouse.spark, self.model_path)
