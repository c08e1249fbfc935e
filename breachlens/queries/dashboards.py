"""Queries for the trend, ransomware and pressure dashboards and the executive briefing."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from breachlens.jobs import marts, training
from breachlens.jobs.reports import Reports
from breachlens.model.examples import Holdout
from breachlens.model.registry import default_model_path
from breachlens.plans import dashboards
from breachlens.queries.defaults import AS_OF
from breachlens.queries.views import Views
from breachlens.sources.dataset import STORED_TABLES
from breachlens.tables import INDUSTRY_MART, PRESSURE_MART, TRAINING_MART


def industry_list(spark: SparkSession, folder: str) -> DataFrame:
    """List the industries available in the trend report, in sorted order."""
    return dashboards.list_industries(Views(spark, folder).industry_counts())


def industry_trends(
    spark: SparkSession, folder: str, industries: Sequence[str] | None = None
) -> DataFrame:
    """Report monthly counts and median sizes for the given industries (default: the first five)."""
    return dashboards.industry_trends(Views(spark, folder).industry_mart(), industries)


def ransomware_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Report the ten industries with the highest ransomware share in the latest month."""
    return dashboards.ransomware_leaders(Views(spark, folder).industry_counts())


def ransomware_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Report every industry's monthly ransomware share."""
    return dashboards.ransomware_trend(Views(spark, folder).industry_counts())


def kev_pressure_trend(
    spark: SparkSession, folder: str, as_of: date | None = None
) -> DataFrame:
    """Report monthly KEV catalog additions and mean CVSS score."""
    return dashboards.pressure_trend(Views(spark, folder).pressure_mart(as_of))


def executive_briefing(
    spark: SparkSession, folder: str, as_of: date = AS_OF, model_path: str | None = None
) -> DataFrame:
    """Compare each industry's last 12 months with the prior 12 months and with model predictions.

    Reuses the warehouse's existing marts and model. If the folder has no marts, builds them in a
    working copy and trains a model there unless ``model_path`` is given.
    """
    views = Views(spark, folder)
    warehouse = views.warehouse
    if not any(map(views.holds, (INDUSTRY_MART, PRESSURE_MART, TRAINING_MART))):
        warehouse = views.working_copy(*STORED_TABLES)
        marts.build_marts(warehouse, as_of)
        if not model_path:
            holdout = Holdout(warehouse.read(TRAINING_MART))
            training.train(holdout, default_model_path(warehouse.root))
    return Reports(
        warehouse, model_path or default_model_path(warehouse.root), as_of
    ).briefing()
