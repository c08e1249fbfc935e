"""Model registry. Saving adds a version to the model directory, and loading reads the latest."""

from typing import Any

from pyspark.sql import SparkSession

from breachlens.filesystem import read_latest_version, publish_version


def save_model_metadata(
    spark: SparkSession, path: str, kind: str, metadata: dict[str, Any]
) -> None:
    """Atomically publish model metadata as a new version, so readers never see a partial write."""
    version, _ = read_latest_version(spark, path)
    publish_version(spark, path, version + 1, {"kind": kind, "content": metadata})


def load_model_metadata(spark: SparkSession, path: str, kind: str) -> dict[str, Any]:
    """Load the metadata of the latest model version at ``path``.

    Raises:
        FileNotFoundError: No saved model exists at ``path``.
        ValueError: The saved model does not match ``kind``.
    """
    _, record = read_latest_version(spark, path)
    if record is None:
        raise FileNotFoundError(f"No saved model at {path}. Train one first.")
    if record["kind"] != kind:
        raise ValueError(f"The model at {path} is a {record['kind']}, not a {kind}.")
    return record["content"]


def default_model_path(warehouse_root: str, name: str = "high_impact") -> str:
    """Return the default model directory under the warehouse root."""
    return f"{warehouse_root}/models/{name}"


def has_model(spark: SparkSession, path: str) -> bool:
    """Return whether a saved model exists at ``path``."""
    return read_latest_version(spark, path)[0] > 0
