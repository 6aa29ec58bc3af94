"""File-based model registry with one timestamped directory per model, never overwritten."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from storecast.operators.frames import literal_table
from storecast.sources import files

_FOLDER_NAME = "model-%Y-%m-%d-%H-%M-%S"
_CLAIM = "_claimed"
_DESCRIPTION = "model.json"
_SERVICE_RECORDS = "in_service"


def reserve_model_path(spark: SparkSession, models_dir: str) -> str:
    """Reserve a ``model-yyyy-MM-dd-HH-mm-ss`` directory for now (UTC) or the next free second.

    Concurrent jobs get different directories, even when they run on different machines.
    """
    timestamp = datetime.now(UTC)
    while True:
        path = f"{models_dir}/{timestamp:{_FOLDER_NAME}}"
        if not files.exists(spark, path) and files.create_if_absent(
            spark, f"{path}/{_CLAIM}"
        ):
            return path
        timestamp += timedelta(seconds=1)


def write_model_metadata(
    spark: SparkSession, path: str, kind: str, details: dict[str, Any]
) -> None:
    """Write a model's metadata. Call this last: a directory without it is treated as incomplete."""
    files.write_json(spark, f"{path}/{_DESCRIPTION}", {"kind": kind, **details})


def read_model_metadata(spark: SparkSession, path: str, kind: str) -> dict[str, Any]:
    """Read a saved model's metadata, raising ``ValueError`` if its ``kind`` does not match."""
    metadata = files.read_json(spark, f"{path}/{_DESCRIPTION}")
    if metadata["kind"] != kind:
        raise ValueError(f"{path} holds a {metadata['kind']} model, not a {kind} model")
    return metadata


def latest_model_path(spark: SparkSession, models_dir: str) -> str | None:
    """Return the path of the latest fully saved model, or None if there is none."""
    for name in reversed(files.list_names(spark, models_dir)):
        path = f"{models_dir}/{name}"
        if name.startswith("model-") and files.read_marker(
            spark, f"{path}/{_DESCRIPTION}"
        ):
            return path
    return None


def _latest_promotion_record(spark: SparkSession, models_dir: str) -> str | None:
    records_dir = f"{models_dir}/{_SERVICE_RECORDS}"
    for name in reversed(files.list_names(spark, records_dir)):
        if record := files.read_marker(spark, f"{records_dir}/{name}"):
            return record["model"]
    return None


def promote_model(spark: SparkSession, models_dir: str, path: str) -> None:
    """Promote a saved model to production. Earlier promotion records are kept as history."""
    if _latest_promotion_record(spark, models_dir) != path:
        records_dir = f"{models_dir}/{_SERVICE_RECORDS}"
        version = len(files.list_names(spark, records_dir)) + 1
        while not files.create_if_absent(
            spark, record_path := f"{records_dir}/{version:06}.json"
        ):
            version += 1
        files.write_json(spark, record_path, {"model": path})


def get_production_model_path(spark: SparkSession, models_dir: str) -> str | None:
    """Return the path of the last promoted model, falling back to the latest saved one."""
    return _latest_promotion_record(spark, models_dir) or latest_model_path(
        spark, models_dir
    )


def list_saved_models(spark: SparkSession, models_dir: str) -> DataFrame:
    """Return one row per reserved model name. ``kind`` is null for running or aborted saves."""
    production_name = (get_production_model_path(spark, models_dir) or "").rpartition(
        "/"
    )[2]
    rows = []
    for name in files.list_names(spark, models_dir):
        if name.startswith("model-"):
            metadata = (
                files.read_marker(spark, f"{models_dir}/{name}/{_DESCRIPTION}") or {}
            )
            rows.append((name, metadata.get("kind"), name == production_name))
    return literal_table(
        spark, rows, "model_name string, kind string, in_service boolean"
    )
