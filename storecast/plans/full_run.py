"""Run preparation, reporting and forecasting as a single resumable job.

Stages exchange data only through persisted outputs. Each completed stage writes a marker under
``stages`` that records its input fingerprints. A stage is skipped while those inputs are
unchanged, and rerun if its marker is missing, corrupt or stale.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from storecast import schemas
from storecast.operators.frames import union_with_source
from storecast.plans.forecasting import FORECAST, run_forest_forecast
from storecast.plans.preparation import MERGED_SCHEMAS, prepare_tables, read_merged
from storecast.plans.reporting import HEADLINE_REPORT, write_reports
from storecast.runtime import run_concurrently
from storecast.sources import files
from storecast.sources.tables import read_checked

log = logging.getLogger(__name__)


def _run_stage(
    spark: SparkSession,
    output_dir: str,
    inputs: list[dict],
    name: str,
    work: Callable[[], object],
) -> None:
    marker_path = f"{output_dir}/stages/{name}.json"
    success_marker = {"finished": True, "inputs": inputs}
    if files.read_marker(spark, marker_path) == success_marker:
        log.info("Stage %s kept from an earlier run", name)
        return
    log.info("Stage %s started", name)
    start_time = time.monotonic()
    files.write_json(spark, marker_path, {"finished": False, "inputs": inputs})
    work()
    files.write_json(spark, marker_path, success_marker)
    log.info("Stage %s finished in %.1f s", name, time.monotonic() - start_time)


def _summarize_table(table: DataFrame) -> DataFrame:
    return table.agg(
        count("*").alias("row_count"),
        count_distinct("store_id").alias("store_count"),
        F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"),
    )


def run_all(
    spark: SparkSession,
    history_path: str,
    horizon_path: str,
    stores_path: str,
    output_dir: str,
) -> DataFrame:
    """Run any incomplete stages and return one summary row per output.

    The inputs are Parquet tables, and all three are validated before anything is written. The
    forecast reads the raw inputs, so it runs concurrently with the other two stages.
    """
    tables = (
        read_checked(spark, history_path, schemas.HISTORY),
        read_checked(spark, horizon_path, schemas.HORIZON),
        read_checked(spark, stores_path, schemas.STORES),
    )
    fingerprints = [
        files.fingerprint(spark, path)
        for path in (history_path, horizon_path, stores_path)
    ]
    prepared_dir = f"{output_dir}/prepared"
    reports_dir = f"{output_dir}/reports"
    forest_dir = f"{output_dir}/forest"

    def run_stage(name: str, work: Callable[[], object]) -> None:
        _run_stage(spark, output_dir, fingerprints, name, work)

    def prepare_and_report() -> None:
        run_stage("preparation", lambda: prepare_tables(*tables, prepared_dir))
        run_stage(
            "reports",
            lambda: write_reports(*read_merged(spark, prepared_dir), reports_dir),
        )

    def run_forecast() -> None:
        run_stage("forecast", lambda: run_forest_forecast(*tables, forest_dir))

    run_concurrently(spark, prepare_and_report, run_forecast)

    summaries = dict(
        zip(
            MERGED_SCHEMAS,
            map(_summarize_table, read_merged(spark, prepared_dir)),
            strict=True,
        )
    )
    headline_df = spark.read.parquet(f"{reports_dir}/{HEADLINE_REPORT}")
    summaries["reports"] = headline_df.agg(count("*").alias("row_count"))
    summaries["forecast"] = _summarize_table(
        spark.read.parquet(f"{forest_dir}/{FORECAST}")
    )
    return union_with_source(summaries, "output_name")
