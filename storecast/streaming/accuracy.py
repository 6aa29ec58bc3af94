"""Streaming evaluation of a published forecast against reported actual sales."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col
from pyspark.sql.types import StructType

from storecast.functions.numeric import error_metrics
from storecast.plans.restatement import ReportLedger
from storecast.runtime import checkpoint
from storecast.schemas import STORE_DAY
from storecast.sources.stored_tables import (
    DEFAULT_PARTITION_DAYS,
    date_partitioned_table,
)
from storecast.streaming.job import StreamJob, upsert_by_date, year_partitioned_table


class ForecastAccuracy(StreamJob):
    """Join each store-day forecast to its latest reported sales and track daily MAE and RMSE."""

    _FORECAST = "store_id bigint, sale_date date, predicted_sales double"
    _ERRORS = "sale_date date, day_mae double, day_rmse double"

    def __init__(
        self,
        spark: SparkSession,
        forecast_fn: Callable[[], DataFrame],
        job_dir: str,
        partition_days: int = DEFAULT_PARTITION_DAYS,
    ) -> None:
        """Initialize the job. Only the first run calls ``forecast_fn``; its result is then frozen.

        Multiple predictions for the same store-day are averaged.
        """
        super().__init__(job_dir)
        schema = StructType.fromDDL(self._FORECAST)
        self._forecast = date_partitioned_table(
            spark, f"{job_dir}/forecast", schema, partition_days
        )
        self._ledger = ReportLedger(spark, f"{job_dir}/winning_reports", partition_days)
        self._errors = year_partitioned_table(spark, f"{job_dir}/errors", self._ERRORS)
        if self._forecast.origin is None:
            avg_prediction = avg("predicted_sales").alias("predicted_sales")
            self._forecast.rebuild(
                forecast_fn().groupBy(*STORE_DAY).agg(avg_prediction), "published"
            )
        self._dates = (
            self._forecast.read().agg(F.min("sale_date"), F.max("sale_date")).first()
        )

    def _compared(self, partitions: Collection[int] | None = None) -> DataFrame:
        actual_sales = col("sales").alias("actual_sales")
        actuals_df = self._ledger.read(partitions).select(*STORE_DAY, actual_sales)
        return actuals_df.join(self._forecast.read(partitions), list(STORE_DAY))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        partitions = self._ledger.apply(
            batch_df.where(col("sale_date").between(*self._dates))
        )
        _, mae, rmse = error_metrics(col("actual_sales"), col("predicted_sales"))
        metrics_df = self._compared(partitions).groupBy("sale_date").agg(mae, rmse)
        upsert_by_date(
            self._errors, checkpoint(metrics_df.toDF(*self._errors.schema.names))
        )

    def read(self) -> DataFrame:
        comparison_df = self._compared().dropna(subset="actual_sales")
        # The errors table has one row per date, so it is small enough to broadcast.
        with_metrics_df = comparison_df.join(
            broadcast(self._errors.read()), "sale_date"
        )
        return with_metrics_df.select(*comparison_df.columns, "day_mae", "day_rmse")
