"""Streaming inference on incoming horizon rows with a pre-trained forest model."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from storecast.models.forest import SalesForest
from storecast.sources.stored_tables import AppendOnlyTable
from storecast.streaming.job import StreamJob


class ForecastScoring(StreamJob):
    """Produce one forecast for each incoming horizon row of a known store.

    The feature encoding and holidays are saved with the model, so a row's forecast does not
    depend on which micro-batch it arrives in.
    """

    _SCHEMA = "row_id bigint, store_id bigint, sale_date date, predicted_sales double"

    def __init__(self, model_path: str, stores: DataFrame, job_dir: str) -> None:
        super().__init__(job_dir)
        spark = stores.sparkSession
        schema = StructType.fromDDL(self._SCHEMA)
        self._forest = SalesForest.load(spark, model_path)
        self._stores = stores
        self._forecasts = AppendOnlyTable(
            spark, f"{job_dir}/forecast", schema, "row_id"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Scoring scans these rows several times, so persist them to deduplicate only once.
        horizon_df = self._forecasts.unseen(batch_df, batch_id).persist(
            StorageLevel.DISK_ONLY
        )
        try:
            self._forecasts.append(
                self._forest.forecast(horizon_df, self._stores), batch_id
            )
        finally:
            horizon_df.unpersist()

    def read(self) -> DataFrame:
        return self._forecasts.read()
