"""Incrementally maintained tables: batch upserts of daily reports, and streaming jobs.

The streaming queries process all available input in the data directory and return the stored
result. When rerun with the same ``output_dir``, they process only new files.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from storecast import schemas
from storecast.models import evaluation, registry
from storecast.plans import forecasting
from storecast.plans.restatement import MonthlyTotals, RestatedHistory
from storecast.queries import shared_sql as sql
from storecast.runtime import resolve_job_dir
from storecast.sources import files
from storecast.sources.tables import (
    read_history,
    read_inputs,
    read_stores,
    read_table,
    table_path,
)
from storecast.streaming.accuracy import ForecastAccuracy
from storecast.streaming.history_feed import LatestWindows, WeeklySalesByStoreType
from storecast.streaming.job import file_stream
from storecast.streaming.report_feed import CleanedReports, DailyTotals, GrowthRates
from storecast.streaming.scoring import ForecastScoring


def _read_report_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return file_stream(spark, table_path(data_dir, "day_reports"), schemas.DAY_REPORTS)


def _read_history_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return file_stream(spark, table_path(data_dir, "store_history"), schemas.HISTORY)


def _fingerprint_history_files(spark: SparkSession, data_dir: str) -> dict:
    return files.fingerprint(spark, table_path(data_dir, "store_history"))


def upsert_day_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert late and restated reports into a stored copy of the history and return its rows."""
    job_dir = resolve_job_dir(spark, output_dir, "history")
    table = RestatedHistory(
        read_history(spark, data_dir),
        job_dir,
        _fingerprint_history_files(spark, data_dir),
    )
    table.apply(read_table(spark, data_dir, "day_reports"))
    return table.read()


UPSERT_DAY_REPORTS_SQL = f"""
SELECT *, NULL::BIGINT AS report_id
FROM store_history ANTI JOIN day_reports USING (store_id, sale_date)
UNION ALL BY NAME SELECT * EXCLUDE (received_at) FROM {sql.WINNING_REPORTS}"""


def incremental_monthly_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return stored monthly totals per store, refreshing only those affected by reports."""
    job_dir = resolve_job_dir(spark, output_dir, "monthly")
    totals = MonthlyTotals(
        read_history(spark, data_dir),
        job_dir,
        _fingerprint_history_files(spark, data_dir),
    )
    totals.apply(read_table(spark, data_dir, "day_reports"))
    return totals.read()


INCREMENTAL_MONTHLY_TOTALS_SQL = f"""
SELECT store_id, {sql.MONTH_START} AS month_start, count(*) AS row_count,
       coalesce(sum(sales), 0)::BIGINT AS total_sales, count(report_id) > 0 AS refreshed
FROM ({UPSERT_DAY_REPORTS_SQL}) GROUP BY 1, 2"""


def stream_daily_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate streamed reports into chain-wide daily totals. Corrections replace old values."""
    job = DailyTotals(spark, resolve_job_dir(spark, output_dir, "daily-totals"))
    return job.catch_up(_read_report_stream(spark, data_dir))


STREAM_DAILY_TOTALS_SQL = f"""
SELECT sale_date, count(*) AS store_count, coalesce(sum(sales), 0)::BIGINT AS total_sales,
       coalesce(sum(customers), 0)::BIGINT AS total_customers
FROM {sql.WINNING_REPORTS} GROUP BY 1"""


def stream_growth_rate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute daily growth per store from streamed reports, applying late data and corrections."""
    job = GrowthRates(spark, resolve_job_dir(spark, output_dir, "growth"))
    return job.catch_up(_read_report_stream(spark, data_dir))


STREAM_GROWTH_RATE_SQL = f"""
SELECT store_id, sale_date, sales, lag(sale_date) OVER w AS previous_date,
       sales / nullif(lag(sales) OVER w, 0) - 1 AS growth_rate
FROM {sql.WINNING_REPORTS} WHERE sales IS NOT NULL
WINDOW w AS (PARTITION BY store_id ORDER BY sale_date)"""


def stream_clean_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate streamed reports, clip and flag outliers, and join store attributes."""
    history = read_history(spark, data_dir)
    stores = read_stores(spark, data_dir)
    job = CleanedReports(
        history, stores, resolve_job_dir(spark, output_dir, "cleaned-reports")
    )
    return job.catch_up(_read_report_stream(spark, data_dir))


STREAM_CLEAN_MERGE_SQL = f"""
WITH reports AS (
    SELECT DISTINCT *, sales AS sent_sales, customers AS sent_customers FROM day_reports)
SELECT report_id, store_id, sale_date, sales, customers,
       sales IS DISTINCT FROM sent_sales OR customers IS DISTINCT FROM sent_customers
           AS was_clipped,
       store_type, assortment
FROM {sql.clip_sql("reports", schemas.MEASURES, "store_history")} JOIN stores USING (store_id)"""


def stream_weekly_by_store_type(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate the history stream into weekly sales per store type, including late rows."""
    job_dir = resolve_job_dir(spark, output_dir, "weekly")
    job = WeeklySalesByStoreType(read_stores(spark, data_dir), job_dir)
    return job.catch_up(_read_history_stream(spark, data_dir))


STREAM_WEEKLY_BY_STORE_TYPE_SQL = f"""
SELECT {sql.WEEK_END} AS week_end, store_type, count(*) AS row_count,
       coalesce(sum(sales), 0)::BIGINT AS total_sales, avg(sales) AS mean_sales
FROM store_history JOIN stores USING (store_id) WHERE store_type IS NOT NULL GROUP BY 1, 2"""


def stream_latest_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each store's latest 60 daily sales from the history stream, for the sequence models."""
    job = LatestWindows(spark, resolve_job_dir(spark, output_dir, "windows"))
    return job.catch_up(_read_history_stream(spark, data_dir))


STREAM_LATEST_WINDOWS_SQL = f"""
SELECT store_id, min(sale_date) AS first_date, max(sale_date) AS last_date,
       list(day_sales ORDER BY sale_date) AS past_values, count(*) = 60 AS is_ready
FROM (FROM {sql.DAILY_SALES}
      QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY sale_date DESC) <= 60)
GROUP BY 1"""


def stream_forecast_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score horizon rows as they arrive, training a random forest only if none is saved yet."""
    job_dir = resolve_job_dir(spark, output_dir, "scoring")
    models_dir = f"{job_dir}/{forecasting.MODELS}"
    history, horizon, stores = read_inputs(spark, data_dir)
    model_path = registry.get_production_model_path(spark, models_dir)
    if model_path is None:
        forest, _ = forecasting.train_forest(history, horizon, stores)
        model_path = forest.save(models_dir)
    horizon_stream = file_stream(
        spark, table_path(data_dir, "store_horizon"), schemas.HORIZON
    )
    return ForecastScoring(model_path, stores, job_dir).catch_up(horizon_stream)


def stream_forecast_accuracy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the six-week holdout forecast against streamed reports, with errors per date."""
    history = read_history(spark, data_dir)
    stores = read_stores(spark, data_dir)
    forecast_fn = partial(evaluation.holdout_forecast, history, stores)
    job = ForecastAccuracy(
        spark, forecast_fn, resolve_job_dir(spark, output_dir, "accuracy")
    )
    return job.catch_up(_read_report_stream(spark, data_dir))
