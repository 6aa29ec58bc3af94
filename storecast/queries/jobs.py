"""Entry points for the preparation, reporting and end-to-end jobs on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storecast.operators.frames import union_with_source
from storecast.plans import full_run, preparation, reporting
from storecast.queries import loading
from storecast.queries import shared_sql as sql
from storecast.runtime import resolve_job_dir
from storecast.sources.tables import (
    INPUT_NAMES,
    read_validated_tables,
    read_table,
    table_path,
)


def clean_merge_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and join the history and stores, then publish the table that all reports read."""
    history, stores = read_validated_tables(spark, data_dir, "store_history", "stores")
    return preparation.prepare_history(
        history, stores, resolve_job_dir(spark, output_dir, "prepared")
    )


CLEAN_MERGE_HISTORY_SQL = f"""
WITH {sql.cleaned_table_ctes()} SELECT * FROM clean_history JOIN clean_stores USING (store_id)"""


def clean_merge_horizon(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute nulls in the forecast horizon, join the cleaned stores and publish the result."""
    horizon, stores = read_validated_tables(spark, data_dir, "store_horizon", "stores")
    return preparation.prepare_horizon(
        horizon, stores, resolve_job_dir(spark, output_dir, "prepared")
    )


CLEAN_MERGE_HORIZON_SQL = f"""
WITH {sql.cleaned_table_ctes()} SELECT * FROM clean_horizon JOIN clean_stores USING (store_id)"""


def clean_merge_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run preparation on the three raw CSV inputs and return the union of both merged tables."""
    raw_inputs = (read_table(spark, data_dir, name) for name in loading.CSV_INPUTS)
    history, horizon = preparation.prepare_files(
        *raw_inputs, resolve_job_dir(spark, output_dir, "prepared")
    )
    columns = preparation.MERGED_SCHEMAS[preparation.MERGED_HISTORY].names
    combined = union_with_source({"history": history, "horizon": horizon}, "dataset")
    return combined.select("dataset", "line_id", "store_line_id", "row_id", *columns)


CLEAN_MERGE_FILES_SQL = f"""
WITH history AS MATERIALIZED ({loading.LOAD_HISTORY_CSV_SQL}),
horizon AS MATERIALIZED ({loading.LOAD_HORIZON_CSV_SQL}),
store_lines AS MATERIALIZED ({loading.LOAD_STORES_CSV_SQL}),
{sql.cleaned_table_ctes("history", "horizon", "store_lines")},
days AS (
    SELECT 'history' AS dataset, NULL::BIGINT AS row_id, * FROM clean_history
    UNION ALL BY NAME SELECT 'horizon' AS dataset, * FROM clean_horizon)
SELECT dataset, d.line_id, s.line_id AS store_line_id, d.* EXCLUDE (dataset, line_id),
       s.* EXCLUDE (line_id, store_id)
FROM days d JOIN clean_stores s ON s.store_id = d.store_id"""


def sales_report_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Prepare the merged tables, write all reports and return the headline report of means."""
    job_dir = resolve_job_dir(spark, output_dir, "reporting")
    prepared_dir = f"{job_dir}/prepared"
    preparation.prepare_tables(
        *read_validated_tables(spark, data_dir, *INPUT_NAMES), prepared_dir
    )
    merged_tables = preparation.read_merged(spark, prepared_dir)
    return reporting.write_reports(*merged_tables, f"{job_dir}/reports")[
        reporting.HEADLINE_REPORT
    ]


SALES_REPORT_RUN_SQL = f"""
WITH labelled AS (
    SELECT sales, customers, {sql.WEEKDAY}::VARCHAR AS weekday,
           strftime(sale_date, '%Y-%m') AS month, {sql.HOLIDAY_NAME} AS state_holiday,
           school_holiday::VARCHAR AS school_holiday, promo::VARCHAR AS promo,
           is_open::VARCHAR AS is_open, store_type, {sql.ASSORTMENT_NAME} AS assortment,
           if(merged.is_open = 1, month(sale_date)::VARCHAR, NULL) AS open_customers
    FROM ({CLEAN_MERGE_HISTORY_SQL}) merged)
SELECT report, label, count(*) AS row_count,
       avg(if(report = 'open_customers', customers, sales)) AS mean_value
FROM (UNPIVOT labelled ON COLUMNS(* EXCLUDE (sales, customers)) INTO NAME report VALUE label)
GROUP BY 1, 2"""


def full_run_with_restart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run preparation, reporting and forecasting. Reusing ``output_dir`` resumes a previous run."""
    paths = (table_path(data_dir, name) for name in INPUT_NAMES)
    return full_run.run_all(
        spark, *paths, resolve_job_dir(spark, output_dir, "full-run")
    )


FULL_RUN_WITH_RESTART_SQL = sql.union_all(
    [
        *(
            f"""SELECT '{name}' AS output_name, count(*) AS row_count,
                       count(DISTINCT store_id) AS store_count,
                       min(sale_date) AS first_date, max(sale_date) AS last_date
                FROM {table} JOIN stores USING (store_id)"""
            for name, table in (
                ("merged_history", "store_history"),
                ("merged_horizon", "store_horizon"),
                ("forecast", "store_horizon"),
            )
        ),
        f"SELECT 'reports', count(*), NULL, NULL, NULL FROM ({SALES_REPORT_RUN_SQL})",
    ]
)
