"""Parquet table I/O. Each input is a ``<name>.parquet`` file or directory in a data directory."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from storecast import schemas
from storecast.operators.frames import nan_to_null
from storecast.runtime import run_concurrently

TABLE_SCHEMAS = {
    "store_history": schemas.HISTORY,
    "store_horizon": schemas.HORIZON,
    "stores": schemas.STORES,
    "day_reports": schemas.DAY_REPORTS,
    "history_csv": schemas.CSV_LINES,
    "horizon_csv": schemas.CSV_LINES,
    "stores_csv": schemas.CSV_LINES,
}
INPUT_NAMES = ("store_history", "store_horizon", "stores")


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_checked(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the ``schema`` columns from ``path``, raising ``SchemaMismatchError`` on a mismatch."""
    df = spark.read.parquet(path)
    schemas.validate_schema(df, schema, path)
    return nan_to_null(df.select(schema.names))


def read_validated_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> list[DataFrame]:
    """Read the named tables, validating schemas eagerly so a job fails before it writes output."""
    read_tasks = (
        partial(read_checked, spark, table_path(data_dir, name), TABLE_SCHEMAS[name])
        for name in names
    )
    return run_concurrently(spark, *read_tasks)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. No file is opened until an action runs.

    NaN is converted to null on read, so downstream steps handle only one kind of missing value.
    """
    return nan_to_null(
        spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))
    )


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the daily sales history."""
    return read_table(spark, data_dir, "store_history")


def read_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the store-days in the forecast horizon."""
    return read_table(spark, data_dir, "store_horizon")


def read_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the store dimension table."""
    return read_table(spark, data_dir, "stores")


def read_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the history, horizon and stores tables, in that order."""
    return [read_table(spark, data_dir, name) for name in INPUT_NAMES]


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``df`` and return a DataFrame that reads the written files."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
