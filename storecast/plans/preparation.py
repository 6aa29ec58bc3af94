"""Data preparation job: clean the inputs, join the daily tables with the stores and write CSV.

Writes ``merged_history`` and ``merged_horizon`` to the output directory, and the data quality
reports for the cleaning step under ``quality``.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, isnull
from pyspark.sql.types import StructType

from storecast import schemas
from storecast.operators.cleaning import (
    HISTORY_CLIP_COLUMNS,
    STORE_CLIP_COLUMNS,
    Cleaning,
    history_cleaning,
    horizon_cleaning,
    stores_cleaning,
)
from storecast.operators.joins import join_stores
from storecast.runtime import run_concurrently
from storecast.sources import files
from storecast.sources.csv_files import choose_compression, read_csv, write_csv
from storecast.sources.csv_lines import load_lines
from storecast.sources.tables import write_table

log = logging.getLogger(__name__)

MERGED_HISTORY = "merged_history"
MERGED_HORIZON = "merged_horizon"
MERGED_SCHEMAS = {
    MERGED_HISTORY: schemas.merged_schema(
        schemas.HISTORY, HISTORY_CLIP_COLUMNS + STORE_CLIP_COLUMNS
    ),
    MERGED_HORIZON: schemas.merged_schema(schemas.HORIZON, STORE_CLIP_COLUMNS),
}

_INPUTS: dict[str, tuple[StructType, Callable[[DataFrame], Cleaning]]] = {
    "history": (schemas.HISTORY, history_cleaning),
    "horizon": (schemas.HORIZON, horizon_cleaning),
    "stores": (schemas.STORES, stores_cleaning),
}


def read_merged(spark: SparkSession, output_dir: str) -> list[DataFrame]:
    """Read the merged history and merged horizon exactly as they were written."""
    return [
        read_csv(spark, f"{output_dir}/{name}", schema, missing=())
        for name, schema in MERGED_SCHEMAS.items()
    ]


def _fit_cleaning(name: str, df: DataFrame, output_dir: str) -> Cleaning:
    """Fit the cleaning rules for an input and save its fill values and outlier bounds as JSON."""
    _, fit_fn = _INPUTS[name]
    cleaning = fit_fn(df)
    cleaning_params = cleaning.describe()
    log.info("Cleaning %s with %s", name, cleaning_params)
    files.write_json(
        df.sparkSession, f"{output_dir}/quality/{name}/cleaning.json", cleaning_params
    )
    return cleaning


def _merge_and_publish(
    daily_df: DataFrame, stores: DataFrame, output_dir: str, name: str
) -> DataFrame:
    merged_df = join_stores(daily_df, stores, is_long=True)
    compression = choose_compression(daily_df.count())
    write_csv(
        merged_df.select(MERGED_SCHEMAS[name].names),
        f"{output_dir}/{name}",
        compression,
    )
    return merged_df


def _validate_no_missing(name: str, cleaned_df: DataFrame, cleaning: Cleaning) -> None:
    """Raise ``ValueError`` if an imputed column still contains nulls."""
    if not cleaning.fills:
        return
    null_counts_df = cleaned_df.agg(
        *(count_if(isnull(column)).alias(column) for column in cleaning.fills)
    )
    if remaining_nulls := {
        column: count
        for column, count in null_counts_df.first().asDict().items()
        if count
    }:
        raise ValueError(
            f"{name} still has missing values after filling: {remaining_nulls}"
        )


def _validate_and_clean(output_dir: str, **tables: DataFrame) -> list[DataFrame]:
    """Validate all input schemas, then clean each input with rules fitted on its own rows."""
    for name, df in tables.items():
        schemas.validate_schema(df, _INPUTS[name][0], name)

    def clean_table(name: str) -> DataFrame:
        cleaning = _fit_cleaning(name, tables[name], output_dir)
        cleaned_df = cleaning.apply(tables[name])
        _validate_no_missing(name, cleaned_df, cleaning)
        return cleaned_df

    return run_concurrently(
        tables["stores"].sparkSession, *(partial(clean_table, name) for name in tables)
    )


def prepare_history(
    history: DataFrame, stores: DataFrame, output_dir: str
) -> DataFrame:
    """Clip outliers in the history, join the cleaned stores, then write and return the result."""
    history, stores = _validate_and_clean(output_dir, history=history, stores=stores)
    return _merge_and_publish(history, stores, output_dir, MERGED_HISTORY)


def prepare_horizon(
    horizon: DataFrame, stores: DataFrame, output_dir: str
) -> DataFrame:
    """Impute nulls in the horizon, join the cleaned stores, then write and return the result."""
    horizon, stores = _validate_and_clean(output_dir, horizon=horizon, stores=stores)
    return _merge_and_publish(horizon, stores, output_dir, MERGED_HORIZON)


def _publish_history_and_horizon(
    history: DataFrame, horizon: DataFrame, stores: DataFrame, output_dir: str
) -> list[DataFrame]:
    return run_concurrently(
        stores.sparkSession,
        lambda: _merge_and_publish(history, stores, output_dir, MERGED_HISTORY),
        lambda: _merge_and_publish(horizon, stores, output_dir, MERGED_HORIZON),
    )


def prepare_tables(
    history: DataFrame, horizon: DataFrame, stores: DataFrame, output_dir: str
) -> list[DataFrame]:
    """Build, write and return the merged history and merged horizon from typed inputs."""
    cleaned_dfs = _validate_and_clean(
        output_dir, history=history, horizon=horizon, stores=stores
    )
    return _publish_history_and_horizon(*cleaned_dfs, output_dir)


def prepare_files(
    history_lines: DataFrame,
    horizon_lines: DataFrame,
    store_lines: DataFrame,
    output_dir: str,
) -> list[DataFrame]:
    """Build, write and return the merged history and merged horizon from raw CSV lines.

    Parsed rows and quarantined lines are written to ``loaded/<input>``. Reports of missing values
    before and after imputation, and of outliers before and after clipping, are written to
    ``quality/<input>``. The returned rows include ``line_id`` and ``store_line_id`` for lineage.
    """
    spark = store_lines.sparkSession
    lines_by_input = {
        "history": history_lines,
        "horizon": horizon_lines,
        "stores": store_lines,
    }

    def load_and_clean(name: str) -> DataFrame:
        parsed_df = load_lines(
            lines_by_input[name], _INPUTS[name][0], f"{output_dir}/loaded/{name}"
        ).rows
        cleaning = _fit_cleaning(name, parsed_df, output_dir)
        write_table(
            cleaning.audit(parsed_df), f"{output_dir}/quality/{name}/missing_values"
        )
        if cleaning.fences:
            write_table(
                cleaning.outlier_report(parsed_df),
                f"{output_dir}/quality/{name}/outliers",
            )
        return cleaning.apply(parsed_df)

    tasks = (partial(load_and_clean, name) for name in lines_by_input)
    history, horizon, stores = run_concurrently(spark, *tasks)
    stores = stores.withColumnRenamed("line_id", "store_line_id")
    return _publish_history_and_horizon(history, horizon, stores, output_dir)
