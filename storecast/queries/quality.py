"""Data quality queries: input profiling, outlier detection and individual cleaning steps."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from storecast import schemas
from storecast.functions.numeric import double
from storecast.operators import cleaning, joins, outliers, profiling
from storecast.operators.frames import union_with_source
from storecast.queries import shared_sql as sql
from storecast.runtime import resolve_job_dir, run_concurrently
from storecast.sources import files
from storecast.sources.tables import INPUT_NAMES, read_history, read_inputs, read_stores

log = logging.getLogger(__name__)

# Columns checked for outliers, and the subset that is clipped during cleaning.
CHECKED_COLUMNS = {
    "store_history": ("sales", "customers"),
    "store_horizon": ("row_id", "store_id", "day_of_week"),
    "stores": (
        "competition_distance",
        "competition_open_since_month",
        "competition_open_since_year",
        "promo2_since_week",
        "promo2_since_year",
    ),
}
CLIPPED_COLUMNS = {
    "store_history": cleaning.HISTORY_CLIP_COLUMNS,
    "stores": cleaning.STORE_CLIP_COLUMNS,
}


def _read_named_inputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return dict(zip(INPUT_NAMES, read_inputs(spark, data_dir), strict=True))


def _for_each_table(
    spark: SparkSession,
    data_dir: str,
    steps: Mapping[str, Callable[[DataFrame], DataFrame]],
) -> DataFrame:
    """Run each input's step concurrently and union the results, tagged with ``table_name``."""
    tables = _read_named_inputs(spark, data_dir)
    results = run_concurrently(
        spark, *(partial(step, tables[name]) for name, step in steps.items())
    )
    return union_with_source(dict(zip(steps, results, strict=True)), "table_name")


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, row count and non-null count of every column in the three inputs."""
    return profiling.table_profile(_read_named_inputs(spark, data_dir))


TABLE_PROFILE_SQL = sql.union_all(
    f"""SELECT '{name}' AS table_name, '{field.name}' AS column_name, {position} AS column_position,
               '{field.dataType.simpleString()}' AS data_type,
               count(*) AS row_count, count({field.name}) AS non_null_count
        FROM {rows}"""
    for name, rows, schema in sql.INPUTS
    for position, field in enumerate(schema, start=1)
)


def missing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank input columns with nulls by descending null count, with their percentage and type."""
    return profiling.missing_summary(_read_named_inputs(spark, data_dir))


MISSING_SUMMARY_SQL = f"""
SELECT table_name, column_name, row_count - non_null_count AS missing_count,
       round_even(1000 * missing_count / row_count, 0) / 10 AS missing_percent, data_type,
       row_number() OVER (PARTITION BY table_name ORDER BY non_null_count, column_name)::INT
           AS worst_rank
FROM ({TABLE_PROFILE_SQL}) WHERE non_null_count < row_count"""


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of every input column, for sizing encodings and checking keys."""
    return profiling.approx_cardinality(_read_named_inputs(spark, data_dir))


def history_head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten and last five history rows, ordered by date and store."""
    return profiling.head_and_tail(
        read_history(spark, data_dir), ["sale_date", "store_id"]
    )


HISTORY_HEAD_TAIL_SQL = """
WITH numbered AS (
    SELECT *, count(*) OVER () AS n, row_number() OVER (
        ORDER BY sale_date, store_id, day_of_week NULLS FIRST, sales NULLS FIRST,
                 customers NULLS FIRST, is_open NULLS FIRST, promo NULLS FIRST,
                 state_holiday NULLS FIRST, school_holiday NULLS FIRST) AS i
    FROM store_history)
SELECT 'head' AS side, i::INT AS place, * EXCLUDE (n, i) FROM numbered WHERE i <= 10
UNION ALL
SELECT 'tail', (i - greatest(n - 5, 0))::INT, * EXCLUDE (n, i) FROM numbered WHERE i > n - 5"""


def merge_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit join keys for unmatched store IDs and duplicate or conflicting daily records."""
    return profiling.audit_join_keys(*read_inputs(spark, data_dir))


MERGE_KEY_AUDIT_SQL = """
WITH ids AS (
    SELECT store_id FROM store_history UNION SELECT store_id FROM store_horizon
    UNION SELECT store_id FROM stores),
days AS (
    SELECT store_id, sale_date, count(*) AS versions
    FROM (SELECT DISTINCT * FROM store_history) GROUP BY ALL)
SELECT store_id, store_id IN (SELECT store_id FROM stores) AS in_stores,
    (SELECT count(*) FROM store_history WHERE store_id = ids.store_id) AS history_rows,
    (SELECT count(*) FROM store_horizon WHERE store_id = ids.store_id) AS horizon_rows,
    (SELECT count(*) FROM days WHERE store_id = ids.store_id) AS history_days,
    (SELECT count(*) FROM store_history WHERE store_id = ids.store_id)
        - (SELECT coalesce(sum(versions), 0)::BIGINT FROM days WHERE store_id = ids.store_id)
        AS repeated_rows,
    (SELECT count(*) FROM days WHERE store_id = ids.store_id AND versions > 1) AS conflicting_days,
    (SELECT count(*) FROM store_history
     WHERE store_id = ids.store_id AND day_of_week <> isodow(sale_date)) AS wrong_weekday_rows
FROM ids"""


def outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IQR fences and outlier count for each checked input column."""
    steps = {
        name: partial(outliers.outlier_summary, columns=columns)
        for name, columns in CHECKED_COLUMNS.items()
    }
    return _for_each_table(spark, data_dir, steps)


OUTLIER_SUMMARY_SQL = sql.union_all(
    f"""SELECT '{name}' AS table_name, '{column}' AS column_name, lower_fence, upper_fence,
               (SELECT count(*) FROM {rows} WHERE {column} NOT BETWEEN lower_fence AND upper_fence)
                   AS outlier_count
        FROM (SELECT {sql.fence_columns(column)} FROM {rows})"""
    for name, rows, _ in sql.INPUTS
    for column in CHECKED_COLUMNS[name]
)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The box plots of sales, customers and competition as figures, before and after clipping."""
    steps = {
        name: partial(outliers.box_stats, columns=columns)
        for name, columns in CLIPPED_COLUMNS.items()
    }
    return _for_each_table(spark, data_dir, steps).drop("table_name")


BOX_STATS_SQL = sql.union_all(
    f"""WITH plotted AS (SELECT {column}::DOUBLE AS x FROM {stage_sql}),
        judged AS (
            SELECT x, (SELECT p.x BETWEEN lower_fence AND upper_fence
                       FROM (SELECT {sql.fence_columns("x")} FROM plotted)) AS inside
            FROM plotted p)
        SELECT '{column}' AS column_name, '{stage}' AS stage, count(x) AS value_count,
               quantile_cont(x, 0.25) AS q1, median(x) AS median_value,
               quantile_cont(x, 0.75) AS q3, min(x) FILTER (inside) AS low_whisker,
               max(x) FILTER (inside) AS high_whisker, count(x) FILTER (NOT inside) AS outlier_count
        FROM judged"""
    for name, rows, _ in sql.INPUTS
    for column in CLIPPED_COLUMNS.get(name, ())
    for stage, stage_sql in (("raw", rows), ("clipped", sql.clip_sql(rows, [column])))
)


def store_outlier_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open days with per-store sales outliers, which chain-wide IQR fences can miss."""
    return outliers.store_outlier_days(read_history(spark, data_dir))


STORE_OUTLIER_DAYS_SQL = f"""
WITH days AS (SELECT store_id, sale_date, sales FROM store_history WHERE is_open = 1)
SELECT *, if(sales < lower_fence, 'low', 'high') AS side
FROM days JOIN (SELECT store_id, {sql.fence_columns("sales")} FROM days GROUP BY 1) USING (store_id)
WHERE sales NOT BETWEEN lower_fence AND upper_fence"""


def approx_monthly_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales per month with approximate quartiles and the resulting outliers."""
    return outliers.approx_monthly_outliers(read_history(spark, data_dir))


def impute_history_mean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute history nulls with the mean for numeric columns and the mode for string columns.

    The fill values are logged and written to ``fill_values.json``.
    """
    history = cleaning.cast_numeric_to_double(read_history(spark, data_dir))
    fill_values = cleaning.fill_values(history, strategy="mean")
    log.info("Filling the history with %s", fill_values)
    files.write_json(
        spark,
        f"{resolve_job_dir(spark, output_dir, 'filling')}/fill_values.json",
        fill_values,
    )
    return cleaning.fill_missing(history, fill_values)


IMPUTE_HISTORY_MEAN_SQL = (
    f"SELECT * FROM {sql.impute_sql('store_history', schemas.HISTORY, 'avg')}"
)


def impute_stores_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute store nulls with the maximum for numeric columns and the mode for string columns."""
    stores = read_stores(spark, data_dir)
    return cleaning.fill_missing(stores, cleaning.fill_values(stores))


IMPUTE_STORES_MAX_SQL = f"SELECT * FROM {sql.impute_sql(sql.STORES, schemas.STORES)}"


def winsorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history with sales and customers clipped to their exact IQR fences."""
    history = read_history(spark, data_dir)
    return outliers.winsorize(history, outliers.exact_fences(history, schemas.MEASURES))


WINSORIZE_SQL = f"SELECT * FROM {sql.clip_sql('store_history', schemas.MEASURES)}"


def approx_winsorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw and clipped sales and customers, using single-pass approximate quartiles."""
    history = read_history(spark, data_dir)
    fences = outliers.approx_fences(history, schemas.MEASURES)
    new_columns = {
        f"clipped_{name}": bounds.clip(col(name)) for name, bounds in fences.items()
    }
    for name, bounds in fences.items():
        new_columns |= {
            f"{name}_q1": double(bounds.q1),
            f"{name}_q3": double(bounds.q3),
        }
    return history.select(*schemas.STORE_DAY, *schemas.MEASURES).withColumns(
        new_columns
    )


def join_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the uncleaned history with store attributes, dropping rows with no matching store."""
    return joins.join_stores(
        read_history(spark, data_dir), read_stores(spark, data_dir)
    )


JOIN_STORES_SQL = f"SELECT * FROM store_history JOIN {sql.STORES} USING (store_id)"


def hot_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stores that would skew a 64-partition join, with their row and split counts."""
    counts = (
        read_history(spark, data_dir)
        .groupBy("store_id")
        .agg(count("*").alias("row_count"))
    )
    return joins.hot_keys(counts, partitions=64)


HOT_STORES_SQL = """
SELECT store_id, row_count, least(ceil(8 * filled), 64)::INT AS parts
FROM (SELECT store_id, count(*) AS row_count, count(*) / (sum(count(*)) OVER () / 64) AS filled
      FROM store_history GROUP BY store_id)
WHERE filled > 0.5"""


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's null count and mean before and after cleaning, and its clipped count."""
    steps = {
        "store_history": lambda df: cleaning.history_cleaning(df).audit(df),
        "store_horizon": lambda df: cleaning.horizon_cleaning(df).audit(df),
        "stores": lambda df: cleaning.stores_cleaning(df).audit(df),
    }
    return _for_each_table(spark, data_dir, steps)


def _column_audit_sql(name: str, rows: str, column: str, is_string: bool) -> str:
    cleaned = f"clean_{name.removeprefix('store_')}"
    mean = "max(NULL::DOUBLE)" if is_string else f"avg({column})"
    clipped_count = "0::BIGINT"
    if column in CLIPPED_COLUMNS.get(name, ()):
        unclipped = "filled_stores" if name == "stores" else rows
        clipped_count = f"""(SELECT count(*) FROM {unclipped} WHERE {column} NOT BETWEEN
            (SELECT min({column}) FROM {cleaned}) AND (SELECT max({column}) FROM {cleaned}))"""
    return f"""
SELECT '{name}' AS table_name, '{column}' AS column_name,
       (SELECT count(*) FROM {rows} WHERE {column} IS NULL) AS missing_before,
       (SELECT count(*) FROM {cleaned} WHERE {column} IS NULL) AS missing_after,
       {clipped_count} AS clipped_count,
       (SELECT {mean} FROM {rows}) AS mean_before, (SELECT {mean} FROM {cleaned}) AS mean_after"""


CLEANING_AUDIT_SQL = f"WITH {sql.cleaned_table_ctes()} " + sql.union_all(
    _column_audit_sql(name, rows, field.name, field.dataType.typeName() == "string")
    for name, rows, schema in sql.INPUTS
    for field in schema
    if field.nullable
)
