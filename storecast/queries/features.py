"""Feature queries: calendar features, the feature table, and its scaled and encoded matrices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from storecast.models import encoding
from storecast.models.training_rows import PartitionConfig, TrainingSet
from storecast.operators import features
from storecast.operators.holidays import holiday_dates
from storecast.operators.scaling import MinMaxScale
from storecast.queries import shared_sql as sql
from storecast.queries.holidays import holiday_distances_sql
from storecast.runtime import resolve_job_dir
from storecast.schemas import STORE_DAY
from storecast.sources.tables import read_history, read_inputs

_TRAINING_KEYS = (*STORE_DAY, encoding.LABEL)
_SCORING_KEYS = ("row_id", *STORE_DAY)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive date parts, weekend flag, month period, season and holiday name per history row."""
    daily_df = read_history(spark, data_dir).select(
        *STORE_DAY, "day_of_week", "state_holiday"
    )
    return features.with_calendar_columns(daily_df)


_DATE_PARTS_SQL = """
year(sale_date)::INT AS sale_year, month(sale_date)::INT AS sale_month,
day(sale_date)::INT AS sale_day, week(sale_date)::INT AS week_of_year"""

CALENDAR_FEATURES_SQL = f"""
SELECT store_id, sale_date, day_of_week, state_holiday, {_DATE_PARTS_SQL},
       {sql.WEEKDAY} AS weekday_index, {sql.MONTH_START} AS month_start,
       {sql.MONTH_PERIOD} AS month_period, {sql.SEASON} AS season,
       if(day_of_week >= 5, 1, 0) AS is_weekend, {sql.HOLIDAY_NAME} AS holiday_name
FROM store_history"""


def _build_feature_set(spark: SparkSession, data_dir: str) -> features.FeatureSet:
    return features.FeatureSet.of_inputs(*read_inputs(spark, data_dir))


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unscaled features of the history and horizon in a common schema."""
    return _build_feature_set(spark, data_dir).rows


FEATURE_TABLE_SQL = f"""
WITH days AS (
    SELECT * FROM (
        SELECT 'history' AS dataset, NULL::BIGINT AS row_id, * FROM store_history
        UNION ALL BY NAME SELECT 'horizon' AS dataset, * FROM store_horizon)
    JOIN {sql.STORES} USING (store_id))
SELECT days.* EXCLUDE (customers), {_DATE_PARTS_SQL}, if(day_of_week >= 5, 1, 0) AS is_weekend,
       {sql.MONTH_PERIOD} AS month_period, distances.* EXCLUDE (sale_date)
FROM days JOIN ({holiday_distances_sql("days")}) distances USING (sale_date)"""


def forest_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forest's training rows, stored in the balanced partitions used for training."""
    history, horizon, stores = read_inputs(spark, data_dir)
    return TrainingSet.of(
        history, stores, PartitionConfig(), holiday_dates(horizon, stores)
    ).rows


FOREST_TRAINING_ROWS_SQL = f"""
SELECT * EXCLUDE (dataset, row_id) FROM ({FEATURE_TABLE_SQL}) WHERE sales IS NOT NULL"""


def scaler_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric feature's mean and standard deviation for the history and horizon."""
    return encoding.scaler_statistics(_build_feature_set(spark, data_dir))


SCALER_STATISTICS_SQL = f"WITH features AS MATERIALIZED ({FEATURE_TABLE_SQL}) " + sql.union_all(
    f"""SELECT '{dataset}' AS dataset, '{name}' AS feature, count({name}) AS value_count,
               avg({name}) AS mean_value, stddev_pop({name}) AS std_value
        FROM features WHERE features.dataset = '{dataset}'"""
    for dataset, label_columns in (("history", ["sales"]), ("horizon", []))
    for name in (*label_columns, *features.NUMERIC_FEATURES)
)


def indicator_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the history's one-hot columns in order, and categories the horizon lacks or adds."""
    return encoding.indicator_layout(*read_inputs(spark, data_dir))


_CATEGORIES_SQL = (
    f"[coalesce(c, 'nan') FOR c IN [{', '.join(features.CATEGORICAL_FEATURES)}]]"
)

INDICATOR_LAYOUT_SQL = f"""
WITH counted AS (
    SELECT feature, feature_no, category, count(*) FILTER (dataset = 'history') AS history_rows,
           count(*) FILTER (dataset = 'horizon') AS horizon_rows
    FROM (SELECT dataset, unnest({list(features.CATEGORICAL_FEATURES)}) AS feature,
                 unnest(range(5)) AS feature_no, unnest({_CATEGORIES_SQL}) AS category
          FROM ({FEATURE_TABLE_SQL}))
    GROUP BY ALL)
SELECT feature, category, replace(feature || '_' || category, ',', '_') AS indicator_name,
       if(history_rows = 0, NULL, row_number() OVER (
           ORDER BY history_rows = 0, feature_no, category = 'nan', category))::INT
           AS indicator_position,
       history_rows, horizon_rows
FROM counted"""


def _build_encoding_and_features(
    spark: SparkSession, data_dir: str
) -> tuple[encoding.FeatureEncoding, DataFrame, DataFrame]:
    """Return the encoder fitted on the history, the history features and the horizon features."""
    feature_set = _build_feature_set(spark, data_dir)
    history = feature_set.only("history")
    horizon = feature_set.rows.where(col("dataset") == "horizon")
    return encoding.FeatureEncoding.fit(history), history.rows, horizon


def _matrix_sql(dataset: str, keys: tuple[str, ...], numbers: tuple[str, ...]) -> str:
    """Build SQL that scales and encodes a dataset using the history's statistics and categories."""
    z_scores_sql = ", ".join(f"""(f.{name} - (SELECT avg({name}) FROM history))
            / (SELECT if(min({name}) = max({name}), 1, stddev_pop({name})) FROM history)
            AS z_{name}""" for name in numbers)
    return f"""
WITH features AS MATERIALIZED ({FEATURE_TABLE_SQL}),
history AS (FROM features WHERE dataset = 'history'),
laid_out AS (
    SELECT *, map({list(features.CATEGORICAL_FEATURES)}, {_CATEGORIES_SQL}) AS own,
           (SELECT coalesce(list([feature, category] ORDER BY indicator_position), [])
            FROM ({INDICATOR_LAYOUT_SQL}) WHERE history_rows > 0) AS levels
    FROM features WHERE dataset = '{dataset}')
SELECT {", ".join(keys)}, {z_scores_sql},
       [(own[level[1]] = level[2])::INT FOR level IN levels] AS indicators
FROM laid_out f"""


def training_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardize and one-hot encode the history, and save the fitted encoder for scoring."""
    encoder, history, _ = _build_encoding_and_features(spark, data_dir)
    encoder.save(resolve_job_dir(spark, output_dir, "encoding"))
    return encoder.matrix(history, _TRAINING_KEYS)


TRAINING_MATRIX_SQL = _matrix_sql(
    "history", _TRAINING_KEYS, ("sales", *features.NUMERIC_FEATURES)
)


def sparse_training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sparse training matrix (five one-hot indices per row) for high-cardinality data."""
    encoder, history, _ = _build_encoding_and_features(spark, data_dir)
    return encoder.matrix(history, _TRAINING_KEYS, sparse=True)


SPARSE_TRAINING_MATRIX_SQL = f"""
SELECT * EXCLUDE (indicators),
       [n::INT FOR n IN range(len(indicators)) IF indicators[n + 1] = 1] AS indicator_positions
FROM ({TRAINING_MATRIX_SQL})"""


def scoring_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform the horizon with the history's encoder, matching the training feature layout."""
    encoder, history, horizon = _build_encoding_and_features(spark, data_dir)
    matrix = encoder.matrix(horizon, _SCORING_KEYS)
    encoding.check_same_layout(encoder.matrix(history, _TRAINING_KEYS), matrix)
    return matrix


SCORING_MATRIX_SQL = _matrix_sql("horizon", _SCORING_KEYS, features.NUMERIC_FEATURES)


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the horizon into named columns, using the history's categories and order."""
    encoder, _, horizon = _build_encoding_and_features(spark, data_dir)
    return encoder.one_hot(horizon, _SCORING_KEYS)


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales scaled to [-1, 1], as used by the sequence models, and the inverse transform."""
    sales_df = read_history(spark, data_dir).select(*STORE_DAY, "sales")
    scaler = MinMaxScale.fit(sales_df, "sales")
    scaled_col = scaler.apply(col("sales"))
    return sales_df.withColumns(
        {"scaled_sales": scaled_col, "restored_sales": scaler.invert(scaled_col)}
    )


MINMAX_SCALE_SQL = """
SELECT store_id, sale_date, sales,
       2 * (sales - low) / if(low = high, 1, high - low) - 1 AS scaled_sales,
       sales::DOUBLE AS restored_sales
FROM (SELECT *, min(sales) OVER () AS low, max(sales) OVER () AS high FROM store_history)"""
