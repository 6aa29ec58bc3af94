"""Per-store daily sales time series: growth, gaps, lags and sliding windows.

Rows are first aggregated to one value per store and date, using a key that includes the date.
The data then grouped per store is bounded by the number of dates, regardless of row-count skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    avg,
    col,
    collect_list,
    count,
    date_add,
    date_sub,
    datediff,
    element_at,
    explode,
    last,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    unix_date,
    when,
)

from storecast.functions.numeric import error_metrics, relative_change
from storecast.operators.scaling import MinMaxScale
from storecast.runtime import checkpoint
from storecast.schemas import STORE_DAY

# Input length of the sequence models, and the forecast horizon in days.
WINDOW_LENGTH = 60
HORIZON_DAYS = 42

_VALUES_PER_TASK = 1_000_000


def _store_date_window() -> WindowSpec:
    return Window.partitionBy("store_id").orderBy("sale_date")


def _trailing_mean(max_lag: int, min_lag: int) -> Column:
    """Return the mean ``day_sales`` from ``max_lag`` to ``min_lag`` calendar days before a row."""
    window = Window.partitionBy("store_id").orderBy("day_number")
    return avg("day_sales").over(window.rangeBetween(-max_lag, -min_lag))


def _daily_mean_sales(history: DataFrame) -> DataFrame:
    return history.groupBy(*STORE_DAY).agg(avg("sales").alias("day_sales"))


def daily_sales(history: DataFrame) -> DataFrame:
    """Average non-null sales into one ``day_sales`` value per store and date."""
    return _daily_mean_sales(history.where(col("sales").isNotNull()))


def with_growth(daily_df: DataFrame, value_column: str) -> DataFrame:
    """Add ``previous_date``, ``sales_change`` and ``growth_rate`` to one row per store and date.

    Each row is compared with the store's previous non-null ``value_column``, regardless of gaps.
    """
    preceding_window = _store_date_window().rowsBetween(Window.unboundedPreceding, -1)
    previous_value = last(value_column, ignorenulls=True).over(preceding_window)
    date_with_value = when(col(value_column).isNotNull(), col("sale_date"))
    return daily_df.withColumns(
        {
            "previous_date": F.max(date_with_value).over(preceding_window),
            "sales_change": col(value_column) - previous_value,
            "growth_rate": relative_change(col(value_column), previous_value),
        }
    )


def growth_rate(history: DataFrame) -> DataFrame:
    """Compute each store-day's sales change and growth rate since the previous recorded day."""
    return with_growth(daily_sales(history), "day_sales")


def date_gaps(history: DataFrame) -> DataFrame:
    """Find the ranges of missing dates between each store's consecutive recorded dates."""
    return (
        history.select(*STORE_DAY)
        .distinct()
        .withColumn("previous_date", F.lag("sale_date").over(_store_date_window()))
        .select(
            "store_id",
            date_add("previous_date", 1).alias("gap_start"),
            date_sub("sale_date", 1).alias("gap_end"),
            (datediff("sale_date", "previous_date") - 1).alias("missing_days"),
        )
        .where(col("missing_days") > 0)
    )


def lagged_features(
    history: DataFrame,
    lags: Sequence[int] = (1, 7, HORIZON_DAYS, 364),
    spans: Sequence[int] = (7, WINDOW_LENGTH),
) -> DataFrame:
    """Compute sales ``lags`` and trailing means over ``spans`` per store-day, in calendar days.

    Features use only earlier days, to avoid leakage. They share one sort and need no self-join.
    """
    features = {f"lag_{lag}": _trailing_mean(lag, lag) for lag in lags}
    features |= {f"mean_{span}": _trailing_mean(span, 1) for span in spans}
    return (
        _daily_mean_sales(history)
        .withColumn("day_number", unix_date("sale_date"))
        .withColumns(features)
        .drop("day_number")
    )


def naive_forecast_errors(
    history: DataFrame, lag_days: int = HORIZON_DAYS
) -> DataFrame:
    """Compute per-store error metrics for a naive forecast using sales ``lag_days`` earlier."""
    forecast_column = f"lag_{lag_days}"
    return (
        lagged_features(history, lags=[lag_days], spans=[])
        .dropna(subset=["day_sales", forecast_column])
        .groupBy("store_id")
        .agg(
            count("*").alias("scored_days"),
            *error_metrics(col("day_sales"), col(forecast_column)),
        )
    )


def pack_series(daily_df: DataFrame) -> DataFrame:
    """Return one row per store, with ``dates`` and ``values`` arrays sorted by date.

    ``daily_df`` must have one ``day_sales`` per store and date, as returned by ``daily_sales``.
    """
    sorted_days = sort_array(collect_list(struct("sale_date", "day_sales")))
    return (
        daily_df.groupBy("store_id")
        .agg(sorted_days.alias("days"))
        .select(
            "store_id",
            col("days.sale_date").alias("dates"),
            col("days.day_sales").alias("values"),
        )
    )


def build_store_series(history: DataFrame) -> DataFrame:
    """Pack each store's daily sales into one row of ``dates`` and ``values`` arrays."""
    return pack_series(daily_sales(history))


def checkpoint_store_series(history: DataFrame) -> DataFrame:
    """Checkpoint the same result as ``build_store_series``, repartitioned to bound task size.

    Spark sends rows to Python in batches of thousands, and here each row is an entire series.
    """
    parallelism = history.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, 1 + history.count() // _VALUES_PER_TASK)
    return checkpoint(
        pack_series(daily_sales(history).repartition(num_partitions, "store_id"))
    )


def series_before(series_df: DataFrame, cutoff_date: Column) -> DataFrame:
    """Truncate each packed series to the values before ``cutoff_date``."""
    truncated_df = series_df.withColumn(
        "dates", F.filter("dates", lambda day: day < cutoff_date)
    )
    return truncated_df.withColumn("values", F.slice("values", 1, size("dates")))


def fit_series_scale(series_df: DataFrame) -> MinMaxScale:
    """Fit a single min-max scale to the values of all packed series."""
    return MinMaxScale(
        *series_df.agg(F.min(array_min("values")), F.max(array_max("values"))).first()
    )


def sliding_windows(
    series_df: DataFrame, scale: MinMaxScale, length: int = WINDOW_LENGTH
) -> DataFrame:
    """Build training examples: each scaled value and the previous ``length`` values, oldest first.

    Windows are sliced from the packed series after the last shuffle, so the ``length``-fold
    expansion of the data is never shuffled.
    """
    series_length = size("values")
    position = col("place")
    return (
        series_df.where(series_length > length)
        .withColumn("values", transform("values", scale.apply))
        .withColumn("place", explode(sequence(lit(length + 1), series_length)))
        .select(
            "store_id",
            element_at("dates", position).alias("sale_date"),
            F.slice("values", position - length, length).alias("past_values"),
            element_at("values", position).alias("target_value"),
        )
    )
