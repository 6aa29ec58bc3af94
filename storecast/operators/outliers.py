"""Detect, summarize and clip outliers using the interquartile range (IQR) rule."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    floor,
    inline,
    lit,
    struct,
    when,
)

from storecast.functions.dates import month_start
from storecast.functions.numeric import clip, double
from storecast.operators.frames import nan_to_null, summarize_columns
from storecast.operators.joins import join_lookup
from storecast.operators.quantiles import Quantile, approx_quartiles, column_quantiles
from storecast.runtime import checkpoint

# Values more than this many IQRs below Q1 or above Q3 are outliers.
IQR_MULTIPLIER = 1.5

_OUTER_QUARTILES = (0.25, 0.75)


def _compute_fence_bounds[T: (float, Column)](q1: T, q3: T) -> tuple[T, T]:
    margin = IQR_MULTIPLIER * (q3 - q1)
    return q1 - margin, q3 + margin


@dataclass(frozen=True)
class Fences:
    """A column's Q1, Q3 and resulting Tukey fences. All are None if the column has no values."""

    q1: float | None = None
    q3: float | None = None

    @classmethod
    def around(cls, quartiles: Sequence[Quantile]) -> Fences:
        """Build fences using the first and last of ``quartiles`` as Q1 and Q3."""
        return cls(quartiles[0].value, quartiles[-1].value) if quartiles else cls()

    @property
    def bounds(self) -> tuple[float | None, float | None]:
        """The lower and upper fences."""
        return (
            (None, None) if self.q1 is None else _compute_fence_bounds(self.q1, self.q3)
        )

    def contain(self, value: Column) -> Column:
        """Return whether ``value`` is within the fences, inclusive."""
        return value.between(*map(double, self.bounds))

    def clip(self, value: Column) -> Column:
        """Cast ``value`` to double and clip it to the fences."""
        return clip(value.cast("double"), *map(double, self.bounds))


def exact_fences(table: DataFrame, columns: Sequence[str]) -> dict[str, Fences]:
    """Compute each column's fences from exact, linearly interpolated quartiles."""
    quartiles = column_quantiles(table, columns, _OUTER_QUARTILES)
    return {name: Fences.around(quartiles[name]) for name in columns}


def approx_fences(table: DataFrame, columns: Sequence[str]) -> dict[str, Fences]:
    """Compute each column's fences from approximate quartiles in a single pass."""
    estimates = nan_to_null(table).agg(
        *(approx_quartiles(name).alias(name) for name in columns)
    )
    return {
        name: Fences(quartiles[0], quartiles[-1]) if quartiles else Fences()
        for name, quartiles in estimates.first().asDict().items()
    }


def winsorize(table: DataFrame, fences: Mapping[str, Fences]) -> DataFrame:
    """Cast columns to double and clip them to their fences, preserving all rows and nulls."""
    return table.withColumns(
        {name: bounds.clip(col(name)) for name, bounds in fences.items()}
    )


def outlier_summary(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's fences and the number of values strictly outside them."""
    fences = exact_fences(table, columns)

    def build_aggregates(name: str) -> list[Column]:
        lower, upper = fences[name].bounds
        return [
            double(lower).alias("lower_fence"),
            double(upper).alias("upper_fence"),
            count_if(~fences[name].contain(col(name))).alias("outlier_count"),
        ]

    return summarize_columns(nan_to_null(table), columns, build_aggregates)


def _clip_quantile(quartile: Quantile, fences: Fences) -> Quantile:
    lower, upper = fences.bounds
    below, above = (
        min(max(value, lower), upper) for value in (quartile.below, quartile.above)
    )
    return Quantile(below, above, quartile.weight)


def _box_stats_struct(
    name: str, stage: str, value: Column, quartiles: Sequence[Quantile]
) -> Column:
    q1, median, q3 = [quartile.value for quartile in quartiles] or (None, None, None)
    is_inlier = Fences(q1, q3).contain(value)
    return struct(
        lit(name).alias("column_name"),
        lit(stage).alias("stage"),
        count(value).alias("value_count"),
        double(q1).alias("q1"),
        double(median).alias("median_value"),
        double(q3).alias("q3"),
        F.min(when(is_inlier, value)).alias("low_whisker"),
        F.max(when(is_inlier, value)).alias("high_whisker"),
        count_if(~is_inlier).alias("outlier_count"),
    )


def box_stats(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's box plot statistics for the ``raw`` and ``clipped`` stages."""
    return box_stats_from_quartiles(table, column_quantiles(table, columns))


def box_stats_from_quartiles(
    table: DataFrame, raw_quartiles: Mapping[str, Sequence[Quantile]]
) -> DataFrame:
    """Compute ``box_stats`` in a single scan, given each column's three precomputed quartiles.

    Clipping is monotonic, so the clipped quartiles can be derived from the order statistics
    already found for the raw quartiles.
    """
    structs = []
    for name, quartiles in raw_quartiles.items():
        value, fences = col(name).cast("double"), Fences.around(quartiles)
        clipped_quartiles = [_clip_quantile(quartile, fences) for quartile in quartiles]
        structs.append(_box_stats_struct(name, "raw", value, quartiles))
        structs.append(
            _box_stats_struct(name, "clipped", fences.clip(value), clipped_quartiles)
        )
    return (
        nan_to_null(table).agg(array(*structs).alias("boxes")).select(inline("boxes"))
    )


def _store_fences(days: DataFrame) -> DataFrame:
    """Compute each store's exact fences from cumulative counts of its distinct sales values.

    The number of distinct values is bounded by the store's sales range, regardless of row count.
    """
    window = Window.partitionBy("store_id").orderBy("sales")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranks = {
        "reached": F.sum("count").over(window),
        "last_rank": F.sum("count").over(unbounded_window) - 1,
    }

    def interpolate_quantile(fraction: float) -> Column:
        position = col("last_rank") * fraction
        below, above = (
            F.min(when(col("reached") > rank, col("sales").cast("double")))
            for rank in (floor(position), ceil(position))
        )
        return below + (above - below) * F.max(position % 1)

    lower, upper = _compute_fence_bounds(*map(interpolate_quantile, _OUTER_QUARTILES))
    histogram = days.groupBy("store_id", "sales").count().withColumns(ranks)
    return histogram.groupBy("store_id").agg(
        lower.alias("lower_fence"), upper.alias("upper_fence")
    )


def store_outlier_days(history: DataFrame) -> DataFrame:
    """Return the open days whose sales fall outside their store's exact fences."""
    sales = col("sales")
    lower = col("lower_fence")
    open_days = history.where((col("is_open") == 1) & sales.isNotNull())
    open_days = open_days.select("store_id", "sale_date", "sales")
    return (
        join_lookup(open_days, checkpoint(_store_fences(open_days)), ["store_id"])
        .where(~sales.between(lower, col("upper_fence")))
        .withColumn("side", when(sales < lower, "low").otherwise("high"))
    )


def approx_monthly_outliers(history: DataFrame) -> DataFrame:
    """Compute approximate monthly sales quartiles and the exact outlier count based on them."""
    sales = col("sales")
    sales_rows = history.where(sales.isNotNull()).select(
        month_start("sale_date").alias("month_start"), sales
    )
    quartiles = approx_quartiles(sales)
    # Safe to broadcast: there is only one row per calendar month.
    monthly_quartiles = sales_rows.groupBy("month_start").agg(
        quartiles[0].alias("q1"),
        quartiles[1].alias("median_value"),
        quartiles[2].alias("q3"),
    )
    is_outlier = ~sales.between(*_compute_fence_bounds(col("q1"), col("q3")))
    return (
        sales_rows.join(broadcast(monthly_quartiles), "month_start")
        .groupBy(*monthly_quartiles.columns)
        .agg(
            count("*").alias("value_count"), count_if(is_outlier).alias("outlier_count")
        )
        .select(
            "month_start", "value_count", "q1", "median_value", "q3", "outlier_count"
        )
    )
