"""Resample sales by calendar period and decompose them into trend, seasonal and residual.

Rows are aggregated first, so window functions see one row per day or month of a series and
window size is bounded by the date range.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    lag,
    last_day,
    lead,
    lit,
    month,
    months_between,
    row_number,
    sequence,
    when,
)

from storecast.functions.dates import month_start, week_end, year_end
from storecast.functions.numeric import total
from storecast.operators.subtotals import with_counts

MONTHS_PER_YEAR = 12


def _zero_fill_periods(
    totals: DataFrame,
    keys: Sequence[str],
    period_col: str,
    periods_between: Callable[[Column, str], Column],
    add_periods: Callable[[str, Column], Column],
) -> DataFrame:
    """Add a row of zeros for each missing period between the start and end of a series."""
    next_period = lead(period_col).over(Window.partitionBy(*keys).orderBy(period_col))
    num_periods = coalesce(periods_between(next_period, period_col).cast("int"), lit(1))
    offset = col("offset")
    metric_cols = [name for name in totals.columns if name not in (*keys, period_col)]
    return (
        totals.withColumn("covered", num_periods)
        .withColumn("offset", explode(sequence(lit(0), col("covered") - 1)))
        .select(
            *keys,
            add_periods(period_col, offset).alias(period_col),
            *(
                when(offset == 0, col(name)).otherwise(0).alias(name)
                for name in metric_cols
            ),
        )
    )


def resample_sales(days: DataFrame) -> DataFrame:
    """Sum sales per day, week, month and year, labelled by period end. Gaps are zero-filled."""
    aggregates = total("sales").alias("sales"), F.sum("row_count").alias("row_count")
    daily = with_counts(days).groupBy("sale_date").agg(*aggregates)
    period_ends = {
        "day": col("sale_date"),
        "week": week_end("sale_date"),
        "month": last_day("sale_date"),
        "year": year_end("sale_date"),
    }
    per_grain = daily.withColumn("grain", explode(lit(list(period_ends))))
    period_end = coalesce(
        *(when(col("grain") == grain, end) for grain, end in period_ends.items())
    )
    return (
        _zero_fill_periods(per_grain, ["grain"], "sale_date", datediff, date_add)
        .groupBy("grain", period_end.alias("period_end"))
        .agg(*aggregates)
        .withColumnRenamed("sales", "total_sales")
    )


def seasonal_decompose(days: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Decompose monthly sales totals additively into ``trend``, ``seasonal`` and ``residual``.

    Each ``keys`` group is a separate series; without keys, all stores form one series. The trend
    is a centred 12-month moving average, null for the first and last six months. The seasonal
    component is the mean detrended value per month of the year, shifted so that the twelve sum to
    zero. Series shorter than two years keep their rows with null components, so a new store does
    not fail the job.
    """
    monthly = days.groupBy(*keys, month_start("sale_date").alias("month_start")).agg(
        total("sales").alias("observed")
    )
    filled = _zero_fill_periods(
        monthly, keys, "month_start", months_between, add_months
    )

    series_window = Window.partitionBy(*keys)
    window = series_window.orderBy("month_start")
    half = MONTHS_PER_YEAR // 2
    observed = col("observed").cast("double")
    # The centred window spans 13 months. Both ends are the same month, so each gets half weight.
    ends = lag(observed, half).over(window) + lead(observed, half).over(window)
    trend = (
        F.sum(observed).over(window.rowsBetween(-half, half)) - ends / 2
    ) / MONTHS_PER_YEAR
    has_min_history = count("*").over(series_window) >= 2 * MONTHS_PER_YEAR

    detrended = observed - col("trend")
    month_effect = avg(detrended).over(Window.partitionBy(*keys, month("month_start")))
    # The first year contains each month exactly once, so the twelve effects are weighted equally.
    mean_effect = avg(when(col("in_first_year"), col("month_effect"))).over(
        series_window
    )
    return (
        filled.withColumns(
            {
                "trend": when(has_min_history, trend),
                "in_first_year": row_number().over(window) <= MONTHS_PER_YEAR,
            }
        )
        .withColumn("month_effect", month_effect)
        .withColumn("seasonal", col("month_effect") - mean_effect)
        .select(
            *filled.columns,
            "trend",
            "seasonal",
            (detrended - col("seasonal")).alias("residual"),
        )
    )
