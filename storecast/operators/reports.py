"""Chain-wide sales reports that supply the chart data for a sales review.

``days`` holds daily rows or their subtotals, joined with store attributes if the report needs
them. Closed days and duplicate rows are included unless stated otherwise, and means ignore
nulls. Each report is one low-cardinality aggregation, partially aggregated before its shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_format,
    desc,
    get,
    lit,
    row_number,
    weekday,
    when,
)

from storecast.functions.dates import month_start, season
from storecast.functions.labels import assortment_name, holiday_name
from storecast.functions.numeric import right_closed_bin, total
from storecast.operators.frames import explode_labels, literal_table, union_with_source
from storecast.operators.subtotals import (
    grouped_mean,
    pivot_mean_columns,
    measure_mean,
    subtotal,
    with_counts,
)

# Edges of the ten bins for distance to the nearest competitor, in metres.
DISTANCE_BIN_EDGES = (
    0,
    7585,
    15171,
    22757,
    30343,
    37929,
    45515,
    53101,
    60687,
    68273,
    75860,
)

STORE_TYPES = ("a", "b", "c", "d")

_OPEN_COLUMNS = {0: "closed_sales", 1: "open_sales"}
_PROMO_COLUMNS = {0: "no_promo_sales", 1: "promo_sales"}


def _cast_to_string(name: str) -> Column:
    return col(name).cast("string")


def value_counts(days: DataFrame) -> DataFrame:
    """Count rows per state holiday, school holiday and assortment, ranked by descending count."""
    labels = {
        "state_holiday": holiday_name(col("state_holiday")),
        "school_holiday": _cast_to_string("school_holiday"),
        "assortment": assortment_name(col("assortment")),
    }
    rank_window = Window.partitionBy("column_name").orderBy(desc("row_count"), "label")
    return (
        with_counts(days)
        .select(explode_labels(labels, "column_name", "label"), "row_count")
        .where(col("label").isNotNull())
        .groupBy("column_name", "label")
        .agg(F.sum("row_count").alias("row_count"))
        .withColumn("count_rank", row_number().over(rank_window))
    )


def promo_share(history: DataFrame, horizon: DataFrame) -> DataFrame:
    """Return the row count and percentage per promotion value in both history and horizon."""
    tables = {"history": history, "horizon": horizon}
    row_count = col("row_count")
    counts_df = (
        union_with_source(
            {name: with_counts(table) for name, table in tables.items()}, "dataset"
        )
        .where(col("promo").isNotNull())
        .groupBy("dataset", "promo")
        .agg(F.sum(row_count).alias("row_count"))
        .withColumn(
            "percent",
            100 * row_count / F.sum(row_count).over(Window.partitionBy("dataset")),
        )
    )

    def when_dataset(name: str, value: Column) -> Column:
        return when(col("dataset") == name, value)

    return counts_df.groupBy("promo").agg(
        *(
            total(when_dataset(name, row_count)).alias(f"{name}_rows")
            for name in tables
        ),
        *(
            F.max(when_dataset(name, col("percent"))).alias(f"{name}_percent")
            for name in tables
        ),
    )


def sales_by_weekday(days: DataFrame) -> DataFrame:
    """Return mean sales per weekday (0 = Monday), derived from the date, not the source column."""
    return grouped_mean(days, "sales", weekday_index=weekday("sale_date"))


def sales_by_holiday(days: DataFrame) -> DataFrame:
    """Return mean sales per state holiday type and per school holiday flag."""
    labels = {
        "state": holiday_name(col("state_holiday")),
        "school": _cast_to_string("school_holiday"),
    }
    labelled_df = subtotal(days, "state_holiday", "school_holiday").select(
        "*", explode_labels(labels, "holiday_kind", "label")
    )
    return grouped_mean(
        labelled_df, "sales", holiday_kind=col("holiday_kind"), label=col("label")
    )


def customers_by_month(days: DataFrame) -> DataFrame:
    """Return mean customers per month of the year, separately for open and closed days."""
    is_open = col("is_open")
    return grouped_mean(
        days.where(is_open.isin(0, 1)),
        "customers",
        is_open=is_open,
        sale_month=F.month("sale_date"),
    )


def customers_by_season(days: DataFrame) -> DataFrame:
    """Return mean customers on open days per season."""
    return grouped_mean(
        days.where(col("is_open") == 1), "customers", season=season("sale_date")
    )


def weekday_month_matrix(days: DataFrame) -> DataFrame:
    """Pivot mean sales into one row per weekday and one column per month of the year."""
    month_columns = {month: f"month_{month}" for month in range(1, 13)}
    return (
        with_counts(days)
        .groupBy(weekday("sale_date").alias("weekday_index"))
        .agg(*pivot_mean_columns("sales", F.month("sale_date"), month_columns))
    )


def _pivot_monthly_means(
    days: DataFrame, flag_column: str, aliases: dict[int, str]
) -> DataFrame:
    return (
        with_counts(days)
        .where(col(flag_column).isNotNull())
        .groupBy(month_start("sale_date").alias("month_start"))
        .agg(*pivot_mean_columns("sales", col(flag_column), aliases))
    )


def monthly_by_open(days: DataFrame) -> DataFrame:
    """Return mean sales per month, pivoted into closed-day and open-day columns."""
    return _pivot_monthly_means(days, "is_open", _OPEN_COLUMNS)


def monthly_by_promo(days: DataFrame) -> DataFrame:
    """Return mean sales per month, pivoted into non-promotion and promotion columns."""
    return _pivot_monthly_means(days, "promo", _PROMO_COLUMNS)


def monthly_by_store_type(days: DataFrame) -> DataFrame:
    """Return mean sales per month and store type."""
    month = month_start("sale_date")
    return grouped_mean(days, "sales", month_start=month, store_type=col("store_type"))


def monthly_by_assortment(days: DataFrame) -> DataFrame:
    """Return mean sales per month and assortment level."""
    month = month_start("sale_date")
    assortment = assortment_name(col("assortment"))
    return grouped_mean(days, "sales", month_start=month, assortment_name=assortment)


def promo_and_store_type(
    days: DataFrame, store_types: Sequence[str] = STORE_TYPES
) -> DataFrame:
    """Pivot monthly mean sales by promotion and by store type, for months that have both."""
    type_columns = {code: f"type_{code}_sales" for code in store_types}
    return (
        with_counts(days)
        .groupBy(month_start("sale_date").alias("month_start"))
        .agg(
            *pivot_mean_columns("sales", col("promo"), _PROMO_COLUMNS),
            *pivot_mean_columns("sales", col("store_type"), type_columns),
            ((count("promo") > 0) & (count("store_type") > 0)).alias("has_both"),
        )
        .where("has_both")
        .drop("has_both")
    )


def sales_by_distance(
    days: DataFrame, edges: Sequence[int] = DISTANCE_BIN_EDGES
) -> DataFrame:
    """Return mean sales per competitor distance bin ``(lower, upper]``, including empty bins."""
    bins_df = literal_table(
        days.sparkSession,
        [(index, *bounds) for index, bounds in enumerate(pairwise(edges))],
        "bin_index int, lower_edge int, upper_edge int",
    )
    bin_index = right_closed_bin(col("competition_distance"), edges)
    means_df = grouped_mean(days, "sales", bin_index=bin_index)
    return bins_df.join(means_df, "bin_index", "left").fillna({"row_count": 0})


def headline_means(days: DataFrame) -> DataFrame:
    """Return the nine main breakdowns in long format: eight for sales and one for customers."""
    labels = {
        "weekday": weekday("sale_date").cast("string"),
        "month": date_format("sale_date", "yyyy-MM"),
        "state_holiday": holiday_name(col("state_holiday")),
        "school_holiday": _cast_to_string("school_holiday"),
        "promo": _cast_to_string("promo"),
        "is_open": _cast_to_string("is_open"),
        "store_type": col("store_type"),
        "assortment": assortment_name(col("assortment")),
        "open_customers": when(
            col("is_open") == 1, F.month("sale_date").cast("string")
        ),
    }
    is_customer_report = col("report") == "open_customers"
    mean = when(is_customer_report, measure_mean("customers")).otherwise(
        measure_mean("sales")
    )
    return (
        with_counts(days)
        .select("*", explode_labels(labels, "report", "label"))
        .where(col("label").isNotNull())
        .groupBy("report", "label")
        .agg(F.sum("row_count").alias("row_count"), mean.alias("mean_value"))
    )


def cube_keys() -> dict[str, Column]:
    """Return grouping keys that pre-aggregate the merged history without changing any report here.

    The cube grows with the number of dates and distinct codes, not with the number of stores. Each
    competitor distance is replaced by the upper edge of its bin in ``DISTANCE_BIN_EDGES``.
    """
    flags = ("is_open", "promo", "state_holiday", "school_holiday")
    keys = {
        name: col(name) for name in ("sale_date", *flags, "store_type", "assortment")
    }
    bin_index = right_closed_bin(col("competition_distance"), DISTANCE_BIN_EDGES)
    return keys | {
        "competition_distance": get(lit(list(DISTANCE_BIN_EDGES)), bin_index + 1)
    }
