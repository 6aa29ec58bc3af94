"""Per-store analyses: opening patterns, promotions, competitors and spend per customer.

Each analysis aggregates the daily rows to a few subtotals per store before any join, so after
map-side aggregation a heavily skewed store costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    covar_pop,
    inline,
    lit,
    make_date,
    stddev_pop,
    struct,
    try_divide,
    var_pop,
    when,
)

from storecast.functions.dates import iso_week, month_start
from storecast.functions.labels import is_promo_month
from storecast.operators.subtotals import (
    grouped_mean,
    measure_mean,
    subtotal_with_stores,
    with_counts,
)

WORKING_DAYS = 5


def _filter_open_days(history: DataFrame, *measures: str) -> DataFrame:
    """Filter to open days where all the given measures are non-null."""
    open_df = history.where(col("is_open") == 1)
    for name in measures:
        open_df = open_df.where(col(name).isNotNull())
    return open_df


def opening_patterns(df: DataFrame, *attributes: str) -> DataFrame:
    """Return each store's number of distinct open weekdays (Mon-Fri) and mean weekend sales.

    ``attributes`` are store-level columns of ``df`` to include in the result.
    """
    weekday = F.weekday("sale_date")
    is_open_weekday = (col("is_open") == 1) & (weekday < WORKING_DAYS)
    weekday_bit = when(is_open_weekday, F.pow(2, weekday).cast("int")).otherwise(0)
    return (
        with_counts(df)
        .groupBy("store_id", *attributes)
        .agg(
            bit_count(bit_or(weekday_bit)).alias("open_weekdays"),
            measure_mean("sales", weekday >= WORKING_DAYS).alias("weekend_sales"),
        )
    )


def _opens_all_weekdays() -> Column:
    return col("open_weekdays") == WORKING_DAYS


def weekday_coverage(habits: DataFrame) -> DataFrame:
    """Count the stores of each type that were open on all five weekdays and on only some.

    ``habits`` is the output of ``opening_patterns`` and must include ``store_type``.
    """
    return (
        habits.where(col("store_type").isNotNull() & (col("open_weekdays") > 0))
        .groupBy("store_type")
        .agg(
            count_if(_opens_all_weekdays()).alias("all_weekday_stores"),
            count_if(~_opens_all_weekdays()).alias("other_stores"),
        )
    )


def weekend_sales_by_cohort(habits: DataFrame) -> DataFrame:
    """Compare weekend sales of stores open on all weekdays with the rest, weighted equally by store.

    ``habits`` is the output of ``opening_patterns``. Both cohorts are returned, even if empty.
    """
    cohorts = {"all_weekdays": _opens_all_weekdays(), "other": ~_opens_all_weekdays()}
    cohort_structs = []
    for name, is_member in cohorts.items():
        sales = when(is_member, col("weekend_sales"))
        cohort_structs.append(
            struct(
                lit(name).alias("cohort"),
                count(sales).alias("store_count"),
                avg(sales).alias("mean_weekend_sales"),
            )
        )
    return habits.agg(array(*cohort_structs).alias("rows")).select(inline("rows"))


def promo_uplift(history: DataFrame) -> DataFrame:
    """Compute each store's promo to non-promo ratios of mean sales and customers on open days."""
    is_promo = col("promo") == 1
    is_non_promo = col("promo") == 0

    def conditional_mean(measure: str, condition: Column) -> Column:
        return avg(when(condition, col(measure)))

    def uplift_ratio(measure: str) -> Column:
        return try_divide(
            conditional_mean(measure, is_promo), conditional_mean(measure, is_non_promo)
        )

    return (
        _filter_open_days(history, "sales", "customers")
        .where(is_promo | is_non_promo)
        .groupBy("store_id")
        .agg(
            count_if(is_promo).alias("promo_rows"),
            count_if(is_non_promo).alias("plain_rows"),
            conditional_mean("sales", is_promo).alias("promo_sales"),
            conditional_mean("sales", is_non_promo).alias("plain_sales"),
            uplift_ratio("sales").alias("sales_ratio"),
            uplift_ratio("customers").alias("customers_ratio"),
        )
    )


def competitor_opening_effect(history: DataFrame, stores: DataFrame) -> DataFrame:
    """Compare mean open-day sales before and after the nearest competitor opened, if both exist."""
    year = col("competition_open_since_year")
    month = col("competition_open_since_month")
    is_valid_date = year.between(1, 9999) & month.between(1, 12)
    opening_date = when(is_valid_date, make_date(year, month, lit(1)))
    openings_df = stores.where(is_valid_date).select(
        "store_id", opening_date.alias("opening_date")
    )

    # Opening dates fall on the first of a month, so each month is entirely before or after.
    monthly_df = subtotal_with_stores(
        _filter_open_days(history, "sales"),
        openings_df,
        month_start("sale_date").alias("month_start"),
    )
    is_before = col("month_start") < col("opening_date")
    return (
        monthly_df.groupBy("store_id", "opening_date")
        .agg(
            F.sum(when(is_before, col("row_count"))).alias("rows_before"),
            F.sum(when(~is_before, col("row_count"))).alias("rows_after"),
            measure_mean("sales", is_before).alias("sales_before"),
            measure_mean("sales", ~is_before).alias("sales_after"),
        )
        .dropna(subset=["rows_before", "rows_after"])
        .withColumn("sales_ratio", try_divide("sales_after", "sales_before"))
    )


def recurring_promo_effect(history: DataFrame, stores: DataFrame) -> DataFrame:
    """Return mean open-day sales by phase for each store in the recurring promotion.

    The phases are ``before`` the store joined, ``active`` in its promotion months and ``between``.
    """
    # Compare (year, week) structs, not dates, because the start week may not exist in that year.
    start_week = struct(
        col("promo2_since_year").alias("year"), col("promo2_since_week").alias("week")
    )
    promo_stores_df = stores.where(col("promo2") == 1).dropna(
        subset=["promo2_since_year", "promo2_since_week", "promo_interval"]
    )
    weekly_df = subtotal_with_stores(
        _filter_open_days(history, "sales"),
        promo_stores_df,
        iso_week("sale_date").alias("iso_week"),
        F.month("sale_date").alias("sale_month"),
    )
    phase = (
        when(col("iso_week") < start_week, "before")
        .when(is_promo_month(col("promo_interval"), col("sale_month")), "active")
        .otherwise("between")
    )
    return grouped_mean(weekly_df, "sales", store_id=col("store_id"), phase=phase)


def customers_sales_fit(history: DataFrame) -> DataFrame:
    """Fit a per-store least-squares regression of open-day sales on customers, with correlation."""

    def has_variance(name: str) -> Column:
        return F.min(name) < F.max(name)

    covariance = covar_pop("sales", "customers")
    slope = when(
        has_variance("customers"), try_divide(covariance, var_pop("customers"))
    )
    correlation = try_divide(covariance, stddev_pop("sales") * stddev_pop("customers"))
    return (
        _filter_open_days(history, "sales", "customers")
        .groupBy("store_id")
        .agg(
            count("*").alias("row_count"),
            slope.alias("slope"),
            (avg("sales") - slope * avg("customers")).alias("intercept"),
            when(has_variance("customers") & has_variance("sales"), correlation).alias(
                "correlation"
            ),
        )
    )
