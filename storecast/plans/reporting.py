"""Reporting job: build all sales reports from the merged tables and write each as Parquet."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_add, lit, try_divide, weekday

from storecast.functions.dates import REFERENCE_MONDAY
from storecast.operators import (
    holidays,
    periods,
    reports,
    scatter,
    series,
    store_analysis,
)
from storecast.operators.subtotals import subtotal_sets
from storecast.runtime import run_concurrently
from storecast.schemas import STORE_DAY
from storecast.sources.tables import write_table

log = logging.getLogger(__name__)

HEADLINE_REPORT = "headline_means"

# These reports need no store-level detail, so they share one small pre-aggregated cube.
_CUBE_REPORTS = {
    HEADLINE_REPORT: reports.headline_means,
    "value_counts": reports.value_counts,
    "resample_sales": periods.resample_sales,
    "seasonal_decompose": periods.seasonal_decompose,
    "sales_by_weekday": reports.sales_by_weekday,
    "sales_by_holiday": reports.sales_by_holiday,
    "customers_by_month": reports.customers_by_month,
    "customers_by_season": reports.customers_by_season,
    "weekday_month_matrix": reports.weekday_month_matrix,
    "sales_by_distance": reports.sales_by_distance,
    "monthly_by_open": reports.monthly_by_open,
    "monthly_by_promo": reports.monthly_by_promo,
    "monthly_by_store_type": reports.monthly_by_store_type,
    "monthly_by_assortment": reports.monthly_by_assortment,
    "promo_and_store_type": reports.promo_and_store_type,
}


@contextmanager
def _reports_by_store_day(
    history: DataFrame,
) -> Iterator[dict[str, Callable[[], DataFrame]]]:
    """Yield builders for the per-store time series reports, which share their shuffles and sort.

    While the context is open, the store-day rows are persisted to disk in compressed columnar
    format, which takes a fraction of the space of a checkpoint.
    """
    daily_df = holidays.holiday_periods(history, *holidays.daily_subtotal_aggregates())
    daily_df = daily_df.withColumn("day_sales", try_divide("sales", "sales_count"))
    daily_df = series.with_growth(daily_df, "day_sales").persist(StorageLevel.DISK_ONLY)
    growth_columns = (
        *STORE_DAY,
        "day_sales",
        "previous_date",
        "sales_change",
        "growth_rate",
    )
    try:
        daily_df.count()
        yield {
            "growth_rate": lambda: daily_df.where(col("day_sales").isNotNull()).select(
                *growth_columns
            ),
            "holiday_period_sales": partial(holidays.period_sales, daily_df),
        }
    finally:
        daily_df.unpersist()


def _reports_from_subtotals(
    history: DataFrame, horizon: DataFrame
) -> dict[str, Callable[[], DataFrame]]:
    """Return builders for the other reports, using three grouping sets with map-side aggregation."""
    # Opening patterns depend only on the weekday, so map all dates to a single reference week.
    reference_date = date_add(lit(REFERENCE_MONDAY), weekday("sale_date"))
    store_keys = {name: col(name) for name in ("store_id", "store_type", "is_open")}
    grid_keys = scatter.grid_cell()
    cube_df, weekday_df, grid_df = subtotal_sets(
        history,
        reports.cube_keys(),
        store_keys | {"sale_date": reference_date},
        grid_keys,
    )
    opening_patterns_df = store_analysis.opening_patterns(weekday_df, "store_type")
    return {
        **{
            name: partial(report_fn, cube_df)
            for name, report_fn in _CUBE_REPORTS.items()
        },
        "promo_share": partial(reports.promo_share, cube_df, horizon),
        "weekday_coverage": partial(
            store_analysis.weekday_coverage, opening_patterns_df
        ),
        "weekend_sales_by_cohort": partial(
            store_analysis.weekend_sales_by_cohort, opening_patterns_df
        ),
        "customers_sales_density": lambda: grid_df.select(
            *grid_keys, "row_count"
        ).dropna(),
    }


def write_reports(
    merged_history: DataFrame, merged_horizon: DataFrame, output_dir: str
) -> dict[str, DataFrame]:
    """Write each report to ``<output_dir>/<name>`` in overwrite mode and return them by name.

    All twenty-one reports are built from two scans of the history, and nothing stays cached.
    """
    spark = merged_history.sparkSession
    written_reports: dict[str, DataFrame] = {}

    def write_report(name: str, build_fn: Callable[[], DataFrame]) -> None:
        written_reports[name] = write_table(build_fn(), f"{output_dir}/{name}")

    def write_all(builders: dict[str, Callable[[], DataFrame]]) -> None:
        run_concurrently(
            spark, *(partial(write_report, *item) for item in builders.items())
        )

    def write_store_day_reports() -> None:
        with _reports_by_store_day(merged_history) as builders:
            write_all(builders)

    run_concurrently(
        spark,
        lambda: write_all(_reports_from_subtotals(merged_history, merged_horizon)),
        write_store_day_reports,
    )
    log.info("Wrote %d reports to %s", len(written_reports), output_dir)
    return written_reports
