"""Finance reporting: weekly forecast totals with a year-over-year comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, date_sub, struct

from storecast.functions.dates import week_end
from storecast.schemas import STORE_DAY

# Exactly 52 weeks, so that each day is compared with the same weekday.
DAYS_TO_LAST_YEAR = 364


def deduplicate_horizon(horizon: DataFrame) -> DataFrame:
    """Deduplicate the horizon by store and date, keeping the row with the highest ``row_id``."""
    value_cols = [
        name for name in horizon.columns if name not in ("row_id", *STORE_DAY)
    ]
    # Unlike a window ranking, an aggregate is pruned from the plan when only the dates are read.
    latest = horizon.groupBy(*STORE_DAY).agg(
        F.max(struct("row_id", *value_cols)).alias("latest")
    )
    return latest.select(*STORE_DAY, "latest.*").select(horizon.columns)


def weekly_totals(
    forecast: DataFrame, horizon: DataFrame, history: DataFrame
) -> DataFrame:
    """Sum predicted sales and last year's sales for the same days, per store and week.

    ``forecast`` must have one row per store and date in ``horizon``.
    """
    last_year_date = date_sub("sale_date", DAYS_TO_LAST_YEAR)
    # Literal bounds are pushed down to the scan, which then reads only about six weeks of history.
    start_date, end_date = horizon.agg(
        F.min(last_year_date), F.max(last_year_date)
    ).first()
    last_year_sales = (
        history.where(col("sale_date").between(start_date, end_date))
        .groupBy(
            "store_id", date_add("sale_date", DAYS_TO_LAST_YEAR).alias("sale_date")
        )
        .agg(F.sum("sales").alias("last_year_sales"))
    )
    return (
        forecast.join(last_year_sales, list(STORE_DAY), "left")
        .groupBy("store_id", week_end("sale_date").alias("week_end"))
        .agg(
            count("*").cast("int").alias("day_count"),
            F.sum("predicted_sales").alias("predicted_total"),
            F.sum("last_year_sales").alias("last_year_total"),
        )
    )
