"""Deduplicate late-arriving and restated daily reports and upsert them into the sales history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    col,
    count,
    desc,
    row_number,
    when,
    zeroifnull,
)

from storecast.functions.dates import date_bit, date_block, month_start
from storecast.functions.numeric import total
from storecast.operators.joins import join_lookup
from storecast.runtime import checkpoint
from storecast.schemas import STORE_DAY


def winning_reports(reports: DataFrame) -> DataFrame:
    """Return the latest report for each store and date, breaking ties by highest ``report_id``.

    The operation is associative and commutative, so reports can be merged in any batches and any
    order. Spark keeps only each partition's top report per key before the shuffle, which prevents
    skew from hot keys.
    """
    latest_first = Window.partitionBy(*STORE_DAY).orderBy(
        desc("received_at"), desc("report_id")
    )
    ranked_df = reports.withColumn("place", row_number().over(latest_first))
    return ranked_df.where(col("place") == 1).drop("place")


def _exclude_reported_days(rows: DataFrame, reports: DataFrame) -> DataFrame:
    """Anti-join ``rows`` to ``reports`` on store and date, using bitmaps of 64 dates per row."""
    join_keys = ["store_id", "_block"]
    block = date_block("sale_date")
    bit = date_bit("sale_date")
    bitmaps_df = (
        reports.withColumn("_block", block)
        .groupBy(join_keys)
        .agg(bit_or(bit).alias("_dates"))
    )
    keyed_df = rows.withColumn("_block", block)
    joined_df = join_lookup(
        keyed_df, checkpoint(bitmaps_df), join_keys, "left", is_long=True
    )
    is_reported = zeroifnull(col("_dates").bitwiseAND(bit)) != 0
    return joined_df.where(~is_reported).drop("_block", "_dates")


def apply_reports(rows: DataFrame, reports: DataFrame) -> DataFrame:
    """Upsert the latest report for each store and date, replacing all existing rows for that key.

    ``rows`` may contain previously applied reports, identified by a non-null ``report_id``. They
    are deduplicated together with the new reports, so a stale report arriving late has no effect.
    """
    combined_df = rows.unionByName(reports, allowMissingColumns=True)
    is_report = col("report_id").isNotNull()
    unchanged_df = _exclude_reported_days(combined_df.where(~is_report), reports)
    return unchanged_df.unionByName(winning_reports(combined_df.where(is_report)))


def monthly_totals(daily_df: DataFrame) -> DataFrame:
    """Return the row count and total sales per store and month."""
    return daily_df.groupBy(
        "store_id", month_start("sale_date").alias("month_start")
    ).agg(count("*").alias("row_count"), total("sales").alias("total_sales"))


def restated_monthly_totals(daily_df: DataFrame) -> DataFrame:
    """Compute ``monthly_totals`` over a union of original rows and deduplicated reports.

    A report, identified by a non-null ``report_id``, supersedes all other rows for its store and
    date.
    """
    is_report = col("report_id").isNotNull()
    has_report = bool_or(is_report)
    reported_sales = F.max(when(is_report, col("sales")))
    return (
        daily_df.groupBy(*STORE_DAY)
        .agg(
            when(has_report, 1).otherwise(count("*")).alias("rows"),
            when(has_report, reported_sales).otherwise(F.sum("sales")).alias("sales"),
        )
        .groupBy("store_id", month_start("sale_date").alias("month_start"))
        .agg(F.sum("rows").alias("row_count"), total("sales").alias("total_sales"))
    )


def daily_totals(latest_reports: DataFrame) -> DataFrame:
    """Return the store count, total sales and total customers per date.

    The input must have one row per store and date.
    """
    return latest_reports.groupBy("sale_date").agg(
        count("*").alias("store_count"),
        total("sales").alias("total_sales"),
        total("customers").alias("total_customers"),
    )
