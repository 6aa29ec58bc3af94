"""Streaming jobs over incoming history files. Rows are not deduplicated.

These jobs update running totals, so each merge is tagged with its batch ID to skip replays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    desc,
    inline,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    year,
)
from pyspark.sql.types import StructType

from storecast.functions.dates import date_bit, date_block, week_end
from storecast.functions.numeric import total
from storecast.operators.joins import join_lookup
from storecast.operators.series import WINDOW_LENGTH
from storecast.operators.subtotals import with_counts
from storecast.runtime import checkpoint
from storecast.schemas import STORE_DAY
from storecast.sources.stored_tables import PartitionedMergeTable
from storecast.streaming.job import DEFAULT_BUCKETS, StreamJob, store_bucketed_table


class WeeklySalesByStoreType(StreamJob):
    """Aggregate row count, total sales and mean sales by week (Monday to Sunday) and store type."""

    _SCHEMA = (
        "week_end date, store_type string, row_count bigint, total_sales bigint, "
        "mean_sales double, sales_count bigint"
    )

    def __init__(self, stores: DataFrame, job_dir: str) -> None:
        super().__init__(job_dir)
        self._types = stores.select("store_id", "store_type").dropna()
        spark = stores.sparkSession
        schema = StructType.fromDDL(self._SCHEMA)
        self._weeks = PartitionedMergeTable(
            spark, f"{job_dir}/weeks", schema, "year", year("week_end")
        )

    def _combine(self, existing_df: DataFrame, daily_df: DataFrame) -> DataFrame:
        sums = [
            total(name).alias(name)
            for name in ("row_count", "total_sales", "sales_count")
        ]
        weekly_df = (
            daily_df.groupBy("store_id", "week_end")
            .agg(*sums)
            .join(self._types, "store_id")
        )
        return (
            existing_df.unionByName(weekly_df, allowMissingColumns=True)
            .groupBy("week_end", "store_type")
            .agg(*sums)
            .withColumn("mean_sales", try_divide("total_sales", "sales_count"))
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        daily_df = with_counts(batch_df).withColumns(
            {"week_end": week_end("sale_date"), "total_sales": col("sales")}
        )
        self._weeks.merge(daily_df, self._combine, batch_id)

    def read(self) -> DataFrame:
        return self._weeks.read().drop("sales_count")


def _prune_old_date_blocks(daily_df: DataFrame) -> DataFrame:
    """Drop each store's date blocks that are followed by at least ``WINDOW_LENGTH`` distinct dates.

    Dates are counted with bitmaps, so no task holds one entry per day of a large backlog.
    """
    block = date_block("sale_date")
    date_count = bit_count(bit_or(date_bit("sale_date"))).alias("dates")
    latest_first = Window.partitionBy("store_id").orderBy(desc("block"))
    cutoffs_df = (
        daily_df.groupBy("store_id", block.alias("block"))
        .agg(date_count)
        .withColumn("later_dates", F.sum("dates").over(latest_first) - col("dates"))
        .where(col("later_dates") >= WINDOW_LENGTH)
        .groupBy("store_id")
        .agg(F.max("block").alias("outdated"))
    )
    joined_df = join_lookup(daily_df, checkpoint(cutoffs_df), ["store_id"], "left")
    return joined_df.where(coalesce(block > col("outdated"), lit(True))).drop(
        "outdated"
    )


class LatestWindows(StreamJob):
    """Maintain each store's latest daily sales as the input window for a sequence model.

    The table keeps a sum and count per date because later rows for that date change its mean.
    Dates are never removed from the input, so one that leaves the window can be safely evicted.
    """

    _SCHEMA = (
        "store_id bigint, first_date date, last_date date, past_values array<double>, "
        "is_ready boolean, days array<struct<sale_date: date, sales: double, sales_count: bigint>>"
    )

    def __init__(
        self, spark: SparkSession, job_dir: str, buckets: int = DEFAULT_BUCKETS
    ) -> None:
        super().__init__(job_dir)
        self._windows = store_bucketed_table(
            spark, f"{job_dir}/windows", self._SCHEMA, buckets
        )

    def _combine(self, existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        daily_df = existing_df.select("store_id", inline("days"))
        new_df = _prune_old_date_blocks(new_df)
        date_rank = row_number().over(
            Window.partitionBy("store_id").orderBy(desc("sale_date"))
        )
        day_struct = struct("sale_date", "sales", "sales_count")
        return (
            daily_df.unionByName(with_counts(new_df).select(daily_df.columns))
            .groupBy(*STORE_DAY)
            .agg(
                F.sum("sales").alias("sales"), F.sum("sales_count").alias("sales_count")
            )
            .withColumn("age", date_rank)
            .where(col("age") <= WINDOW_LENGTH)
            .groupBy("store_id")
            .agg(sort_array(collect_list(day_struct)).alias("days"))
            .withColumns(
                {
                    "first_date": array_min("days.sale_date"),
                    "last_date": array_max("days.sale_date"),
                    "past_values": transform(
                        "days", lambda day: day.sales / day.sales_count
                    ),
                    "is_ready": size("days") == WINDOW_LENGTH,
                }
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._windows.merge(
            batch_df.where(col("sales").isNotNull()), self._combine, batch_id
        )

    def read(self) -> DataFrame:
        return self._windows.read().drop("days")
