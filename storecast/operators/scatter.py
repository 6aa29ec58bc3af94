"""Scatter plot data for customers vs. sales: all points, a 2D histogram and a monthly sample."""

from __future__ import annotations

import random
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    last,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
    year,
)

from storecast.functions.dates import month_start
from storecast.functions.numeric import floor_to_multiple
from storecast.operators.frames import literal_table
from storecast.runtime import checkpoint

_POINT = ("store_id", "sale_date", "customers", "sales")

# Each counting pass extends the hash prefix by _BITS_PER_PASS bits, until every hash range that
# contains a sampled row has at most _MAX_RANGE_ROWS rows.
_TICKET_BITS, _BITS_PER_PASS = 60, 10
_MAX_RANGE_ROWS = 2**14
_RANGE = ["month_start", "prefix"]


def scatter_points(history: DataFrame) -> DataFrame:
    """Select store, date, customers and sales from rows where both measures are non-null."""
    has_measures = col("customers").isNotNull() & col("sales").isNotNull()
    return history.where(has_measures).select(*_POINT)


def grid_cell(customers_step: int = 100, sales_step: int = 1000) -> dict[str, Column]:
    """Return expressions for a row's year and its cell in a customers-by-sales grid."""
    return {
        "sale_year": year("sale_date"),
        "customers_from": floor_to_multiple(col("customers"), customers_step),
        "sales_from": floor_to_multiple(col("sales"), sales_step),
    }


def grid_density(
    history: DataFrame, customers_step: int = 100, sales_step: int = 1000
) -> DataFrame:
    """Count the points per year in each cell of a customers-by-sales grid."""
    keys = grid_cell(customers_step, sales_step)
    return (
        scatter_points(history)
        .withColumns(keys)
        .groupBy(*keys)
        .agg(count("*").alias("row_count"))
    )


def _sample_ranks(month_counts_df: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample distinct row ranks for each month. Only one row per month is collected."""

    def generate_samples() -> Iterator[tuple]:
        for month, row_count in month_counts_df.collect():
            ranks = random.Random(f"{seed} {month}").sample(
                range(row_count), min(size, row_count)
            )
            yield from (
                (month, sample_no, row_count, 0, rank)
                for sample_no, rank in enumerate(ranks, 1)
            )

    schema = (
        "month_start date, sample_no int, month_rows bigint, prefix bigint, rank bigint"
    )
    return literal_table(month_counts_df.sparkSession, generate_samples(), schema)


def _split_ranges(candidates_df: DataFrame, next_prefix: Column) -> DataFrame:
    """Count rows per ``next_prefix`` subrange, flagging those that need splitting as ``wide``."""
    row_count = count("*")
    needs_split = (row_count > _MAX_RANGE_ROWS) & (F.min("ticket") < F.max("ticket"))
    subrange = struct(
        "longer", row_count.alias("rows"), needs_split.alias("wide")
    ).alias("part")
    grouped = candidates_df.withColumn("longer", next_prefix).groupBy(*_RANGE, "longer")
    return grouped.agg(subrange).drop("longer")


def _locate_sampled_ranks(samples_df: DataFrame, parts: DataFrame) -> DataFrame:
    """Assign each sample the subrange (``part``) containing it, and its rank within that part."""
    running_window = Window.partitionBy(_RANGE).rowsBetween(
        Window.unboundedPreceding, 0
    )
    first_rank = F.sum("part.rows").over(running_window.orderBy("part")) - col(
        "part.rows"
    )
    combined_df = parts.unionByName(samples_df, allowMissingColumns=True)
    combined_df = combined_df.withColumn("rank", coalesce("rank", first_rank))
    # Subrange rows have a null sample_no, so they sort before a sample with the same rank.
    rank_window = running_window.orderBy("rank", "sample_no")
    start_rank = F.max(when(col("sample_no").isNull(), col("rank"))).over(rank_window)
    location_columns = {
        "part": last("part", True).over(rank_window),
        "rank": col("rank") - start_rank,
    }
    return combined_df.withColumns(location_columns).where(col("sample_no").isNotNull())


def monthly_sample(history: DataFrame, size: int = 200, seed: int = 42) -> DataFrame:
    """Sample ``size`` points from each month, uniformly and without replacement.

    A month's rows are logically ordered by a hash of their values (``ticket``), and the sample is
    the rows at random ranks in that order. Duplicate rows get distinct, consecutive ranks, so each
    is equally likely to be sampled. The result depends only on the values, not on the names,
    number or order of the input files, or on how they are partitioned.

    No global sort is needed. A counting pass finds the hash range containing each rank; a second
    pass is needed from about 16 million rows per month, and a third from 16 billion. Only the rows
    in the final ranges are then shuffled, with duplicates aggregated beforehand.
    """
    row_hash = shiftrightunsigned(xxhash64(lit(seed), *_POINT), 64 - _TICKET_BITS)
    key_columns = {
        "month_start": month_start("sale_date"),
        "ticket": row_hash,
        "prefix": lit(0),
    }
    candidates_df = points_df = scatter_points(history).withColumns(key_columns)
    samples_df = None
    for shift_bits in reversed(range(0, _TICKET_BITS, _BITS_PER_PASS)):
        next_prefix = shiftright("ticket", shift_bits)
        subranges_df = checkpoint(_split_ranges(candidates_df, next_prefix))
        if samples_df is None:
            samples_df = _sample_ranks(
                subranges_df.groupBy("month_start").agg(F.sum("part.rows")), size, seed
            )
        located_df = checkpoint(_locate_sampled_ranks(samples_df, subranges_df))
        samples_df = located_df.withColumn("prefix", col("part.longer")).drop("part")
        # There are at most `size` samples per calendar month, which bounds the broadcast size.
        candidates_df = points_df.withColumn("prefix", next_prefix).join(
            broadcast(samples_df), _RANGE, "semi"
        )
        if located_df.where("part.wide").isEmpty():
            break

    point_counts_df = candidates_df.groupBy(*_RANGE, "ticket", *_POINT).agg(
        count("*").alias("rows")
    )
    subranges_df = point_counts_df.select(
        *_RANGE, struct("ticket", *_POINT, "rows").alias("part")
    )
    point_columns = (f"part.{name}" for name in _POINT)
    return _locate_sampled_ranks(samples_df, subranges_df).select(
        "month_start", "sample_no", "month_rows", *point_columns
    )
