"""Data profiling: column statistics, missing values, join key audits and previews."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    bround,
    col,
    count,
    count_if,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    lit,
    row_number,
    weekday,
    when,
    xxhash64,
)

from storecast.functions.numeric import total
from storecast.operators.frames import nan_to_null, union_with_source, summarize_columns
from storecast.schemas import STORE_DAY

# 2**14 HyperLogLog registers give a standard error of 0.8% using 16 kB per column.
_SKETCH_BITS = 14


def _profile_columns(table: DataFrame) -> DataFrame:
    dtypes = dict(table.dtypes)

    def build_aggregates(name: str) -> list[Column]:
        return [
            lit(table.columns.index(name) + 1).alias("column_position"),
            lit(dtypes[name]).alias("data_type"),
            count("*").alias("row_count"),
            count(name).alias("non_null_count"),
        ]

    return summarize_columns(nan_to_null(table), table.columns, build_aggregates)


def table_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's position, type, row count and non-null count, in one scan per table."""
    return union_with_source(
        {name: _profile_columns(table) for name, table in tables.items()}, "table_name"
    )


def missing_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the columns with null or NaN values, ranked by descending missing count per table."""
    missing_count = col("missing_count")
    rank_window = Window.partitionBy("table_name").orderBy(
        missing_count.desc(), "column_name"
    )
    return (
        table_profile(tables)
        .withColumn("missing_count", col("row_count") - col("non_null_count"))
        .where(missing_count > 0)
        .select(
            "table_name",
            "column_name",
            missing_count,
            bround(100 * missing_count / col("row_count"), 1).alias("missing_percent"),
            "data_type",
            row_number().over(rank_window).alias("worst_rank"),
        )
    )


def _cardinality_aggregates(name: str) -> list[Column]:
    # Hash first so that the sketch accepts dates and doubles and does not ignore empty strings.
    hashed = when(col(name).isNotNull(), xxhash64(name))
    estimate = hll_sketch_estimate(hll_sketch_agg(hashed, _SKETCH_BITS))
    return [
        count(name).alias("value_count"),
        least(estimate, count(name)).alias("distinct_estimate"),
    ]


def approx_cardinality(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Estimate each column's distinct count using fixed-size HyperLogLog sketches."""
    estimates = {
        name: summarize_columns(
            nan_to_null(table), table.columns, _cardinality_aggregates
        )
        for name, table in tables.items()
    }
    return union_with_source(estimates, "table_name")


def head_and_tail(
    table: DataFrame, sort_cols: Sequence[str], head: int = 10, tail: int = 5
) -> DataFrame:
    """Return the first and last rows by ``sort_cols``, using per-partition top-k, not a full sort.

    The remaining columns break ties, so the preview does not depend on physical row order.
    """
    sort_cols = [*sort_cols, *(name for name in table.columns if name not in sort_cols)]
    previews = {
        "head": table.orderBy(*sort_cols).limit(head),
        "tail": table.orderBy(*map(desc, sort_cols)).limit(tail),
    }
    rank = row_number().over(Window.partitionBy("side").orderBy(*sort_cols))
    return union_with_source(previews, "side").select(
        "side", rank.alias("place"), *table.columns
    )


def audit_join_keys(
    history: DataFrame, horizon: DataFrame, stores: DataFrame
) -> DataFrame:
    """Report whether each store ID is in ``stores``, and count its duplicates and conflicting days.

    Rows are aggregated in stages (by distinct row, store-day, then store) and the three tables
    are unioned rather than joined, so a skewed store's rows never all land in one task.
    """
    occurrences = col("copies")
    is_wrong_weekday = col("day_of_week") != weekday("sale_date") + 1
    daily_counts = (
        history.groupBy(*history.columns)
        .agg(count("*").alias("copies"))
        .groupBy(*STORE_DAY)
        .agg(
            F.sum(occurrences).alias("day_rows"),
            count("*").alias("versions"),
            F.sum(when(is_wrong_weekday, occurrences)).alias("wrong_weekday_rows"),
        )
    )
    sources = {
        "history": daily_counts,
        "horizon": horizon.select("store_id"),
        "stores": stores.select("store_id"),
    }
    source = col("source")
    return (
        union_with_source(sources, "source")
        .groupBy("store_id")
        .agg(
            bool_or(source == "stores").alias("in_stores"),
            total("day_rows").alias("history_rows"),
            count_if(source == "horizon").alias("horizon_rows"),
            count_if(source == "history").alias("history_days"),
            total(col("day_rows") - col("versions")).alias("repeated_rows"),
            count_if(col("versions") > 1).alias("conflicting_days"),
            total("wrong_weekday_rows").alias("wrong_weekday_rows"),
        )
    )
