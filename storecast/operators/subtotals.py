"""Subtotals: daily rows pre-aggregated to sums and counts, from which exact means can be derived.

Reports accept either daily rows or subtotals. This lets them aggregate the history before joining
it to the stores table, and lets many reports share a single scan of the history.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, grouping, lit, try_divide, when

from storecast.runtime import checkpoint
from storecast.schemas import MEASURES


def _measure_columns(df: DataFrame) -> list[str]:
    return [name for name in MEASURES if name in df.columns]


def with_counts(df: DataFrame) -> DataFrame:
    """Add count columns so each daily row is a one-row subtotal. Subtotals are returned as is."""
    if "row_count" in df.columns:
        return df
    counts = {
        f"{name}_count": col(name).isNotNull().cast("bigint")
        for name in _measure_columns(df)
    }
    return df.withColumns({"row_count": lit(1).cast("bigint"), **counts})


def _sum_aggregates(df: DataFrame) -> list[Column]:
    measures = _measure_columns(df)
    count_columns = ["row_count", *(f"{name}_count" for name in measures)]
    return [
        *(F.sum(name).alias(name) for name in count_columns),
        *(F.sum(col(name).cast("double")).alias(name) for name in measures),
    ]


def subtotal(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate by ``keys`` into ``row_count`` and each measure's sum and non-null count."""
    return with_counts(df).groupBy(*keys).agg(*_sum_aggregates(df))


def subtotal_sets(df: DataFrame, *key_sets: Mapping[str, Column]) -> list[DataFrame]:
    """Return a ``subtotal`` per grouping set, all computed and checkpointed in a single scan."""
    alias_maps = [
        {f"{name}_{index}": name for name in keys}
        for index, keys in enumerate(key_sets)
    ]
    keys = {
        alias: key_set[aliases[alias]]
        for key_set, aliases in zip(key_sets, alias_maps)
        for alias in aliases
    }
    grouped = (
        with_counts(df)
        .withColumns(keys)
        .groupingSets(list(map(list, alias_maps)), *keys)
    )
    set_flags = [grouping(min(aliases)) == 0 for aliases in alias_maps]
    subtotals_df = checkpoint(
        grouped.agg(array(*set_flags).alias("is_set"), *_sum_aggregates(df))
    )
    return [
        subtotals_df.where(col("is_set")[index])
        .withColumnsRenamed(aliases)
        .drop("is_set", *keys)
        for index, aliases in enumerate(alias_maps)
    ]


def subtotal_with_stores(
    history: DataFrame, stores: DataFrame, *keys: Column | str
) -> DataFrame:
    """Subtotal by store and ``keys``, then join store attributes. Unmatched stores are dropped.

    Every store has roughly the same number of subtotals, so the join key is not skewed and Spark
    can choose between a broadcast and a shuffle join based on size.
    """
    return subtotal(history, "store_id", *keys).join(stores, "store_id")


def measure_mean(measure: str, condition: Column | None = None) -> Column:
    """Return an aggregate for a measure's mean over subtotal rows, or null if it has no values."""
    amount = col(measure).cast("double")
    count = col(f"{measure}_count")
    if condition is not None:
        amount = when(condition, amount)
        count = when(condition, count)
    return try_divide(F.sum(amount), F.sum(count))


def grouped_mean(df: DataFrame, measure: str, **keys: Column) -> DataFrame:
    """Compute ``row_count`` and ``mean_<measure>`` by ``keys``, dropping rows with a null key."""
    return (
        with_counts(df)
        .withColumns(keys)
        .dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(
            F.sum("row_count").alias("row_count"),
            measure_mean(measure).alias(f"mean_{measure}"),
        )
    )


def pivot_mean_columns(measure: str, pivot: Column, aliases: dict) -> list[Column]:
    """Return aggregates that pivot a measure's mean into one aliased column per ``pivot`` value."""
    return [
        measure_mean(measure, pivot == value).alias(name)
        for value, name in aliases.items()
    ]
