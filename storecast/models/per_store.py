"""Per-store ridge regressions, which capture store-level baselines that a single forest misses.

All terms are binary, so each day is encoded as a bitmask. Spark aggregates a store's rows to a
count and a sum per bitmask. There are at most ``2 + 2**3 * 7 * 12`` bitmasks regardless of row
count, and these sufficient statistics give exactly the same fit as the raw rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    get,
    lit,
    month,
    weekday,
    when,
    zeroifnull,
)

from storecast.functions.numeric import clip
from storecast.operators.holidays import HOLIDAY_CODES
from storecast.operators.joins import join_lookup
from storecast.operators.series_tasks import per_series

# L2 penalties. Each effect is shrunk as if this many extra days had shown no effect. The closed and
# open intercepts get just enough to keep the system solvable for a store with only one of them.
_EFFECT_PENALTY = 1.0
_INTERCEPT_PENALTY = 1e-9

# Bit position of each term. Weekdays and months each occupy a contiguous range of bits.
_CLOSED, _OPEN, _PROMO, _SCHOOL_HOLIDAY, _STATE_HOLIDAY, _MONDAY = range(6)
_JANUARY = _MONDAY + 7
_NUM_TERMS = _JANUARY + 12


def _open_day_term_bits() -> list[Column]:
    """Return the bit positions set for an open day; null where a term does not apply."""
    return [
        lit(_OPEN),
        when(col("promo") > 0, _PROMO),
        when(col("school_holiday") > 0, _SCHOOL_HOLIDAY),
        when(col("state_holiday").isin(*HOLIDAY_CODES), _STATE_HOLIDAY),
        weekday("sale_date") + _MONDAY,
        month("sale_date") + (_JANUARY - 1),
    ]


def _sum_over_terms(term_values: Column) -> Column:
    """Sum the array entries for a day's active terms. A null ``is_open`` is treated as open."""
    open_sum = sum(
        coalesce(get(term_values, bit), lit(0)) for bit in _open_day_term_bits()
    )
    return when(col("is_open") == 0, get(term_values, _CLOSED)).otherwise(open_sum)


def _solve_ridge(cells: np.ndarray) -> np.ndarray:
    """Solve for the term weights, given flattened (bitmask, row count, total sales) triples."""
    bitmasks, counts, totals = cells.reshape(-1, 3).T
    design = (
        bitmasks.astype(np.int64)[:, np.newaxis] >> np.arange(_NUM_TERMS) & 1
    ).astype(float)
    penalties = np.where(
        np.arange(_NUM_TERMS) <= _OPEN, _INTERCEPT_PENALTY, _EFFECT_PENALTY
    )
    return np.linalg.solve(
        (design.T * counts) @ design + np.diag(penalties), design.T @ totals
    )


def fit_store_models(history: DataFrame) -> DataFrame:
    """Fit one model per store with sales, returning its ``weights``, row count and sales range."""
    bitmask = _sum_over_terms(lit([1 << bit for bit in range(_NUM_TERMS)]))
    sales = col("sales").cast("double")
    return (
        history.where(col("sales").isNotNull())
        .groupBy("store_id", bitmask.alias("pattern"))
        .agg(
            count("*").alias("rows"),
            F.sum(sales).alias("total"),
            F.min(sales).alias("lowest"),
            F.max(sales).alias("highest"),
        )
        .groupBy("store_id")
        .agg(
            F.sum("rows").alias("training_rows"),
            F.min("lowest").alias("lowest"),
            F.max("highest").alias("highest"),
            flatten(collect_list(array("pattern", "rows", "total"))).alias("values"),
        )
        .withColumn("weights", per_series(_solve_ridge, "array<double>"))
        .drop("values")
    )


def forecast_with_store_models(horizon: DataFrame, models: DataFrame) -> DataFrame:
    """Predict each day with its store's model, clipped to its sales range; null without a model."""
    weights = col("weights")
    raw_prediction = when(weights.isNotNull(), _sum_over_terms(weights))
    return (
        join_lookup(horizon, models, ["store_id"], "left")
        .withColumn("linear", raw_prediction)
        .select(
            "row_id",
            "store_id",
            "sale_date",
            zeroifnull("training_rows").alias("training_rows"),
            clip(col("linear"), col("lowest"), col("highest")).alias("predicted_sales"),
        )
    )
