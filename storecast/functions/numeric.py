"""Numeric expressions: clipping, binning, totals and forecast error metrics."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, lit, pmod, sqrt, try_divide, when


def double(value: float | None) -> Column:
    """Return a literal of type double, even when the value is null."""
    return lit(value).cast("double")


def clip(value: Column, lower: Column, upper: Column) -> Column:
    """Clip a value to ``[lower, upper]``. Null values stay null; null bounds are ignored."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def right_closed_bin(value: Column, edges: Sequence[float]) -> Column:
    """Return the zero-based index of the bin ``(edges[i], edges[i + 1]]``; null if out of range."""
    bins = enumerate(pairwise(edges))
    return coalesce(
        *(when((value > low) & (value <= high), i) for i, (low, high) in bins)
    )


def floor_to_multiple(value: Column, step: int) -> Column:
    """Round down to a multiple of ``step``. Negative values round toward negative infinity."""
    return (value - pmod(value, lit(step))).cast("bigint")


def relative_change(value: Column, base: Column) -> Column:
    """Return ``value / base - 1``, or null rather than infinity when the base is zero."""
    return try_divide(value, base) - 1


def total(value: Column | str) -> Column:
    """Aggregate function: return the sum of the non-null values, or 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def rmse(actual: Column, predicted: Column) -> Column:
    """Aggregate function: return the root mean squared error, skipping rows with a null input."""
    error = predicted - actual.cast("double")
    return sqrt(avg(error * error))


def error_metrics(actual: Column, predicted: Column) -> list[Column]:
    """Return the ``mse``, ``mae`` and ``rmse`` aggregates, skipping rows with a null input."""
    error = predicted - actual.cast("double")
    return [
        avg(error * error).alias("mse"),
        avg(F.abs(error)).alias("mae"),
        rmse(actual, predicted).alias("rmse"),
    ]
