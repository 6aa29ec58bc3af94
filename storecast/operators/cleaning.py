"""Filling missing values and clipping outliers, with the statistics behind both kept on record."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count_if, lit, struct
from pyspark.sql.types import NumericType, StringType

from storecast.functions.numeric import double
from storecast.operators.frames import nan_to_null, summarize_columns
from storecast.operators.outliers import Fences, box_stats_from_quartiles, winsorize
from storecast.operators.quantiles import Quantile, column_quantiles
from storecast.runtime import run_concurrently

# These identify a row, so they are never filled.
KEY_COLUMNS = ("line_id", "row_id", "store_id", "sale_date")

# The columns whose outliers are clipped.
HISTORY_CLIP_COLUMNS = ("sales", "customers")
STORE_CLIP_COLUMNS = ("competition_distance", "competition_open_since_year")

_NUMERIC_FILL_AGGREGATES = {"max": F.max, "mean": avg}


def _value_columns(table: DataFrame, kind: type = object) -> list[str]:
    return [
        column.name
        for column in table.schema
        if column.name not in KEY_COLUMNS and isinstance(column.dataType, kind)
    ]


def _compute_numeric_fills(table: DataFrame, strategy: str) -> dict[str, Any]:
    columns = _value_columns(table, NumericType)
    if not columns:
        return {}
    aggregates = (
        _NUMERIC_FILL_AGGREGATES[strategy](name).alias(name) for name in columns
    )
    return nan_to_null(table).agg(*aggregates).first().asDict()


def _compute_modes(table: DataFrame) -> dict[str, str]:
    # Counted with a shuffle, because Spark's mode() holds all distinct values in one task.
    columns = _value_columns(table, StringType)
    if not columns:
        return {}
    best = F.min(struct((-col("count")).alias("rarity"), "text"))
    modes = (
        table.unpivot([], columns, "column_name", "text")
        .where(col("text").isNotNull())
        .groupBy("column_name", "text")
        .count()
        .groupBy("column_name")
        .agg(best["text"])
    )
    return dict(modes.collect())


def fill_values(table: DataFrame, strategy: str = "max") -> dict[str, Any]:
    """What to put in each column's gaps: for numbers the ``max`` or ``mean``, for text the mode.

    Of equally frequent texts the smallest wins. Keys and columns without values get no entry.
    """
    if strategy not in _NUMERIC_FILL_AGGREGATES:
        raise ValueError(
            f"Unknown fill strategy {strategy!r}; use one of {list(_NUMERIC_FILL_AGGREGATES)}"
        )
    numbers, texts = run_concurrently(
        table.sparkSession,
        lambda: _compute_numeric_fills(table, strategy),
        lambda: _compute_modes(table),
    )
    found = numbers | texts
    return {name: found[name] for name in table.columns if found.get(name) is not None}


def fill_missing(table: DataFrame, fills: Mapping[str, Any]) -> DataFrame:
    """Replace null and NaN. An integer column widens to take a fractional fill unrounded."""
    filled = {name: coalesce(name, lit(value)) for name, value in fills.items()}
    return nan_to_null(table).withColumns(filled)


def cast_numeric_to_double(table: DataFrame) -> DataFrame:
    """Widen every numeric column except the keys, so that its type does not depend on a fill."""
    columns = _value_columns(table, NumericType)
    return table.withColumns({name: col(name).cast("double") for name in columns})


@dataclass(frozen=True)
class Cleaning:
    """The fill values and quartiles learned from a table. They also apply to later rows."""

    fills: Mapping[str, Any] = field(default_factory=dict)
    quartiles: Mapping[str, Sequence[Quantile]] = field(default_factory=dict)

    @property
    def fences(self) -> dict[str, Fences]:
        """The fences of the columns to clip."""
        return {
            name: Fences.around(quartiles) for name, quartiles in self.quartiles.items()
        }

    def apply(self, table: DataFrame) -> DataFrame:
        """Fill the gaps, then clip."""
        return winsorize(fill_missing(table, self.fills), self.fences)

    def outlier_report(self, table: DataFrame) -> DataFrame:
        """Quartiles and outlier counts of the filled table, before and after clipping."""
        return box_stats_from_quartiles(fill_missing(table, self.fills), self.quartiles)

    def describe(self) -> dict[str, Any]:
        """The fill values and fences, as plain data for logs and JSON."""
        fences = {name: list(pair.bounds) for name, pair in self.fences.items()}
        return {"fill_values": dict(self.fills), "fences": fences}

    def audit(self, table: DataFrame) -> DataFrame:
        """Per column, what cleaning does to the gaps and the mean, and how much it clips."""
        numeric = _value_columns(table, NumericType)

        def aggregates(name: str) -> list[Column]:
            before = col(name)
            filled = coalesce(before, lit(self.fills.get(name)))
            fences = self.fences.get(name)
            after = fences.clip(filled) if fences else filled
            moved = ~fences.contain(filled) if fences else lit(False)
            return [
                count_if(before.isNull()).alias("missing_before"),
                count_if(after.isNull()).alias("missing_after"),
                count_if(moved).alias("clipped_count"),
                (avg(before) if name in numeric else double(None)).alias("mean_before"),
                (avg(after) if name in numeric else double(None)).alias("mean_after"),
            ]

        return summarize_columns(nan_to_null(table), _value_columns(table), aggregates)


def history_cleaning(history: DataFrame) -> Cleaning:
    """Booked figures are clipped but never invented, so the history is not filled."""
    return Cleaning(quartiles=column_quantiles(history, HISTORY_CLIP_COLUMNS))


def horizon_cleaning(horizon: DataFrame) -> Cleaning:
    """The horizon is only filled. Taking the maximum means a store is open unless it said not."""
    return Cleaning(fills=fill_values(horizon))


def stores_cleaning(stores: DataFrame) -> Cleaning:
    """Stores are filled and then clipped, before any merge, so that each store counts once."""
    fills = fill_values(stores)
    return Cleaning(
        fills, column_quantiles(fill_missing(stores, fills), STORE_CLIP_COLUMNS)
    )
