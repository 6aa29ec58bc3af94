"""Training rows for the forest, partitioned in a single shuffle and checkpointed once.

MLlib's sampling depends on a row's partition and position, so both are derived from row values
alone: the same rows give the same forest regardless of file layout or cluster. The shuffle for the
store join also does the partitioning. A store's rows are co-located, except that hot stores are
salted by row hash.

Heavily duplicated rows would still cause skew. A first scan detects them without grouping the whole
history: it counts rows in a fixed number of hash buckets and looks for outliers. A separate scan
groups only the rows in these hot buckets and distributes their duplicates in chunks (``run``).

A checkpointed row takes about 200 bytes, so a long history is not materialized. Each fit instead
reads only what it needs: a hash (``ticket``) that seeds the row's weights, its sales and its bins.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial
from statistics import median

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    ceil,
    col,
    explode,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    xxhash64,
    zeroifnull,
)

from storecast.operators.features import (
    FeatureSet,
    build_features,
    summarize_days_with_sales,
)
from storecast.operators.holidays import holiday_dates
from storecast.operators.joins import SaltedJoin, measure_size_bytes
from storecast.runtime import checkpoint, run_concurrently
from storecast.schemas import HISTORY

_COLUMNS = [name for name in HISTORY.names if name != "customers"]
_BUCKETS = 4096
# Duplicates that would fill more than 1/N of a partition are split into runs of that size.
_RUNS_PER_PARTITION = 4
# Fewer duplicates than this cause no significant skew and do not justify another scan.
_SHORTEST_RUN = 1000


@dataclass(frozen=True)
class PartitionConfig:
    """Partition sizing: a base of ``partitions``, plus one for every ``rows_per_partition`` rows.

    A history is considered long if it has more than ``long_history_rows`` rows.
    """

    partitions: int = 8
    rows_per_partition: int = 2_000_000
    long_history_rows: int = 1_000_000

    def partitions_for(self, rows: int) -> int:
        """Return the number of partitions for the given row count."""
        return self.partitions + rows // self.rows_per_partition

    def run_length(self, rows: int) -> int:
        """Return the maximum number of duplicates per run for the given total row count."""
        return max(
            rows // (_RUNS_PER_PARTITION * self.partitions_for(rows)), _SHORTEST_RUN
        )


def _row_hash() -> Column:
    # Halve the range so that adding a run index cannot overflow.
    return shiftright(xxhash64(*_COLUMNS), 1)


def _bucket() -> Column:
    return pmod(_row_hash(), lit(_BUCKETS))


@dataclass(frozen=True)
class _HistoryStats:
    """Row counts of the history per store and per hash bucket, computed in a single scan."""

    per_store: DataFrame
    per_bucket: list[int]

    @classmethod
    def of(cls, history: DataFrame) -> _HistoryStats:
        keys = posexplode(array(col("store_id"), _bucket())).alias("is_bucket", "key")
        counts = history.select(keys).groupBy("is_bucket", "key")
        counts = checkpoint(counts.agg(F.count("*").alias("row_count")))
        bucket_counts = dict(counts.where("is_bucket = 1").drop("is_bucket").collect())
        per_store = counts.where("is_bucket = 0").selectExpr(
            "key AS store_id", "row_count"
        )
        return cls(
            per_store, [bucket_counts.get(bucket, 0) for bucket in range(_BUCKETS)]
        )

    def crowded(self, excess: int) -> list[int]:
        """Return the hot buckets, whose row count exceeds the median by more than ``excess``."""
        threshold = median(self.per_bucket) + excess
        return [
            bucket for bucket, rows in enumerate(self.per_bucket) if rows > threshold
        ]


def _with_copy_counts(
    history: DataFrame, config: PartitionConfig, rows: int, hot_buckets: list[int]
) -> DataFrame:
    """Collapse duplicates in hot buckets to one row per ``run``, with their count in ``copies``."""
    partitions = config.partitions_for(rows)
    run_length = config.run_length(rows)
    ungrouped = history.withColumns({"run": lit(0), "copies": lit(1)})
    if not hot_buckets:
        return ungrouped
    is_hot = _bucket().isin(hot_buckets)
    count = col("count")
    run = col("run")
    runs = (
        history.where(is_hot)
        .groupBy(_COLUMNS)
        .count()
        .withColumn("run", explode(sequence(lit(0), ceil(count / run_length) - 1)))
        .withColumn(
            "copies", least(count - run * run_length, lit(run_length)).cast("int")
        )
        .repartition(partitions, _row_hash() + run)
    )
    return ungrouped.where(~is_hot).unionByName(runs.drop("count"))


def _join_and_rebalance(
    history: DataFrame, stores: DataFrame, config: PartitionConfig, stats: _HistoryStats
) -> DataFrame:
    """Join the output of ``_with_copy_counts`` to the stores, salting to balance partitions."""
    rows = sum(stats.per_bucket)
    hot_buckets = stats.crowded(config.run_length(rows))
    counted = _with_copy_counts(history.select(_COLUMNS), config, rows, hot_buckets)
    salted_join = SaltedJoin.plan(
        stats.per_store, ["store_id"], config.partitions_for(rows)
    )
    salt_hash = _row_hash() + col("run")
    return salted_join.join(
        counted, stores, salt_hash, lookup_bytes=measure_size_bytes(stores)
    )


def _explode_copies(rows: DataFrame) -> DataFrame:
    return rows.withColumn("copies", explode(array_repeat(lit(0), "copies"))).drop(
        "copies"
    )


def build_balanced_rows(
    history: DataFrame,
    stores: DataFrame,
    config: PartitionConfig,
    stats: _HistoryStats | None = None,
) -> DataFrame:
    """Inner join the history to the stores, with balanced partitions and a deterministic order."""
    joined = _join_and_rebalance(
        history, stores, config, stats or _HistoryStats.of(history)
    ).drop("run")
    # Sort for locality: adjacent similar rows update the statistics of the same tree nodes.
    return _explode_copies(
        joined.sortWithinPartitions("store_id", "is_open", "promo", *joined.columns)
    )


@dataclass(frozen=True)
class TrainingSet:
    """The ``features`` of the rows with sales and a known store, plus their holiday calendar."""

    features: FeatureSet
    calendar: DataFrame

    @classmethod
    def of(
        cls,
        history: DataFrame,
        stores: DataFrame,
        config: PartitionConfig,
        future_holidays: DataFrame | None = None,
        calendar: DataFrame | None = None,
    ) -> TrainingSet:
        """Build a training set and its holiday calendar, including any ``future_holidays``.

        Unless ``calendar`` is given, it is derived from all rows of known stores, with or without
        sales. A long history is scanned several times, so persist it if it is expensive to compute.
        """

        def resolve_calendar(default: DataFrame) -> DataFrame:
            dates = default if calendar is None else calendar
            return (
                dates
                if future_holidays is None
                else dates.unionByName(future_holidays).distinct()
            )

        stats = _HistoryStats.of(history)
        rows = sum(stats.per_bucket)
        if rows <= config.long_history_rows:
            checkpointed = checkpoint(
                build_balanced_rows(history, stores, config, stats)
            )
            return cls.with_calendar(
                checkpointed, resolve_calendar(holiday_dates(checkpointed))
            )
        days, base_features, history_holidays = summarize_days_with_sales(
            history.select(_COLUMNS), stores
        )
        holidays = checkpoint(resolve_calendar(history_holidays))
        hot_buckets = stats.crowded(config.run_length(rows))
        features = base_features.dated(holidays)
        return LazyTrainingSet(
            features, holidays, days, stores, config, rows, hot_buckets
        )

    @classmethod
    def with_calendar(cls, checkpointed: DataFrame, calendar: DataFrame) -> TrainingSet:
        """Build a training set from checkpointed ``build_balanced_rows`` output and a calendar."""
        base_features, calendar = run_concurrently(
            checkpointed.sparkSession,
            partial(FeatureSet.of_merged, checkpointed.dropna(subset="sales")),
            partial(checkpoint, calendar),
        )
        return cls(base_features.dated(calendar), calendar)

    @property
    def rows(self) -> DataFrame:
        """The feature rows. For a short history, these are read from its single checkpoint."""
        return self.features.rows

    def rows_where(self, condition: Column) -> DataFrame:
        """Return the feature rows that match a condition on the history's columns."""
        return self.rows.where(condition)

    def where(self, condition: Column) -> TrainingSet:
        """Filter by a condition on the history's columns and recompute the aggregates."""
        return TrainingSet(
            FeatureSet.of_rows(self.rows_where(condition)), self.calendar
        )

    def before(self, date: Column) -> TrainingSet:
        """Filter to the days before a fixed date; see ``where``."""
        return self.where(col("sale_date") < date)


@dataclass(frozen=True)
class LazyTrainingSet(TrainingSet):
    """An unmaterialized training set. Its ``days`` are filtered and counted before any join."""

    days: DataFrame
    stores: DataFrame
    layout: PartitionConfig
    history_rows: int
    crowded_buckets: list[int]

    def rows_where(self, condition: Column) -> DataFrame:
        return build_features(
            self.days.where(condition), self.stores, self.calendar, is_long=True
        )

    def where(self, condition: Column) -> LazyTrainingSet:
        days = self.days.where(condition)
        features = FeatureSet.of_days(days, self.stores).dated(self.calendar)
        return replace(self, features=features, days=days)

    def before(self, date: Column) -> LazyTrainingSet:
        """Filter to the days before ``date``, subtracting excluded rows from the existing counts."""
        sale_date = col("sale_date")
        excluded = self.days.where(
            (sale_date >= date) | sale_date.isNull() | date.isNull()
        )
        per_store = (
            self.features.per_store.join(
                excluded.groupBy("store_id").count(), "store_id", "left"
            )
            .withColumn("row_count", col("row_count") - zeroifnull("count"))
            .where(col("row_count") > 0)
            .drop("count")
        )
        dated_dfs = self.features.rows, self.features.per_day, self.days
        rows, per_day, days = (df.where(sale_date < date) for df in dated_dfs)
        return replace(
            self, features=FeatureSet(rows, checkpoint(per_store), per_day), days=days
        )

    def with_tickets(self) -> DataFrame:
        """Return the days with a row hash in ``ticket``. Duplicates in a run share the same hash."""
        counted = _with_copy_counts(
            self.days, self.layout, self.history_rows, self.crowded_buckets
        )
        sampling_hash = xxhash64(*_COLUMNS, col("run").cast("bigint"))
        hashed = counted.withColumn("ticket", sampling_hash).drop("run")
        return (
            _explode_copies(hashed) if self.crowded_buckets else hashed.drop("copies")
        )
