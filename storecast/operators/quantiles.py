"""Exact quantiles at any scale, without a global sort or collecting the values in one task.

Spark's ``percentile`` keeps every distinct value in one task's memory. Here each pass builds a
histogram of ordered buckets, partially aggregated before the shuffle. The counts identify the
bucket containing a target rank, and the next pass splits only that bucket. Integers of moderate
magnitude take one pass and no input takes more than five. Only the buckets are collected, and
their number is bounded by the range of a double, not by the number of rows.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    floor,
    isnan,
    log2,
    percentile_approx,
    posexplode,
    rint,
    signum,
    when,
)

from storecast.operators.frames import literal_table

QUARTILES = (0.25, 0.5, 0.75)

# The value range is unknown on the first pass, so its buckets are log-scaled. Where those would be
# wider than 1, it uses one bucket per integer, up to a fixed limit shared across all groups.
_CELLS_PER_DOUBLING = 64
_WHOLE_NUMBER_CELLS = 2**16

# Number of equal-width buckets that later passes split a bucket into.
_CELLS_PER_SPLIT = 4096

# The relative rank error of approximate quantiles is at most 1 / accuracy.
_SKETCH_ACCURACY = 5000


@dataclass(frozen=True)
class Quantile:
    """The two adjacent sorted values around a quantile, and the interpolation weight."""

    below: float
    above: float
    weight: float

    @property
    def value(self) -> float:
        """The linearly interpolated quantile."""
        if self.below == self.above:
            return self.below
        return self.below + (self.above - self.below) * self.weight


class _RankBucket(NamedTuple):
    """A contiguous range of ``size`` sorted values in a group, starting at ``first_rank``."""

    group: int
    low: float
    high: float
    first_rank: int
    size: int

    def value_at(self, rank: int) -> float | None:
        """Return the value at ``rank``, or None if the bucket must be split to resolve it."""
        if self.low == self.high or rank == self.first_rank:
            return self.low
        return self.high if rank == self.first_rank + self.size - 1 else None


_BucketStats = tuple[float, float, int]


def _tally(
    values: DataFrame, owner: str, *cell: Column
) -> dict[int, list[_BucketStats]]:
    """Collect the min, max and count of each bucket, keyed by the ``owner`` column."""
    stats_df = values.groupBy(owner, *cell).agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.count("*").alias("count"),
    )
    columns = stats_df.select(owner, "low", "high", "count").toArrow().columns
    stats = defaultdict(list)
    for key, low, high, count in zip(
        *(col.to_numpy().tolist() for col in columns), strict=True
    ):
        stats[key].append((low, high, count))
    return stats


def _build_rank_buckets(
    group: int, stats: Iterable[_BucketStats], first_rank: int = 0
) -> list[_RankBucket]:
    buckets = []
    for low, high, count in sorted(stats):
        buckets.append(_RankBucket(group, low, high, first_rank, count))
        first_rank += count
    return buckets


def _find_bucket_for_rank(buckets: Sequence[_RankBucket], rank: int) -> _RankBucket:
    return buckets[
        bisect_right(buckets, rank, key=lambda bucket: bucket.first_rank) - 1
    ]


def _initial_buckets(
    values: DataFrame, num_groups: int
) -> dict[int, list[_RankBucket]]:
    magnitude = F.abs("value")
    is_linear = magnitude.between(
        _CELLS_PER_DOUBLING, _WHOLE_NUMBER_CELLS // max(num_groups, 1)
    )
    bucket = when(is_linear | (magnitude == 0), magnitude).otherwise(
        log2(magnitude) * _CELLS_PER_DOUBLING
    )
    stats = _tally(values, "group", signum("value"), is_linear, rint(bucket))
    return {
        group: _build_rank_buckets(group, group_stats)
        for group, group_stats in stats.items()
    }


def _split(
    values: DataFrame, buckets: Sequence[_RankBucket]
) -> dict[_RankBucket, list[_RankBucket]]:
    # At most two buckets per group and probability are split, which bounds the broadcast size.
    ranges_df = literal_table(
        values.sparkSession,
        [
            (index, bucket.group, bucket.low, bucket.high)
            for index, bucket in enumerate(buckets)
        ],
        "parent int, group bigint, start double, stop double",
    )
    value = F.col("value")
    start = F.col("start")
    stop = F.col("stop")
    in_range_df = values.join(broadcast(ranges_df), "group").where(
        value.between(start, stop)
    )
    stats = _tally(
        in_range_df,
        "parent",
        floor((value - start) / (stop - start) * _CELLS_PER_SPLIT),
    )
    return {
        bucket: _build_rank_buckets(bucket.group, stats[index], bucket.first_rank)
        for index, bucket in enumerate(buckets)
    }


def _find_values_at_ranks(
    values: DataFrame, pending: dict[tuple[int, int], _RankBucket]
) -> dict[tuple[int, int], float]:
    """Split buckets until every pending ``(group, rank)`` is resolved to a value."""
    resolved = {}
    while True:
        resolved.update(
            {
                (group, rank): bucket.value_at(rank)
                for (group, rank), bucket in pending.items()
            }
        )
        pending = {
            key: bucket for key, bucket in pending.items() if resolved[key] is None
        }
        if not pending:
            return resolved
        sub_buckets = _split(values, list(set(pending.values())))
        pending = {
            key: _find_bucket_for_rank(sub_buckets[bucket], key[1])
            for key, bucket in pending.items()
        }


def group_quantiles(
    values: DataFrame, num_groups: int, probabilities: Sequence[float] = QUARTILES
) -> dict[int, list[Quantile]]:
    """Compute exact quantiles of ``value`` per integer ``group``, for a few groups of any size.

    Probability ``p`` maps to zero-based position ``p * (n - 1)`` in a group's ``n`` sorted values.
    Nulls and NaNs are ignored, and groups with no values are omitted.
    """
    value = F.col("value")
    values = values.select(F.col("group").cast("bigint"), value.cast("double"))
    values = values.where(value.isNotNull() & ~isnan(value))

    positions, target_buckets = {}, {}
    for group, buckets in _initial_buckets(values, num_groups).items():
        last_rank = buckets[-1].first_rank + buckets[-1].size - 1
        positions[group] = [probability * last_rank for probability in probabilities]
        for position in positions[group]:
            for rank in (math.floor(position), math.ceil(position)):
                target_buckets[group, rank] = _find_bucket_for_rank(buckets, rank)

    resolved = _find_values_at_ranks(values, target_buckets)
    return {
        group: [
            Quantile(
                resolved[group, math.floor(pos)],
                resolved[group, math.ceil(pos)],
                pos % 1,
            )
            for pos in group_positions
        ]
        for group, group_positions in positions.items()
    }


def column_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float] = QUARTILES
) -> dict[str, list[Quantile]]:
    """Compute exact quantiles of several columns in shared passes. Empty columns map to ``[]``."""
    value_array = array(*(F.col(name).cast("double") for name in columns))
    values = df.select(posexplode(value_array).alias("group", "value"))
    quantiles = group_quantiles(values, len(columns), probabilities)
    return {name: quantiles.get(index, []) for index, name in enumerate(columns)}


def approx_quartiles(value: Column | str) -> Column:
    """Return a single-pass aggregate of the three quartiles, with at most 0.02% rank error."""
    return percentile_approx(value, list(QUARTILES), _SKETCH_ACCURACY).cast(
        "array<double>"
    )
