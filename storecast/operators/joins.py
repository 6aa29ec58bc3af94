"""Row-level joins that keep partitions balanced when a join key is skewed.

Reports do not need these: they aggregate per store first, which removes hot keys.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from storecast.operators.frames import literal_table

_BYTES_PER_FIELD = 8
# Maximum lookup size per task for a shuffle hash join, whose hash table cannot spill to disk.
_MAX_HASHED_BYTES = 32 * 1024**2
# Broadcast threshold multiplier: avoiding a shuffle of a large table justifies a bigger broadcast.
_LONG_TABLE_FACTOR = 10
_BYTE_SIZE = re.compile(r"(-?\d+)([kmgtp]?)b?")
_UNITS = ("", "k", "m", "g", "t", "p")


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto-broadcast threshold in bytes, or a negative value if disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = _BYTE_SIZE.fullmatch(setting.strip().lower()).groups()
    return int(number) * 1024 ** _UNITS.index(unit)


def measure_size_bytes(table: DataFrame) -> int:
    """Estimate a table's in-memory size in bytes by scanning it.

    Spark relies on compressed file sizes, which can underestimate repetitive text by 1000x.
    """
    row_bytes = lit(_BYTES_PER_FIELD * (len(table.columns) + 1)).cast("bigint")
    for name, dtype in table.dtypes:
        if dtype == "string":
            row_bytes += coalesce(octet_length(name), lit(0))
        elif dtype.startswith("array"):
            row_bytes += coalesce(array_size(name), lit(0)) * _BYTES_PER_FIELD
        if dtype == "array<string>":
            row_bytes += octet_length(concat_ws("", name))
    return table.agg(F.sum(row_bytes)).first()[0] or 0


def hot_keys(key_counts: DataFrame, partitions: int) -> DataFrame:
    """Return the keys whose row count exceeds half the average partition size.

    ``key_counts`` has a ``row_count`` per key. The added ``parts`` column is the number of salt
    buckets needed to limit each to an eighth of a partition, capped at ``partitions``. There are
    always fewer than ``2 * partitions`` hot keys.
    """
    fill_ratio = (
        col("row_count") / key_counts.agg(F.sum("row_count") / partitions).scalar()
    )
    num_buckets = least(ceil(8 * fill_ratio), lit(partitions)).cast("int")
    return key_counts.where(fill_ratio > 0.5).withColumn("parts", num_buckets)


@dataclass(frozen=True)
class SaltedJoin:
    """A salted shuffle join that spreads each hot key over several consecutive partitions.

    ``parts`` maps each hot key's hash to its number of salt buckets. Each row is assigned to one
    of its key's partitions, and matching lookup rows are replicated to all of them. The rows are
    therefore read and shuffled only once, whether or not their key is hot.
    """

    keys: Sequence[str]
    key_hash: Column
    partitions: int
    parts: Mapping[int, int]

    @classmethod
    def plan(
        cls, counts: DataFrame, keys: Sequence[str], partitions: int
    ) -> SaltedJoin:
        """Plan a salted join from the exact ``row_count`` per join key."""
        # Cast so that equal keys hash identically on both sides, even if one uses a narrower type.
        key_hash = xxhash64(
            *(col(key).try_cast(counts.schema[key].dataType) for key in keys)
        )
        bucket_counts = hot_keys(counts, partitions).select(key_hash, "parts").collect()
        return cls(keys, key_hash, partitions, dict(bucket_counts))

    def _place(self, table: DataFrame, salt: Column) -> DataFrame:
        hot_df = literal_table(
            table.sparkSession, self.parts.items(), "_hot bigint, _parts int"
        )
        tagged = table.join(broadcast(hot_df), self.key_hash == col("_hot"), "left")
        salted = tagged.fillna({"_parts": 1}).withColumn("_salt", salt)
        slot = (
            pmod(self.key_hash, lit(self.partitions)) + col("_salt")
        ) % self.partitions
        assigned = salted.withColumn("_slot", slot.cast("int")).drop(
            "_hot", "_parts", "_salt"
        )
        return assigned.repartitionById(self.partitions, "_slot")

    def join(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        salt_source: Column,
        how: str = "inner",
        lookup_bytes: int | None = None,
    ) -> DataFrame:
        """Join ``rows`` to ``lookup``, choosing salt buckets by the integer ``salt_source``.

        If each task's share of ``lookup_bytes`` fits in memory, a shuffle hash join streams the
        rows without sorting or spilling them. Otherwise, a sort-merge join is used.
        """
        can_hash = (
            lookup_bytes is not None
            and lookup_bytes <= _MAX_HASHED_BYTES * self.partitions
        )
        salted_rows = self._place(rows, pmod(salt_source, col("_parts")))
        salted_lookup = self._place(
            lookup, explode(sequence(lit(0), col("_parts") - 1))
        )
        salted_lookup = salted_lookup.hint("shuffle_hash" if can_hash else "merge")
        return salted_rows.join(salted_lookup, [*self.keys, "_slot"], how).drop("_slot")


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    is_long: bool = False,
) -> DataFrame:
    """Join ``rows`` to a smaller ``lookup`` table with a broadcast or salted join.

    The lookup is broadcast if its measured size is within ``spark.sql.autoBroadcastJoinThreshold``.
    Otherwise, one scan counts the rows per key and a second runs a ``SaltedJoin``. Filter the rows
    beforehand, as Spark cannot push later filters down past the salt. Set ``is_long`` when there
    are many rows per lookup row to raise the broadcast threshold tenfold.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Null keys never match. The
    columns of ``rows`` come first, in their original order. The lookup is scanned more than once,
    so checkpoint it if it is expensive to compute.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup join cannot be {how!r}")
    size = measure_size_bytes(lookup)
    if size <= get_broadcast_threshold(rows.sparkSession) * (
        _LONG_TABLE_FACTOR if is_long else 1
    ):
        joined = rows.join(broadcast(lookup), list(keys), how)
    else:
        partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        counts = rows.groupBy(*keys).agg(count("*").alias("row_count"))
        # Salting by input partition ID spreads even identical rows and is stable across retries.
        salt = spark_partition_id()
        joined = SaltedJoin.plan(counts, keys, partitions).join(
            rows, lookup, salt, how, size
        )
    lookup_cols = [name for name in joined.columns if name not in rows.columns]
    return joined.select(*rows.columns, *lookup_cols)


def join_stores(days: DataFrame, stores: DataFrame, is_long: bool = False) -> DataFrame:
    """Join store attributes to each daily row, dropping rows of unknown stores."""
    return join_lookup(days, stores, ["store_id"], is_long=is_long)
