"""Crash-safe Parquet tables that jobs update incrementally.

Each table supports only one writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, date_sub, datediff, day, lit, pmod
from pyspark.sql.types import StructType

from storecast.functions.dates import REFERENCE_MONDAY, year_month_key
from storecast.operators.frames import literal_table
from storecast.sources import files

# Identifies a commit: a micro-batch ID or any unique string.
VersionLabel = int | str

DEFAULT_PARTITION_DAYS = 7


def _empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    return literal_table(spark, [], schema.toNullable().toDDL())


@dataclass(frozen=True)
class _Manifest:
    """Metadata for a table version: latest change ID, origin and active slot per partition."""

    version: int = 0
    change: VersionLabel | None = None
    origin: Any = None
    slots: dict[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class PartitionedMergeTable:
    """A partitioned table where each commit rewrites only the affected partitions, once each.

    ``partition_of`` is the integer partition expression and ``partition`` is its column name.

    Each partition has two directories, ``rows/<partition>=<n>/slot=0`` and ``slot=1``, and a
    manifest records which is active. Writes go to the inactive slots and become visible when the
    next manifest is committed. The manifest also alternates between two files. A crash at any
    point therefore leaves the last version intact, and at most two versions of a partition exist.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    partition: str
    partition_of: Column

    @property
    def origin(self) -> Any:
        """The source identifier passed to the last ``rebuild``, or None for a new table."""
        return self._manifest().origin

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the given partitions, or all of them. The result stays valid for one more commit."""
        paths = [
            f"{self.folder}/rows/{self.partition}={partition_id}/slot={slot}"
            for partition_id, slot in self._manifest().slots.items()
            if partitions is None or int(partition_id) in partitions
        ]
        if not paths:
            return _empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def partitions_of(self, df: DataFrame) -> list[int]:
        """Return the sorted, distinct partition values of ``df``."""
        return sorted(
            row[0] for row in df.select(self.partition_of).distinct().collect()
        )

    def rebuild(self, df: DataFrame, origin: Any) -> None:
        """Overwrite the whole table. ``origin`` is a JSON value that identifies its source."""
        manifest = self._manifest()
        slots = self._write_idle_slots(df, manifest)
        self._switch(manifest, slots=slots, origin=origin)

    def replace(
        self,
        partitions: Collection[int],
        df: DataFrame,
        change_id: VersionLabel | None = None,
    ) -> None:
        """Overwrite the given partitions with ``df``."""
        manifest = self._manifest()
        retained = {
            key: slot
            for key, slot in manifest.slots.items()
            if int(key) not in partitions
        }
        self._switch(
            manifest,
            slots=retained | self._write_idle_slots(df, manifest),
            change=change_id,
        )

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        change_id: VersionLabel | None = None,
    ) -> list[int]:
        """Overwrite the affected partitions with ``merge_fn(existing_df, updates_df)``.

        Pass a ``change_id`` if ``merge_fn`` is not idempotent: a replay of the latest change is
        then skipped. Returns the affected partitions.
        """
        partitions = self.partitions_of(updates_df)
        if partitions and (change_id is None or change_id != self._manifest().change):
            self.replace(
                partitions, merge_fn(self.read(partitions), updates_df), change_id
            )
        return partitions

    def _write_idle_slots(self, df: DataFrame, manifest: _Manifest) -> dict[str, int]:
        """Write ``df`` to the inactive slots and return the slot of each partition written."""
        partition_col = col(self.partition)
        observation = Observation()
        active_in_slot0 = [
            int(key) for key, slot in manifest.slots.items() if slot == 0
        ]
        staged_df = (
            df.select(
                *self.schema.names,
                self.partition_of.cast("bigint").alias(self.partition),
            )
            # Rebalance to avoid small files while still splitting large partitions across tasks.
            .hint("rebalance", self.partition)
            .withColumn("slot", partition_col.isin(active_in_slot0).cast("int"))
            .observe(observation, collect_set(partition_col).alias("partitions"))
        )
        writer = staged_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(self.partition, "slot").parquet(f"{self.folder}/rows")
        return {
            str(key): int(key in active_in_slot0)
            for key in observation.get["partitions"]
        }

    def _manifest(self) -> _Manifest:
        payloads = (
            files.read_marker(self.spark, f"{self.folder}/manifest-{n}.json")
            for n in (0, 1)
        )
        manifests = [_Manifest(**payload) for payload in payloads if payload]
        return max(
            manifests, key=lambda manifest: manifest.version, default=_Manifest()
        )

    def _switch(self, manifest: _Manifest, **updates: Any) -> None:
        version = manifest.version + 1
        payload = asdict(manifest) | updates | {"version": version}
        files.write_json(
            self.spark, f"{self.folder}/manifest-{version % 2}.json", payload
        )


def date_partitioned_table(
    spark: SparkSession, table_dir: str, schema: StructType, partition_days: int
) -> PartitionedMergeTable:
    """Open a table partitioned by ``sale_date`` into ranges of ``partition_days`` days.

    Shorter ranges rewrite less data but produce more files; use 1 once a day's rows fill a file.
    The value from the first run is persisted and reused. Each partition is named after its start
    date, as ``from=yyyyMMdd``.
    """
    saved_days = files.get_or_create_json(
        spark, f"{table_dir}/days.json", lambda: partition_days
    )
    day_offset = datediff("sale_date", lit(REFERENCE_MONDAY))
    start_date = date_sub("sale_date", pmod(day_offset, lit(saved_days)))
    return PartitionedMergeTable(
        spark,
        table_dir,
        schema,
        "from",
        year_month_key(start_date) * 100 + day(start_date),
    )


@dataclass(frozen=True)
class AppendOnlyTable:
    """An append-only table in ``<folder>/rows``, deduplicated on the integer column ``key``.

    Each batch is written to its own partition, so a replayed batch overwrites its earlier output.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    key: str

    def read(self, before_batch: int | None = None) -> DataFrame:
        """Read all batches, or only those with an ID below ``before_batch``."""
        if not files.exists(self.spark, f"{self.folder}/rows"):
            return _empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(f"{self.schema.toDDL()}, batch bigint")
        df = reader.parquet(f"{self.folder}/rows")
        if before_batch is not None:
            df = df.where(col("batch") < before_batch)
        return df.select(self.schema.names)

    def unseen(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate the batch by key and drop keys already written by earlier batches.

        Keys are checked against the table itself, so arbitrarily late duplicates are caught with
        no growing streaming state. Parquet statistics skip files outside the batch's key range.
        """
        deduped_df = batch_df.dropDuplicates([self.key])
        if batch_id == 0:
            return deduped_df
        min_key, max_key = batch_df.agg(F.min(self.key), F.max(self.key)).first()
        existing_df = self.read(before_batch=batch_id).where(
            col(self.key).between(min_key, max_key)
        )
        return deduped_df.join(existing_df, self.key, "left_anti")

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` to the partition for ``batch_id``."""
        writer = df.select(self.schema.names).write.mode("overwrite")
        writer.parquet(f"{self.folder}/rows/batch={batch_id}")
