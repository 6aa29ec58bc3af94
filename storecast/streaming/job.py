"""Shared building blocks for streaming jobs: file source, checkpointing and idempotent batches.

Daily figures can be restated months later, so any watermark that evicts state would also drop
data. The jobs therefore do not use Spark's state store. Each micro-batch is merged into a
persisted table with the batch operators, and that table is the only state.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64, year
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from storecast.sources import files
from storecast.sources.stored_tables import PartitionedMergeTable

DEFAULT_BUCKETS = 16


def file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a directory of Parquet files, or a single file, as a stream."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if files.is_file(spark, path):
        # The file source only accepts directories and globs, so convert the file path to a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def store_bucketed_table(
    spark: SparkSession, table_dir: str, ddl: str, buckets: int
) -> PartitionedMergeTable:
    """Open a table hash-partitioned by ``store_id`` into ``buckets`` partitions.

    With more buckets, a batch that affects few stores rewrites less data. The bucket count from
    the first run is persisted and reused.
    """
    saved_buckets = files.get_or_create_json(
        spark, f"{table_dir}/buckets.json", lambda: buckets
    )
    bucket = pmod(xxhash64("store_id"), lit(saved_buckets))
    return PartitionedMergeTable(
        spark, table_dir, StructType.fromDDL(ddl), "bucket", bucket
    )


def year_partitioned_table(
    spark: SparkSession, table_dir: str, ddl: str
) -> PartitionedMergeTable:
    """Open a year-partitioned table for one row per ``sale_date`` (at most 366 per partition)."""
    return PartitionedMergeTable(
        spark, table_dir, StructType.fromDDL(ddl), "year", year("sale_date")
    )


def upsert_by_date(table: PartitionedMergeTable, updates_df: DataFrame) -> None:
    """Upsert ``updates_df`` into ``table``, keyed on ``sale_date``."""
    table.merge(
        updates_df,
        lambda old, new: old.join(new, "sale_date", "left_anti").unionByName(new),
    )


class StreamJob(ABC):
    """Base class for a streaming job that owns ``job_dir`` and resumes from it on restart."""

    def __init__(self, job_dir: str) -> None:
        self.folder = job_dir

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch. Replaying the latest batch, as Spark does on recovery, is safe."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's current output."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query, triggering at interval ``every``, or with ``availableNow`` if None."""
        trigger = {"availableNow": True} if every is None else {"processingTime": every}
        return (
            stream_df.writeStream.foreachBatch(self.apply)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available input and return the job's output."""
        self.start(stream_df).awaitTermination()
        return self.read()
