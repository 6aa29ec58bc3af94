"""SparkSession configuration tuned for these jobs. The library also works with any session."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from storecast.sources import files

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Let Spark delete a checkpoint once no DataFrame references it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One job generates several hundred classes, exceeding the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM does not JIT-compile larger methods, so have Spark split code for wide projections.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Without a per-session class loader, each generated class is compiled once instead of twice.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column triples the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# A daily row takes about 5 bytes in Parquet, 20 in a shuffle and hundreds as model input, so
# input splits should be much smaller than Spark's default of 128 MB.
INPUT_BYTES_PER_TASK = 16 * 1024**2
MAX_SHUFFLE_PARTITIONS = 100_000


def build_session(
    settings: Mapping[str, str] | None = None, inputs: Sequence[str] = ()
) -> SparkSession:
    """Get or create a session. Master, memory and shared directory come from ``spark-submit``.

    Pass the files or directories to be read as ``inputs`` to tune partitioning for their size.
    """
    builder = SparkSession.builder.appName("storecast")
    spark = builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()
    if inputs:
        tune_partitioning(
            spark, sum(files.fingerprint(spark, path)["bytes"] for path in inputs)
        )
    return spark


def tune_partitioning(spark: SparkSession, input_bytes: int) -> None:
    """Set the split size and shuffle partition count for the input, unless already configured.

    The partition count is sized for shuffles of all daily rows; adaptive query execution
    coalesces the partitions of smaller shuffles.
    """
    sc = spark.sparkContext
    target_partitions = min(input_bytes // INPUT_BYTES_PER_TASK, MAX_SHUFFLE_PARTITIONS)
    partition_settings = {
        "spark.sql.files.maxPartitionBytes": INPUT_BYTES_PER_TASK,
        "spark.sql.shuffle.partitions": max(target_partitions, sc.defaultParallelism),
    }
    for key, value in partition_settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
