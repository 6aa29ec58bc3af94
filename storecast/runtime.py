"""Cluster runtime helpers: the shared directory, checkpoints and concurrent actions."""

from __future__ import annotations

import atexit
import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 8

_SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_LOCAL_MASTER_PATTERN = re.compile(r"local(\[.*\])?")
_shared_dir_lock = threading.Lock()
_settings_lock = threading.Lock()
# Stack of previous values per (session, config key), one per active ``session_setting`` block.
_previous_config_values: dict[tuple[SparkSession, str], list[str]] = {}


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out. It gets a new temporary folder that
    lasts until the process ends.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None)
    with _shared_dir_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured_dir or _create_temp_dir(sc.master))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def _create_temp_dir(master: str) -> str:
    if not _LOCAL_MASTER_PATTERN.fullmatch(master):
        raise RuntimeError(
            f"Set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="storecast-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name


def resolve_job_dir(spark: SparkSession, output_dir: str | None, job_name: str) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared directory."""
    return output_dir or f"{get_shared_dir(spark)}/{job_name}-{uuid.uuid4().hex}"


def checkpoint(table: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``table`` to the shared directory, so that it survives executor loss."""
    get_shared_dir(table.sparkSession)
    return table.checkpoint()


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value.

    If blocks overlap across threads, the last one to exit restores the original value.
    """
    with _settings_lock:
        previous_values = _previous_config_values.setdefault((spark, name), [])
        previous_values.append(spark.conf.get(name))
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _settings_lock:
            spark.conf.set(name, previous_values.pop())
            if not previous_values:
                del _previous_config_values[spark, name]


def settle(table: DataFrame) -> DataFrame:
    """Checkpoint ``table`` and have Spark delete its upstream shuffle files immediately.

    The files are never read after a reliable checkpoint. This also helps with aggregates that are
    joined back to their source rows: adaptive query execution splits a skewed partition only if
    both sides of the join come directly from a shuffle, not from an aggregate.
    """
    with session_setting(table.sparkSession, _SHUFFLE_CLEANUP_CONFIG_KEY, "true"):
        return checkpoint(table.select("*"))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    This keeps the cluster busy while one action waits on straggler tasks. If an action fails, the
    others are allowed to finish before its error is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
