"""Small-file I/O and directory listings on any file system Spark supports (HDFS, S3, local).

This module never deletes files. Outputs are only ever replaced by Spark's own writers.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from contextlib import closing
from typing import Any

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def fingerprint(spark: SparkSession, path: str) -> dict[str, Any]:
    """Return a table's size in bytes and a hash of its file paths, sizes and modification times.

    Only metadata is read; no file is opened.
    """
    listing = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    total_bytes, digest = listing.agg(F.sum("length"), digest).first()
    return {"bytes": total_bytes or 0, "digest": digest}


def create_if_absent(spark: SparkSession, path: str) -> bool:
    """Atomically create an empty file if none exists, and return whether this call created it.

    Atomicity requires a file system that supports exclusive creation, such as HDFS or local disk.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.getUri().getScheme() == "file":
        # Hadoop's local file system has a check-then-create race; Java's createNewFile is atomic.
        fs.mkdirs(hadoop_path.getParent())
        return fs.pathToFile(hadoop_path).createNewFile()
    try:
        fs.create(hadoop_path, False).close()
    except Py4JJavaError:
        if fs.exists(hadoop_path):
            return False
        raise
    return True


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small JSON document, overwriting any existing file."""
    content = json.dumps(document, indent=2).encode()
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(content)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON document."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(bytes(stream.readAllBytes()))


def read_marker(spark: SparkSession, path: str) -> Any:
    """Read a JSON progress marker, returning None if it is missing or partially written."""
    if not exists(spark, path):
        return None
    try:
        return read_json(spark, path)
    except json.JSONDecodeError:
        return None
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() == "ChecksumException":
            return None
        raise


def get_or_create_json(
    spark: SparkSession, path: str, decide: Callable[[], Any]
) -> Any:
    """Return the JSON value at ``path``, calling ``decide`` and saving it on a job's first run."""
    value = read_marker(spark, path)
    if value is None:
        value = decide()
        write_json(spark, path, value)
    return value
