from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from storecast.operators.joins import measure_size_bytes
from storecast.session import build_session
from storecast.sources.tables import read_stores
from tests import samples


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    return build_session(
        {
            # Allow one retry per task, to mimic task retries on a cluster.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            # The test tables are too small to benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "3",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        }
    )


@pytest.fixture
def set_option(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Yield a setter for Spark config values and restore the originals after the test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def supplied_dir(data_root: str) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def untidy() -> dict[str, list[samples.Record]]:
    return samples.generate_dirty_tables()


@pytest.fixture(scope="session")
def untidy_dir(tmp_path_factory: pytest.TempPathFactory, untidy: dict) -> str:
    return samples.write_tables(tmp_path_factory.mktemp("untidy"), untidy, parts=3)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return samples.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def many_stores(spark: SparkSession, untidy_dir: str, set_option: Callable) -> None:
    """Set the broadcast threshold to half the size of the stores table in ``untidy_dir``."""
    size_bytes = measure_size_bytes(read_stores(spark, untidy_dir))
    set_option("spark.sql.autoBroadcastJoinThreshold", str(size_bytes // 2))
