import json
from datetime import datetime
from functools import partial
from threading import Barrier

import numpy as np
import pytest

from storecast import cli
from storecast.models import registry
from storecast.runtime import run_concurrently
from storecast.sources import files

NUM_JOBS = 8


def at_once(spark, action):
    """Run ``action(job_id)`` in threads synchronized by a barrier and return the results."""
    barrier = Barrier(NUM_JOBS)

    def run_job(job_id):
        barrier.wait()
        return action(job_id)

    return run_concurrently(
        spark, *(partial(run_job, job_id) for job_id in range(NUM_JOBS))
    )


@pytest.fixture
def stopped_clock(monkeypatch):
    class FrozenDatetime(datetime):
        @classmethod
        def now(cls, tz):
            return datetime(2030, 1, 1, tzinfo=tz)

    monkeypatch.setattr(registry, "datetime", FrozenDatetime)


def test_create_if_absent_succeeds_for_exactly_one_concurrent_caller(spark, tmp_path):
    for attempt in range(20):
        path = f"{tmp_path}/{attempt}/claim"
        assert sum(at_once(spark, lambda _: files.create_if_absent(spark, path))) == 1


def test_create_if_absent_preserves_existing_file_on_hadoop_file_system(
    spark, tmp_path
):
    """Use a ViewFS mount table to simulate a remote file system with a local directory."""
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.claims.link./models", tmp_path.as_uri())
    assert files.create_if_absent(spark, "viewfs://claims/models/name")
    (tmp_path / "name").write_text("kept")
    assert not files.create_if_absent(spark, "viewfs://claims/models/name")
    assert (tmp_path / "name").read_text() == "kept"


def test_concurrent_promotions_do_not_overwrite_records(spark, tmp_path):
    at_once(
        spark,
        lambda job_id: registry.promote_model(spark, str(tmp_path), f"model-{job_id}"),
    )
    record_paths = sorted((tmp_path / "in_service").glob("*.json"))
    promoted_models = [json.loads(path.read_text())["model"] for path in record_paths]
    assert sorted(promoted_models) == [f"model-{job_id}" for job_id in range(NUM_JOBS)]
    assert (
        registry.get_production_model_path(spark, str(tmp_path)) == promoted_models[-1]
    )
