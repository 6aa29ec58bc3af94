"""Test that stored tables converge regardless of input batching, ordering or interruptions."""

import itertools
from collections import defaultdict
from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from storecast import schemas
from storecast.operators.frames import literal_table
from storecast.plans.restatement import MonthlyTotals, RestatedHistory
from storecast.queries import updates
from storecast.queries.catalog import get_reference_sql
from storecast.sources import files
from storecast.sources.stored_tables import PartitionedMergeTable
from storecast.sources.tables import (
    TABLE_SCHEMAS,
    read_history,
    read_inputs,
    read_stores,
)
from storecast.streaming.accuracy import ForecastAccuracy
from storecast.streaming.history_feed import LatestWindows, WeeklySalesByStoreType
from storecast.streaming.job import file_stream
from storecast.streaming.report_feed import CleanedReports, DailyTotals, GrowthRates
from tests.compare import assert_matches_sql
from tests.samples import (
    LAST_DAY,
    create_arrow_table,
    days,
    create_dataframe,
    create_history_df,
    make_sales_records,
    write_tables,
)

LAST_WEEK_PARTITION = "from=20220103"

BATCH_TABLES = {
    "history": (RestatedHistory, updates.UPSERT_DAY_REPORTS_SQL),
    "monthly_totals": (MonthlyTotals, updates.INCREMENTAL_MONTHLY_TOTALS_SQL),
}


@pytest.mark.parametrize("kind", BATCH_TABLES)
def test_upsert_is_idempotent_and_order_independent(
    spark, untidy, untidy_dir, tmp_path, kind
):
    table_cls, reference_sql = BATCH_TABLES[kind]
    reports = untidy["day_reports"]
    for batch in (reports[0::2], reports[1::2], reports[0::2]):
        table = table_cls(read_history(spark, untidy_dir), str(tmp_path))
        table.apply(create_dataframe(spark, batch, schemas.DAY_REPORTS))
    assert_matches_sql(table.read(), reference_sql, untidy_dir)


def list_data_files(base_dir):
    return set(base_dir.glob("**/rows/*/*/*.parquet"))


def partitions_of(paths):
    return {path.parent.parent.name for path in paths}


@pytest.fixture
def last_days_reports(untidy):
    return [
        report for report in untidy["day_reports"] if report["sale_date"] == LAST_DAY
    ]


@pytest.mark.parametrize("kind", BATCH_TABLES)
def test_upsert_rewrites_only_affected_partitions(
    spark, last_days_reports, untidy_dir, tmp_path, kind
):
    table = BATCH_TABLES[kind][0](read_history(spark, untidy_dir), str(tmp_path))
    files_before = list_data_files(tmp_path)
    table.apply(create_dataframe(spark, last_days_reports, schemas.DAY_REPORTS))
    changed = partitions_of(files_before ^ list_data_files(tmp_path))
    assert LAST_WEEK_PARTITION in changed and changed <= {
        LAST_WEEK_PARTITION,
        f"month={LAST_DAY:%Y%m}",
    }


@pytest.mark.parametrize(
    ("job", "table"), [(DailyTotals, "winning_reports"), (GrowthRates, "growth")]
)
def test_single_day_batch_writes_only_its_weekly_partition_once(
    spark, untidy, last_days_reports, tmp_path, job, table
):
    stream_job = job(spark, str(tmp_path))
    reports = untidy["day_reports"]
    earlier_reports = [report for report in reports if report["sale_date"] < LAST_DAY]
    stream_job.apply(create_dataframe(spark, earlier_reports, schemas.DAY_REPORTS), 0)
    files_before = list_data_files(tmp_path / table)
    stream_job.apply(create_dataframe(spark, last_days_reports, schemas.DAY_REPORTS), 1)
    written_files = set((tmp_path / table).glob("**/*.parquet")) ^ files_before
    assert (
        partitions_of(written_files) == {LAST_WEEK_PARTITION}
        and len(partitions_of(files_before)) > 8
    )
    store_days = {(report["store_id"], report["sale_date"]) for report in reports}
    last_week_dates = [day for _, day in store_days if (LAST_DAY - day).days < 7]
    assert sum(pq.read_metadata(path).num_rows for path in written_files) == len(
        last_week_dates
    )


def test_growth_is_recomputed_across_partition_gaps(spark, tmp_path):
    job = GrowthRates(spark, str(tmp_path))
    report_ids = itertools.count()

    def apply_reports(*reports):
        records = [
            {"store_id": store, "sale_date": date(2021, month, 1), "sales": sales}
            | {"report_id": next(report_ids), "received_at": datetime(2022, 1, 1)}
            for store, month, sales in reports
        ]
        job.apply(create_dataframe(spark, records, schemas.DAY_REPORTS), 0)
        return {
            (store, day.month): growth
            for store, day, *_, growth in job.read().collect()
        }

    store_2_growth = {(2, 3): None, (2, 9): 1}
    initial_growth = apply_reports((1, 1, 100), (1, 9, 400), (2, 3, 10), (2, 9, 20))
    assert initial_growth == store_2_growth | {(1, 1): None, (1, 9): 3}
    assert apply_reports((1, 5, 50)) == store_2_growth | {
        (1, 1): None,
        (1, 5): -0.5,
        (1, 9): 7,
    }
    assert apply_reports((1, 5, None)) == initial_growth
    assert apply_reports((1, 1, None), (1, 12, 100)) == store_2_growth | {
        (1, 9): None,
        (1, 12): -0.75,
    }


@pytest.mark.parametrize(
    "query", [updates.upsert_day_reports, updates.incremental_monthly_totals]
)
def test_rerun_on_changed_history_matches_full_recomputation(
    spark, untidy, tmp_path, query
):
    """Run on stale history (different sales, an extra month), then rerun on current history.

    Each run receives half of the reports.
    """
    recent_history = [
        row
        for row in untidy["store_history"]
        if (LAST_DAY - row["sale_date"]).days < 90
    ]
    stale_history = [row | {"sales": 7} for row in recent_history] + make_sales_records(
        [5]
    )
    data_dir = write_tables(tmp_path / "data", {})
    output_dir = str(tmp_path / "output")
    for part, history in enumerate((stale_history, recent_history)):
        tables = {
            "store_history": history,
            "day_reports": untidy["day_reports"][part::2],
        }
        for name, rows in tables.items():
            path = f"{data_dir}/{name}.parquet/part-0.parquet"
            pq.write_table(create_arrow_table(rows, TABLE_SCHEMAS[name]), path)
        result_df = query(spark, data_dir, output_dir)
    full_data_dir = write_tables(
        tmp_path / "everything", untidy | {"store_history": recent_history}
    )
    assert_matches_sql(result_df, get_reference_sql(query), full_data_dir)


def test_derived_history_is_distinguished_from_its_source(spark, tmp_path):
    history_df = create_history_df(spark, {1: [10, 20]})
    for factor in (1, 2, 2):
        totals = MonthlyTotals(
            history_df.withColumn("sales", history_df.sales * factor), str(tmp_path)
        )
        assert totals.read().first().total_sales == 30 * factor
    assert len(list_data_files(tmp_path)) == 2


@pytest.mark.parametrize("stop_at", range(3))
@pytest.mark.parametrize("name", ["weekly", "growth"])
def test_tables_recover_from_crash_during_manifest_write(
    spark, untidy, untidy_dir, tmp_path, monkeypatch, name, stop_at
):
    """Leave one manifest incomplete after its data files are written, then retry the batch."""
    if name == "weekly":
        job = WeeklySalesByStoreType(read_stores(spark, untidy_dir), str(tmp_path))
        source_table = "store_history"
        reference_sql = updates.STREAM_WEEKLY_BY_STORE_TYPE_SQL
    else:
        job = GrowthRates(spark, str(tmp_path))
        source_table = "day_reports"
        reference_sql = updates.STREAM_GROWTH_RATE_SQL
    write_counter = itertools.count()
    original_write_json = files.write_json

    def write_or_fail(session, path, document):
        if next(write_counter) == stop_at:
            Path(path).write_text("")
            raise RuntimeError("stopped")
        original_write_json(session, path, document)

    monkeypatch.setattr(files, "write_json", write_or_fail)
    failure_count = 0
    for batch_id in range(3):
        batch_df = create_dataframe(
            spark, untidy[source_table][batch_id::3], TABLE_SCHEMAS[source_table]
        )
        try:
            job.apply(batch_df, batch_id)
        except RuntimeError:
            failure_count += 1
            job.apply(batch_df, batch_id)
    assert failure_count == 1
    assert_matches_sql(job.read(), reference_sql, untidy_dir)


def test_crash_before_commit_preserves_previous_version(spark, tmp_path, monkeypatch):
    table = RestatedHistory(create_history_df(spark, {1: [10, 20]}), str(tmp_path))

    def upsert_sales(sales):
        (record,) = make_sales_records([sales])
        report = record | {"report_id": sales, "received_at": datetime(2022, 1, 1)}
        table.apply(create_dataframe(spark, [report], schemas.DAY_REPORTS))

    upsert_sales(11)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(PartitionedMergeTable, "_switch", lambda *_, **__: 1 / 0)
        upsert_sales(12)
    assert sorted(row.sales for row in table.read().collect()) == [11, 20]
    upsert_sales(13)
    assert sorted(row.sales for row in table.read().collect()) == [13, 20]
    assert len(list_data_files(tmp_path)) == 2


def run_with_crash_before_commit(spark, job_factory, records, schema, base_dir):
    """Stream three files, one per micro-batch, restarting the job after a simulated crash.

    The crash occurs after the second batch is written but before it is committed.
    """
    input_dir = base_dir / "inbox"
    input_dir.mkdir()

    def write_input_file(part):
        pq.write_table(
            create_arrow_table(records[part::3], schema),
            input_dir / f"part-{part}.parquet",
        )

    def process_available_files(job):
        return job.catch_up(
            file_stream(spark, str(input_dir), schema, files_per_batch=1)
        )

    failing_job = job_factory(str(base_dir / "job"))
    original_apply = failing_job.apply

    def apply_then_fail(batch_df, batch_id):
        original_apply(batch_df, batch_id)
        if batch_id == 1:
            raise RuntimeError("stopped on purpose")

    failing_job.apply = apply_then_fail
    write_input_file(0)
    write_input_file(1)
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        process_available_files(failing_job)
    write_input_file(2)
    return process_available_files(job_factory(str(base_dir / "job")))


@pytest.mark.parametrize("name", ["daily", "growth", "cleaned", "weekly", "windows"])
def test_streams_resume_without_data_loss_or_duplicates(
    spark, untidy, untidy_dir, tmp_path, name
):
    history_df, _, stores_df = read_inputs(spark, untidy_dir)
    job_cls, job_args, source_table, reference_sql = {
        "daily": (DailyTotals, [spark], "day_reports", updates.STREAM_DAILY_TOTALS_SQL),
        "growth": (GrowthRates, [spark], "day_reports", updates.STREAM_GROWTH_RATE_SQL),
        "cleaned": (
            CleanedReports,
            [history_df, stores_df],
            "day_reports",
            updates.STREAM_CLEAN_MERGE_SQL,
        ),
        "weekly": (
            WeeklySalesByStoreType,
            [stores_df],
            "store_history",
            updates.STREAM_WEEKLY_BY_STORE_TYPE_SQL,
        ),
        "windows": (
            LatestWindows,
            [spark],
            "store_history",
            updates.STREAM_LATEST_WINDOWS_SQL,
        ),
    }[name]
    result_df = run_with_crash_before_commit(
        spark,
        lambda job_dir: job_cls(*job_args, job_dir),
        untidy[source_table],
        TABLE_SCHEMAS[source_table],
        tmp_path,
    )
    assert_matches_sql(result_df, reference_sql, untidy_dir)


def test_running_stream_processes_new_files(spark, untidy, untidy_dir, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = GrowthRates(spark, str(tmp_path / "job"), partition_days=30)
    streaming_query = job.start(
        file_stream(spark, str(input_dir), schemas.DAY_REPORTS), every="1 second"
    )
    try:
        for part in (0, 1):
            reports = create_arrow_table(
                untidy["day_reports"][part::2], schemas.DAY_REPORTS
            )
            pq.write_table(reports, tmp_path / "upload")
            (tmp_path / "upload").rename(input_dir / f"part-{part}.parquet")
            streaming_query.processAllAvailable()
    finally:
        streaming_query.stop()
    assert_matches_sql(job.read(), updates.STREAM_GROWTH_RATE_SQL, untidy_dir)


def test_published_forecast_is_reused_and_errors_use_latest_reports(
    spark, untidy, tmp_path
):
    dates = days(LAST_DAY - timedelta(days=29), 30)
    predictions = iter([(3000.0, 5000.0)])

    def build_forecast():
        rows = itertools.product((1, 2, 3), dates, next(predictions))
        return literal_table(
            spark, rows, "store_id bigint, sale_date date, predicted_sales double"
        )

    reports = untidy["day_reports"]
    rows = run_with_crash_before_commit(
        spark,
        lambda job_dir: ForecastAccuracy(spark, build_forecast, job_dir),
        reports,
        schemas.DAY_REPORTS,
        tmp_path,
    ).collect()

    sorted_reports = sorted(
        reports, key=lambda report: (report["received_at"], report["report_id"])
    )
    latest_sales = {
        (report["store_id"], report["sale_date"]): report["sales"]
        for report in sorted_reports
    }
    expected, errors_by_date = [], defaultdict(list)
    for (store, day), sales in latest_sales.items():
        if store <= 3 and day in dates and sales is not None:
            expected.append((store, day, sales, 4000))
            errors_by_date[day].append(sales - 4000)
    assert sorted(row[:4] for row in rows) == sorted(expected)
    for row in rows:
        errors = np.array(errors_by_date[row.sale_date])
        assert row[4:] == pytest.approx(
            (np.abs(errors).mean(), np.sqrt(np.square(errors).mean()))
        )
