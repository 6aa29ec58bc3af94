import json
import logging

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from storecast import cli, runtime, schemas, session
from storecast.plans import full_run, preparation
from storecast.queries import jobs
from storecast.queries.catalog import discover_queries, get_reference_sql
from storecast.sources import files
from storecast.sources.tables import read_inputs
from tests import samples
from tests.compare import assert_rows_equal, run_sql

QUERIES_WITHOUT_SQL = [
    name for name, query in discover_queries().items() if not get_reference_sql(query)
]
EMPTY_INPUT_ROW_COUNTS = {
    "approx_column_cardinality": 27,
    "feature_importance": 22,
    "rolling_backtest": 3,
    "model_comparison": 2,
    "model_refresh_run": 2,
    "forest_fit_metrics": 1,
}


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_queries_handle_empty_tables(spark, empty_dir, name):
    assert len(
        discover_queries()[name](spark, empty_dir).collect()
    ) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


def test_merged_tables_roundtrip_and_are_overwritten_on_rerun(
    spark, untidy_dir, tmp_path
):
    history_df, horizon_df, stores_df = read_inputs(spark, untidy_dir)
    preparation.prepare_tables(
        history_df.union(history_df), horizon_df, stores_df, str(tmp_path)
    )
    merged_dfs = preparation.prepare_tables(
        history_df, horizon_df, stores_df, str(tmp_path)
    )
    stored_dfs = preparation.read_merged(spark, str(tmp_path))
    assert [len(df.columns) for df in stored_dfs] == [18, 17]
    for stored_df, merged_df in zip(stored_dfs, merged_dfs, strict=True):
        assert_rows_equal(stored_df.toArrow(), merged_df.toArrow())
    cleaning_metadata = json.loads(
        (tmp_path / "quality" / "stores" / "cleaning.json").read_text()
    )
    assert cleaning_metadata["fill_values"]["competition_distance"] == 900000.5
    assert set(cleaning_metadata["fences"]) == {
        "competition_distance",
        "competition_open_since_year",
    }


def test_schema_mismatch_fails_before_writing_output(spark, untidy_dir, tmp_path):
    history_df, _, stores_df = read_inputs(spark, untidy_dir)
    invalid_stores_df = stores_df.drop("promo2").withColumn("assortment", lit(1))
    with pytest.raises(
        schemas.SchemaMismatchError, match="assortment is int.*promo2 is missing"
    ):
        preparation.prepare_history(history_df, invalid_stores_df, str(tmp_path))
    paths = [f"{untidy_dir}/store_history.parquet"] * 3
    with pytest.raises(schemas.SchemaMismatchError, match="row_id is missing"):
        full_run.run_all(spark, *paths, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_written_reports_match_reference_sql_on_cleaned_tables(
    spark, untidy_dir, tmp_path
):
    jobs.sales_report_run(spark, untidy_dir, str(tmp_path))
    cleaned_dir = tmp_path / "cleaned"
    cleaned_dir.mkdir()
    merged_sql = jobs.CLEAN_MERGE_HISTORY_SQL
    for name, sql in {
        "store_history": f"SELECT {', '.join(schemas.HISTORY.names)} FROM ({merged_sql})",
        "stores": f"SELECT DISTINCT {', '.join(schemas.STORES.names)} FROM ({merged_sql})",
        "store_horizon": jobs.CLEAN_MERGE_HORIZON_SQL,
    }.items():
        pq.write_table(run_sql(sql, untidy_dir), cleaned_dir / f"{name}.parquet")

    report_names = {
        report_dir.name for report_dir in (tmp_path / "reports").iterdir()
    } - {"headline_means"}
    assert len(report_names) == 20
    for name in report_names:
        # Drop the BIGINT cast: clipped sales can be fractional, so their totals are not integers.
        sql = get_reference_sql(discover_queries()[name]).replace(
            ", 0)::BIGINT", ", 0)"
        )
        report_df = spark.read.parquet(str(tmp_path / "reports" / name))
        assert_rows_equal(report_df.toArrow(), run_sql(sql, str(cleaned_dir)))


def test_restart_skips_completed_stages_and_reruns_the_rest(
    spark, untidy, tmp_path, monkeypatch, caplog
):
    data_dir = samples.write_tables(tmp_path / "data", untidy)
    output_dir = tmp_path / "output"
    caplog.set_level(logging.INFO, "storecast")

    def run_pipeline():
        caplog.clear()
        summary_df = jobs.full_run_with_restart(spark, data_dir, str(output_dir))
        assert_rows_equal(
            summary_df.toArrow(), run_sql(jobs.FULL_RUN_WITH_RESTART_SQL, data_dir)
        )
        return {
            message.split()[1]
            for message in caplog.messages
            if message.endswith(" started")
        }

    def fail_after_partial_write(history_df, horizon_df, reports_dir):
        history_df.limit(1).write.parquet(f"{reports_dir}/headline_means")
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(full_run, "write_reports", fail_after_partial_write)
        run_pipeline()
    assert run_pipeline() == {"reports"}
    assert run_pipeline() == set()

    (output_dir / "stages" / "forecast.json").write_text('{"finished": tr')
    assert run_pipeline() == {"forecast"}
    assert len(list((output_dir / "forest" / "models").glob("model-*"))) == 2

    late_records = samples.create_arrow_table(
        samples.make_sales_records([5], store_id=50), schemas.HISTORY
    )
    pq.write_table(late_records, f"{data_dir}/store_history.parquet/late.parquet")
    assert run_pipeline() == {"preparation", "reports", "forecast"}


def test_same_size_overwrite_changes_table_fingerprint(spark, tmp_path):
    def write_and_fingerprint():
        spark.range(10).write.mode("overwrite").parquet(f"{tmp_path}/table")
        return files.fingerprint(spark, f"{tmp_path}/table/")

    initial_fingerprint = write_and_fingerprint()
    assert initial_fingerprint == files.fingerprint(spark, f"{tmp_path}/table")
    assert initial_fingerprint != write_and_fingerprint()


@pytest.fixture
def csv_arguments(untidy, tmp_path):
    """Write the synthetic CSV exports to disk and return the CLI arguments that point to them."""
    args = ["--csv", "--output", str(tmp_path / "output")]
    for name in ("history", "horizon", "stores"):
        lines = [line["line_text"] or "" for line in untidy[f"{name}_csv"]]
        (tmp_path / f"{name}.csv").write_text("\n".join(lines), encoding="utf-8")
        args += [f"--{name}", str(tmp_path / f"{name}.csv")]
    return args


def test_prepare_writes_rejected_lines_and_data_quality_reports(
    spark, csv_arguments, tmp_path
):
    cli.main(["prepare", *csv_arguments])
    output_dir = tmp_path / "output"
    assert all(
        not df.isEmpty() for df in preparation.read_merged(spark, str(output_dir))
    )
    assert (
        spark.read.parquet(f"{output_dir}/loaded/history/outcome=rejected").count() > 0
    )

    missing_stats = spark.read.parquet(
        f"{output_dir}/quality/stores/missing_values"
    ).collect()
    assert any(row.missing_before for row in missing_stats) and not any(
        row.missing_after for row in missing_stats
    )
    box_stats_df = spark.read.parquet(f"{output_dir}/quality/history/outliers")
    outlier_counts = dict(box_stats_df.groupBy("stage").sum("outlier_count").collect())
    assert outlier_counts["raw"] > outlier_counts["clipped"] == 0


def test_scoring_with_saved_model_reproduces_forecast(spark, csv_arguments, tmp_path):
    output_dir = tmp_path / "output"
    cli.main(["forecast", "--trees", "5", *csv_arguments])
    initial_forecast = sorted(spark.read.parquet(f"{output_dir}/forecast").collect())
    metrics = json.loads((output_dir / "training_metrics.json").read_text())
    assert (
        metrics["training_rows"]
        == spark.read.parquet(f"{output_dir}/fitted_intervals").count()
    )
    assert (
        spark.read.parquet(f"{output_dir}/feature_importance").first().importance_rank
        == 1
    )

    args_without_history = csv_arguments[:3] + csv_arguments[5:]
    cli.main(["score", "--models", f"{output_dir}/models", *args_without_history])
    assert (
        initial_forecast
        and sorted(spark.read.parquet(f"{output_dir}/forecast").collect())
        == initial_forecast
    )


@pytest.mark.parametrize("family", ["linear", "lstm"])
def test_sequence_models_forecast_requested_horizon(
    spark, untidy_dir, tmp_path, family
):
    options = f"--family {family} --window 7 --days-ahead 5 --output {tmp_path}"
    cli.main(
        [
            "sequence",
            "--history",
            f"{untidy_dir}/store_history.parquet",
            *options.split(),
        ]
    )
    forecast_df = spark.read.parquet(f"{tmp_path}/forecast").dropna()
    assert [
        row["count"] for row in forecast_df.groupBy("store_id").count().collect()
    ] == [5] * 7
    metrics = json.loads((tmp_path / "training_metrics.json").read_text())
    assert metrics["mse"] < metrics["baseline_mse"]


def test_cli_lists_queries_and_writes_query_results(
    spark, untidy_dir, tmp_path, capsys
):
    cli.main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(discover_queries())
    cli.main(
        ["query", "sales_by_weekday", "--data", untidy_dir, "--output", str(tmp_path)]
    )
    assert spark.read.parquet(f"{tmp_path}/sales_by_weekday").count() == 7


def test_cli_exits_with_clear_error_on_invalid_input(spark, untidy_dir, tmp_path):
    def run_sequence(history_path):
        cli.main(["sequence", "--history", history_path, "--output", str(tmp_path)])

    with pytest.raises(SystemExit, match="--history names no file"):
        run_sequence(f"{untidy_dir}/nothing")
    with pytest.raises(SystemExit, match="sale_date is missing"):
        run_sequence(f"{untidy_dir}/stores.parquet")


def test_shuffle_partitions_scale_with_input_size_unless_set_explicitly(
    spark, set_option
):
    config_key = "spark.sql.shuffle.partitions"
    set_option(config_key, "5")
    session.tune_partitioning(spark, 2**40)
    assert spark.conf.get(config_key) == "5"
    for input_bytes, expected_partitions in (
        (2**40, 65536),
        (1000, spark.sparkContext.defaultParallelism),
    ):
        spark.conf.unset(config_key)
        session.tune_partitioning(spark, input_bytes)
        assert spark.conf.get(config_key) == str(expected_partitions)


def test_shared_dir_holds_jobs_and_checkpoints_and_is_required_on_clusters(spark):
    shared_dir = spark.conf.get(runtime.SHARED_DIR_CONFIG_KEY)
    assert runtime.resolve_job_dir(spark, None, "job").startswith(shared_dir)
    assert shared_dir in spark.sparkContext.getCheckpointDir()
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match=runtime.SHARED_DIR_CONFIG_KEY):
            runtime._create_temp_dir(master)


def test_large_merged_tables_are_compressed_and_roundtrip(
    spark, untidy_dir, tmp_path, monkeypatch
):
    history_df, horizon_df, stores_df = read_inputs(spark, untidy_dir)
    monkeypatch.setattr(
        "storecast.sources.csv_files.MAX_PLAIN_ROWS", horizon_df.count()
    )
    merged_dfs = preparation.prepare_tables(
        history_df, horizon_df, stores_df, str(tmp_path)
    )
    suffixes = {
        (part_file.parent.name, part_file.suffix)
        for part_file in tmp_path.glob("merged_*/part-*")
    }
    assert suffixes == {("merged_history", ".gz"), ("merged_horizon", ".csv")}
    for stored_df, merged_df in zip(
        preparation.read_merged(spark, str(tmp_path)), merged_dfs
    ):
        assert_rows_equal(stored_df.toArrow(), merged_df.toArrow())
