"""Tests for physical plan properties that determine whether a query scales on a large cluster."""

import re

import pytest

from storecast.models.encoding import FeatureEncoding
from storecast.operators import features
from storecast.operators.features import FeatureSet
from storecast.operators.joins import join_stores
from storecast.plans.reporting import write_reports
from storecast.queries.catalog import discover_queries
from storecast.sources.tables import read_inputs


@pytest.fixture
def plan_of(spark, untidy_dir, set_option, capsys):
    """Return a function that gets a query's physical plan with auto-broadcast disabled."""
    set_option("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_option("spark.sql.maxMetadataStringLength", "1000")

    def explain_query(query_name):
        discover_queries()[query_name](spark, untidy_dir).explain()
        return capsys.readouterr().out

    return explain_query


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("calendar_features", 0),
        ("winsorize", 0),
        ("impute_history_mean", 0),
        ("minmax_scale", 0),
        ("sales_by_weekday", 1),
        ("weekday_month_matrix", 1),
        ("monthly_by_promo", 1),
        ("store_promo_uplift", 1),
        ("join_stores", 2),
        ("store_outlier_days", 2),
        ("customers_sales_sample", 2),
        ("resample_sales", 2),
        ("growth_rate", 2),
        ("holiday_periods", 2),
        ("lagged_sales_features", 2),
        ("store_baseline_errors", 2),
        ("store_seasonal_decompose", 2),
        ("training_matrix", 2),
    ],
)
def test_query_runs_in_jvm_with_expected_shuffle_count(plan_of, name, shuffles):
    plan = plan_of(name)
    assert len(re.findall(r"\bExchange ", plan)) == shuffles
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)


@pytest.mark.parametrize(
    "name",
    [
        "growth_rate",
        "holiday_period_sales",
        "store_date_gaps",
        "store_acf",
        "merge_key_audit",
        "monthly_by_store_type",
        "recurring_promo_effect",
        "indicator_layout",
    ],
)
def test_daily_rows_are_aggregated_before_shuffle_by_store_id(plan_of, name):
    plan_above_scan = plan_of(name).partition("store_history.parquet")[0]
    first_shuffle = plan_above_scan.rpartition("Exchange hashpartitioning(")[2]
    assert not re.match(r"store_id#\d+L, \d+\)", first_shuffle)
    assert "HashAggregate" in first_shuffle.splitlines()[1]


@pytest.mark.parametrize(
    ("name", "pushed", "columns"),
    [
        ("customers_by_season", "EqualTo(is_open,1)", "sale_date customers is_open"),
        (
            "holiday_calendar",
            "In(state_holiday, [a,b,c])",
            "store_id sale_date state_holiday",
        ),
        ("store_stationarity", "IsNotNull(sales)", "store_id sale_date sales"),
        ("sales_by_distance", "IsNotNull(store_id)", "store_id sales"),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    plan_of, name, pushed, columns
):
    (scan,) = (
        line for line in plan_of(name).splitlines() if "store_history.parquet" in line
    )
    assert pushed in scan.partition("PushedFilters")[2]
    assert re.findall(r"(\w+):", scan.partition("ReadSchema: ")[2]) == columns.split()


def test_sample_is_filtered_before_shuffle(plan_of):
    plan_above_scan = plan_of("customers_sales_sample").partition(
        "store_history.parquet"
    )[0]
    pre_shuffle_plan = plan_above_scan.rpartition("Exchange hashpartitioning")[2]
    assert re.search(r"BroadcastHashJoin .*prefix.* LeftSemi", pre_shuffle_plan)


@pytest.fixture
def metered(spark, untidy, untidy_dir):
    """Return the three input DataFrames and a function that reports the history scan count."""
    history_df, horizon_df, stores_df = read_inputs(spark, untidy_dir)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    instrumented_df = history_df.mapInArrow(count_rows, history_df.schema)
    return (
        instrumented_df,
        horizon_df,
        stores_df,
        lambda: rows_read.value / len(untidy["store_history"]),
    )


@pytest.mark.parametrize(("threshold", "expected"), [("10m", 1), ("-1", 2)])
def test_join_stores_rescans_history_only_to_count_keys(
    metered, set_option, threshold, expected
):
    set_option("spark.sql.autoBroadcastJoinThreshold", threshold)
    history_df, _, stores_df, get_scan_count = metered
    join_stores(history_df, stores_df).collect()
    assert get_scan_count() == expected


def test_scoring_matrix_plan_does_not_scan_history(plan_of):
    assert "store_history.parquet" not in plan_of("scoring_matrix")


def test_training_matrix_scans_history_three_times(metered):
    *input_dfs, get_scan_count = metered
    history_features = FeatureSet.of_inputs(*input_dfs).only("history")
    FeatureEncoding.fit(history_features).matrix(
        history_features.rows, ["sales"]
    ).collect()
    assert get_scan_count() == 3


def test_reporting_job_scans_history_twice(metered, tmp_path):
    history_df, horizon_df, stores_df, get_scan_count = metered
    write_reports(join_stores(history_df, stores_df), horizon_df, str(tmp_path))
    assert get_scan_count() == 2


def test_feature_table_counts_days_without_shuffle_join(
    spark, untidy_dir, set_option, monkeypatch, capsys
):
    original_count_days = features._count_days

    def explain_and_count_days(df, *keys):
        df.explain()
        return original_count_days(df, *keys)

    set_option("spark.sql.autoBroadcastJoinThreshold", "200")
    monkeypatch.setattr(features, "_count_days", explain_and_count_days)
    FeatureSet.of_inputs(*read_inputs(spark, untidy_dir))
    plan = capsys.readouterr().out
    assert "FileScan" in plan and not re.search(r"\bExchange ", plan)


@pytest.mark.usefixtures("many_stores")
def test_forecast_interval_avoids_horizon_shuffle_with_many_stores(
    spark, untidy_dir, capsys
):
    discover_queries()["forecast_interval"](spark, untidy_dir).explain()
    assert "_slot" not in capsys.readouterr().out


@pytest.mark.usefixtures("many_stores")
def test_clean_merge_history_avoids_shuffle_with_many_stores(spark, untidy_dir, capsys):
    discover_queries()["clean_merge_history"](spark, untidy_dir).explain()
    assert not re.search(r"\bExchange ", capsys.readouterr().out)
