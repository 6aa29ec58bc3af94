import math
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, when

from storecast.operators import cleaning, joins, outliers, profiling
from storecast.operators.frames import literal_table
from storecast.queries import quality
from tests.samples import create_history_df


@pytest.fixture
def spiked(spark):
    return literal_table(spark, [(x,) for x in (1, 2, 3, 4, 5, 100, None)], "x int")


def test_missing_percent_rounds_half_even_to_one_decimal(spark, spiked):
    ties_df = spark.range(2000).withColumns(
        {f"c{n}": when(col("id") >= n, 1) for n in (1, 3, 5)}
    )
    summary_df = profiling.missing_summary({"spiked": spiked, "ties": ties_df})
    missing_stats = {
        row.column_name: (row.missing_percent, row.worst_rank)
        for row in summary_df.collect()
    }
    assert missing_stats == {
        "x": (14.3, 1),
        "c5": (0.2, 1),
        "c3": (0.2, 2),
        "c1": (0.0, 3),
    }


def test_imputes_max_for_numbers_and_smallest_mode_for_strings(spark):
    rows = [(1.0, "b"), (float("nan"), "a"), (4.0, "b"), (None, "a"), (2.0, None)]
    rows = [(*row, None, None) for row in rows]
    df = literal_table(spark, rows, "x double, t string, no_number int, no_text string")
    fill_values = cleaning.fill_values(df)
    assert fill_values == {"x": 4.0, "t": "a"}
    filled_rows = cleaning.fill_missing(df, fill_values).collect()
    assert [row.x for row in filled_rows] == [1, 4, 4, 4, 2]
    assert filled_rows[-1] == (2.0, "a", None, None)


def test_mean_imputation_is_not_truncated_for_integer_columns(spiked):
    filled_df = cleaning.fill_missing(spiked, cleaning.fill_values(spiked, "mean"))
    assert filled_df.collect()[-1].x == pytest.approx(115 / 6)
    with pytest.raises(ValueError, match="median"):
        cleaning.fill_values(spiked, "median")


def test_winsorize_clips_outliers_to_fences_and_preserves_nulls(spiked):
    assert outliers.outlier_summary(spiked, ["x"]).collect() == [("x", -1.5, 8.5, 1)]
    clipped_df = outliers.winsorize(spiked, outliers.exact_fences(spiked, ["x"]))
    assert [row.x for row in clipped_df.collect()] == [1, 2, 3, 4, 5, 8.5, None]
    assert outliers.box_stats(spiked, ["x"]).collect() == [
        ("x", "raw", 6, 2.25, 3.5, 4.75, 1, 5, 1),
        ("x", "clipped", 6, 2.25, 3.5, 4.75, 1, 8.5, 0),
    ]


def test_clipping_adjacent_value_shifts_interpolated_quartile(spark):
    df = literal_table(spark, [(0,), (0,), (0,), (100,)], "x int")
    raw, clipped = outliers.box_stats(df, ["x"]).collect()
    assert (raw.q3, clipped.q3, clipped.outlier_count) == (25, 15.625, 1)


@pytest.mark.parametrize("large_stores", [[], [1], [1, 2, 3]])
def test_store_fences_are_independent_of_hot_keys(
    spark, set_option, monkeypatch, large_stores
):
    hot_keys_df = literal_table(
        spark, [(n, 3) for n in large_stores], "store_id bigint, parts int"
    )
    set_option("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(joins, "hot_keys", lambda *_: hot_keys_df)
    history_df = create_history_df(
        spark, {1: [1, 2, 3, 4, 5, 100, None], 2: [7] * 5, 3: [0, 50, 51, 52, 53]}
    )
    outlier_rows = outliers.store_outlier_days(history_df).drop("sale_date").collect()
    assert sorted(outlier_rows) == [(1, 100, -1.5, 8.5, "high"), (3, 0, 47, 55, "low")]


def assert_near_rank(estimate, values, quantile):
    sorted_values, n = sorted(values), len(values)
    min_rank = max(math.floor((quantile - 0.001) * n), 1)
    max_rank = min(math.ceil((quantile + 0.001) * n) + 1, n)
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_approx_winsorize_uses_quartiles_within_rank_tolerance(spark, supplied_dir):
    rows = quality.approx_winsorize(spark, supplied_dir).collect()
    for name in ("sales", "customers"):
        ((q1, q3),) = {(row[f"{name}_q1"], row[f"{name}_q3"]) for row in rows}
        values = [row[name] for row in rows if row[name] is not None]
        assert_near_rank(q1, values, 0.25)
        assert_near_rank(q3, values, 0.75)
        lower = q1 - 1.5 * (q3 - q1)
        upper = q3 + 1.5 * (q3 - q1)
        for row in rows:
            expected = None if row[name] is None else min(max(row[name], lower), upper)
            assert row[f"clipped_{name}"] == expected


def test_monthly_outlier_counts_are_exact_given_approx_quartiles(
    spark, untidy, untidy_dir
):
    sales_by_month = defaultdict(list)
    for record in untidy["store_history"]:
        if record["sales"] is not None:
            sales_by_month[record["sale_date"].replace(day=1)].append(record["sales"])
    rows = quality.approx_monthly_outliers(spark, untidy_dir).collect()
    assert sorted(row.month_start for row in rows) == sorted(sales_by_month)
    for month, count, q1, median, q3, outlier_count in rows:
        values, fence_offset = sales_by_month[month], 1.5 * (q3 - q1)
        assert count == len(values)
        for estimate, quantile in ((q1, 0.25), (median, 0.5), (q3, 0.75)):
            assert_near_rank(estimate, values, quantile)
        assert outlier_count == sum(
            not q1 - fence_offset <= value <= q3 + fence_offset for value in values
        )


def test_approx_cardinality_is_within_tolerance_and_counts_empty_strings(
    spark, untidy, untidy_dir
):
    rows = quality.approx_column_cardinality(spark, untidy_dir).collect()
    assert len(rows) == 27
    for table, column, count, estimate in rows:
        values = [
            record[column] for record in untidy[table] if record[column] is not None
        ]
        values = [
            value
            for value in values
            if not (isinstance(value, float) and math.isnan(value))
        ]
        assert count == len(values)
        assert estimate == pytest.approx(len(set(values)), rel=0.03)


def test_approx_cardinality_of_unique_key_does_not_exceed_row_count(spark):
    row = profiling.approx_cardinality({"keys": spark.range(500_000)}).first()
    assert 0.97 * 500_000 < row.distinct_estimate <= 500_000
