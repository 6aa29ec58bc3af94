import random
from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import (
    add_months,
    col,
    count_if,
    floor,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from storecast import schemas
from storecast.operators import holidays, periods, scatter, store_analysis
from storecast.operators.frames import literal_table
from storecast.queries.reports import customers_sales_sample
from storecast.sources.tables import read_history
from tests.samples import days, create_dataframe, write_tables

MONDAY = date(2024, 1, 1)


def history(spark, columns, rows):
    records = [
        {"store_id": 1} | dict(zip(columns.split(), row, strict=True)) for row in rows
    ]
    return create_dataframe(spark, records, schemas.HISTORY)


def test_resample_sales_fills_empty_weeks_with_zero(spark):
    rows = [(date(2016, 1, 3), 10), (date(2016, 1, 4), 20), (date(2016, 1, 18), 5)]
    totals = periods.resample_sales(history(spark, "sale_date sales", rows)).collect()
    weekly_totals = {
        row.period_end.day: row.total_sales for row in totals if row.grain == "week"
    }
    assert weekly_totals == {3: 10, 10: 20, 17: 0, 24: 5}


def decompose_trend_with_january_peak(spark, num_months):
    rows = [
        (
            date(2020 + t // 12, t % 12 + 1, 15),
            100 + 2 * t + (11 if t % 12 == 0 else -1),
        )
        for t in range(num_months)
    ]
    return sorted(
        periods.seasonal_decompose(history(spark, "sale_date sales", rows)).collect()
    )


@pytest.mark.parametrize("months", [24, 31, 36])
def test_decomposition_recovers_known_trend_and_seasonality(spark, months):
    for t, row in enumerate(decompose_trend_with_january_peak(spark, months)):
        assert row.seasonal == pytest.approx(11 if t % 12 == 0 else -1)
        expected = (100 + 2 * t, 0) if 6 <= t < months - 6 else (None, None)
        assert (row.trend, row.residual) == pytest.approx(expected)


def test_decomposition_is_null_for_series_under_two_years(spark):
    assert [row[2:] for row in decompose_trend_with_january_peak(spark, 23)] == [
        (None, None, None)
    ] * 23


def test_second_day_of_holiday_is_labeled_after(spark):
    rows = zip(days(date(2023, 12, 23), 6), "00cc00", strict=True)
    labeled_df = holidays.holiday_periods(
        history(spark, "sale_date state_holiday", rows)
    )
    labels = [row.christmas_period.split()[0] for row in sorted(labeled_df.collect())]
    assert labels == ["Regular", "Before", "During", "After", "After", "Regular"]


def test_holiday_distances_handle_ties_and_no_holidays(spark):
    dates = [date(2023, 12, 30), *(date(2024, 1, day) for day in (1, 3, 6, 7, 11, 12))]
    df = history(spark, "sale_date state_holiday", zip(dates, "0a000a0", strict=True))
    rows = sorted(holidays.holiday_distances(df, holidays.holiday_dates(df)).collect())
    assert [row.days_to_a for row in rows] == [2, 0, -1, -1, 4, 0, -1]
    assert [row.days_after_a for row in rows] == [0, 0, 2, 5, 6, 10, 1]
    assert {(row.days_to_b, row.days_after_b) for row in rows} == {(0, 0)}


def test_weekend_only_store_appears_in_weekend_cohorts_but_not_weekday_coverage(spark):
    week = days(MONDAY, 7)
    rows = [(1, day, 1, 1) for day in week[:5]] + [
        (1, week[5], 1, 10),
        (1, week[6], 0, 0),
    ]
    rows += [
        (2, week[0], 1, 1),
        (2, week[5], 1, 20),
        (2, week[6], 1, 40),
        (3, week[5], 1, 90),
    ]
    patterns_df = store_analysis.opening_patterns(
        history(spark, "store_id sale_date is_open sales", rows)
    )
    coverage_df = store_analysis.weekday_coverage(
        patterns_df.withColumn("store_type", lit("a"))
    )
    assert coverage_df.collect() == [("a", 1, 1)]
    cohorts_df = store_analysis.weekend_sales_by_cohort(patterns_df)
    assert cohorts_df.collect() == [("all_weekdays", 1, 5), ("other", 2, 60)]


def test_constant_column_gives_null_slope_or_correlation(spark):
    rows = [(1, 7, 10), (1, 7, 30), (2, 1, 5), (2, 3, 5), (3, 1, 12), (3, 3, 32)]
    df = literal_table(spark, rows, "store_id bigint, customers bigint, sales bigint")
    fits = store_analysis.customers_sales_fit(
        df.withColumn("is_open", lit(1))
    ).collect()
    assert sorted(fits) == [
        (1, 2, None, None, None),
        (2, 2, 0, 5, None),
        (3, 2, 10, 2, 1),
    ]


def test_sample_is_subset_of_input_and_independent_of_partitioning(spark, untidy_dir):
    history_df = read_history(spark, untidy_dir)
    sample = sorted(scatter.monthly_sample(history_df, size=150).collect())
    assert sample == sorted(
        scatter.monthly_sample(history_df.repartition(5), size=150).collect()
    )

    eligible_points = Counter(scatter.scatter_points(history_df).collect())
    assert Counter(row[3:] for row in sample) <= eligible_points
    monthly_counts = Counter(
        point.sale_date.replace(day=1) for point in eligible_points.elements()
    )
    assert min(monthly_counts.values()) < 150 < max(monthly_counts.values())
    assert [row[:3] for row in sample] == [
        (month, index + 1, row_count)
        for month, row_count in sorted(monthly_counts.items())
        for index in range(min(row_count, 150))
    ]


def test_sample_is_unchanged_after_renaming_or_rewriting_files(spark, untidy, tmp_path):
    def collect_sample(data_dir):
        return sorted(customers_sales_sample(spark, data_dir).collect())

    rows = untidy["store_history"] + untidy["store_history"][:1] * 700
    data_dir = write_tables(tmp_path / "first", {"store_history": rows})
    expected = collect_sample(data_dir)
    (path,) = (tmp_path / "first" / "store_history.parquet").iterdir()
    path.rename(path.with_name("another-name.parquet"))
    assert collect_sample(data_dir) == expected
    assert (
        collect_sample(
            write_tables(tmp_path / "second", {"store_history": rows[::-1]}, 7)
        )
        == expected
    )


@pytest.mark.parametrize("range_rows", [2, 10_000])
def test_sample_returns_rows_at_sampled_ranks_regardless_of_pass_count(
    spark, monkeypatch, range_rows
):
    monkeypatch.setattr(scatter, "_MAX_RANGE_ROWS", range_rows)
    rows = [(MONDAY, 1, max(i // 2, 1000)) for i in range(6000)]
    points_df = scatter.scatter_points(
        history(spark, "sale_date customers sales", rows)
    )
    row_hash = shiftrightunsigned(xxhash64(lit(7), *points_df.columns), 4)
    sorted_rows = points_df.orderBy(row_hash).collect()
    ranks = random.Random(f"7 {MONDAY}").sample(range(6000), 200)
    sample = sorted(scatter.monthly_sample(points_df, seed=7).collect())
    assert [row[3:] for row in sample] == [sorted_rows[rank] for rank in ranks]


def test_duplicate_rows_are_sampled_with_equal_probability(spark):
    """Each month has 400 identical rows out of 1,200, so their sampled count is hypergeometric."""
    num_months, sample_size = 150, 60
    index_in_month = floor(col("id") / num_months)
    df = spark.range(num_months * 1200).select(
        lit(1).alias("store_id"),
        add_months(lit(MONDAY), (col("id") % num_months).cast("int")).alias(
            "sale_date"
        ),
        lit(1).alias("customers"),
        when(index_in_month < 400, 0).otherwise(index_in_month).alias("sales"),
    )
    sample_by_month = scatter.monthly_sample(df, sample_size).groupBy("month_start")
    duplicate_counts = np.array(
        [row[1] for row in sample_by_month.agg(count_if(col("sales") == 0)).collect()]
    )
    assert duplicate_counts.mean() == pytest.approx(sample_size / 3, abs=1)
    assert duplicate_counts.var() == pytest.approx(
        sample_size * 2 / 9 * (1200 - sample_size) / 1199, rel=0.35
    )
