from datetime import date

import pytest
from pyspark.sql.functions import array, col, lit

from storecast.functions import dates, labels, numeric
from storecast.operators.frames import literal_table
from storecast.operators.reports import DISTANCE_BIN_EDGES


@pytest.fixture
def evaluate(spark):
    def apply(column_fn, dtype, values):
        df = literal_table(spark, [(value,) for value in values], f"x {dtype}")
        return [row[0] for row in df.select(column_fn(col("x"))).collect()]

    return apply


def test_unknown_holiday_codes_map_to_non_holiday(evaluate):
    names = evaluate(
        labels.holiday_name, "string", ["a", "b", "c", "A", " a", "0", None]
    )
    assert names == [
        "Public Holiday",
        "Easter Holiday",
        "Christmas",
        *["Non Holiday"] * 4,
    ]


def test_unknown_assortment_codes_pass_through_unchanged(evaluate):
    names = evaluate(labels.assortment_name, "string", ["a", "b", "c", "z", None])
    assert names == ["basic", "extra", "extended", "z", None]


def test_promotion_months_are_matched_exactly(evaluate):
    promo_intervals = ["Mar,Jun,Sept,Dec", "Sep", "Jun, Sept", "sept", "Sept,Sept", ""]
    matches = evaluate(
        lambda interval: labels.is_promo_month(interval, lit(9)),
        "string",
        promo_intervals,
    )
    assert matches == [True, False, False, False, True, False]


def test_parse_date_accepts_only_valid_iso_dates(evaluate):
    date_strings = [
        "2024-02-29",
        "2023-02-29",
        "2024-2-9",
        "2024-02-09 ",
        "2024-02-09\n",
        "0000-01-01",
    ]
    assert evaluate(dates.parse_date, "string", date_strings) == [
        date(2024, 2, 29),
        *[None] * 5,
    ]


def test_new_year_keeps_calendar_year_with_previous_year_iso_week(evaluate):
    new_year = [date(2016, 1, 1)]
    parts = evaluate(
        lambda day: array(*dates.date_parts(day).values()), "date", new_year
    )
    assert parts == [[2016, 1, 1, 53]]
    assert evaluate(dates.iso_week, "date", new_year) == [(2015, 53)]


def test_weekend_start_defaults_to_friday_and_is_configurable(evaluate):
    days_of_week = [4, 5, 6, None]
    assert evaluate(dates.weekend_flag, "int", days_of_week) == [0, 1, 1, 0]
    assert evaluate(lambda day: dates.weekend_flag(day, 6), "int", days_of_week) == [
        0,
        0,
        1,
        0,
    ]


def test_month_periods(evaluate):
    boundary_dates = [date(2024, 1, day) for day in (10, 11, 20, 21)]
    assert evaluate(dates.month_period, "date", boundary_dates) == [
        "beginning",
        "middle",
        "middle",
        "end",
    ]


def test_seasons(evaluate):
    seasons = evaluate(
        dates.season, "date", [date(2024, month, 1) for month in range(1, 13)]
    )
    assert seasons == [
        *["Winter"] * 2,
        *["Spring"] * 3,
        *["Summer"] * 3,
        *["Fall"] * 3,
        "Winter",
    ]


def test_weeks_end_on_sunday(evaluate):
    week_end_dates = evaluate(
        dates.week_end, "date", [date(2016, 1, 3), date(2016, 1, 4)]
    )
    assert week_end_dates == [date(2016, 1, 3), date(2016, 1, 10)]


def test_bins_are_right_closed(evaluate):
    distances = [0.0, 1.0, 7585.0, 7586.0, 75860.0, 75861.0, float("nan"), None]
    bins = evaluate(
        lambda x: numeric.right_closed_bin(x, DISTANCE_BIN_EDGES), "double", distances
    )
    assert bins == [None, 0, 0, 1, 9, None, None, None]


def test_floor_to_multiple_rounds_toward_negative_infinity(evaluate):
    floors = evaluate(
        lambda x: numeric.floor_to_multiple(x, 1000), "bigint", [-5, 0, 999, 1000]
    )
    assert floors == [-1000, 0, 0, 1000]


def test_error_metrics(spark):
    predictions_df = literal_table(
        spark, [(1, 1.0), (2, 2.0), (3, 6.0), (4, None)], "y int, p double"
    )
    metrics = predictions_df.agg(*numeric.error_metrics(col("y"), col("p"))).first()
    assert metrics.asDict() == pytest.approx({"mse": 3, "mae": 1, "rmse": 3**0.5})
