import numpy as np
import pytest

from storecast import schemas
from storecast.operators import diagnostics, series
from tests.samples import create_dataframe, create_history_df, make_sales_records


def test_growth_rate_from_zero_is_null(spark):
    rows = sorted(
        series.growth_rate(
            create_history_df(spark, {1: [100, 150, 0, 0, 50]})
        ).collect()
    )
    assert [row.growth_rate for row in rows] == [None, 0.5, -1, None, None]


def test_sliding_windows_skip_missing_days_and_do_not_span_stores(spark):
    series_df = series.build_store_series(
        create_history_df(spark, {1: [10, 20, None, 30, 40, 50], 2: [20, 20]})
    )
    windows_df = series.sliding_windows(
        series_df, series.fit_series_scale(series_df), length=2
    )
    examples = [
        (row.past_values, row.target_value) for row in sorted(windows_df.collect())
    ]
    assert examples == [([-1, -0.5], 0), ([-0.5, 0], 0.5), ([0, 0.5], 1)]


@pytest.fixture(scope="module")
def sales():
    """Return synthetic series by store: noise, a random walk, a weekly cycle and short series."""
    rng = np.random.default_rng(11)
    return {
        1: rng.integers(4000, 6000, 300),
        2: 50_000 + rng.integers(-100, 101, 400).cumsum(),
        3: np.resize([9, 7, 7, 8, 9, 5, 0], 250) * rng.integers(900, 1100, 250),
        4: rng.integers(0, 100, 102),
        5: rng.integers(0, 100, 101),
        6: rng.integers(0, 100, 28),
    }


@pytest.fixture(scope="module")
def degenerate():
    """Return degenerate series: too short, single-day, constant, linear and exactly periodic."""
    return {
        11: [*np.random.default_rng(1).integers(0, 99, 20)],
        12: [5],
        13: [0] * 150,
        14: range(0, 450, 3),
        15: [3, 1] * 75,
    }


def test_partial_autocorrelation_solves_yule_walker_equations(spark, sales, degenerate):
    rows = diagnostics.partial_autocorrelation(
        create_history_df(spark, sales | degenerate)
    ).collect()
    expected = [
        (store_id, lag) for store_id in (1, 2, 3, 4, 15) for lag in range(1, 51)
    ]
    assert sorted(row[:2] for row in rows) == expected
    for store_id, lag, pacf in rows:
        x = np.diff((sales | degenerate)[store_id]).astype(float)
        x -= x.mean()
        acf = np.array([x[k:] @ x[: x.size - k] for k in range(lag + 1)]) / (x @ x)
        toeplitz_matrix = acf[np.abs(np.subtract.outer(range(lag), range(lag)))]
        assert pacf == pytest.approx(
            np.linalg.solve(toeplitz_matrix, acf[1:])[-1], abs=1e-9
        )


def test_constant_differences_are_detected_despite_rounding_in_daily_means(spark):
    records = make_sales_records(range(200)) + 2 * make_sales_records([1000] * 200)
    history_df = create_dataframe(spark, records, schemas.HISTORY)
    assert diagnostics.autocorrelation(history_df).isEmpty()
    assert diagnostics.stationarity(history_df).first().adf_statistic is None


def reference_dickey_fuller(values, num_lags, first):
    """Return the t-statistic and AIC of the ADF regression starting at index ``first``."""
    values = values.astype(float)
    time_steps = range(first, len(values))
    diffs = {t: values[t] - values[t - 1] for t in range(1, len(values))}
    x = np.array(
        [
            [values[t - 1], 1, *(diffs[t - k] for k in range(1, num_lags + 1))]
            for t in time_steps
        ]
    )
    coefficients, (rss,), *_ = np.linalg.lstsq(x, [diffs[t] for t in time_steps])
    x_pinv = np.linalg.pinv(x)
    std_error = np.sqrt(rss / (len(time_steps) - num_lags - 2) * x_pinv[0] @ x_pinv[0])
    return coefficients[0] / std_error, len(time_steps) * np.log(
        rss / len(time_steps)
    ) + 2 * (num_lags + 2)


def test_stationarity_matches_reference_regression(spark, sales, degenerate):
    result_df = diagnostics.stationarity(create_history_df(spark, sales | degenerate))
    rows_by_store = {row.store_id: row for row in result_df.collect()}
    for store_id, values in sales.items():
        statistic, _ = reference_dickey_fuller(values, 7, first=8)
        assert rows_by_store[store_id][1:] == (
            len(values) - 8,
            pytest.approx(statistic),
            statistic <= -2.86,
        )
    assert rows_by_store[1].is_stationary and not rows_by_store[2].is_stationary
    for store_id, values in degenerate.items():
        assert rows_by_store[store_id][1:] == (max(len(values) - 8, 0), None, None)


def test_selected_lag_order_minimizes_aic(spark, sales, degenerate):
    result_df = diagnostics.stationarity_with_p_value(
        create_history_df(spark, sales | degenerate)
    )
    rows_by_store = {row.store_id: row for row in result_df.collect()}
    for store_id in (1, 2, 3, 4):
        values = sales[store_id]
        max_lag = int(np.ceil(12 * (len(values) / 100) ** 0.25))
        aic = [
            reference_dickey_fuller(values, k, max_lag + 1)[1]
            for k in range(max_lag + 1)
        ]
        best_lag = int(np.argmin(aic))
        statistic, _ = reference_dickey_fuller(values, best_lag, best_lag + 1)
        assert rows_by_store[store_id][1:4] == (
            best_lag,
            len(values) - best_lag - 1,
            pytest.approx(statistic),
        )
    assert rows_by_store[3].lag_order >= 5
    assert rows_by_store[1].p_value < 0.001 < 0.05 < rows_by_store[2].p_value
    assert {rows_by_store[store_id].is_stationary for store_id in degenerate} == {None}


@pytest.mark.parametrize(
    ("statistic", "chance"),
    [
        (-30, 0),
        (-3.43, 0.01),
        (-2.86, 0.05),
        (-2.57, 0.1),
        (-0.44, 0.9),
        (0.6, 0.99),
        (5, 1),
    ],
)
def test_p_values_match_dickey_fuller_table(statistic, chance):
    assert diagnostics.dickey_fuller_p_value(statistic) == pytest.approx(
        chance, abs=0.004
    )
