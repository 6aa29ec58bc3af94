"""Forecast quality checks for the built-in model queries with default settings on realistic data."""

import pytest
from storecast.queries.catalog import discover_queries
from storecast.sources.tables import read_inputs


@pytest.fixture(scope="module")
def result_of(spark, supplied_dir):
    return (
        lambda name: discover_queries()[name](spark, supplied_dir).toArrow().to_pandas()
    )


@pytest.fixture(scope="module")
def tables(spark, supplied_dir):
    return [df.toArrow().to_pandas() for df in read_inputs(spark, supplied_dir)]


def rmse(errors):
    return (errors**2).mean() ** 0.5


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("forest_forecast_run", "predicted_sales"),
        ("forecast_interval", "predicted_sales"),
        ("later_horizon_scoring", "predicted_sales"),
        ("stream_forecast_scoring", "predicted_sales"),
        ("saved_model_scoring", "predicted_after"),
    ],
)
def test_closed_day_predictions_average_under_a_tenth_of_open_days(
    result_of, tables, name, column
):
    _, horizon, stores = tables
    predictions = result_of(name).merge(horizon)
    assert sorted(predictions.row_id) == sorted(horizon.merge(stores).row_id)
    means = predictions.groupby("is_open")[column].mean()
    assert means[0] < means[1] / 10
    if name == "forecast_interval":
        assert (predictions.lower_bound < predictions.upper_bound).any()


@pytest.mark.parametrize(
    "name", ["model_comparison", "model_refresh_run", "rolling_backtest"]
)
def test_all_models_outperform_mean_baseline(result_of, name):
    metrics = result_of(name)
    assert len(metrics) > 1 and (metrics.rmse < 0.9 * metrics.baseline_rmse).all()


def test_is_open_has_high_feature_importance(result_of):
    assert (
        result_of("feature_importance").set_index("feature").importance["is_open"] > 0.3
    )


def test_training_error_is_below_baseline_but_not_near_zero(result_of):
    (metrics,), fitted = result_of("forest_fit_metrics").itertuples(), result_of(
        "fitted_intervals"
    )
    assert 0.05 < metrics.mse / metrics.baseline_mse < 0.75
    assert rmse(fitted.predicted_sales - fitted.sales) == pytest.approx(metrics.rmse)
    assert fitted.tree_std.max() > 0


def test_training_rmse_decreases_with_depth_and_all_depths_outperform_baseline(
    result_of,
):
    metrics = result_of("forest_depth_search").sort_values("max_depth")
    assert (metrics.training_rmse.diff()[1:] < 0).all()
    assert (metrics.test_rmse < 0.9 * metrics.baseline_rmse).all()


def test_holdout_forecast_outperforms_mean_baseline(result_of):
    holdout = result_of("forest_holdout_forecast")
    stream_accuracy = result_of("stream_forecast_accuracy")
    assert rmse(holdout.predicted_sales - holdout.sales) < 0.9 * rmse(
        holdout.baseline_sales - holdout.sales
    )
    actual = stream_accuracy.actual_sales
    assert rmse(stream_accuracy.predicted_sales - actual) < 0.9 * actual.std(ddof=0)
    batch_predictions = holdout.groupby(
        ["store_id", "sale_date"]
    ).predicted_sales.mean()
    stream_predictions = stream_accuracy.set_index(
        ["store_id", "sale_date"]
    ).predicted_sales
    assert list(stream_predictions) == pytest.approx(
        list(batch_predictions[stream_predictions.index])
    )


def test_per_store_models_learn_open_status_promo_effect_and_mean_sales(
    result_of, tables
):
    history, horizon, _ = tables
    predictions = result_of("per_store_forecast").merge(horizon)
    open_days = predictions[predictions.is_open == 1]
    assert (
        predictions[predictions.is_open == 0].predicted_sales.mean()
        < open_days.predicted_sales.mean() / 5
    )
    mean_by_promo = open_days.groupby("promo").predicted_sales.mean()
    assert mean_by_promo[1] > mean_by_promo[0]
    mean_by_store = history[history.is_open == 1].groupby("store_id").sales.mean()
    assert (
        open_days.groupby("store_id").predicted_sales.mean().corr(mean_by_store) > 0.7
    )


@pytest.mark.parametrize("name", ["sequence_forecast_run", "lstm_network_fit"])
def test_sequence_models_explain_half_the_variance(result_of, name):
    result = result_of(name)
    assert result.rmse[0] < 0.7 * result.actual_sales.std(ddof=0)


def test_weekly_totals_are_consistent_with_historical_daily_mean(result_of, tables):
    history, _, stores = tables
    weekly_totals = result_of("weekly_forecast_totals")
    daily_mean = weekly_totals.predicted_total.sum() / weekly_totals.day_count.sum()
    assert daily_mean == pytest.approx(history.merge(stores).sales.mean(), rel=0.3)
