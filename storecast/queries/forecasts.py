"""Queries for training, explaining, evaluating and scoring with the forecasting models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storecast.models import evaluation, per_store
from storecast.models.forest import SalesForest
from storecast.models.sequence import SequenceModel
from storecast.operators import finance
from storecast.operators.features import build_features
from storecast.operators.holidays import HOLIDAY_CODES
from storecast.operators.series import HORIZON_DAYS, checkpoint_store_series
from storecast.plans import forecasting, refresh
from storecast.runtime import checkpoint, resolve_job_dir
from storecast.schemas import STORE_DAY
from storecast.sources.tables import (
    read_history,
    read_horizon,
    read_inputs,
    read_stores,
    read_table,
)


def _train_forest(spark: SparkSession, data_dir: str) -> tuple[SalesForest, DataFrame]:
    return forecasting.train_forest(*read_inputs(spark, data_dir))


def forest_forecast_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the forecasting job: train and save a forest, then forecast the next six weeks."""
    job_dir = resolve_job_dir(spark, output_dir, "forest")
    return forecasting.run_forest_forecast(*read_inputs(spark, data_dir), job_dir)


def fitted_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forest's in-sample predictions, with bounds from the spread across its trees."""
    forest, train_df = _train_forest(spark, data_dir)
    return forest.predict_with_bounds(train_df).select(*forecasting.FITTED_COLUMNS)


def forest_fit_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the forest's error metrics on the training set."""
    forest, train_df = _train_forest(spark, data_dir)
    return evaluation.fit_metrics(forest.predict(train_df))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the forest's features by importance."""
    forest, _ = _train_forest(spark, data_dir)
    return forest.importances()


def forest_leaves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each leaf's decision rule as a SQL predicate, with its predicted sales."""
    forest, _ = _train_forest(spark, data_dir)
    return forest.leaf_rules()


def forecast_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return six-week forecasts with per-tree predictions and bounds from their spread."""
    history, horizon, stores = read_inputs(spark, data_dir)
    forest, _ = forecasting.train_forest(history, horizon, stores)
    horizon_features = build_features(horizon, stores, forest.calendar, is_long=True)
    return forest.predict_with_bounds(horizon_features).select(
        "row_id",
        *STORE_DAY,
        "tree_predictions",
        "predicted_sales",
        "lower_bound",
        "upper_bound",
    )


def saved_model_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare a forest's forecasts before and after a save/load round trip."""
    history, horizon, stores = read_inputs(spark, data_dir)
    forest, _ = forecasting.train_forest(history, horizon, stores)
    model_path = forest.save(
        f"{resolve_job_dir(spark, output_dir, 'forest')}/{forecasting.MODELS}"
    )

    before_df = forest.forecast(horizon, stores).select(*forecasting.FORECAST_COLUMNS)
    after_df = forecasting.score_saved_forest(model_path, horizon, stores).drop(
        *STORE_DAY
    )
    return before_df.withColumnRenamed("predicted_sales", "predicted_before").join(
        after_df.withColumnRenamed("predicted_sales", "predicted_after"), "row_id"
    )


def later_horizon_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score a new horizon with a previously saved forest, using the horizon's own holidays."""
    stores = read_stores(spark, data_dir)
    forest, _ = forecasting.train_forest(read_history(spark, data_dir), None, stores)
    model_path = forest.save(
        f"{resolve_job_dir(spark, output_dir, 'forest')}/{forecasting.MODELS}"
    )

    horizon = read_horizon(spark, data_dir)
    scored_df = SalesForest.load(spark, model_path).forecast(
        horizon, stores, holidays="horizon"
    )
    distance_columns = (
        f"days_{direction}_{code}"
        for direction in ("to", "after")
        for code in HOLIDAY_CODES
    )
    return scored_df.select("row_id", *STORE_DAY, *distance_columns, "predicted_sales")


def model_refresh_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Promote the better of a twelve-week-old forest and one retrained on corrected sales."""
    job_dir = resolve_job_dir(spark, output_dir, "refresh")
    table_names = ("store_history", "day_reports", "stores")
    inputs = [read_table(spark, data_dir, name) for name in table_names]
    current_model = refresh.train_backdated_forest(
        *inputs, age_in_days=2 * HORIZON_DAYS
    )
    return refresh.refresh_model(
        current_model.save(f"{job_dir}/{forecasting.MODELS}"), *inputs, job_dir
    )


def weekly_forecast_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the finance report: weekly predicted sales per store, alongside prior-year sales."""
    history, horizon, stores = read_inputs(spark, data_dir)
    forest, _ = forecasting.train_forest(history, horizon, stores)
    forecast = forest.forecast(finance.deduplicate_horizon(horizon), stores)
    return finance.weekly_totals(forecast, horizon, history)


def forest_holdout_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each row of the history's last six weeks with a forest trained on earlier dates."""
    return evaluation.holdout_forecast(
        read_history(spark, data_dir), read_stores(spark, data_dir)
    )


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the forest on three consecutive six-week periods, refitting for each."""
    return evaluation.rolling_backtest(
        read_history(spark, data_dir), read_stores(spark, data_dir)
    )


def forest_depth_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare tree depths 4 and 8 against depth 2 on a holdout of the last six weeks."""
    return evaluation.depth_search(
        read_history(spark, data_dir), read_stores(spark, data_dir)
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the forest, the sequence model and a mean baseline on the same holdout set."""
    return evaluation.compare_models(
        read_history(spark, data_dir), read_stores(spark, data_dir)
    )


def per_store_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast six weeks with a separate regression model for each store."""
    models = checkpoint(per_store.fit_store_models(read_history(spark, data_dir)))
    return per_store.forecast_with_store_models(read_horizon(spark, data_dir), models)


def sequence_forecast_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the sequence job: fit daily sales on a 60-day lookback window, predict and save."""
    job_dir = resolve_job_dir(spark, output_dir, "sequence")
    return forecasting.run_sequence_forecast(read_history(spark, data_dir), job_dir)


def lstm_network_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the sequence job with two 50-unit LSTM layers, trained for two epochs."""
    job_dir = resolve_job_dir(spark, output_dir, "lstm")
    return forecasting.run_sequence_forecast(
        read_history(spark, data_dir), job_dir, family="lstm"
    )


def lstm_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the LSTM's learning rate, loss and amount of clipping at each training step."""
    series = checkpoint_store_series(read_history(spark, data_dir))
    return SequenceModel.fit(series, "lstm").learning_curve(spark)


def sequence_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intercept and 60 coefficients of the linear autoregression over all stores."""
    series = checkpoint_store_series(read_history(spark, data_dir))
    return SequenceModel.fit(series).coefficients(spark)


def recursive_six_week_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 42 days per store by feeding the autoregression's predictions back as inputs."""
    series = checkpoint_store_series(read_history(spark, data_dir))
    return SequenceModel.fit(series).roll_forward(series)


def next_day_forecast_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the nightly job: forecast each store's next day from corrected sales and a saved model."""
    job_dir = resolve_job_dir(spark, output_dir, "nightly")
    history = read_history(spark, data_dir)
    model = SequenceModel.fit(checkpoint_store_series(history))
    model_path = model.save(spark, f"{job_dir}/{forecasting.MODELS}")
    reports = read_table(spark, data_dir, "day_reports")
    return forecasting.run_next_day_forecast(model_path, history, reports, job_dir)
