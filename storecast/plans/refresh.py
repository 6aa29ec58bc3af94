"""Model refresh job: retrain on the corrected history and promote the better forest."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, lit

from storecast import schemas
from storecast.models import registry
from storecast.models.encoding import LABEL
from storecast.models.evaluation import Holdout, measure_forest
from storecast.models.forest import DEFAULT_SETTINGS, ForestSettings, SalesForest
from storecast.models.training_rows import TrainingSet
from storecast.operators.corrections import apply_reports
from storecast.operators.frames import literal_table
from storecast.operators.holidays import holiday_dates
from storecast.operators.joins import join_stores
from storecast.plans.forecasting import MODELS
from storecast.runtime import checkpoint, resolve_job_dir, run_concurrently
from storecast.sources.tables import write_table

log = logging.getLogger(__name__)

_COMPARISON_SCHEMA = (
    "model_name string, training_rows bigint, test_rows bigint, baseline_rmse double, "
    "rmse double, in_service boolean"
)


def _apply_corrections(history: DataFrame, reports: DataFrame) -> DataFrame:
    return apply_reports(history, reports).select(schemas.HISTORY.names)


def train_backdated_forest(
    history: DataFrame,
    reports: DataFrame,
    stores: DataFrame,
    age_in_days: int,
    settings: ForestSettings = DEFAULT_SETTINGS,
) -> SalesForest:
    """Train a forest as of ``age_in_days`` before the latest sales date.

    Training uses the uncorrected history up to that cutoff. Holidays are known in advance, so the
    holiday calendar comes from the full corrected history.
    """
    labeled_df = _apply_corrections(history, reports).where(col(LABEL).isNotNull())
    matched_df = join_stores(labeled_df, stores.select("store_id"), is_long=True)
    dates_df = checkpoint(matched_df.select("sale_date", "state_holiday").distinct())
    cutoff_date = dates_df.agg(date_sub(F.max("sale_date"), age_in_days)).first()[0]
    calendar = holiday_dates(dates_df)
    train_df = history.where(col("sale_date") <= lit(cutoff_date))
    training_set = TrainingSet.of(train_df, stores, settings.layout, calendar=calendar)
    return SalesForest.fit(training_set, settings)


def refresh_model(
    model_path: str,
    history: DataFrame,
    reports: DataFrame,
    stores: DataFrame,
    output_dir: str,
    settings: ForestSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Evaluate the saved ``current`` forest and a new ``candidate``, and promote the better one.

    The holdout set is the last six weeks of the corrected history. The candidate is trained on all
    earlier corrected rows and saved under ``models``, where the promoted model is recorded for
    later scoring. The candidate is promoted only if it is strictly better. If neither forest can be
    evaluated, the current one is retained. The returned rows are also written to ``comparison``.
    """
    spark = history.sparkSession
    models_dir = f"{output_dir}/{MODELS}"
    current_model = SalesForest.load(spark, model_path)
    corrected_df = write_table(
        _apply_corrections(history, reports), resolve_job_dir(spark, None, "corrected")
    )
    holdout = Holdout.of_last_weeks(corrected_df, stores, settings)

    def evaluate_candidate() -> tuple[str, Row]:
        candidate_model = holdout.fit_forest(settings)
        # Pin the current model first: scoring falls back to the newest model, which must not be
        # a candidate that is still under evaluation.
        registry.promote_model(spark, models_dir, model_path)
        return (
            candidate_model.save(models_dir),
            measure_forest(candidate_model, holdout.test).first(),
        )

    def evaluate_current() -> tuple[str, Row]:
        return model_path, measure_forest(current_model, holdout.test).first()

    results = dict(
        zip(
            ("current", "candidate"),
            run_concurrently(spark, evaluate_current, evaluate_candidate),
        )
    )
    rmse_by_model = {
        name: metrics.rmse
        for name, (_, metrics) in results.items()
        if metrics.rmse is not None
    }
    best_model_name = min(rmse_by_model, key=rmse_by_model.get, default=None)
    log.info(
        "Test errors in sales units: %s. Winner: %s", rmse_by_model, best_model_name
    )
    if best_model_name is not None:
        registry.promote_model(spark, models_dir, results[best_model_name][0])
    rows = [
        (name, *metrics[:4], name == best_model_name)
        for name, (_, metrics) in results.items()
    ]
    return write_table(
        literal_table(spark, rows, _COMPARISON_SCHEMA), f"{output_dir}/comparison"
    )
