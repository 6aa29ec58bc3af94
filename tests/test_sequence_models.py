import re
import subprocess
import sys
import tracemalloc
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from storecast import cli
from storecast.models import per_store
from storecast.operators.series import build_store_series, checkpoint_store_series
from storecast.queries import forecasts
from storecast.runtime import checkpoint
from storecast.sources.tables import read_history, read_horizon
from tests.compare import assert_rows_equal
from tests.samples import FIRST_DAY, create_history_df, make_sales_records, write_tables

WINDOW = 14


@pytest.fixture(scope="module")
def sales():
    """Return synthetic weekly cycles at different levels, including series near ``WINDOW`` long."""
    rng = np.random.default_rng(2)
    weekly_pattern = np.array([9, 7, 7, 8, 9, 5, 0])
    lengths = dict.fromkeys(range(1, 10), 400) | {
        10: WINDOW,
        11: WINDOW - 1,
        12: WINDOW + 1,
    }
    return {
        store_id: np.resize(np.roll(weekly_pattern, store_id), n)
        * (400 + 40 * store_id + rng.integers(0, 60, n))
        for store_id, n in lengths.items()
    }


@pytest.fixture(scope="module")
def packed(spark, sales):
    return checkpoint(build_store_series(create_history_df(spark, sales)))


def reference_least_squares(series):
    """Fit OLS on all sliding windows; return the intercept and lag weights, and the window count."""
    windows = [
        values[end - WINDOW : end + 1]
        for values in series
        for end in range(WINDOW, len(values))
    ]
    design_matrix = [[1, *window[-2::-1]] for window in windows]
    return np.linalg.lstsq(design_matrix, [window[-1] for window in windows])[0], len(
        windows
    )


def test_next_day_forecast_uses_corrected_sales_and_saved_model(spark, sales, tmp_path):
    """Reports update a day to an out-of-range value, add a day, void a day and add a new store."""
    corrections = [
        (1, 399, 1),
        (1, 399, 90_000),
        (11, WINDOW - 1, 700),
        (10, WINDOW - 1, None),
    ]
    reports = [
        {
            "report_id": report_id,
            "received_at": datetime(2022, 1, 1),
            "store_id": store_id,
        }
        | {"sale_date": FIRST_DAY + timedelta(days=day_offset), "sales": value}
        for report_id, (store_id, day_offset, value) in enumerate(
            [*corrections, (50, 3, 5), (51, 3, None)]
        )
    ]
    history_records = [
        row
        for store_id, values in sales.items()
        for row in make_sales_records(values, store_id)
    ]
    data_dir = write_tables(
        tmp_path / "data",
        {"store_history": history_records, "day_reports": reports * 2},
    )
    common_args = [
        "--history",
        f"{data_dir}/store_history.parquet",
        "--output",
        str(tmp_path),
    ]
    cli.main(["sequence", "--window", str(WINDOW), *common_args])
    for _ in range(2):
        input_args = [
            "--models",
            f"{tmp_path}/models",
            "--reports",
            f"{data_dir}/day_reports.parquet",
        ]
        cli.main(["next-day", *input_args, *common_args])

    weights, _ = reference_least_squares(sales.values())
    corrected_sales = sales | {
        1: [*sales[1][:-1], 90_000],
        10: sales[10][:-1],
        11: [*sales[11], 700],
    }
    *rows, new_store_row = sorted(
        spark.read.parquet(f"{tmp_path}/next_day_forecast").collect()
    )
    assert new_store_row == (50, FIRST_DAY + timedelta(days=4), 1, None)
    for row, (store_id, values) in zip(rows, corrected_sales.items(), strict=True):
        assert row[:3] == (
            store_id,
            FIRST_DAY + timedelta(days=len(values)),
            len(values),
        )
        expected = (
            weights @ [1, *values[: -WINDOW - 1 : -1]]
            if len(values) >= WINDOW
            else None
        )
        assert row.predicted_sales == pytest.approx(expected, abs=1e-4)


def test_cli_forwards_training_settings(spark, untidy_dir, tmp_path):
    command = f"sequence --family lstm --window 7 --output {tmp_path} --steps-per-epoch 1 --history"
    command = [*command.split(), f"{untidy_dir}/store_history.parquet"]
    constant_lr_args = (
        "--learning-rate 0.001 --warmup-share 0 --final-rate-share 1 --shards 3"
    )
    cli.main([*command, *constant_lr_args.split(), "--max-gradient-norm", "inf"])
    learning_curve = (
        spark.read.parquet(f"{tmp_path}/learning_curve")
        .drop("window_count", "loss")
        .collect()
    )
    assert [tuple(row) for row in learning_curve] == [
        (n, n, 3, pytest.approx(0.001), 0) for n in (1, 2)
    ]
    with pytest.raises(SystemExit, match="must be positive"):
        cli.main([*command, "--epochs", "0"])


def test_store_models_forecast_holdout_days_within_training_range(
    spark, untidy, untidy_dir
):
    """The synthetic horizon includes actual sales, which are held out from every model."""
    forecasts_by_id = {
        row.row_id: row
        for row in forecasts.per_store_forecast(spark, untidy_dir).collect()
    }
    assert len(forecasts_by_id) == len(untidy["store_horizon"])
    labeled_rows = [row for row in untidy["store_history"] if row["sales"] is not None]
    prediction_pairs = []
    for horizon_row in untidy["store_horizon"]:
        store_sales = [
            row["sales"]
            for row in labeled_rows
            if row["store_id"] == horizon_row["store_id"]
        ]
        forecast = forecasts_by_id[horizon_row["row_id"]]
        assert forecast.training_rows == len(store_sales)
        if not store_sales:
            assert forecast.predicted_sales is None
            continue
        assert min(store_sales) <= forecast.predicted_sales <= max(store_sales)
        if len(store_sales) > 100 and horizon_row["sales"] is not None:
            prediction_pairs.append((forecast.predicted_sales, horizon_row["sales"]))
    predicted, actual = np.array(prediction_pairs).T
    assert (
        np.abs(predicted - actual).mean() < 0.25 * np.abs(actual - actual.mean()).mean()
    )


def test_store_model_is_independent_of_other_stores(spark, untidy_dir):
    history_df = read_history(spark, untidy_dir)
    horizon_df = read_horizon(spark, untidy_dir).where("store_id = 2")
    all_stores_result, single_store_result = (
        per_store.forecast_with_store_models(
            horizon_df, per_store.fit_store_models(train_df)
        ).toArrow()
        for train_df in (history_df, history_df.where("store_id = 2"))
    )
    assert_rows_equal(all_stores_result, single_store_result)


def test_checkpoint_store_series_scales_partition_count_with_history_size(
    spark, monkeypatch
):
    monkeypatch.setattr("storecast.operators.series._VALUES_PER_TASK", 200)
    history_df = create_history_df(spark, dict.fromkeys(range(400), range(10)))
    checkpointed_df = checkpoint_store_series(history_df)
    assert (
        max(
            row[1]
            for row in checkpointed_df.groupBy(spark_partition_id()).count().collect()
        )
        < 40
    )
    assert sorted(checkpointed_df.collect()) == sorted(
        build_store_series(history_df).collect()
    )
