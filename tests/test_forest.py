import re
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import array, expr

from storecast import schemas
from storecast.models import registry
from storecast.models.forest import ForestSettings, SalesForest
from storecast.models.training_rows import TrainingSet
from storecast.plans import refresh
from storecast.sources.tables import read_inputs
from tests.samples import (
    LAST_DAY,
    create_dataframe,
    create_history_df,
    make_sales_records,
    write_tables,
)

SMALL_FOREST_SETTINGS = ForestSettings(trees=8)


@pytest.fixture(scope="module")
def inputs(spark, untidy_dir):
    return read_inputs(spark, untidy_dir)


@pytest.fixture(scope="module")
def known(untidy):
    return {store["store_id"] for store in untidy["stores"]}


@pytest.fixture(scope="module")
def usable(untidy, known):
    rows = untidy["store_history"]
    return [
        row for row in rows if row["store_id"] in known and row["sales"] is not None
    ]


def split(records, fold=1):
    """Return the training sales (before the fold's test period) and test sales (within it)."""
    fold_ids = np.array(
        [(LAST_DAY - row["sale_date"]).days // 42 + 1 for row in records]
    )
    sales = np.array([row["sales"] for row in records])
    return sales[fold_ids > fold], sales[fold_ids == fold]


def root_mean_square(errors):
    return np.sqrt(np.mean(np.square(errors)))


@pytest.fixture(scope="module")
def training_set(inputs):
    return TrainingSet.of(inputs[0], inputs[2], SMALL_FOREST_SETTINGS.layout)


@pytest.mark.parametrize("depth", [0, 7])
def test_tree_predictions_match_mllib(training_set, depth):
    forest = SalesForest.fit(training_set, ForestSettings(trees=3, max_depth=depth))
    predictions_df = forest.encoding.with_vector(
        forest.predict_with_bounds(training_set.rows)
    )
    rows = predictions_df.select("tree_predictions", "features").collect()
    trees = forest.trees.trees
    for tree_predictions, features in rows[:: len(rows) // 150 + 1]:
        assert tree_predictions == [tree.predict(features) for tree in trees]


def assert_rules_match_tree_predictions(forest, df):
    leaves = forest.leaf_rules().collect()
    rule_matches = array(*(expr(leaf.rule) for leaf in leaves))
    predictions_df = (
        forest.predict_with_bounds(df)
        .select("tree_predictions", rule_matches)
        .distinct()
    )
    for tree_predictions, match_flags in predictions_df.collect():
        matched_leaves = sorted(
            leaf for leaf, is_match in zip(leaves, match_flags) if is_match
        )
        assert [leaf.predicted_sales for leaf in matched_leaves] == tree_predictions
    return leaves


@pytest.mark.parametrize("depth", [0, 4])
def test_each_row_matches_only_the_predicting_leaf_rule_per_tree(
    training_set, usable, depth
):
    forest = SalesForest.fit(training_set, ForestSettings(trees=3, max_depth=depth))
    leaves = assert_rules_match_tree_predictions(forest, training_set.rows)
    assert sum(leaf.sample_rows for leaf in leaves) == pytest.approx(
        3 * len(usable), rel=0.05
    )


def test_refresh_promotes_candidate_only_if_it_outperforms_production_model(
    spark, inputs, tmp_path
):
    """Reports correct sales from 100 to 400 for all 200 days; the older model never saw them."""
    history_df = create_history_df(spark, {1: [100] * 200})
    stores_df = inputs[2]
    models_dir = f"{tmp_path}/models"
    report_metadata = {"report_id": 1, "received_at": datetime(2022, 1, 1)}
    reports_df = create_dataframe(
        spark,
        [record | report_metadata for record in make_sales_records([400] * 200)],
        schemas.DAY_REPORTS,
    )

    def run_refresh():
        current_path = registry.get_production_model_path(spark, models_dir)
        metrics_df = refresh.refresh_model(
            current_path,
            history_df,
            reports_df,
            stores_df,
            str(tmp_path),
            SMALL_FOREST_SETTINGS,
        )
        return sorted(metrics_df.collect()), registry.get_production_model_path(
            spark, models_dir
        )

    initial_path = refresh.train_backdated_forest(
        history_df, reports_df, stores_df, 84, SMALL_FOREST_SETTINGS
    ).save(models_dir)
    rows, production_path = run_refresh()
    assert rows == [
        ("candidate", 158, 42, 0, 0, True),
        ("current", 116, 42, 300, 300, False),
    ]
    assert production_path != initial_path
    expected_tie_rows = [
        ("candidate", 158, 42, 0, 0, False),
        ("current", 158, 42, 0, 0, True),
    ]
    assert (
        run_refresh() == (expected_tie_rows, production_path)
        and len(list(Path(models_dir).glob("model-*"))) == 3
    )
