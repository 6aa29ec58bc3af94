import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from storecast.models import levels
from storecast.models.encoding import FeatureEncoding, check_same_layout
from storecast.operators.features import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    FeatureSet,
)
from storecast.operators.frames import literal_table
from storecast.queries import features
from tests import samples
from tests.compare import assert_matches_sql

HIGH_CARDINALITY = 10_500


def create_features_df(spark, rows):
    """Build a DataFrame from (store, distance, holiday code) rows, with all other inputs null."""
    schema = "store_id int, competition_distance double, state_holiday string"
    df = literal_table(spark, rows, schema)
    dtypes = dict.fromkeys(("sales", *NUMERIC_FEATURES), "int")
    dtypes |= dict.fromkeys(CATEGORICAL_FEATURES, "string")
    missing_columns = [name for name in dtypes if name not in df.columns]
    return df.withColumns(
        {name: lit(None).cast(dtypes[name]) for name in missing_columns}
    )


@pytest.fixture(scope="module")
def training(spark):
    return create_features_df(spark, [(1, 0.1, "0"), (2, 0.1, "z"), (3, 0.1, None)])


@pytest.fixture(scope="module")
def fitted(training):
    return FeatureEncoding.fit(FeatureSet.of_rows(training))


def test_z_scores_use_population_stddev_and_are_zero_for_constant_columns(
    fitted, training
):
    rows = fitted.matrix(training, []).collect()
    assert [row.z_store_id for row in rows] == pytest.approx([-1.224745, 0, 1.224745])
    assert [(row.z_competition_distance, row.z_promo) for row in rows] == [
        (0, None)
    ] * 3


def test_scoring_rows_use_training_feature_layout(spark, fitted):
    scoring_df = create_features_df(
        spark, [(None, 2.1, "z"), (2, 0.1, None), (2, 0.1, "unseen")]
    )
    rows = fitted.matrix(scoring_df, []).collect()
    assert fitted.indicator_names()[2:5] == [
        f"state_holiday_{c}" for c in ("0", "z", "nan")
    ]
    assert [row.indicators[2:5] for row in rows] == [[0, 1, 0], [0, 0, 1], [0, 0, 0]]
    assert (rows[0].z_store_id, rows[0].z_competition_distance) == (
        None,
        pytest.approx(2),
    )


def test_feature_vector_imputes_nulls_with_training_max(spark, fitted):
    scoring_df = create_features_df(spark, [(None, None, "0"), (3, 0.1, "0")])
    imputed_row, max_row = fitted.with_vector(scoring_df).select("features").collect()
    assert imputed_row == max_row and np.isfinite(imputed_row[0].toArray()).all()


def test_feature_vectors_and_sparse_positions_match_dense_indicators(spark, fitted):
    scoring_df = create_features_df(
        spark, [(1, 2.1, "z"), (2, 0.1, None), (3, 0.1, "unseen")]
    )
    dense_rows, sparse_rows = (
        fitted.matrix(scoring_df, [], sparse=flag).collect() for flag in (False, True)
    )
    vector_rows = fitted.with_vector(scoring_df).collect()
    for dense_row, sparse_row, vector_row in zip(
        dense_rows, sparse_rows, vector_rows, strict=True
    ):
        assert (
            list(vector_row.features.toArray()[len(NUMERIC_FEATURES) :])
            == dense_row.indicators
        )
        assert sparse_row.indicator_positions == list(
            np.flatnonzero(dense_row.indicators)
        )


def test_matrix_is_unchanged_when_levels_exceed_broadcast_limit(
    spark, untidy_dir, monkeypatch, set_option
):
    monkeypatch.setattr(levels, "MAX_BROADCAST_BYTES", 150)
    set_option("spark.sql.autoBroadcastJoinThreshold", "-1")
    matrix_df = features.scoring_matrix(spark, untidy_dir)
    assert_matches_sql(matrix_df, features.SCORING_MATRIX_SQL, untidy_dir)


@pytest.fixture(scope="module")
def many_types(tmp_path_factory):
    """Write tables with a unique type per store; one store has far more rows and higher sales."""
    history = [
        row
        for n in range(HIGH_CARDINALITY)
        for row in samples.make_sales_records([n % 2], n)
    ]
    tables = {
        "stores": [
            {"store_id": n, "store_type": f"type {n:05}"}
            for n in range(HIGH_CARDINALITY)
        ],
        "store_history": history + samples.make_sales_records([10**6], 7777) * 20,
    }
    return samples.write_tables(tmp_path_factory.mktemp("many_types"), tables)


def test_high_cardinality_column_gets_one_indicator_per_category(
    spark, many_types, set_option
):
    set_option("spark.sql.adaptive.coalescePartitions.enabled", "false")
    matrix_df = features.training_matrix(spark, many_types)
    for row in matrix_df.where(
        col("store_id").isin(0, 7777, HIGH_CARDINALITY - 1)
    ).collect():
        nonzero_indices = [i for i, value in enumerate(row.indicators) if value]
        assert (
            nonzero_indices
            == [row.store_id, *range(HIGH_CARDINALITY, HIGH_CARDINALITY + 4)]
            and len(row.indicators) == HIGH_CARDINALITY + 4
        )


def test_saved_encoding_reproduces_scoring_matrix(spark, untidy_dir, tmp_path):
    features.training_matrix(spark, untidy_dir, str(tmp_path))
    loaded_encoding = FeatureEncoding.load(spark, str(tmp_path))
    layout_df = (
        features.indicator_layout(spark, untidy_dir)
        .dropna()
        .orderBy("indicator_position")
    )
    assert loaded_encoding.indicator_names() == [
        row.indicator_name for row in layout_df.collect()
    ]

    horizon_df = features.feature_table(spark, untidy_dir).where("dataset = 'horizon'")
    rebuilt_rows = sorted(loaded_encoding.matrix(horizon_df, ["row_id"]).collect())
    scoring_df = features.scoring_matrix(spark, untidy_dir).drop(
        "store_id", "sale_date"
    )
    for actual, expected in zip(
        rebuilt_rows, sorted(scoring_df.collect()), strict=True
    ):
        assert (
            actual[:-1] == pytest.approx(expected[:-1])
            and actual.indicators == expected.indicators
        )


def test_one_hot_columns_match_scoring_matrix_and_have_sanitized_names(
    spark, untidy_dir
):
    one_hot_df = features.one_hot(spark, untidy_dir)
    assert {"state_holiday_c", "promo_interval_Jan_Apr_Jul_Oct"} < set(
        one_hot_df.columns
    )
    assert all(name.isidentifier() for name in one_hot_df.columns)
    assert len({name.lower() for name in one_hot_df.columns}) == len(one_hot_df.columns)
    matrix_df = features.scoring_matrix(spark, untidy_dir).select(
        "row_id", "indicators"
    )
    assert {row.row_id: list(row[3:]) for row in one_hot_df.collect()} == dict(
        matrix_df.collect()
    )


def test_feature_layout_mismatch_raises(training):
    check_same_layout(training, training.drop("sales"))
    with pytest.raises(ValueError, match="promo2"):
        check_same_layout(training, training.drop("promo2"))
    with pytest.raises(ValueError, match="order"):
        check_same_layout(training, training.select(sorted(training.columns)))
