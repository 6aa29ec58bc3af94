"""Tests for the long-history random forest code path, forced to run on a small dataset."""

from dataclasses import astuple

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, date_sub, lit, xxhash64

from storecast import schemas
from storecast.models import tree_growth
from storecast.models.encoding import FeatureEncoding, Moments
from storecast.models.forest import ForestSettings, SalesForest
from storecast.models.training_rows import PartitionConfig, TrainingSet
from storecast.operators.features import CATEGORICAL_FEATURES
from storecast.operators.finance import deduplicate_horizon
from storecast.sources.tables import read_inputs
from storecast.streaming.scoring import ForecastScoring
from tests.compare import assert_rows_equal
from tests.samples import LAST_DAY, create_dataframe, make_sales_records

LONG_HISTORY_SETTINGS = ForestSettings(trees=5, max_depth=3, long_history_rows=0)


@pytest.fixture(scope="module")
def training(spark, untidy_dir):
    history_df, _, stores_df = read_inputs(spark, untidy_dir)
    return TrainingSet.of(history_df, stores_df, LONG_HISTORY_SETTINGS.layout)


@pytest.fixture(scope="module")
def forest(training):
    return SalesForest.fit(training, LONG_HISTORY_SETTINGS)


def with_read_counter(df):
    """Return an equivalent DataFrame and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def test_each_tree_matches_greedy_reference_on_weighted_rows(training, monkeypatch):
    def fake_bootstrap_weights(row_hashes, seed, trees):
        return [(row_hashes >> (20 + 3 * tree)) % 3.0 for tree in trees]

    def pack_with_sales_hash(batches, original_pack=tree_growth._pack):
        for batch in batches:
            row_hashes = pa.array(batch["sales"].to_numpy() * 0x9E3779B1 << 12)
            yield from original_pack([batch.set_column(0, "ticket", row_hashes)])

    monkeypatch.setattr(tree_growth, "bootstrap_weights", fake_bootstrap_weights)
    monkeypatch.setattr(tree_growth, "_pack", pack_with_sales_hash)
    forest = SalesForest.fit(training, LONG_HISTORY_SETTINGS)
    scored_pdf = forest.predict_with_bounds(training.rows).toArrow().to_pandas()
    split_masks = [
        scored_pdf[name].fillna(scored_pdf[name].max()) <= threshold
        for name, thresholds in tree_growth.find_bin_thresholds(
            training.features, forest.encoding
        ).items()
        for threshold in thresholds
    ]
    for name in CATEGORICAL_FEATURES:
        split_masks += [
            scored_pdf[name].fillna("nan") != level
            for level in set(scored_pdf[name].fillna("nan"))
        ]
    split_masks, sales = np.array(split_masks), scored_pdf.sales.to_numpy(float)

    def greedy_sse(weights, depth=0):
        if not depth:
            return weights @ (sales - weights @ sales / max(weights.sum(), 1)) ** 2
        best_mask = min(
            split_masks,
            key=lambda mask: greedy_sse(weights * mask) + greedy_sse(weights * ~mask),
        )
        return greedy_sse(weights * best_mask, depth - 1) + greedy_sse(
            weights * ~best_mask, depth - 1
        )

    tree_weights = fake_bootstrap_weights(
        scored_pdf.sales.to_numpy() * 0x9E3779B1 << 12,
        LONG_HISTORY_SETTINGS.seed,
        range(LONG_HISTORY_SETTINGS.trees),
    )
    for predictions, weights in zip(
        np.stack(scored_pdf.tree_predictions).T, tree_weights, strict=True
    ):
        assert weights @ (sales - predictions) ** 2 == pytest.approx(
            greedy_sse(weights, LONG_HISTORY_SETTINGS.max_depth)
        )


def test_bootstrap_weights_are_independent_poisson_counts():
    weights = np.array(
        list(tree_growth.bootstrap_weights(np.arange(200_000), 42, range(9)))
    )
    assert weights.mean(axis=1) == pytest.approx(1, abs=0.01)
    assert (weights == 0).mean() == pytest.approx(np.exp(-1), abs=0.002)
    assert np.cov([*weights[:, 1:], weights[0, :-1]]) == pytest.approx(
        np.eye(10), abs=0.02
    )


def test_forest_is_invariant_to_partitioning_tree_batching_and_multi_depth_fit(
    spark, untidy_dir, forest, set_option, monkeypatch
):
    set_option("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(tree_growth, "_HISTOGRAM_BYTES", 80_000)
    monkeypatch.setattr(tree_growth, "_ROWS_PER_BLOCK", 200)
    history_df, _, stores_df = read_inputs(spark, untidy_dir)
    training = TrainingSet.of(
        history_df.repartition(5), stores_df, LONG_HISTORY_SETTINGS.layout
    )
    root_only_forest, refit_forest, _ = SalesForest.fit_depths(
        training, LONG_HISTORY_SETTINGS, forest.encoding, [0, 3, 4]
    )
    assert sorted(refit_forest._nodes.collect()) == sorted(forest._nodes.collect())
    assert root_only_forest.trees.totalNumNodes == LONG_HISTORY_SETTINGS.trees


def test_fold_rows_and_encoding_match_materialized_fold(spark, untidy_dir, training):
    history_df, _, stores_df = read_inputs(spark, untidy_dir)
    before_cutoff = col("sale_date") < date_sub(lit(LAST_DAY), 42)
    fold = training.where(before_cutoff)
    materialized_fold = TrainingSet.of(history_df, stores_df, PartitionConfig()).where(
        before_cutoff
    )
    for df in (fold.rows, training.rows_where(before_cutoff)):
        assert_rows_equal(df.toArrow(), materialized_fold.rows.toArrow())
    actual = FeatureEncoding.fit(fold.features)
    expected = FeatureEncoding.fit(materialized_fold.features)
    assert actual.indicator_names() == expected.indicator_names()
    for name, moments in expected.numbers.items():
        assert astuple(actual.numbers[name]) == pytest.approx(astuple(moments))


def test_rows_with_identical_split_outcomes_are_scored_once(
    spark, training, forest, tmp_path
):
    loaded_forest = SalesForest.load(spark, forest.save(str(tmp_path)))
    scored_counts = []

    def count_and_score(df):
        scored_counts.append(df.count())
        return loaded_forest._bound_each(df)

    scored_df = loaded_forest._once_per_group(training.rows, count_and_score)
    assert_rows_equal(scored_df.toArrow(), forest._bound_each(training.rows).toArrow())
    assert sum(scored_counts) < forest.training_rows / 2
    assert loaded_forest.importances().first().feature == "is_open"


def test_binned_training_rmse_matches_row_level_rmse(training, forest):
    squared_errors_df = forest._predict_each(training.rows).selectExpr(
        "pow(sales - predicted_sales, 2) AS e"
    )
    assert forest.fit_error is not None
    assert forest.training_rmse(training) ** 2 == pytest.approx(
        squared_errors_df.agg(avg("e")).first()[0]
    )


def test_rows_are_packed_before_shuffle(training, forest, monkeypatch, capsys):
    monkeypatch.setattr(tree_growth, "settle", lambda blocks_df: blocks_df.explain())
    thresholds = tree_growth.find_bin_thresholds(training.features, forest.encoding)
    tree_growth.build_training_blocks(training, forest.encoding, thresholds)
    _, pre_shuffle_plan = capsys.readouterr().out.split(" Exchange ")
    assert "MapInArrow" in pre_shuffle_plan


@pytest.mark.parametrize("groups", [3, 200, 4000])
def test_histograms_are_exact_for_large_small_and_single_row_cells(groups, monkeypatch):
    monkeypatch.setattr(tree_growth, "_CELLS_AT_ONCE", 100)
    rng = np.random.default_rng(groups)
    num_rows = 15_000
    bin_counts = {"store_id": 4, "store_type": 3, "is_open": 2}
    bins = {
        name: rng.permutation(groups) % num_bins
        for name, num_bins in bin_counts.items()
    }
    dimensions = [
        (rng.integers(groups, size=num_rows), {name: bins[name] for name in names})
        for names in (["store_id", "store_type"], ["is_open"])
    ]
    row_hashes = np.arange(num_rows)
    sales = rng.integers(-9, 900, num_rows)
    splits = {3: ("store_id", 1), 4: ("store_type", 1), 5: ("is_open", 0)}
    leaves = {
        tree: [((*split, True),), ((*split, False),)] for tree, split in splits.items()
    }
    block = tree_growth._serialize_blocks({0: (row_hashes, sales, dimensions)})
    histograms = tree_growth._compute_histograms(leaves, bin_counts, 7, True, [block])

    row_bins = {
        name: group_bins[name][group_ids]
        for group_ids, group_bins in dimensions
        for name in group_bins
    }
    left_masks = (
        row_bins["store_id"] <= 1,
        row_bins["store_type"] != 1,
        row_bins["is_open"] <= 0,
    )
    tree_weights = tree_growth.bootstrap_weights(row_hashes, 7, range(6))[3:]
    for histogram, left_mask, weights in zip(
        histograms, left_masks, tree_weights, strict=True
    ):
        expected = [
            np.bincount(row_bins[name], in_leaf * weights * sales**power, num_bins)
            for power in range(3)
            for in_leaf in (left_mask, ~left_mask)
            for name, num_bins in bin_counts.items()
        ]
        assert np.array_equal(
            np.frombuffer(histogram["sums"][0].as_py()), np.concatenate(expected)
        )


@pytest.mark.usefixtures("many_stores")
def test_forecast_avoids_shuffle_with_many_stores(spark, untidy_dir, forest, capsys):
    _, horizon_df, stores_df = read_inputs(spark, untidy_dir)
    forest.forecast(horizon_df, stores_df, holidays="horizon").explain()
    assert " Exchange " not in capsys.readouterr().out


def test_scoring_reads_micro_batch_once(spark, untidy_dir, forest, tmp_path):
    _, horizon_df, stores_df = read_inputs(spark, untidy_dir)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    job = ForecastScoring(forest.save(f"{tmp_path}/models"), stores_df, str(tmp_path))
    job.apply(horizon_df.mapInArrow(count_rows, horizon_df.schema), 0)
    assert rows_read.value == horizon_df.count()
    expected_df = forest.forecast(horizon_df.dropDuplicates(["row_id"]), stores_df)
    assert_rows_equal(
        job.read().toArrow(), expected_df.select(job.read().columns).toArrow()
    )


def test_two_scans_compute_subtotals_and_include_holidays_with_null_sales(spark):
    def make_holiday_record(store_id, holiday_code):
        return make_sales_records([None], store_id)[0] | {"state_holiday": holiday_code}

    records = [
        *make_sales_records([5, None, 7], 1),
        make_holiday_record(2, "a"),
        make_holiday_record(3, "b"),
    ]
    history_df, rows_read = with_read_counter(
        create_dataframe(spark, records, schemas.HISTORY)
    )
    stores_df = create_dataframe(
        spark, [{"store_id": 1}, {"store_id": 2}], schemas.STORES
    )
    training = TrainingSet.of(history_df, stores_df, LONG_HISTORY_SETTINGS.layout)
    # An additional scan runs first to check whether the history exceeds the size threshold.
    assert rows_read.value == 3 * len(records)
    assert [row.holiday_type for row in training.calendar.collect()] == ["a"]
    assert training.features.per_store.select("store_id", "row_count").collect() == [
        (1, 2)
    ]
    assert [row.row_count for row in training.features.per_day.collect()] == [1, 1]


def test_duplicate_rows_in_large_store_are_split_into_chunks(spark):
    records = make_sales_records([700], 1) * 3500 + make_sales_records(range(100), 2)
    stores_df = create_dataframe(
        spark, [{"store_id": 1}, {"store_id": 2}], schemas.STORES
    )
    training = TrainingSet.of(
        create_dataframe(spark, records, schemas.HISTORY),
        stores_df,
        LONG_HISTORY_SETTINGS.layout,
    )
    chunks = training.with_tickets().groupBy("ticket").count().collect()
    assert sorted(chunk["count"] for chunk in chunks) == [1] * 100 + [
        500,
        1000,
        1000,
        1000,
    ]


def test_values_around_is_empty_for_nan_or_numerically_indistinct_thresholds():
    moments = Moments(9, 10.0, 2.0, 0.0, 20.0)
    assert moments.values_around([0.0, 2.0]) == [9, 12, 15]
    assert moments.values_around([0.0, 1e-300]) == moments.values_around([np.nan]) == []


def test_binning_joins_on_single_hash_key_without_explode(
    training, forest, monkeypatch, capsys
):
    monkeypatch.setattr(tree_growth, "settle", lambda blocks_df: blocks_df.explain())
    thresholds = tree_growth.find_bin_thresholds(training.features, forest.encoding)
    tree_growth.build_training_blocks(training, forest.encoding, thresholds)
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin [xxhash64(" in plan and "Generate" not in plan


def test_day_hash_collisions_do_not_change_forest(training, forest, monkeypatch):
    monkeypatch.setattr(tree_growth, "_day_hash", lambda columns: xxhash64(columns[0]))
    refit_forest = SalesForest.fit(training, LONG_HISTORY_SETTINGS, forest.encoding)
    assert sorted(refit_forest._nodes.collect()) == sorted(forest._nodes.collect())


def test_deduplicate_horizon_keeps_latest_row_and_lists_dates_without_sort(
    spark, capsys
):
    store_day = {"store_id": 1, "sale_date": LAST_DAY}
    records = [
        store_day | {"row_id": row_id, "promo": promo}
        for row_id, promo in ((1, 1), (3, None), (2, 1))
    ]
    horizon_df = create_dataframe(spark, records, schemas.HORIZON)
    assert (
        deduplicate_horizon(horizon_df).collect()
        == horizon_df.where("row_id = 3").collect()
    )
    deduplicate_horizon(horizon_df).select("sale_date").distinct().explain()
    plan = capsys.readouterr().out
    assert "Sort" not in plan and "hashpartitioning(store_id" not in plan


def test_small_packed_chunks_have_low_serialization_overhead():
    ids = np.arange(3000)
    columns = {"ticket": ids, "sales": -ids, "slot": ids % 1000, "bins": ids % 7}
    batch = pa.record_batch(columns)
    chunks = pa.Table.from_batches(
        [*tree_growth._pack([batch]), *tree_growth._pack([batch])]
    )
    assert max(chunks["size"].to_pylist()) < 3 * 3 * 8 + 120
    merged = tree_growth._merge_slot_blocks(
        {"side": {"promo": ("bins", 0, 3)}}, chunks.take([5, 1005])
    )
    ((row_hashes, sales, [(group_ids, bins)]),) = tree_growth._unpack_blocks([merged])
    assert sorted(zip(row_hashes, sales, bins["promo"][group_ids])) == [
        (row_id + copy_index, -row_id, row_id % 7)
        for row_id in (5, 1005, 2005)
        for copy_index in (0, 1)
    ]
