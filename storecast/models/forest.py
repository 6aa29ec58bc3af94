"""Chain-wide random forest regressor: one MLlib model for all stores, trained on unscaled sales."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import product

import numpy as np
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    count,
    desc,
    expr,
    first,
    greatest,
    least,
    lit,
    row_number,
    size,
    sqrt,
    when,
)

from storecast.functions.numeric import double, rmse
from storecast.models import leaves, registry, tree_export, tree_growth
from storecast.models.encoding import LABEL, FeatureEncoding
from storecast.models.levels import MAX_BROADCAST_BYTES, category_value
from storecast.models.training_rows import PartitionConfig, LazyTrainingSet, TrainingSet
from storecast.operators.features import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    build_features,
)
from storecast.operators.frames import literal_table
from storecast.operators.holidays import holiday_dates
from storecast.operators.joins import measure_size_bytes
from storecast.runtime import checkpoint, resolve_job_dir, run_concurrently

# Half-width of the interval, in standard deviations of the per-tree predictions. The interval
# measures disagreement between trees and has no coverage guarantee.
INTERVAL_Z_SCORE = 1.9

CALENDAR_MODES = ("saved", "horizon", "both")

_CALENDAR_SCHEMA = "holiday_type string, holiday_date date"
# Above this many distinct splits, there are too many groups for grouped scoring to be worthwhile.
_MAX_GROUPING_SPLITS = 150
# Up to this many possible groups, score them all instead of scanning for the non-empty ones.
_MAX_LISTED_GROUPS = 512


def _make_other_category(categories: Sequence[str]) -> str:
    """Return a placeholder for all other categories, longer than any given to avoid collisions."""
    return max(categories, key=len) + "+"


@dataclass(frozen=True)
class ForestSettings:
    """Forest hyperparameters. Each tree uses a bootstrap sample and may split on any input.

    Histories of up to ``long_history_rows`` rows are trained with MLlib, using ``partitions`` tasks
    plus one for every ``rows_per_partition`` rows. Longer ones are trained with ``tree_growth``.
    The algorithm is the same, but the random samples and bin thresholds differ.
    """

    trees: int = 50
    max_depth: int = 2
    seed: int = 42
    partitions: int = PartitionConfig.partitions
    rows_per_partition: int = PartitionConfig.rows_per_partition
    long_history_rows: int = PartitionConfig.long_history_rows

    @property
    def layout(self) -> PartitionConfig:
        """The partitioning config for the training rows."""
        return PartitionConfig(
            self.partitions, self.rows_per_partition, self.long_history_rows
        )


DEFAULT_SETTINGS = ForestSettings()


@dataclass(frozen=True)
class SalesForest:
    """A fitted forest with the feature encoding and holiday calendar needed for scoring.

    ``trees`` is None if there were no training rows, in which case predictions are empty. ``path``
    is where the model was loaded from or saved to, if any. ``fit_error`` returns the RMSE on the
    binned training rows, and is only set right after fitting on a long history.
    """

    encoding: FeatureEncoding
    calendar: DataFrame
    trees: RandomForestRegressionModel | None
    path: str | None = None
    fit_error: Callable[[], float] | None = None

    @classmethod
    def fit(
        cls,
        training: TrainingSet,
        settings: ForestSettings = DEFAULT_SETTINGS,
        encoding: FeatureEncoding | None = None,
    ) -> SalesForest:
        """Fit a forest on a training set, reusing its ``encoding`` if provided."""
        encoding = encoding or FeatureEncoding.fit(training.features)
        row_count = encoding.numbers[LABEL].value_count
        if not row_count:
            return cls(encoding, training.calendar, None)
        if isinstance(training, LazyTrainingSet):
            return cls.fit_depths(training, settings, encoding, [settings.max_depth])[0]
        # The vector metadata marks indicators as binary, so that even the rarest category can be
        # split on. MLlib only accepts this metadata with at least two rows.
        vectors = encoding.with_vector(training.rows).select(LABEL, "features")
        if row_count == 1:
            vectors = vectors.withMetadata("features", {})
        regressor = RandomForestRegressor(
            labelCol=LABEL,
            numTrees=settings.trees,
            maxDepth=settings.max_depth,
            featureSubsetStrategy="all",
            seed=settings.seed,
        )
        return cls(encoding, training.calendar, regressor.fit(vectors))

    @classmethod
    def fit_depths(
        cls,
        training: TrainingSet,
        settings: ForestSettings,
        encoding: FeatureEncoding,
        depths: Sequence[int],
    ) -> list[SalesForest]:
        """Fit one forest per depth, as ``fit`` would. On a long history, train once and prune."""
        spark = training.calendar.sparkSession
        row_count = encoding.numbers[LABEL].value_count
        if not (isinstance(training, LazyTrainingSet) and row_count and depths):
            configs = (replace(settings, max_depth=depth) for depth in depths)
            return run_concurrently(
                spark, *(partial(cls.fit, training, cfg, encoding) for cfg in configs)
            )
        thresholds = tree_growth.find_bin_thresholds(training.features, encoding)
        max_depth = max(depths)
        blocks = tree_growth.build_training_blocks(training, encoding, thresholds)
        roots = tree_growth.grow(
            blocks, encoding, thresholds, settings.trees, max_depth, settings.seed
        )

        def prune_to_depth(depth: int) -> SalesForest:
            pruned_roots = [root.down_to(depth) for root in roots]
            trees = tree_export.to_mllib_model(
                spark, pruned_roots, encoding, thresholds, depth
            )
            error_fn = partial(
                tree_growth.fit_error, blocks, pruned_roots, encoding.numbers[LABEL]
            )
            return cls(encoding, training.calendar, trees, fit_error=error_fn)

        return [prune_to_depth(depth) for depth in depths]

    @property
    def training_rows(self) -> int:
        """The number of training rows."""
        return self.encoding.numbers[LABEL].value_count

    @property
    def baseline(self) -> Column:
        """The baseline prediction: mean training sales."""
        return double(self.encoding.numbers[LABEL].mean_value)

    @cached_property
    def _nodes(self) -> DataFrame:
        """The node table. An unsaved forest's trees are first written to the shared directory."""
        spark = self.calendar.sparkSession
        label_stats = self.encoding.numbers[LABEL]
        model_dir = resolve_job_dir(spark, self.path, "forest")
        if self.path is None:
            self._save_trees(model_dir)
        return leaves.read_nodes(
            spark, f"{model_dir}/trees", label_stats.min_value, label_stats.max_value
        )

    def _save_trees(self, model_dir: str) -> None:
        if self.trees is not None:
            self.trees.write().session(self.calendar.sparkSession).save(
                f"{model_dir}/trees"
            )

    def _with_vector(self, features: DataFrame) -> DataFrame:
        """Add the full feature vector, reading only the features that the trees use."""
        names = self.encoding.input_features
        used_features = {
            names[idx] for idx in self.trees.featureImportances.toArray().nonzero()[0]
        }
        return self.encoding.with_vector(features, used_features)

    @cached_property
    def _splits(self) -> dict[str, list]:
        """The sorted split thresholds or split categories of each feature that the trees use.

        Empty if the forest has more than ``_MAX_GROUPING_SPLITS`` distinct splits.
        """
        splits = self._nodes.where("input_no >= 0").select("input_no", "goes_left")
        splits, names = sorted(set(splits.collect())), self.encoding.input_features
        if len(splits) > _MAX_GROUPING_SPLITS:
            return {}
        categories, splits_by_feature = {}, {}
        if indicators := [
            idx for idx, _ in splits if names[idx] in CATEGORICAL_FEATURES
        ]:
            inputs = self.encoding.inputs().where(F.col("input_no").isin(indicators))
            categories = dict(inputs.select("input_no", "category").collect())
        for idx, threshold in splits:
            splits_by_feature.setdefault(names[idx], set()).add(
                categories.get(idx, threshold)
            )
        return {name: sorted(values) for name, values in splits_by_feature.items()}

    @cached_property
    def _group_keys(self) -> dict[str, Column]:
        """A grouping key per feature in ``_splits``, equal for rows that no split separates."""

        def build_key(name: str, splits: list) -> Column:
            if name in CATEGORICAL_FEATURES:
                category = category_value(name)
                return when(category.isin(splits), category).otherwise(
                    _make_other_category(splits)
                )
            cases = (
                f"WHEN _{name} <= double('{split}') THEN {i}"
                for i, split in enumerate(splits)
            )
            return expr(f"CASE {' '.join(cases)} ELSE -1 END")

        return {name: build_key(name, splits) for name, splits in self._splits.items()}

    def _covering_groups_of(self, features: DataFrame) -> DataFrame:
        """Return rows covering all groups in ``features``; if few, enumerate them to avoid a scan."""
        values = {}
        for name, splits in self._splits.items():
            if name in CATEGORICAL_FEATURES:
                values[f"{name} string"] = [*splits, _make_other_category(splits)]
            else:
                values[f"{name} double"] = self.encoding.numbers[name].values_around(
                    splits
                )
        if not 0 < math.prod(map(len, values.values())) <= _MAX_LISTED_GROUPS:
            return features
        return literal_table(
            features.sparkSession, product(*values.values()), ", ".join(values)
        )

    def _once_per_group(
        self, features: DataFrame, score_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``score_fn`` once per group of rows with identical tree paths, then join back."""
        if self.trees is None or features.isStreaming or not self._group_keys:
            return score_fn(features)
        keys = {f"_{name}": key for name, key in self._group_keys.items()}
        numeric_cols = [name for name in NUMERIC_FEATURES if name in self._group_keys]
        scaled = {
            f"_{n}": expr(self.encoding.numbers[n].filled_score_sql(n))
            for n in numeric_cols
        }
        keyed, candidates = (
            df.withColumns(scaled).withColumns(keys)
            for df in (features, self._covering_groups_of(features))
        )
        examples = candidates.groupBy(*keys).agg(
            count("*"), *(first(n).alias(n) for n in numeric_cols)
        )
        inputs = {
            n: F.col(n) if n in numeric_cols else double(None) for n in NUMERIC_FEATURES
        } | {
            name: (
                F.col(f"_{name}")
                if name in self._group_keys
                else lit(None).cast("string")
            )
            for name in CATEGORICAL_FEATURES
        }
        examples = examples.select(
            *keys, *(col.alias(name) for name, col in inputs.items())
        )
        scored = checkpoint(score_fn(examples).drop(*inputs))
        if measure_size_bytes(scored) > MAX_BROADCAST_BYTES:
            return score_fn(features)
        output_cols = [name for name in scored.columns if name not in keys]
        return (
            keyed.drop(*output_cols)
            .join(broadcast(scored), list(keys), "left")
            .drop(*keys)
        )

    def predict(self, features: DataFrame) -> DataFrame:
        """Add ``predicted_sales``: the mean tree prediction, clipped to the training sales range."""
        if self.trees is None:
            return features.limit(0).withColumn("predicted_sales", double(None))
        return self._once_per_group(features, self._predict_each)

    def _predict_each(self, features: DataFrame) -> DataFrame:
        label_stats = self.encoding.numbers[LABEL]
        min_sales = lit(label_stats.min_value)
        max_sales = lit(label_stats.max_value)
        predicted = least(greatest("prediction", min_sales), max_sales)
        scored = self.trees.transform(self._with_vector(features))
        return scored.withColumn("predicted_sales", predicted).drop(
            "features", "prediction"
        )

    def predict_with_bounds(self, features: DataFrame) -> DataFrame:
        """Add ``tree_predictions``, their mean ``predicted_sales``, ``tree_std`` and the bounds.

        MLlib returns each row's leaf index per tree, which is then looked up in the leaf table.
        Everything runs in the JVM, and the query plan size is bounded regardless of forest size.
        """
        return self._once_per_group(features, self._bound_each)

    def _bound_each(self, features: DataFrame) -> DataFrame:
        if self.trees is None:
            scored = features.limit(0).withColumn(
                "tree_predictions", array(double(None))
            )
        else:
            leaf_only_params = {
                self.trees.leafCol: "leaves",
                self.trees.predictionCol: "",
            }
            with_leaves = self.trees.transform(
                self._with_vector(features), leaf_only_params
            )
            scored = leaves.with_tree_predictions(
                with_leaves.drop("features"), self._nodes
            )

        def mean_over_trees(fn: Callable[[Column], Column]) -> Column:
            total = aggregate("tree_predictions", lit(0.0), lambda acc, x: acc + fn(x))
            return total / size("tree_predictions")

        predicted = F.col("predicted_sales")
        margin = INTERVAL_Z_SCORE * F.col("tree_std")
        return (
            scored.withColumn("predicted_sales", mean_over_trees(lambda x: x))
            .withColumn(
                "tree_std", sqrt(mean_over_trees(lambda x: (x - predicted) ** 2))
            )
            .withColumns(
                {"lower_bound": predicted - margin, "upper_bound": predicted + margin}
            )
        )

    def training_rmse(self, training: TrainingSet) -> float | None:
        """Return the RMSE of ``predict`` on the set that the forest was trained on."""
        if self.fit_error is not None:
            return self.fit_error()
        error = rmse(F.col(LABEL), F.col("predicted_sales"))
        return self.predict(training.rows).agg(error).first()[0]

    def forecast(
        self, horizon: DataFrame, stores: DataFrame, holidays: str = "saved"
    ) -> DataFrame:
        """Build features for raw horizon rows and score them. Rows of unknown stores are dropped.

        Holiday distances use the ``saved`` calendar, the holidays flagged in the ``horizon``, or
        ``both``. Dates beyond the saved calendar require one of the last two modes.
        """
        horizon_holidays = holiday_dates(horizon, stores)
        calendars = dict(
            zip(
                CALENDAR_MODES,
                (
                    self.calendar,
                    horizon_holidays,
                    self.calendar.unionByName(horizon_holidays),
                ),
            )
        )
        # Column pruning limits the broadcast to the store columns that the trees or caller read.
        return self.predict(
            build_features(horizon, stores, calendars[holidays], is_long=True)
        )

    def importances(self) -> DataFrame:
        """Return each input's importance (share of impurity reduction), ranked largest first."""
        num_inputs = len(self.encoding.input_features)
        scores = (
            np.zeros(num_inputs)
            if self.trees is None
            else self.trees.featureImportances.toArray()
        )
        per_input = literal_table(
            self.calendar.sparkSession,
            enumerate(scores),
            "input_no int, importance double",
        )
        # An unpartitioned window is safe: one row per input, and the model itself fits in one task.
        rank = row_number().over(
            Window.orderBy(desc("importance"), "feature", "category")
        )
        named = self.encoding.inputs().join(per_input, "input_no").drop("input_no")
        return named.withColumn("importance_rank", rank)

    def leaf_rules(self) -> DataFrame:
        """Return every leaf with its decision rule; see ``leaves.leaf_rules``."""
        if self.trees is None:
            return literal_table(self.calendar.sparkSession, [], leaves.RULES_SCHEMA)
        return leaves.leaf_rules(self._nodes, self.encoding, self.trees.getMaxDepth())

    def save(self, models_dir: str) -> str:
        """Save the model to a new timestamped directory in ``models_dir`` and return its path."""
        spark = self.calendar.sparkSession
        path = registry.reserve_model_path(spark, models_dir)
        run_concurrently(
            spark,
            lambda: self._save_trees(path),
            lambda: self.encoding.save(path),
            lambda: self.calendar.write.parquet(f"{path}/holidays"),
        )
        registry.write_model_metadata(
            spark, path, "forest", {"training_rows": self.training_rows}
        )
        return path

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SalesForest:
        """Load a saved forest. Scoring does not require the training history."""
        has_trees = (
            registry.read_model_metadata(spark, path, "forest")["training_rows"] > 0
        )
        calendar = spark.read.schema(_CALENDAR_SCHEMA).parquet(f"{path}/holidays")
        trees = RandomForestRegressionModel.load(f"{path}/trees") if has_trees else None
        return cls(FeatureEncoding.load(spark, path), calendar, trees, path)
