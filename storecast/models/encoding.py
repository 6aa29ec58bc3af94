"""Feature encoding: z-scores for numeric features and one-hot indicators for categorical ones.

An encoding is fitted once on the training rows and applied unchanged to every other table. Training
and scoring therefore share the same layout, and later data cannot leak into a model.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    expr,
    lit,
    row_number,
    sqrt,
    when,
)

from storecast.functions.dates import month_period
from storecast.functions.numeric import total
from storecast.models.levels import (
    LEVELS_SCHEMA,
    MISSING_CATEGORY,
    LevelIndex,
    explode_categories,
    indicator_name,
)
from storecast.operators.features import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    FeatureSet,
    union_history_and_horizon,
)
from storecast.operators.frames import explode_labels, literal_table, union_with_source
from storecast.operators.subtotals import subtotal_with_stores
from storecast.runtime import run_concurrently
from storecast.sources import files

LABEL = "sales"

_ALL_FEATURES = frozenset((*NUMERIC_FEATURES, *CATEGORICAL_FEATURES))


def _compute_moments(features: FeatureSet) -> DataFrame:
    """Merge subtotals into the ``Moments`` fields for the label and each numeric ``feature``.

    Empty input produces no rows.
    """

    def to_partials(counts: DataFrame) -> DataFrame:
        columns = {
            n: col(n).cast("double") for n in NUMERIC_FEATURES if n in counts.columns
        }
        values = counts.select("row_count", explode_labels(columns, "feature", "value"))
        return values.selectExpr(
            "feature", "row_count", "value", "0D", "value", "value"
        )

    sales = features.per_day.select(lit(LABEL).alias("feature"), f"{LABEL}.*")
    partials = sales.union(to_partials(features.per_day)).union(
        to_partials(features.per_store)
    )
    count = col("count")
    mean = col("mean")
    low = F.min("low")
    high = F.max("high")
    partials = partials.where(mean.isNotNull())
    means = partials.groupBy("feature").agg(
        (F.sum(count * mean) / F.sum(count)).alias("centre")
    )
    variance = F.sum(count * (col("variance") + (mean - col("centre")) ** 2)) / F.sum(
        count
    )
    # Rounding error from merging partial sums gives a constant column a tiny non-zero variance,
    # which scaling would amplify.
    is_constant = low == high
    # The means have one row per feature, so they are safe to broadcast.
    return (
        partials.join(broadcast(means), "feature")
        .groupBy("feature")
        .agg(
            F.sum(count).alias("value_count"),
            when(is_constant, low).otherwise(F.max("centre")).alias("mean_value"),
            when(is_constant, 0.0).otherwise(sqrt(variance)).alias("std_value"),
            low.alias("min_value"),
            high.alias("max_value"),
        )
    )


def scaler_statistics(features: FeatureSet) -> DataFrame:
    """Return count, mean and population standard deviation per numeric input and ``dataset``."""
    columns = {"history": (LABEL, *NUMERIC_FEATURES), "horizon": NUMERIC_FEATURES}
    expected = literal_table(
        features.rows.sparkSession,
        [(dataset, name) for dataset, names in columns.items() for name in names],
        "dataset string, feature string",
    )
    moments = {dataset: _compute_moments(features.only(dataset)) for dataset in columns}
    return (
        expected.join(union_with_source(moments, "dataset"), expected.columns, "left")
        .fillna({"value_count": 0})
        .drop("min_value", "max_value")
    )


def indicator_layout(
    history: DataFrame, horizon: DataFrame, stores: DataFrame
) -> DataFrame:
    """Return the name, position and row counts of each category's indicator.

    Categories that appear only in the horizon get a null position, as they are unseen in training.
    """
    period = month_period("sale_date").alias("month_period")
    counts = subtotal_with_stores(
        union_history_and_horizon(history, horizon),
        stores,
        "dataset",
        "state_holiday",
        period,
    )

    def count_rows(dataset: str) -> Column:
        row_count = when(col("dataset") == dataset, col("row_count"))
        return total(row_count).alias(f"{dataset}_rows")

    feature = col("feature")
    category = col("category")
    in_history = col("history_rows") > 0
    layout_window = Window.partitionBy(in_history).orderBy(
        array_position(lit(list(CATEGORICAL_FEATURES)), feature),
        category == MISSING_CATEGORY,
        category,
    )
    return (
        counts.select("dataset", "row_count", explode_categories())
        .groupBy(feature, category)
        .agg(count_rows("history"), count_rows("horizon"))
        .select(
            feature,
            category,
            indicator_name(),
            when(in_history, row_number().over(layout_window)).alias(
                "indicator_position"
            ),
            "history_rows",
            "horizon_rows",
        )
    )


@dataclass(frozen=True)
class Moments:
    """Training statistics for a numeric column. If it has no values, only the count is set."""

    value_count: int = 0
    mean_value: float | None = None
    std_value: float | None = None
    min_value: float | None = None
    max_value: float | None = None

    def score_sql(self, value: str) -> str:
        """Return SQL for a value's z-score. A standard deviation of 0 is treated as 1."""
        if not self.value_count:
            return "double(NULL)"
        return f"({value} - double('{self.mean_value}')) / double('{self.std_value or 1.0}')"

    def filled_score_sql(self, value: str) -> str:
        """Return z-score SQL that imputes nulls with the maximum, or 0 without training values.

        Floating-point sums depend on summation order, which could flip a value that lies exactly on
        a tree's split threshold. The mean and standard deviation are therefore rounded to float32.
        """
        if not self.value_count:
            return "0D"
        mean, std = (f"float('{x}')" for x in (self.mean_value, self.std_value or 1.0))
        return f"(coalesce({value}, double('{self.max_value}')) - {mean}) / {std}"

    def filled_score(self, value: float) -> float:
        """Compute the same z-score as ``filled_score_sql`` for a non-null value."""
        mean, std = np.float32([self.mean_value, self.std_value or 1.0]).tolist()
        return (value - mean) / std

    def values_around(self, edges: Sequence[float]) -> list[float]:
        """Return a representative raw value for each z-score bin defined by ascending ``edges``.

        The result is empty if rounding would put any value outside its bin.
        """
        bounds = np.array([edges[0] - 1, *edges, edges[-1] + 1])
        mean, std = np.float32([self.mean_value, self.std_value or 1.0]).tolist()
        values = (bounds[:-1] + bounds[1:]) / 2 * std + mean
        scores = self.filled_score(values)
        return (
            values.tolist()
            if all((bounds[:-1] < scores) & (scores < bounds[1:]))
            else []
        )


def _fit_numeric_moments(features: FeatureSet) -> dict[str, Moments]:
    moments = {
        name: Moments(*stats) for name, *stats in _compute_moments(features).collect()
    }
    return {name: moments.get(name, Moments()) for name in (LABEL, *NUMERIC_FEATURES)}


@dataclass(frozen=True)
class FeatureEncoding:
    """The imputation values, scaling parameters and category levels fitted on training rows."""

    numbers: Mapping[str, Moments]
    levels: LevelIndex

    @classmethod
    def fit(cls, features: FeatureSet) -> FeatureEncoding:
        """Fit on the training subtotals. Only statistics and counts are collected to the driver."""
        fit_tasks = lambda: _fit_numeric_moments(features), lambda: LevelIndex.fit(
            features
        )
        return cls(*run_concurrently(features.rows.sparkSession, *fit_tasks))

    @property
    def input_features(self) -> list[str]:
        """The source feature of each model input: numeric features first, then one per level."""
        categorical = (
            name for name, count in self.levels.counts.items() for _ in range(count)
        )
        return [*NUMERIC_FEATURES, *categorical]

    def inputs(self) -> DataFrame:
        """Return each ``input_no`` with its ``feature`` and ``category`` (empty if numeric)."""
        numeric = literal_table(
            self.levels.table.sparkSession,
            [(index, name, "") for index, name in enumerate(NUMERIC_FEATURES)],
            "input_no int, feature string, category string",
        )
        input_no = col("position") + len(NUMERIC_FEATURES)
        return numeric.union(self.levels.table.select(input_no, "feature", "category"))

    def with_vector(
        self, df: DataFrame, selected: Collection[str] = _ALL_FEATURES
    ) -> DataFrame:
        """Add all ``inputs``, imputed and scaled, as the MLlib vector column ``features``.

        The vector is sparse when there are many levels, so its size does not grow with cardinality.
        Features that are not ``selected`` are set to constants so that their columns can be pruned.
        """
        z_scores = [
            self.numbers[name].filled_score_sql(name) if name in selected else "0D"
            for name in NUMERIC_FEATURES
        ]
        return self.levels.with_vector(self.levels.attach(df, selected), z_scores)

    def matrix(
        self, df: DataFrame, keep_cols: Sequence[str], sparse: bool = False
    ) -> DataFrame:
        """Select ``keep_cols``, a ``z_`` column per numeric feature and an ``indicators`` array.

        Nulls are preserved. If ``keep_cols`` includes the label, it also gets a z-score. With
        ``sparse``, the array is replaced by the zero-based ``indicator_positions`` of its ones.
        """
        scaled = (LABEL, *NUMERIC_FEATURES) if LABEL in keep_cols else NUMERIC_FEATURES
        z_scores = (
            expr(f"{self.numbers[name].score_sql(name)} AS z_{name}") for name in scaled
        )
        if sparse:
            categories = self.levels.positions().alias("indicator_positions")
        else:
            categories = self.levels.indicators().alias("indicators")
        return self.levels.attach(df).select(*keep_cols, *z_scores, categories)

    def indicator_names(self) -> list[str]:
        """Collect all indicator names to the driver and return them in layout order."""
        rows = self.levels.table.select("position", indicator_name()).collect()
        return [name for _, name in sorted(rows)]

    def one_hot(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Select ``keep_cols`` and one column per indicator, for use outside Spark.

        Names are sanitised to plain identifiers. If two names then collide (case-insensitively, as
        in Spark), the later one is suffixed with its position.
        """
        columns, used_names = [], set()
        for position, raw_name in enumerate(self.indicator_names(), start=1):
            name = re.sub(r"\W", "_", raw_name, flags=re.ASCII)
            while name.lower() in used_names:
                name += f"_{position}"
            used_names.add(name.lower())
            columns.append(f"element_at(indicators, {position}) AS {name}")
        encoded = self.levels.attach(df).withColumn(
            "indicators", self.levels.indicators()
        )
        return encoded.selectExpr(*keep_cols, *columns)

    def save(self, folder: str) -> None:
        """Write the ``levels`` table and ``encoding.json`` to a folder, overwriting both."""
        levels = self.levels
        levels.table.select("*", indicator_name()).write.parquet(
            f"{folder}/levels", "overwrite"
        )
        stats = {name: asdict(moments) for name, moments in self.numbers.items()}
        metadata = {
            "numbers": stats,
            "level_counts": levels.counts,
            "level_bytes": levels.sizes,
        }
        files.write_json(levels.table.sparkSession, f"{folder}/encoding.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> FeatureEncoding:
        """Load a saved encoding from a folder."""
        metadata = files.read_json(spark, f"{folder}/encoding.json")
        stats = {
            name: Moments(**moments) for name, moments in metadata["numbers"].items()
        }
        table = spark.read.schema(LEVELS_SCHEMA).parquet(f"{folder}/levels")
        return cls(
            stats, LevelIndex(table, metadata["level_counts"], metadata["level_bytes"])
        )


def check_same_layout(training_df: DataFrame, scoring_df: DataFrame) -> None:
    """Raise ``ValueError`` unless both DataFrames have the same input columns, types and order."""
    ignored_cols = {"row_id", "customers", LABEL, f"z_{LABEL}"}
    training_schema, scoring_schema = (
        [column for column in df.dtypes if column[0] not in ignored_cols]
        for df in (training_df, scoring_df)
    )
    if training_schema != scoring_schema:
        difference = sorted(set(training_schema) ^ set(scoring_schema)) or "their order"
        raise ValueError(f"Training and scoring inputs differ in {difference}")
