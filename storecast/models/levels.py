"""Index the categorical levels of the training data in a lookup table for one-hot encoding.

Only per-feature level counts are collected to the driver. Each row gets five level indices, from
which its indicators are built, so the query plan is as large for 10,000 levels as for 100.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    broadcast,
    coalesce,
    concat_ws,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    spark_partition_id,
    translate,
)

from storecast.operators.features import (
    CATEGORICAL_FEATURES,
    DAY_FEATURES,
    STORE_FEATURES,
    FeatureSet,
)
from storecast.operators.frames import explode_labels, literal_table
from storecast.operators.joins import join_lookup
from storecast.runtime import checkpoint

# Placeholder category for nulls. It gets its own indicator, ordered last within the feature.
MISSING_CATEGORY = "nan"

# Broadcast a feature's levels up to this measured size (about one million levels).
MAX_BROADCAST_BYTES = 64 * 1024**2
LEVELS_SCHEMA = "feature string, category string, position int"

_BYTES_PER_LEVEL = 32
# Number of leading indicators that are encoded densely, which is fastest at this size.
_LEADING_LEVELS = 64


def category_value(feature: str) -> Column:
    """Return the feature's exact string value, or ``MISSING_CATEGORY`` if it is null."""
    return coalesce(feature, lit(MISSING_CATEGORY))


def explode_categories(features: Collection[str] = CATEGORICAL_FEATURES) -> Column:
    """Explode the categorical columns among ``features`` into (``feature``, ``category``) rows."""
    categories = {
        name: category_value(name) for name in CATEGORICAL_FEATURES if name in features
    }
    return explode_labels(categories, "feature", "category")


def indicator_name() -> Column:
    """Return the name of a level's one-hot indicator."""
    return translate(concat_ws("_", "feature", "category"), ",", "_").alias(
        "indicator_name"
    )


@dataclass(frozen=True)
class LevelIndex:
    """Each level's zero-based ``position`` among all indicators, ordered by feature and category.

    ``counts`` and ``sizes`` hold each feature's number of levels and their in-memory size in bytes.
    """

    table: DataFrame
    counts: Mapping[str, int]
    sizes: Mapping[str, int]

    @classmethod
    def fit(cls, features: FeatureSet) -> LevelIndex:
        """Index the categories in the training aggregates, one sorted range per partition."""
        store_levels = features.per_store.select(explode_categories(STORE_FEATURES))
        levels = store_levels.union(
            features.per_day.select(explode_categories(DAY_FEATURES))
        )
        feature_order = array_position(
            lit(list(CATEGORICAL_FEATURES)), F.col("feature")
        )
        ordered = levels.distinct().orderBy(
            feature_order, F.col("category") == MISSING_CATEGORY, "category"
        )
        id_cols = {"task": spark_partition_id(), "id": monotonically_increasing_id()}
        checkpointed = checkpoint(ordered.withColumns(id_cols))
        size = F.sum(octet_length("category") + _BYTES_PER_LEVEL)
        ranges = (
            checkpointed.groupBy("task", "feature")
            .agg(F.min("id"), F.count("*"), size)
            .collect()
        )

        counts = Counter()
        sizes = Counter()
        id_offsets = {}
        for partition_id, feature, first_id, count, size in sorted(
            ranges, key=lambda row: row[2]
        ):
            id_offsets[partition_id] = counts.total() - first_id
            counts[feature] += count
            sizes[feature] += size
        # Safe to broadcast: there is only one row per partition.
        offsets_df = literal_table(
            levels.sparkSession, id_offsets.items(), "task int, shift bigint"
        )
        table = checkpointed.join(broadcast(offsets_df), "task").selectExpr(
            "feature", "category", "int(id + shift) AS position"
        )
        return cls(
            table,
            *(
                {n: totals[n] for n in CATEGORICAL_FEATURES}
                for totals in (counts, sizes)
            ),
        )

    @property
    def offsets(self) -> dict[str, int]:
        """The position of each feature's first level."""
        return dict(zip(self.counts, accumulate(self.counts.values(), initial=0)))

    def attach(
        self, rows: DataFrame, used: Collection[str] = CATEGORICAL_FEATURES
    ) -> DataFrame:
        """Add ``<feature>_level``: the category's index within its feature, or null if unseen.

        It is also null for features not in ``used``, so that their columns can be pruned.
        """
        for feature, offset in self.offsets.items():
            level_col = f"{feature}_level"
            if feature not in used:
                rows = rows.withColumn(level_col, lit(None).cast("int"))
                continue
            lookup = self.table.where(F.col("feature") == feature)
            lookup = lookup.selectExpr(
                "category AS _category", f"position - {offset} AS {level_col}"
            )
            rows = rows.withColumn("_category", category_value(feature))
            if self.sizes[feature] <= MAX_BROADCAST_BYTES:
                rows = rows.join(broadcast(lookup), "_category", "left")
            else:
                rows = join_lookup(rows, lookup, ["_category"], "left")
        return rows.drop("_category")

    def positions(self) -> Column:
        """Return the ascending positions of the attached levels' indicators (at most five)."""
        indices = (
            F.col(f"{feature}_level") + offset
            for feature, offset in self.offsets.items()
        )
        return array_compact(array(*indices))

    def _split(self) -> tuple[list[str], list[tuple[str, int]]]:
        """Split the indicators into dense (leading) and sparse (remaining) SQL expressions.

        The dense part has one expression per indicator. The sparse part has an (index expression,
        count) pair per feature with remaining levels; the index equals the count if none is set.
        """
        dense_exprs, sparse_specs = [], []
        for feature, count in self.counts.items():
            level_col, num_dense = f"{feature}_level", min(
                count, _LEADING_LEVELS - len(dense_exprs)
            )
            dense_exprs += [f"int({level_col} <=> {idx})" for idx in range(num_dense)]
            if num_sparse := count - num_dense:
                sparse_specs.append(
                    (
                        f"if({level_col} >= {num_dense}, {level_col} - {num_dense}, {num_sparse})",
                        num_sparse,
                    )
                )
        return dense_exprs, sparse_specs

    def indicators(self) -> Column:
        """One-hot encode the attached levels as an array with a 0 or 1 for every level."""
        dense_exprs, sparse_specs = self._split()
        parts = [f"cast(array({', '.join(dense_exprs)}) AS array<int>)"] + [
            f"slice(array_repeat(0, {index_sql}) || array(1) || array_repeat(0, {count}), 1, {count})"
            for index_sql, count in sparse_specs
        ]
        return expr(" || ".join(parts))

    def with_vector(self, rows: DataFrame, numbers: Sequence[str]) -> DataFrame:
        """Replace the attached levels with a ``features`` vector of ``numbers`` and the indicators.

        ``numbers`` are SQL expressions. Indicators beyond the leading ones are stored sparsely. The
        vector metadata marks all indicators as binary.
        """
        dense_exprs, sparse_specs = self._split()
        dense_size = len(numbers) + len(dense_exprs)
        binary_attrs = [{"idx": idx} for idx in range(len(numbers), dense_size)]
        dense = array_to_vector(expr(f"array({', '.join([*numbers, *dense_exprs])})"))
        parts = {
            "_dense": (
                dense,
                {"num_attrs": dense_size, "attrs": {"binary": binary_attrs}},
            )
        }
        for i, (index_sql, count) in enumerate(sparse_specs):
            parts[f"_further_{i}"] = expr(index_sql), {
                "type": "nominal",
                "num_vals": count + 1,
            }
        annotated = (
            col.alias(name, metadata={"ml_attr": attr})
            for name, (col, attr) in parts.items()
        )
        rows = rows.select("*", *annotated).drop(
            *(f"{feature}_level" for feature in self.counts)
        )
        if not sparse_specs:
            return rows.withColumnRenamed("_dense", "features")

        # dropLast removes the "none set" index. The encoder is fitted from metadata, with no scan.
        _, *index_cols = parts
        sparse_cols = [f"{name}_vector" for name in index_cols]
        encoder = OneHotEncoder(
            inputCols=index_cols, outputCols=sparse_cols, dropLast=True
        ).fit(rows)
        assembler = VectorAssembler(
            inputCols=["_dense", *sparse_cols], outputCol="features"
        )
        return assembler.transform(encoder.transform(rows)).drop(*parts, *sparse_cols)
