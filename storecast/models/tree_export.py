"""Export trained trees as an MLlib model so all forests share scoring, saving and explanation."""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterator, Mapping, Sequence

from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import SparkSession

from storecast.models.encoding import LABEL, FeatureEncoding
from storecast.models.tree_growth import TreeNode
from storecast.operators.features import NUMERIC_FEATURES
from storecast.operators.frames import literal_table
from storecast.runtime import resolve_job_dir, run_concurrently

_NODE_SCHEMA = """treeID int, id int, prediction double, impurity double, impurityStats array<double>,
    rawCount bigint, gain double, leftChild int, rightChild int,
    featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int"""


def _node_mean(node: TreeNode) -> float:
    return node.sums[1] / max(node.sums[0], 1)


def _flatten_tree(
    node: TreeNode,
    node_id: int,
    encoding: FeatureEncoding,
    thresholds: Mapping[str, list[float]],
) -> Iterator[tuple]:
    """Yield a row for the node and each of its descendants, with IDs assigned in pre-order."""
    count, _, sum_squares = node.sums
    variance = max(sum_squares / max(count, 1) - _node_mean(node) ** 2, 0.0)
    node_stats = node_id, _node_mean(node), variance, list(node.sums), int(count)
    if not node.children:
        yield *node_stats, -1.0, -1, -1, -1, [], -1
        return
    if node.feature in thresholds:
        threshold = encoding.numbers[node.feature].filled_score(
            thresholds[node.feature][node.bin]
        )
        split = NUMERIC_FEATURES.index(node.feature), [threshold], -1
    else:
        split = (
            len(NUMERIC_FEATURES) + encoding.levels.offsets[node.feature] + node.bin,
            [0.0],
            2,
        )
    left, right = node.children
    gain = (
        left.sums[0]
        * right.sums[0]
        * ((_node_mean(left) - _node_mean(right)) / count) ** 2
    )
    child_ids = node_id + 1, node_id + 2 * len(left.leaves())
    yield *node_stats, gain, *child_ids, *split
    for child, child_id in zip(node.children, child_ids):
        yield from _flatten_tree(child, child_id, encoding, thresholds)


def to_mllib_model(
    spark: SparkSession,
    roots: Sequence[TreeNode],
    encoding: FeatureEncoding,
    thresholds: Mapping[str, list[float]],
    max_depth: int,
) -> RandomForestRegressionModel:
    """Write the trees to the shared job directory in MLlib's format and load them as a model."""

    def build_metadata(class_name: str, **params: int) -> str:
        common_params = {
            "impurity": "variance",
            "labelCol": LABEL,
            "maxDepth": max_depth,
        }
        return json.dumps(
            {
                "class": f"org.apache.spark.ml.regression.{class_name}",
                "timestamp": time.time_ns() // 10**6,
                "sparkVersion": spark_version,
                "uid": f"{class_name}_{uuid.uuid4().hex[:12]}",
                "paramMap": common_params | params,
                "defaultParamMap": {},
                "numFeatures": len(encoding.input_features),
                **params,
            }
        )

    model_dir = resolve_job_dir(spark, None, "trees")
    spark_version = spark.version
    node_rows = [
        (tree_id, *row)
        for tree_id, root in enumerate(roots)
        for row in _flatten_tree(root, 0, encoding, thresholds)
    ]
    flat_df = literal_table(spark, node_rows, _NODE_SCHEMA)
    node_cols = ", ".join(flat_df.columns[1:-3])
    split_cols = ", ".join(flat_df.columns[-3:])
    nodes_df = flat_df.selectExpr(
        "treeID", f"struct({node_cols}, struct({split_cols}) AS split) AS nodeData"
    )
    tree_rows = [
        (tree_id, build_metadata("DecisionTreeRegressionModel"), 1.0)
        for tree_id in range(len(roots))
    ]
    trees_df = literal_table(
        spark, tree_rows, "treeID int, metadata string, weights double"
    )
    forest_metadata = build_metadata("RandomForestRegressionModel", numTrees=len(roots))
    run_concurrently(
        spark,
        lambda: nodes_df.coalesce(1).write.parquet(f"{model_dir}/data"),
        lambda: trees_df.coalesce(1).write.parquet(f"{model_dir}/treesMetadata"),
        lambda: literal_table(spark, [(forest_metadata,)], "value string").write.text(
            f"{model_dir}/metadata"
        ),
    )
    return RandomForestRegressionModel.load(model_dir)
