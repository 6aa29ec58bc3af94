"""Expose a saved forest as tables of nodes, leaves and per-leaf decision rules.

MLlib only predicts the mean over all trees, but it can output a row's leaf index in each tree, and
it saves all nodes as Parquet. Looking up those indices in the nodes gives per-tree predictions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat_ws,
    format_string,
    get,
    greatest,
    least,
    lit,
    posexplode,
    regexp_replace,
    row_number,
    sort_array,
    sqrt,
    struct,
    when,
    zip_with,
)

from storecast.models.encoding import FeatureEncoding
from storecast.models.levels import MISSING_CATEGORY
from storecast.operators.features import NUMERIC_FEATURES
from storecast.operators.frames import literal_table

RULES_SCHEMA = (
    "tree_no int, leaf_no int, rule string, predicted_sales double, sales_std double, "
    "sample_rows bigint"
)

# The subset of MLlib's saved node schema that this module reads.
_SAVED_NODES_SCHEMA = """treeID int, nodeData struct<
    id: int, prediction: double, impurity: double, impurityStats: array<double>,
    leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>>>"""


def read_nodes(
    spark: SparkSession, path: str, min_sales: float, max_sales: float
) -> DataFrame:
    """Read the nodes of the MLlib forest at ``path``. A leaf has -1 for both children.

    Predictions are clipped to the given range, as a tree with an empty bootstrap sample predicts 0.
    """
    raw_nodes = (
        spark.read.schema(_SAVED_NODES_SCHEMA)
        .parquet(f"{path}/data")
        .select("treeID", "nodeData.*")
    )
    return raw_nodes.select(
        col("treeID").alias("tree_no"),
        col("id").alias("node"),
        array("leftChild", "rightChild").alias("children"),
        col("split.featureIndex").alias("input_no"),
        get("split.leftCategoriesOrThreshold", 0).alias("goes_left"),
        least(greatest("prediction", lit(min_sales)), lit(max_sales)).alias(
            "predicted_sales"
        ),
        sqrt(greatest("impurity", lit(0))).alias("sales_std"),
        get("impurityStats", 0).cast("bigint").alias("sample_rows"),
    )


def build_leaf_table(nodes: DataFrame) -> DataFrame:
    """Return the leaf nodes with their ``leaf_no``. MLlib numbers nodes and leaves depth-first."""
    leaf_no = row_number().over(Window.partitionBy("tree_no").orderBy("node")) - 1
    return nodes.where(get("children", 0) < 0).withColumn("leaf_no", leaf_no)


def with_tree_predictions(df: DataFrame, nodes: DataFrame) -> DataFrame:
    """Replace MLlib's ``leaves`` vector of leaf indices with a ``tree_predictions`` array.

    The leaf table is aggregated into a scalar subquery, smaller than the model tasks already hold.
    """

    def collect_sorted(key: str, value: str) -> Column:
        return sort_array(collect_list(struct(key, value)))[value].alias(value)

    trees = (
        build_leaf_table(nodes)
        .groupBy("tree_no")
        .agg(collect_sorted("leaf_no", "predicted_sales"))
    )
    by_tree = trees.agg(collect_sorted("tree_no", "predicted_sales")).scalar()
    predictions = zip_with(
        "by_tree", vector_to_array(col("leaves")).cast("array<int>"), get
    )
    scored = df.withColumn("by_tree", by_tree).withColumn(
        "tree_predictions", predictions
    )
    return scored.drop("by_tree", "leaves")


def _build_split_conditions(nodes: DataFrame, encoding: FeatureEncoding) -> DataFrame:
    """Return (``tree_no``, ``node``, ``child``, ``test``); ``test`` is SQL on unscaled features."""
    numeric_stats = ((name, encoding.numbers[name]) for name in NUMERIC_FEATURES)
    scaling_params = literal_table(
        nodes.sparkSession,
        [
            (name, stats.mean_value, stats.std_value, stats.max_value)
            for name, stats in numeric_stats
        ],
        "feature string, mean float, deviation float, fill double",
    )
    splits = nodes.join(encoding.inputs(), "input_no").join(
        scaling_params, "feature", "left"
    )
    is_left = col("side") == 0
    split_value = col("goes_left")
    numeric_sql = format_string(
        "coalesce(%s, %s) %s %s",
        "feature",
        "fill",
        when(is_left, "<=").otherwise(">"),
        F.round(split_value * col("deviation") + col("mean"), 6),
    )
    # Either indicator value (0 or 1) may be routed to the left child.
    categorical_sql = format_string(
        f"coalesce(%s, '{MISSING_CATEGORY}') %s '%s'",
        "feature",
        when(is_left == (split_value == 1), "=").otherwise("<>"),
        regexp_replace("category", r"['\\]", r"\\$0"),
    )
    condition = when(col("input_no") < len(NUMERIC_FEATURES), numeric_sql).otherwise(
        categorical_sql
    )
    branches = splits.select("*", posexplode("children").alias("side", "child"))
    return branches.select("tree_no", "node", "child", condition.alias("test"))


def leaf_rules(nodes: DataFrame, encoding: FeatureEncoding, depth: int) -> DataFrame:
    """Return each leaf's ``rule`` and the mean, standard deviation and count of its sampled sales.

    A rule is a Spark SQL predicate on feature rows. Every row matches exactly one rule per tree.
    """
    branches = _build_split_conditions(nodes, encoding)
    levels = [
        nodes.where("node = 0").selectExpr("tree_no", "node", "string(NULL) AS rule")
    ]
    for _ in range(depth):
        children = levels[-1].join(branches, ["tree_no", "node"])
        rule = concat_ws(" AND ", "rule", "test").alias("rule")
        levels.append(children.select("tree_no", col("child").alias("node"), rule))
    rules = reduce(DataFrame.union, levels).fillna({"rule": "true"})
    return (
        build_leaf_table(nodes)
        .join(rules, ["tree_no", "node"])
        .select(
            "tree_no", "leaf_no", "rule", "predicted_sales", "sales_std", "sample_rows"
        )
    )
