"""Connected components using distributed union-find, without collecting edges to the driver."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from storecast.llm.frames import materialize_lookup_with_count, settle
from storecast.runtime import resolve_job_dir
from storecast.sources.tables import write_table

_MATERIALIZE_INTERVAL = 8


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Convert a two-column edge list to distinct (``node``, ``parent``) rows with parent < node."""
    pairs = edges.toDF("a", "b").where(col("a") != col("b"))
    return (
        pairs.select(greatest("a", "b"), least("a", "b"))
        .toDF("node", "parent")
        .distinct()
    )


def _truncate_lineage(edges: DataFrame, iteration: int) -> DataFrame:
    """Checkpoint the edges, periodically writing them to a table instead.

    A checkpoint inherits Spark's size estimate, which each join multiplies until the number is so
    large that computing it stalls the planner. Writing a table resets it to the actual size.
    """
    if iteration % _MATERIALIZE_INTERVAL:
        return settle(edges)
    return write_table(edges, resolve_job_dir(edges.sparkSession, None, "links"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest id in its component.

    ``edges`` has two id columns. In each iteration, a node keeps its smallest parent and links its
    other parents to that one (union), and every pointer advances to its target's parent (path
    halving). The number of iterations is logarithmic in the length of the longest path. Edges are
    only aggregated and joined, so components can be arbitrarily large.
    """
    node = col("node")
    parent = col("parent")
    min_parent = col("lowest")
    parent_marker = struct(parent.alias("node"), lit(None).alias("parent"))
    is_active = (F.min(parent) != F.max(parent)) | bool_or(parent.isNull())
    for iteration in itertools.count(1):
        edges = _truncate_lineage(_normalize_edges(edges), iteration)
        endpoints = edges.select(inline(array(struct(node, parent), parent_marker)))
        nodes = endpoints.groupBy(node).agg(
            when(is_active, F.min(parent)).alias("lowest")
        )
        active_nodes, n_active = materialize_lookup_with_count(nodes.dropna())
        if not n_active:
            return edges.toDF("node", "root")

        grandparents = active_nodes.toDF("parent", "grandparent")
        joined = edges.join(active_nodes, "node", "left").join(
            grandparents, "parent", "left"
        )
        edges = joined.select(
            when(parent != min_parent, min_parent).otherwise(node),
            coalesce("grandparent", parent),
        )
