"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import broadcast, col, count, lit, struct

from storecast.operators.joins import get_broadcast_threshold
from storecast.runtime import settle


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping null ids because a link cannot reference them."""
    docs_with_id = docs.where(col("doc_id").isNotNull())
    return docs_with_id.select(col("doc_id").cast("bigint"), col("text").cast("string"))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count, the useful limit for splitting a hot key."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing columns of the same name."""
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, struct_col)
    columns = {
        field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names
    }
    return df.withColumns(columns).drop(temp_col)


def join_doc_results(
    docs: DataFrame, results: DataFrame, build_fields: Callable[[Column], Column]
) -> DataFrame:
    """Left join ``results`` on ``doc_id`` and add the struct from ``build_fields`` as columns.

    ``build_fields`` receives the document's row in ``results`` as a struct without ``doc_id``, or
    null if there is no match.
    """
    temp_col = unique_column_name(docs, "found")
    lookup = results.select(
        "doc_id", struct(*results.drop("doc_id").columns).alias(temp_col)
    )
    # Exclude null ids from the join to avoid skew: they would all land in one partition.
    has_id = col("doc_id").isNotNull()
    docs_without_id = docs.where(~has_id).withColumn(temp_col, lit(None))
    joined = docs_without_id.unionByName(
        docs.where(has_id).join(lookup, "doc_id", "left")
    )
    return with_struct_fields(joined, build_fields(col(temp_col))).drop(temp_col)


def materialize_lookup_with_count(lookup: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a numeric lookup table for a join, counting its rows during the write.

    Adds a broadcast hint if the estimated size is within the session's broadcast threshold.
    """
    observation = Observation()
    materialized = settle(lookup.observe(observation, count("*").alias("rows")))
    row_count = observation.get["rows"]
    can_broadcast = 8 * (
        len(lookup.columns) + 1
    ) * row_count <= get_broadcast_threshold(lookup.sparkSession)
    return broadcast(materialized) if can_broadcast else materialized, row_count


def materialize_lookup(lookup: DataFrame) -> DataFrame:
    """Like ``materialize_lookup_with_count``, but return only the DataFrame."""
    return materialize_lookup_with_count(lookup)[0]
