"""DataFrame utilities shared by the other operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, isnan, lit, struct, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def literal_table(spark: SparkSession, rows: Iterable[Sequence], ddl: str) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so reading it needs no Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def nan_to_null(table: DataFrame) -> DataFrame:
    """Replace NaN with null, since Spark counts NaN as a value and sorts it above every number."""
    float_cols = [name for name, dtype in table.dtypes if dtype in ("double", "float")]
    if not float_cols:
        return table
    return table.withColumns(
        {name: when(~isnan(name), F.col(name)) for name in float_cols}
    )


def union_with_source(tables: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Union tables by column name, prepending a ``source_col`` column with each table's name.

    Duplicates are kept, and missing columns are filled with null.
    """
    tagged = (
        table.select(lit(name).alias(source_col), "*") for name, table in tables.items()
    )
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged)


def summarize_columns(
    table: DataFrame,
    columns: Iterable[str],
    aggregates: Callable[[str], Sequence[Column]],
) -> DataFrame:
    """Return one row per column, with ``column_name`` and its ``aggregates``, in a single scan.

    The rows are returned even if the table is empty.
    """
    structs = [
        struct(lit(name).alias("column_name"), *aggregates(name)) for name in columns
    ]
    return table.agg(array(*structs).alias("rows")).select(inline("rows"))


def explode_labels(
    labels: Mapping[str, Column], name_col: str, value_col: str
) -> Column:
    """Return a generator expression that unpivots ``labels`` into ``name_col`` and ``value_col``.

    Each row is repeated once per label, so grouping by both columns computes several breakdowns
    in a single scan.
    """
    structs = [
        struct(lit(name).alias(name_col), col.alias(value_col))
        for name, col in labels.items()
    ]
    return inline(array(*structs))
