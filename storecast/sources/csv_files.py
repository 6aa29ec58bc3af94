"""Read and write well-formed CSV files with headers, for use by other jobs and spreadsheets.

For raw files that may contain malformed lines, see ``csv_lines``.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, when
from pyspark.sql.types import StructType

from storecast.functions.dates import parse_date
from storecast.operators.frames import nan_to_null

# Strings that represent a missing value.
NULL_MARKERS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null")

# The files are not splittable on read, so cap each at about one task's worth of input.
MAX_ROWS_PER_FILE = 150_000

# Larger tables are far too big for a spreadsheet, and about 15x their Parquet size uncompressed.
MAX_PLAIN_ROWS = 5_000_000

# RFC 4180 quoting, with whitespace preserved.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def choose_compression(row_count: int) -> str:
    """Return the codec for an approximate row count: gzip for large tables, otherwise none."""
    return "gzip" if row_count > MAX_PLAIN_ROWS else "none"


def write_csv(df: DataFrame, path: str, compression: str = "none") -> None:
    """Write a directory of CSV files with headers, overwriting any existing output."""
    writer = nan_to_null(df).write.options(
        **_CSV_OPTIONS, maxRecordsPerFile=MAX_ROWS_PER_FILE
    )
    writer.mode("overwrite").csv(path, compression=compression)


def _missing_to_null(df: DataFrame, missing: Sequence[str]) -> DataFrame:
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    exprs = {
        name: when(~df[name].isin(list(missing)), df[name]) for name in string_columns
    }
    return df.withColumns(exprs)


def _with_inferred_types(df: DataFrame) -> DataFrame:
    """Cast each column to the narrowest of bigint, double, date and string that fits its values."""

    def infer_type(column: Column) -> Column:
        non_null_count = count(column)
        return (
            when(non_null_count == 0, "string")
            .when(count(column.try_cast("bigint")) == non_null_count, "bigint")
            .when(count(column.try_cast("double")) == non_null_count, "double")
            .when(count(parse_date(column)) == non_null_count, "date")
            .otherwise("string")
        )

    inferred_types = df.agg(
        *(infer_type(df[name]).alias(name) for name in df.columns)
    ).first()
    return df.withColumns(
        {name: df[name].cast(inferred_types[name]) for name in df.columns}
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    missing: Sequence[str] = NULL_MARKERS,
) -> DataFrame:
    """Read CSV files with headers, converting NaN and the ``missing`` strings to null.

    Without a ``schema``, column names come from the header and an extra pass infers their types.
    With one, fields are matched by position, a missing number or date must be an empty field, and
    a malformed line fails the job. With ``missing=()``, the output of ``write_csv`` round-trips
    unchanged, including empty strings. Values may contain line breaks, so each file is read by a
    single task.
    """
    # Spark reads quoted empty strings as null unless nullValue is a sentinel not found in the data.
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST", nullValue=uuid.uuid4().hex
    )
    df = _missing_to_null(reader.csv(path, schema), missing)
    return nan_to_null(df if schema else _with_inferred_types(df))
