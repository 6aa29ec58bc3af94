"""Schemas of all input tables. Non-nullable fields identify a row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Daily sales history. There can be any number of rows per store and date.
HISTORY = StructType(
    [
        StructField("store_id", LongType(), nullable=False),
        StructField("day_of_week", IntegerType()),
        StructField("sale_date", DateType(), nullable=False),
        StructField("sales", LongType()),
        StructField("customers", LongType()),
        StructField("is_open", IntegerType()),
        StructField("promo", IntegerType()),
        StructField("state_holiday", StringType()),
        StructField("school_holiday", IntegerType()),
    ]
)

# Daily measures, which are unknown until the trading day ends.
MEASURES = ("sales", "customers")

# Days to forecast.
HORIZON = StructType(
    [
        StructField("row_id", LongType(), nullable=False),
        *(field for field in HISTORY if field.name not in MEASURES),
    ]
)

# One row per store.
STORES = StructType(
    [
        StructField("store_id", LongType(), nullable=False),
        StructField("store_type", StringType()),
        StructField("assortment", StringType()),
        StructField("competition_distance", DoubleType()),
        StructField("competition_open_since_month", IntegerType()),
        StructField("competition_open_since_year", IntegerType()),
        StructField("promo2", IntegerType()),
        StructField("promo2_since_week", IntegerType()),
        StructField("promo2_since_year", IntegerType()),
        StructField("promo_interval", StringType()),
    ]
)

# Late-arriving and restated daily reports, with at-least-once delivery.
DAY_REPORTS = StructType(
    [
        StructField("report_id", LongType(), nullable=False),
        StructField("received_at", TimestampNTZType(), nullable=False),
        *HISTORY,
    ]
)

# Raw CSV files, one row per line. Line 1 of each file is its header.
CSV_LINES = StructType(
    [
        StructField("line_id", LongType(), nullable=False),
        StructField("file_name", StringType(), nullable=False),
        StructField("line_no", LongType(), nullable=False),
        StructField("line_text", StringType()),
    ]
)

STORE_DAY = ("store_id", "sale_date")


class SchemaMismatchError(ValueError):
    """Raised when an expected column is missing or has the wrong data type."""


def merged_schema(
    daily_schema: StructType, double_columns: tuple[str, ...] = ()
) -> StructType:
    """Return ``daily_schema`` plus the store columns, with ``double_columns`` widened to double."""
    fields = [*daily_schema, *(field for field in STORES if field.name != "store_id")]
    return StructType(
        [
            StructField(
                field.name,
                DoubleType() if field.name in double_columns else field.dataType,
            )
            for field in fields
        ]
    )


def validate_schema(df: DataFrame, schema: StructType, table_name: str) -> None:
    """Raise ``SchemaMismatchError`` listing every missing or mistyped column in ``df``.

    Extra columns and column order are ignored.
    """
    actual_types = dict(df.dtypes)
    errors = []
    for field in schema:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"{field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise SchemaMismatchError(
            f"{table_name} does not match its schema: {'; '.join(errors)}"
        )
