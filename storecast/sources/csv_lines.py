"""Parse raw CSV lines into typed rows, quarantining each malformed line with a reason.

Spark's CSV reader accepts stray quotes, padded numbers and loosely formatted dates, supports only
one null marker and provides no line numbers. Lines are therefore split and validated with column
expressions instead.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    concat,
    count,
    format_string,
    get,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    replace,
    size,
    substring_index,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegralType,
    StringType,
    StructType,
)

from storecast.functions.dates import parse_date
from storecast.operators.joins import join_lookup
from storecast.runtime import checkpoint
from storecast.sources import files
from storecast.sources.csv_files import NULL_MARKERS

log = logging.getLogger(__name__)

ACCEPTED, REJECTED, SKIPPED = OUTCOMES = ("accepted", "rejected", "skipped")

# A field is either fully quoted, with inner quotes doubled, or contains no quotes. Possessive
# quantifiers prevent backtracking, so matching takes linear time even on very long lines.
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_BARE_TEXT = r'[^",]*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT}"|{_BARE_TEXT})'
_VALID_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_FIELD_CAPTURE_PATTERN = rf'\G"?+((?<="){_QUOTED_TEXT}|{_BARE_TEXT})"?+,'
_INTEGER_PATTERN = r"\A-?[0-9]+(?:\.0)?\z"
_DECIMAL_PATTERN = r"\A-?[0-9]+(?:\.[0-9]+)?\z"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as numbered lines with the schema ``schemas.CSV_LINES``.

    Large files are still read in splits. One pass counts the lines per split, and a line's number
    is the line count of its file's preceding splits plus its position within its own split.
    """
    split_keys = ("file_name", "split_start")
    raw_lines = spark.read.text(path).select(
        monotonically_increasing_id().alias("line_id"),
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line_text"),
    )
    # IDs depend on how the scan is partitioned, so checkpoint them before they are referenced.
    lines = checkpoint(raw_lines)
    line_count = col("split_lines")
    preceding_lines = (
        F.sum(line_count).over(Window.partitionBy("file_name").orderBy("split_start"))
        - line_count
    )
    offsets = (
        lines.groupBy(*split_keys)
        .agg(F.min("line_id").alias("first_id"), count("*").alias("split_lines"))
        .select(*split_keys, (preceding_lines + 1 - col("first_id")).alias("offset"))
    )
    return join_lookup(lines, offsets, split_keys).select(
        "line_id",
        "file_name",
        (col("line_id") + col("offset")).alias("line_no"),
        "line_text",
    )


def split_fields(line: Column) -> Column:
    """Split a well-formed line into fields, stripping outer quotes. Inner quotes stay escaped."""
    return regexp_extract_all(concat(line, lit(",")), lit(_FIELD_CAPTURE_PATTERN))


def line_rejection_reason(
    line: Column, fields: Column, expected_count: Column
) -> Column:
    """Return why a line does not parse into ``expected_count`` fields, or null if it does.

    Further checks can be chained onto the result with ``when``.
    """
    count_error = format_string("%d fields instead of %d", size(fields), expected_count)
    return (
        when(line.isNull() | (line == ""), "empty line")
        .when(~line.rlike(_VALID_LINE_PATTERN), "misplaced quote")
        .when(size(fields) != expected_count, count_error)
    )


def _parse_typed_value(text: Column, is_missing: Column, dtype: DataType) -> Column:
    """Parse ``text`` as ``dtype``, returning null if it is missing or invalid."""
    if isinstance(dtype, StringType):
        return when(~is_missing, replace(text, lit('""'), lit('"')))
    if isinstance(dtype, DateType):
        return parse_date(text)
    if isinstance(dtype, IntegralType):
        return when(
            text.rlike(_INTEGER_PATTERN), substring_index(text, ".", 1).try_cast(dtype)
        )
    if isinstance(dtype, DoubleType):
        number = text.try_cast(dtype)
        return when(
            text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number
        )
    raise TypeError(f"CSV fields cannot be read as {dtype.simpleString()}")


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse each line into typed columns, an ``outcome`` and, if rejected, the first ``reason``.

    The first line of each file is its header and is skipped. Values are not trimmed or
    case-folded. Only rejected lines retain their raw text.
    """
    line = col("line_text")
    fields = col("fields")
    null_markers = lit(list(NULL_MARKERS))
    reason = line_rejection_reason(line, fields, lit(len(schema)))
    typed_columns = {}
    for position, field in enumerate(schema):
        text = get(fields, position)
        is_missing = array_contains(null_markers, text)
        typed_columns[field.name] = _parse_typed_value(text, is_missing, field.dataType)
        reason = reason.when(
            isnull(field.name) & ~is_missing, f"unreadable {field.name}"
        )
        if not field.nullable:
            reason = reason.when(isnull(field.name), f"missing {field.name}")

    is_header = col("line_no") == 1
    is_rejected = isnotnull("reason")
    outcome = when(is_header, SKIPPED).when(is_rejected, REJECTED).otherwise(ACCEPTED)
    return (
        lines.withColumn("fields", split_fields(line))
        .withColumns(typed_columns)
        .withColumn("reason", when(~is_header, reason))
        .withColumns({"line_text": when(is_rejected, line), "outcome": outcome})
        .select(
            "line_id",
            *schema.names,
            "file_name",
            "line_no",
            "reason",
            "line_text",
            "outcome",
        )
    )


@dataclass(frozen=True)
class LoadResult:
    """The typed rows, quarantined lines and line counts per outcome of a completed load."""

    rows: DataFrame
    quarantine: DataFrame
    counts: dict[str, int]


def load_lines(lines: DataFrame, schema: StructType, path: str) -> LoadResult:
    """Parse the lines once and write them partitioned by outcome, overwriting any previous load.

    Typed rows go to ``outcome=accepted`` and quarantined lines to ``outcome=rejected``. A single
    write produces both partitions, so they always belong to the same load. The counts are logged
    and written to ``_counts.json``.
    """
    spark = lines.sparkSession
    parsed = parse_lines(lines, schema)
    writer = parsed.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy("outcome").parquet(path)

    stored = spark.read.schema(parsed.schema).parquet(path)
    counts = dict.fromkeys(OUTCOMES, 0) | dict(
        stored.groupBy("outcome").count().collect()
    )
    files.write_json(spark, f"{path}/_counts.json", counts)
    log.info("Loaded %s: %s", path, counts)

    accepted, rejected = (
        stored.where(col("outcome") == outcome) for outcome in (ACCEPTED, REJECTED)
    )
    return LoadResult(
        accepted.select("line_id", *schema.names),
        rejected.select("line_id", "file_name", "line_no", "reason", "line_text"),
        counts,
    )
