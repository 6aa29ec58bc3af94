"""Header validation and schema inference for raw CSV lines.

Files whose headers list the same names in the same order share a *layout*. Each line carries only
its layout ID, the join key used to look up the field position of each output column.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    get,
    lit,
    posexplode,
    regexp_replace,
    replace,
    size,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from storecast.operators.frames import literal_table, summarize_columns
from storecast.operators.joins import join_lookup
from storecast.runtime import checkpoint, run_concurrently
from storecast.schemas import SchemaMismatchError
from storecast.sources.csv_files import NULL_MARKERS
from storecast.sources.csv_lines import line_rejection_reason, split_fields
from storecast.sources.tables import write_table

# Column aliases used in exports, where they differ from ours by more than case and underscores.
_EXPORT_NAMES = {
    "row_id": "id",
    "store_id": "store",
    "sale_date": "date",
    "is_open": "open",
}

_WHOLE_NUMBER = r"\A[+-]?[0-9]++\z"
_NUMBER = r"\A[+-]?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?\z"


def _parse_field(field: Column) -> Column:
    return when(~field.isin(*NULL_MARKERS), replace(field, lit('""'), lit('"')))


def _strip_bom(line: Column | str) -> Column:
    return regexp_replace(line, "^\ufeff", "")


def _layout_id(names: Column) -> Column:
    return xxhash64(names)


def read_headers(lines: DataFrame) -> DataFrame:
    """Return ``names`` and ``layout_id`` for each file with one valid header of distinct names."""
    header, names = col("header"), col("names")
    single_header = when(count("*") == 1, F.max(_strip_bom("line_text")))
    headers = (
        lines.where(col("line_no") == 1)
        .groupBy("file_name")
        .agg(single_header.alias("header"))
    )
    valid_name_count = size(array_except(names, lit(list(NULL_MARKERS))))
    parsed = headers.withColumn("names", split_fields(header))
    valid_headers = parsed.where(
        line_rejection_reason(header, names, valid_name_count).isNull()
    )
    return valid_headers.select(
        "file_name", "names", _layout_id(names).alias("layout_id")
    )


def validate_headers(lines: DataFrame, schema: StructType) -> None:
    """Raise ``SchemaMismatchError`` unless every header lists the schema's columns in order."""
    name_patterns = (
        name.replace("_", "_?")
        + (f"|{_EXPORT_NAMES[name]}" if name in _EXPORT_NAMES else "")
        for name in schema.names
    )
    header_regex = (
        r"(?i)\A" + ",".join(f'"?(?:{pattern})"?' for pattern in name_patterns) + r"\z"
    )
    is_valid = coalesce(_strip_bom("line_text").rlike(header_regex), lit(False))
    if invalid_header := lines.where((col("line_no") == 1) & ~is_valid).first():
        raise SchemaMismatchError(
            f"{invalid_header.file_name} begins with {invalid_header.line_text!r:.200}, "
            f"not with the columns {', '.join(schema.names)}"
        )


def _merge_column_names(layouts: DataFrame) -> list[str]:
    """Return the union of all layouts' column names, ordered by earliest position, then name."""
    positions = layouts.select(posexplode("names").alias("place", "name"))
    min_positions = positions.groupBy("name").agg(F.min("place")).collect()
    return [name for name, _ in sorted(min_positions, key=lambda row: row[::-1])]


def _align_to_columns(
    lines: DataFrame, headers: DataFrame, layouts: DataFrame, aliases: Mapping[str, str]
) -> DataFrame:
    """Return all lines except valid headers, each with its values or a rejection ``reason``.

    ``aliases`` maps each internal string column to the header name it is read from.
    """
    positions = (
        (array_position("names", name) - 1).cast("int").alias(alias)
        for alias, name in aliases.items()
    )
    layout_positions = layouts.select(
        "layout_id", size("names").alias("width"), *positions
    )
    lines_with_layout = join_lookup(lines, headers.drop("names"), ["file_name"], "left")

    line = col("line_text")
    layout_id = col("layout_id")
    fields = col("fields")
    id_without_bom = when(
        line.startswith("\ufeff"), _layout_id(split_fields(_strip_bom(line)))
    )
    parse_error = line_rejection_reason(line, fields, col("width"))
    reason = (
        when(layout_id.isNull(), "file without a readable header")
        .when(id_without_bom == layout_id, "repeated header")
        .otherwise(parse_error.when(_layout_id(fields) == layout_id, "repeated header"))
    )
    is_accepted = col("reason").isNull()
    return (
        join_lookup(lines_with_layout, layout_positions, ["layout_id"], "left")
        .where((col("line_no") != 1) | layout_id.isNull())
        .withColumn("fields", split_fields(line))
        .withColumn("reason", reason)
        .withColumns(
            {
                alias: when(is_accepted, _parse_field(get(fields, alias)))
                for alias in aliases
            }
        )
        .withColumn("line_text", when(~is_accepted, line))
        .drop("fields", "width")
    )


def _profile_text_columns(accepted: DataFrame, columns: Collection[str]) -> list[Row]:
    """Compute the inferred type, counts and mean of each string column in a single aggregation."""
    if not columns:
        return []
    numeric_columns = {}
    for name in columns:
        as_double = col(name).try_cast("double")
        is_number = col(name).rlike(_NUMBER) & (F.abs(as_double) < float("inf"))
        numeric_columns[f"{name}_number"] = when(is_number, as_double)

    def build_aggregates(name: str) -> list[Column]:
        value = col(name)
        number = col(f"{name}_number")
        non_null_count = count(value)
        int_count = count(when(value.rlike(_WHOLE_NUMBER), value.try_cast("bigint")))
        dtype = when(count(number) < non_null_count, "string")
        dtype = dtype.when(
            (non_null_count > 0) & (int_count == non_null_count), "bigint"
        ).otherwise("double")
        return [
            dtype.alias("data_type"),
            count("*").alias("row_count"),
            non_null_count.alias("non_null_count"),
            count(number).alias("number_count"),
            avg(number).alias("number_mean"),
        ]

    return summarize_columns(
        accepted.withColumns(numeric_columns), columns, build_aggregates
    ).collect()


def _describe_layouts(aligned: DataFrame, layouts: DataFrame) -> DataFrame:
    counts = aligned.groupBy("layout_id").agg(
        count_if(col("reason").isNull()).alias("accepted_lines"),
        count("reason").alias("rejected_lines"),
    )
    return layouts.join(counts, "layout_id", "left").select(
        concat(lit('"'), array_join("names", '","'), lit('"')).alias("header"),
        "file_count",
        *(zeroifnull(name).alias(name) for name in counts.columns[1:]),
    )


def _deduplicate_column_names(names: Iterable[str]) -> list[str]:
    """Append underscores to repeated names, ignoring case as Spark does when resolving columns."""
    seen: dict[str, str] = {}
    for name in names:
        while name.lower() in seen:
            name += "_"
        seen[name.lower()] = name
    return list(seen.values())


@dataclass(frozen=True)
class InferredLoadResult:
    """The typed ``rows``, the ``quarantine``, and summaries of the ``columns`` and ``layouts``."""

    rows: DataFrame
    quarantine: DataFrame
    columns: DataFrame
    layouts: DataFrame


def load_inferred(lines: DataFrame, path: str) -> InferredLoadResult:
    """Infer a schema and write ``rows``, ``quarantine`` and ``layouts`` tables under ``path``.

    Columns are matched by header name and are null for files that lack them. A column is
    ``bigint`` if all its values are in-range integer literals, ``double`` if all are numeric or
    it is entirely null, and ``string`` otherwise. The last column of ``rows`` is the source
    ``line_id``. ``layouts`` lists each distinct header with its file and line counts, which
    reveals schema drift in the exports.

    Lines are split once, and only one profile row per column is collected to the driver.
    """
    spark = lines.sparkSession
    headers = checkpoint(read_headers(lines))
    file_count = count("*").alias("file_count")
    layouts = checkpoint(headers.groupBy("layout_id", "names").agg(file_count))
    aliases = {
        f"cell_{index}": name for index, name in enumerate(_merge_column_names(layouts))
    }
    aligned = checkpoint(_align_to_columns(lines, headers, layouts, aliases))
    accepted, rejected = aligned.where("reason IS NULL"), aligned.where(
        "reason IS NOT NULL"
    )
    rejected = rejected.select("line_id", "file_name", "line_no", "reason", "line_text")
    profiles, quarantine, layout_summary = run_concurrently(
        spark,
        lambda: _profile_text_columns(accepted, aliases),
        lambda: write_table(rejected, f"{path}/quarantine"),
        lambda: write_table(_describe_layouts(aligned, layouts), f"{path}/layouts"),
    )

    names = [name.replace('""', '"') for name in aliases.values()]
    typed_columns = (col(alias).cast(dtype) for alias, dtype, *_ in profiles)
    rows = accepted.select(*typed_columns, "line_id").toDF(
        *_deduplicate_column_names([*names, "line_id"])
    )
    column_summary = literal_table(
        spark,
        [(name, *profile[1:]) for name, profile in zip(names, profiles, strict=True)],
        "column_name string, data_type string, row_count bigint, non_null_count bigint, "
        "number_count bigint, number_mean double",
    )
    stored_rows = write_table(rows, f"{path}/rows")
    return InferredLoadResult(stored_rows, quarantine, column_summary, layout_summary)
