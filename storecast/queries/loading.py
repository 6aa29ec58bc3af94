"""Queries that ingest raw CSV files and export tables as CSV."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from storecast import schemas
from storecast.operators.frames import union_with_source
from storecast.operators.joins import join_stores
from storecast.queries import shared_sql as sql
from storecast.runtime import resolve_job_dir, run_concurrently
from storecast.sources.csv_files import choose_compression, read_csv, write_csv
from storecast.sources.csv_headers import InferredLoadResult, load_inferred
from storecast.sources.csv_lines import LoadResult, load_lines
from storecast.sources.tables import read_history, read_stores, read_table

CSV_INPUTS = {
    "history_csv": schemas.HISTORY,
    "horizon_csv": schemas.HORIZON,
    "stores_csv": schemas.STORES,
}

_MISSING_SQL = "('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null')"
_SPELLINGS_SQL = {
    "int": r"-?[0-9]+(\.0)?",
    "bigint": r"-?[0-9]+(\.0)?",
    "double": r"-?[0-9]{1,308}(\.[0-9]+)?",
    "date": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "string": "(?s).*",
}


def _accepted_lines_sql(table: str) -> str:
    """Build SQL that returns typed rows for the CSV lines that conform to the table's schema."""
    schema = CSV_INPUTS[table]
    line_pattern = "^" + ",".join(['("(?:[^"]|"")*"|[^",]*)'] * len(schema)) + "$"
    unquote_exprs = []
    nullify_exprs = []
    cast_exprs = []
    checks = []
    for field in schema:
        name = field.name
        dtype = field.dataType.simpleString()
        unquote_exprs.append(
            f"""if(f.{name} LIKE '"%', replace(f.{name}[2:-2], '""', '"'), f.{name}) AS {name}"""
        )
        nullify_exprs.append(f"if({name} IN {_MISSING_SQL}, NULL, {name}) AS {name}")
        cast_exprs.append(f"try_cast(t.{name} AS {dtype}) AS {name}")
        is_valid = f"""regexp_full_match(t.{name}, '{_SPELLINGS_SQL[dtype]}')
                       AND try_cast(t.{name} AS {dtype}) IS NOT NULL"""
        checks.append(
            f"(t.{name} IS NULL OR {is_valid})" if field.nullable else is_valid
        )
    return f"""
WITH split AS (
    SELECT line_id, regexp_extract(line_text, '{line_pattern}', {schema.names}) AS f
    FROM {table} WHERE line_no <> 1 AND regexp_full_match(line_text, '{line_pattern}')),
unquoted AS (SELECT line_id, {", ".join(unquote_exprs)} FROM split),
present AS (SELECT line_id, {", ".join(nullify_exprs)} FROM unquoted)
SELECT line_id, {", ".join(cast_exprs)} FROM present t WHERE {" AND ".join(checks)}"""


def _load_csv_input(
    spark: SparkSession, data_dir: str, name: str, output_dir: str | None
) -> LoadResult:
    path = f"{resolve_job_dir(spark, output_dir, 'load')}/{name}"
    return load_lines(read_table(spark, data_dir, name), CSV_INPUTS[name], path)


def load_history_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the raw daily sales files into a typed table, quarantining malformed lines."""
    return _load_csv_input(spark, data_dir, "history_csv", output_dir).rows


LOAD_HISTORY_CSV_SQL = _accepted_lines_sql("history_csv")


def load_horizon_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the raw forecast horizon files into a typed table, quarantining malformed lines."""
    return _load_csv_input(spark, data_dir, "horizon_csv", output_dir).rows


LOAD_HORIZON_CSV_SQL = _accepted_lines_sql("horizon_csv")


def load_stores_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the raw store files into a typed table, quarantining malformed lines."""
    return _load_csv_input(spark, data_dir, "stores_csv", output_dir).rows


LOAD_STORES_CSV_SQL = _accepted_lines_sql("stores_csv")


def csv_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all three raw inputs and return each rejected line with its file, number and reason."""
    job_dir = resolve_job_dir(spark, output_dir, "load")
    steps = (
        partial(_load_csv_input, spark, data_dir, name, job_dir) for name in CSV_INPUTS
    )
    results = run_concurrently(spark, *steps)
    rejected = {
        name: result.quarantine
        for name, result in zip(CSV_INPUTS, results, strict=True)
    }
    return union_with_source(rejected, "table_name")


def _load_with_inferred_schemas(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> dict[str, InferredLoadResult]:
    job_dir = resolve_job_dir(spark, output_dir, "load")
    steps = (
        partial(load_inferred, read_table(spark, data_dir, name), f"{job_dir}/{name}")
        for name in CSV_INPUTS
    )
    return dict(zip(CSV_INPUTS, run_concurrently(spark, *steps), strict=True))


def load_csv_inferred(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all three raw inputs using their headers and inferred types, and profile each column."""
    results = _load_with_inferred_schemas(spark, data_dir, output_dir)
    return union_with_source(
        {name: result.columns for name, result in results.items()}, "table_name"
    )


_FIELD_SQL = '("(?:[^"]|"")*"|[^",]*)'

_LINES_BY_HEADER_SQL = f"""
WITH lines AS (
    {sql.union_all(f"SELECT '{name}' AS table_name, * FROM {name}" for name in CSV_INPUTS)}),
split AS (
    SELECT table_name, file_name, line_no,
           if(line <> '' AND regexp_full_match(line, '{_FIELD_SQL}(,{_FIELD_SQL})*'),
              [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
               FOR f IN regexp_extract_all(line || ',', '{_FIELD_SQL},', 1)], NULL) AS fields
    FROM (SELECT *, if(line_no = 1, regexp_replace(line_text, '^\ufeff', ''), line_text) AS line
          FROM lines)),
headers AS (
    SELECT table_name, file_name, max(fields) AS titles FROM split WHERE line_no = 1 GROUP BY ALL
    HAVING count(*) = 1
       AND len(titles) = len(list_distinct([t FOR t IN titles IF t NOT IN {_MISSING_SQL}]))),
accepted AS (
    FROM split JOIN headers USING (table_name, file_name)
    WHERE len(fields) = len(titles) AND fields <> titles
      AND fields <> list_prepend('\ufeff' || titles[1], titles[2:]))"""

LOAD_CSV_INFERRED_SQL = f"""{_LINES_BY_HEADER_SQL},
cells AS (
    SELECT table_name, column_name, if(field IN {_MISSING_SQL}, NULL, field) AS cell,
           if(regexp_full_match(cell, '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?')
              AND isfinite(try_cast(cell AS DOUBLE)), try_cast(cell AS DOUBLE), NULL) AS number,
           if(regexp_full_match(cell, '[+-]?[0-9]+'), try_cast(cell AS BIGINT), NULL) AS whole
    FROM (SELECT table_name, unnest(titles) AS column_name, unnest(fields) AS field FROM accepted
          UNION ALL SELECT table_name, unnest(titles), NULL FROM headers))
SELECT table_name, column_name,
       CASE WHEN count(number) < count(cell) THEN 'string'
            WHEN count(cell) > 0 AND count(whole) = count(cell) THEN 'bigint'
            ELSE 'double' END AS data_type,
       (SELECT count(*) FROM accepted a WHERE a.table_name = cells.table_name) AS row_count,
       count(cell) AS non_null_count, count(number) AS number_count, avg(number) AS number_mean
FROM cells GROUP BY table_name, column_name"""


def csv_layouts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count files, accepted lines and rejected lines per distinct header in the raw inputs."""
    results = _load_with_inferred_schemas(spark, data_dir, output_dir)
    return union_with_source(
        {name: result.layouts for name, result in results.items()}, "table_name"
    )


CSV_LAYOUTS_SQL = f"""{_LINES_BY_HEADER_SQL},
good AS (SELECT table_name, file_name, count(*) AS good_lines FROM accepted GROUP BY ALL),
sent AS (SELECT table_name, file_name, count(*) - 1 AS sent_lines FROM lines GROUP BY ALL)
SELECT table_name,
       array_to_string(['"' || replace(t, '"', '""') || '"' FOR t IN titles], ',') AS header,
       count(*) AS file_count, coalesce(sum(good_lines), 0)::BIGINT AS accepted_lines,
       sum(sent_lines)::BIGINT - accepted_lines AS rejected_lines
FROM headers JOIN sent USING (table_name, file_name) LEFT JOIN good USING (table_name, file_name)
GROUP BY table_name, titles"""


def merged_csv_roundtrip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the merged, uncleaned history as CSV with a header, then read it back."""
    path = f"{resolve_job_dir(spark, output_dir, 'handover')}/merged_history"
    history = read_history(spark, data_dir)
    stores = read_stores(spark, data_dir)
    write_csv(join_stores(history, stores), path, choose_compression(history.count()))
    return read_csv(spark, path, schemas.merged_schema(schemas.HISTORY))


MERGED_CSV_ROUNDTRIP_SQL = f"""
SELECT * REPLACE (
    if(state_holiday IN {_MISSING_SQL}, NULL, state_holiday) AS state_holiday,
    if(store_type IN {_MISSING_SQL}, NULL, store_type) AS store_type,
    if(assortment IN {_MISSING_SQL}, NULL, assortment) AS assortment,
    if(promo_interval IN {_MISSING_SQL}, NULL, promo_interval) AS promo_interval)
FROM store_history JOIN {sql.STORES} USING (store_id)"""
