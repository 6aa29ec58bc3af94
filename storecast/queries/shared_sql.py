"""DuckDB SQL fragments shared across the query modules."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql.types import StringType, StructType

from storecast import schemas

STORES = """(
SELECT * REPLACE (
    if(isnan(competition_distance), NULL, competition_distance) AS competition_distance)
FROM stores)"""

# One entry per input: (table name, SQL relation with NaN converted to null, schema).
INPUTS = (
    ("store_history", "store_history", schemas.HISTORY),
    ("store_horizon", "store_horizon", schemas.HORIZON),
    ("stores", STORES, schemas.STORES),
)

MONTH_START = "date_trunc('month', sale_date)::DATE"
WEEK_END = "sale_date + (7 - isodow(sale_date))::INT"
WEEKDAY = "(isodow(sale_date) - 1)::INT"

MONTH_PERIOD = """
CASE WHEN day(sale_date) <= 10 THEN 'beginning' WHEN day(sale_date) <= 20 THEN 'middle'
     ELSE 'end' END"""

SEASON = """
CASE WHEN month(sale_date) IN (12, 1, 2) THEN 'Winter' WHEN month(sale_date) <= 5 THEN 'Spring'
     WHEN month(sale_date) <= 8 THEN 'Summer' ELSE 'Fall' END"""

HOLIDAY_NAME = """
CASE state_holiday WHEN 'a' THEN 'Public Holiday' WHEN 'b' THEN 'Easter Holiday'
     WHEN 'c' THEN 'Christmas' ELSE 'Non Holiday' END"""

ASSORTMENT_NAME = """
CASE assortment WHEN 'a' THEN 'basic' WHEN 'b' THEN 'extra' WHEN 'c' THEN 'extended'
     ELSE assortment END"""

DAILY_SALES = """(
SELECT store_id, sale_date, avg(sales) AS day_sales
FROM store_history WHERE sales IS NOT NULL GROUP BY ALL)"""

WINNING_REPORTS = """(
SELECT * FROM day_reports
QUALIFY row_number() OVER (
    PARTITION BY store_id, sale_date ORDER BY received_at DESC, report_id DESC) = 1)"""


def union_all(statements: Iterable[str]) -> str:
    """Combine the statements with ``UNION ALL``."""
    return "\nUNION ALL\n".join(f"({statement})" for statement in statements)


def fence_columns(column: str) -> str:
    """Build the ``lower_fence`` and ``upper_fence`` aggregates (1.5 * IQR rule) for a column."""
    q1, q3 = (
        f"quantile_cont({column}::DOUBLE, {quantile})" for quantile in (0.25, 0.75)
    )
    return f"{q1} - 1.5 * ({q3} - {q1}) AS lower_fence, {q3} + 1.5 * ({q3} - {q1}) AS upper_fence"


def clip_sql(
    table: str, columns: Sequence[str], reference_table: str | None = None
) -> str:
    """Build a subquery that clips columns to their IQR fences, or those of ``reference_table``."""
    clip_exprs = ", ".join(
        f"""(SELECT CASE WHEN t.{name} < lower_fence THEN lower_fence
                         WHEN t.{name} > upper_fence THEN upper_fence ELSE t.{name} END
             FROM (SELECT {fence_columns(name)} FROM {reference_table or table})) AS {name}"""
        for name in columns
    )
    return f"(SELECT * REPLACE ({clip_exprs}) FROM {table} t)"


def mode_sql(table: str, column: str) -> str:
    """Build a subquery for the mode of a string column, breaking ties by the smallest value."""
    return f"""(SELECT {column} FROM {table} WHERE {column} IS NOT NULL
                GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"""


def impute_sql(table: str, schema: StructType, statistic: str = "max") -> str:
    """Build a subquery that imputes numeric nulls with ``statistic`` and strings with the mode."""
    fill_exprs = {
        field.name: (
            mode_sql(table, field.name)
            if field.dataType == StringType()
            else f"(SELECT {statistic}({field.name}) FROM {table})"
        )
        for field in schema
        if field.nullable
    }
    impute_exprs = ", ".join(
        f"coalesce(t.{name}, {expr}) AS {name}" for name, expr in fill_exprs.items()
    )
    return f"(SELECT * REPLACE ({impute_exprs}) FROM {table} t)"


def cleaned_table_ctes(
    history: str = "store_history", horizon: str = "store_horizon", stores: str = STORES
) -> str:
    """Build the ``clean_history``, ``clean_horizon`` and ``clean_stores`` CTEs."""
    store_clip_columns = ("competition_distance", "competition_open_since_year")
    return f"""
clean_history AS {clip_sql(history, schemas.MEASURES)},
clean_horizon AS {impute_sql(horizon, schemas.HORIZON)},
filled_stores AS {impute_sql(stores, schemas.STORES)},
clean_stores AS {clip_sql("filled_stores", store_clip_columns)}"""
