"""State holiday queries: calendars, days to and since holidays, and sales by holiday period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storecast.functions.labels import HOLIDAY_NAMES
from storecast.operators import holidays
from storecast.operators.features import union_history_and_horizon
from storecast.queries import shared_sql as sql
from storecast.sources.tables import read_history, read_horizon


def _read_history_and_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_history_and_horizon(
        read_history(spark, data_dir), read_horizon(spark, data_dir)
    )


def holiday_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted holiday dates in the history and horizon, per type and across all types."""
    return holidays.holiday_calendar(_read_history_and_horizon(spark, data_dir))


HOLIDAY_CALENDAR_SQL = """
WITH observed AS (
    SELECT store_id, sale_date AS holiday_date, unnest([state_holiday, 'any']) AS holiday_type
    FROM (FROM store_history UNION ALL BY NAME FROM store_horizon)
    WHERE state_holiday IN ('a', 'b', 'c'))
SELECT holiday_type, holiday_date,
       row_number() OVER (PARTITION BY holiday_type ORDER BY holiday_date)::INT AS date_rank,
       count(DISTINCT store_id) AS store_count
FROM observed GROUP BY 1, 2"""


def holiday_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days to the nearest and since the last holiday of each type, for every date.

    The history and the horizon each use their own holiday calendar.
    """
    daily_df = _read_history_and_horizon(spark, data_dir)
    calendars = holidays.holiday_dates(daily_df, by=["dataset"])
    return holidays.holiday_distances(daily_df, calendars, by=["dataset"])


def holiday_distances_sql(days: str) -> str:
    """Build SQL for holiday distances by comparing each date in ``days`` with every holiday."""
    offsets_sql = f"SELECT DISTINCT sale_date - d.sale_date AS gap FROM {days} WHERE state_holiday"
    days_to_exprs = (
        f"""coalesce((SELECT greatest(gap, -1) FROM ({offsets_sql} = '{code}')
                      ORDER BY abs(gap), gap LIMIT 1), 0)::INT AS days_to_{code}"""
        for code in HOLIDAY_NAMES
    )
    days_after_exprs = (
        f"""coalesce((SELECT min(-gap) FROM ({offsets_sql} = '{code}') WHERE gap < 0), 0)::INT
                AS days_after_{code}"""
        for code in HOLIDAY_NAMES
    )
    columns = ", ".join([*days_to_exprs, *days_after_exprs])
    return f"SELECT sale_date, {columns} FROM (SELECT DISTINCT sale_date FROM {days}) d"


HOLIDAY_DISTANCES_SQL = sql.union_all(
    f"SELECT '{dataset}' AS dataset, * FROM ({holiday_distances_sql(f'store_{dataset}')})"
    for dataset in ("history", "horizon")
)


def holiday_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each store-day as before, during or after each holiday type; all three can be true."""
    return holidays.holiday_flags(read_history(spark, data_dir))


_CODES_BY_DATE_SQL = """
FROM (SELECT store_id, sale_date, list(state_holiday) AS codes FROM store_history GROUP BY ALL)
WINDOW by_date AS (PARTITION BY store_id ORDER BY sale_date)"""
_FLAGS_SQL = ", ".join(
    f"list_contains(lag(codes, {offset}, []) OVER by_date, '{code}') AS {period}_{code}"
    for code in HOLIDAY_NAMES
    for period, offset in (("before", -1), ("during", 0), ("after", 1))
)
HOLIDAY_FLAGS_SQL = f"SELECT store_id, sale_date, {_FLAGS_SQL} {_CODES_BY_DATE_SQL}"


def holiday_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each store-day as before, during or after a public, Easter or Christmas holiday."""
    return holidays.holiday_periods(read_history(spark, data_dir))


_PERIOD_LABELS_SQL = ", ".join(
    f"""CASE WHEN list_contains(lag(codes) OVER by_date, '{code}') THEN 'After {name}'
             WHEN list_contains(codes, '{code}') THEN 'During {name}'
             WHEN list_contains(lead(codes) OVER by_date, '{code}') THEN 'Before {name}'
             ELSE 'Regular' END AS {holidays.PERIOD_COLUMNS[code]}"""
    for code, name in HOLIDAY_NAMES.items()
)
HOLIDAY_PERIODS_SQL = (
    f"SELECT store_id, sale_date, {_PERIOD_LABELS_SQL} {_CODES_BY_DATE_SQL}"
)


def holiday_period_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean sales before, during and after public, Easter and Christmas holidays."""
    return holidays.holiday_period_sales(read_history(spark, data_dir))


HOLIDAY_PERIOD_SALES_SQL = f"""
WITH labelled AS (
    SELECT store_id, sales, unnest([public_period, easter_period, christmas_period]) AS period_label
    FROM store_history JOIN ({HOLIDAY_PERIODS_SQL}) USING (store_id, sale_date))
SELECT period_label, period_order, count(store_id) AS row_count, avg(sales) AS mean_sales
FROM (VALUES
    ('Before Public Holiday', 1), ('During Public Holiday', 2), ('After Public Holiday', 3),
    ('Before Easter Holiday', 4), ('During Easter Holiday', 5), ('After Easter Holiday', 6),
    ('Before Christmas', 7), ('During Christmas', 8), ('After Christmas', 9)
) periods(period_label, period_order)
LEFT JOIN labelled USING (period_label) GROUP BY 1, 2"""
