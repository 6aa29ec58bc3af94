"""Chain-wide sales reports on the uncleaned history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from storecast.functions.dates import month_start
from storecast.operators import reports, scatter
from storecast.operators.subtotals import subtotal_with_stores
from storecast.queries import shared_sql as sql
from storecast.sources.tables import read_history, read_horizon, read_stores


def _store_subtotals(
    spark: SparkSession, data_dir: str, *keys: Column | str
) -> DataFrame:
    return subtotal_with_stores(
        read_history(spark, data_dir), read_stores(spark, data_dir), *keys
    )


def _store_months(spark: SparkSession, data_dir: str, *keys: str) -> DataFrame:
    return _store_subtotals(
        spark, data_dir, month_start("sale_date").alias("sale_date"), *keys
    )


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank state holiday, school holiday and assortment values by merged history row count."""
    subtotals = _store_subtotals(spark, data_dir, "state_holiday", "school_holiday")
    return reports.value_counts(subtotals)


VALUE_COUNTS_SQL = f"""
WITH labelled AS (
    SELECT {sql.HOLIDAY_NAME} AS state_holiday, school_holiday::VARCHAR AS school_holiday,
           {sql.ASSORTMENT_NAME} AS assortment
    FROM store_history JOIN stores USING (store_id))
SELECT column_name, label, count(*) AS row_count,
       row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, label)::INT AS count_rank
FROM (UNPIVOT labelled ON COLUMNS(*) INTO NAME column_name VALUE label) GROUP BY 1, 2"""


def promo_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of the promotion flag in the history and the horizon."""
    return reports.promo_share(
        read_history(spark, data_dir), read_horizon(spark, data_dir)
    )


PROMO_SHARE_SQL = """
SELECT promo, coalesce(a.n, 0) AS history_rows, coalesce(b.n, 0) AS horizon_rows,
       100 * a.n / sum(a.n) OVER () AS history_percent,
       100 * b.n / sum(b.n) OVER () AS horizon_percent
FROM (SELECT promo, count(*) AS n FROM store_history WHERE promo IS NOT NULL GROUP BY 1) a
FULL JOIN (SELECT promo, count(*) AS n FROM store_horizon WHERE promo IS NOT NULL GROUP BY 1) b
    USING (promo)"""


def sales_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean sales per day of the week."""
    return reports.sales_by_weekday(read_history(spark, data_dir))


SALES_BY_WEEKDAY_SQL = f"""
SELECT {sql.WEEKDAY} AS weekday_index, count(*) AS row_count, avg(sales) AS mean_sales
FROM store_history GROUP BY 1"""


def sales_by_holiday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean sales by state holiday type and school holiday flag, including non-holidays."""
    return reports.sales_by_holiday(read_history(spark, data_dir))


SALES_BY_HOLIDAY_SQL = f"""
SELECT 'state' AS holiday_kind, {sql.HOLIDAY_NAME} AS label, count(*) AS row_count,
       avg(sales) AS mean_sales
FROM store_history GROUP BY 2
UNION ALL
SELECT 'school', school_holiday::VARCHAR, count(*), avg(sales)
FROM store_history WHERE school_holiday IS NOT NULL GROUP BY 2"""


def customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean customers per month of the year, separately for open and closed days."""
    return reports.customers_by_month(read_history(spark, data_dir))


CUSTOMERS_BY_MONTH_SQL = """
SELECT is_open, month(sale_date)::INT AS sale_month, count(*) AS row_count,
       avg(customers) AS mean_customers
FROM store_history WHERE is_open IN (0, 1) GROUP BY 1, 2"""


def customers_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean customers per season for open stores."""
    return reports.customers_by_season(read_history(spark, data_dir))


CUSTOMERS_BY_SEASON_SQL = f"""
SELECT {sql.SEASON} AS season, count(*) AS row_count, avg(customers) AS mean_customers
FROM store_history WHERE is_open = 1 GROUP BY 1"""


def weekday_month_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean sales per weekday, pivoted by month for use in a heatmap."""
    return reports.weekday_month_matrix(read_history(spark, data_dir))


WEEKDAY_MONTH_MATRIX_SQL = f"""
SELECT {sql.WEEKDAY} AS weekday_index,
    {", ".join(f"avg(sales) FILTER (month(sale_date) = {n}) AS month_{n}" for n in range(1, 13))}
FROM store_history GROUP BY 1"""


def monthly_by_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean sales per month, pivoted by the open flag."""
    return reports.monthly_by_open(read_history(spark, data_dir))


MONTHLY_BY_OPEN_SQL = f"""
SELECT {sql.MONTH_START} AS month_start, avg(sales) FILTER (is_open = 0) AS closed_sales,
       avg(sales) FILTER (is_open = 1) AS open_sales
FROM store_history WHERE is_open IS NOT NULL GROUP BY 1"""


def monthly_by_promo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean sales per month, pivoted by the promotion flag."""
    return reports.monthly_by_promo(read_history(spark, data_dir))


MONTHLY_BY_PROMO_SQL = f"""
SELECT {sql.MONTH_START} AS month_start, avg(sales) FILTER (promo = 0) AS no_promo_sales,
       avg(sales) FILTER (promo = 1) AS promo_sales
FROM store_history WHERE promo IS NOT NULL GROUP BY 1"""


def monthly_by_store_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean daily sales per month for each store type."""
    return reports.monthly_by_store_type(_store_months(spark, data_dir))


MONTHLY_BY_STORE_TYPE_SQL = f"""
SELECT {sql.MONTH_START} AS month_start, store_type, count(*) AS row_count, avg(sales) AS mean_sales
FROM store_history JOIN stores USING (store_id) WHERE store_type IS NOT NULL GROUP BY 1, 2"""


def monthly_by_assortment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean daily sales per month for each assortment level."""
    return reports.monthly_by_assortment(_store_months(spark, data_dir))


MONTHLY_BY_ASSORTMENT_SQL = f"""
SELECT {sql.MONTH_START} AS month_start, {sql.ASSORTMENT_NAME} AS assortment_name,
       count(*) AS row_count, avg(sales) AS mean_sales
FROM store_history JOIN stores USING (store_id) WHERE assortment IS NOT NULL GROUP BY 1, 2"""


def promo_and_store_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean sales per month, with one column per promotion flag value and per store type."""
    return reports.promo_and_store_type(_store_months(spark, data_dir, "promo"))


PROMO_AND_STORE_TYPE_SQL = f"""
SELECT {sql.MONTH_START} AS month_start, avg(sales) FILTER (promo = 0) AS no_promo_sales,
    avg(sales) FILTER (promo = 1) AS promo_sales,
    {", ".join(f"avg(sales) FILTER (store_type = '{t}') AS type_{t}_sales" for t in "abcd")}
FROM store_history JOIN stores USING (store_id)
GROUP BY 1 HAVING count(promo) > 0 AND count(store_type) > 0"""


def sales_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean sales in ten fixed bins of distance to the nearest competitor."""
    return reports.sales_by_distance(_store_subtotals(spark, data_dir))


SALES_BY_DISTANCE_SQL = f"""
WITH bands AS (
    SELECT i::INT AS bin_index, edges[i + 1] AS lower_edge, edges[i + 2] AS upper_edge
    FROM (SELECT unnest(range(10)) AS i, {list(reports.DISTANCE_BIN_EDGES)} AS edges))
SELECT bands.*, count(store_id) AS row_count, avg(sales) AS mean_sales
FROM bands LEFT JOIN (FROM store_history JOIN {sql.STORES} USING (store_id))
    ON competition_distance > lower_edge AND competition_distance <= upper_edge
GROUP BY ALL"""


def customers_vs_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all points for the customers vs. sales scatter plot, with their store and date."""
    return scatter.scatter_points(read_history(spark, data_dir))


CUSTOMERS_VS_SALES_SQL = """
SELECT store_id, sale_date, customers, sales
FROM store_history WHERE customers IS NOT NULL AND sales IS NOT NULL"""


def customers_sales_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 2D histogram of customers vs. sales per year, computed without sampling."""
    return scatter.grid_density(read_history(spark, data_dir))


CUSTOMERS_SALES_DENSITY_SQL = f"""
SELECT year(sale_date)::INT AS sale_year, floor(customers / 100)::BIGINT * 100 AS customers_from,
       floor(sales / 1000)::BIGINT * 1000 AS sales_from, count(*) AS row_count
FROM ({CUSTOMERS_VS_SALES_SQL}) GROUP BY ALL"""


def customers_sales_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 200 points per month, small enough to plot."""
    return scatter.monthly_sample(read_history(spark, data_dir))
