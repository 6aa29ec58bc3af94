"""Store-level analyses of the uncleaned sales history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storecast.operators import store_analysis
from storecast.sources.tables import read_history, read_stores


def store_opening_habits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's number of distinct open weekdays (Mon-Fri) and mean weekend sales."""
    return store_analysis.opening_patterns(read_history(spark, data_dir))


STORE_OPENING_HABITS_SQL = """
SELECT store_id,
       count(DISTINCT isodow(sale_date)) FILTER (is_open = 1 AND isodow(sale_date) <= 5)::INT
           AS open_weekdays,
       avg(sales) FILTER (isodow(sale_date) > 5) AS weekend_sales
FROM store_history GROUP BY 1"""


def weekday_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stores that have and have not been open on all five weekdays, per store type."""
    patterns = store_opening_habits(spark, data_dir)
    return store_analysis.weekday_coverage(
        patterns.join(read_stores(spark, data_dir), "store_id")
    )


WEEKDAY_COVERAGE_SQL = f"""
SELECT store_type, count(*) FILTER (open_weekdays = 5) AS all_weekday_stores,
       count(*) FILTER (open_weekdays < 5) AS other_stores
FROM ({STORE_OPENING_HABITS_SQL}) JOIN stores USING (store_id)
WHERE open_weekdays > 0 AND store_type IS NOT NULL GROUP BY 1"""


def weekend_sales_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekend sales between stores open on all five weekdays and all other stores."""
    return store_analysis.weekend_sales_by_cohort(store_opening_habits(spark, data_dir))


WEEKEND_SALES_BY_COHORT_SQL = f"""
SELECT cohort, count(weekend_sales) AS store_count, avg(weekend_sales) AS mean_weekend_sales
FROM (VALUES ('all_weekdays', true), ('other', false)) cohorts(cohort, complete)
LEFT JOIN ({STORE_OPENING_HABITS_SQL}) ON (open_weekdays = 5) = complete GROUP BY 1"""


def store_promo_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales and customer uplift per store, to show where promotions are effective."""
    return store_analysis.promo_uplift(read_history(spark, data_dir))


STORE_PROMO_UPLIFT_SQL = """
SELECT store_id, count(*) FILTER (promo = 1) AS promo_rows,
       count(*) FILTER (promo = 0) AS plain_rows, avg(sales) FILTER (promo = 1) AS promo_sales,
       avg(sales) FILTER (promo = 0) AS plain_sales,
       promo_sales / nullif(plain_sales, 0) AS sales_ratio,
       avg(customers) FILTER (promo = 1) / nullif(avg(customers) FILTER (promo = 0), 0)
           AS customers_ratio
FROM store_history
WHERE is_open = 1 AND promo IN (0, 1) AND sales IS NOT NULL AND customers IS NOT NULL GROUP BY 1"""


def competitor_opening_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each store's sales before and after its nearest competitor opened."""
    history = read_history(spark, data_dir)
    stores = read_stores(spark, data_dir)
    return store_analysis.competitor_opening_effect(history, stores)


COMPETITOR_OPENING_EFFECT_SQL = """
WITH openings AS (
    SELECT store_id,
           make_date(competition_open_since_year, competition_open_since_month, 1) AS opening_date
    FROM stores
    WHERE competition_open_since_year BETWEEN 1 AND 9999
      AND competition_open_since_month BETWEEN 1 AND 12)
SELECT store_id, opening_date, count(*) FILTER (sale_date < opening_date) AS rows_before,
       count(*) FILTER (sale_date >= opening_date) AS rows_after,
       avg(sales) FILTER (sale_date < opening_date) AS sales_before,
       avg(sales) FILTER (sale_date >= opening_date) AS sales_after,
       sales_after / nullif(sales_before, 0) AS sales_ratio
FROM store_history JOIN openings USING (store_id) WHERE is_open = 1 AND sales IS NOT NULL
GROUP BY 1, 2 HAVING rows_before > 0 AND rows_after > 0"""


def recurring_promo_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each enrolled store's sales before, during and between recurring promotions."""
    history = read_history(spark, data_dir)
    stores = read_stores(spark, data_dir)
    return store_analysis.recurring_promo_effect(history, stores)


RECURRING_PROMO_EFFECT_SQL = """
SELECT store_id,
       CASE WHEN (isoyear(sale_date), week(sale_date)) < (promo2_since_year, promo2_since_week)
                THEN 'before'
            WHEN list_contains(string_split(promo_interval, ','),
                               replace(strftime(sale_date, '%b'), 'Sep', 'Sept')) THEN 'active'
            ELSE 'between' END AS phase,
       count(*) AS row_count, avg(sales) AS mean_sales
FROM store_history JOIN stores USING (store_id)
WHERE is_open = 1 AND sales IS NOT NULL AND promo2 = 1 AND promo2_since_year IS NOT NULL
  AND promo2_since_week IS NOT NULL AND promo_interval IS NOT NULL
GROUP BY 1, 2"""


def customers_sales_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress sales on customers per store, returning the slope, intercept and correlation."""
    return store_analysis.customers_sales_fit(read_history(spark, data_dir))


CUSTOMERS_SALES_FIT_SQL = """
SELECT store_id, count(*) AS row_count,
       if(count(DISTINCT customers) > 1, regr_slope(sales, customers), NULL) AS slope,
       if(count(DISTINCT customers) > 1, regr_intercept(sales, customers), NULL) AS intercept,
       if(count(DISTINCT customers) > 1 AND count(DISTINCT sales) > 1, corr(sales, customers), NULL)
           AS correlation
FROM store_history WHERE is_open = 1 AND sales IS NOT NULL AND customers IS NOT NULL GROUP BY 1"""
