"""Time series queries: resampling, seasonality, growth, lag features and per-store diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storecast.operators import diagnostics, periods, series
from storecast.queries import shared_sql as sql
from storecast.runtime import checkpoint
from storecast.sources.tables import read_history


def resample_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chain-wide total sales per day, week, month and year, zero-filling empty periods."""
    return periods.resample_sales(read_history(spark, data_dir))


RESAMPLE_SALES_SQL = f"""
WITH calendar AS (
    SELECT unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE
               AS sale_date
    FROM store_history),
periods AS (
    SELECT sale_date, unnest(['day', 'week', 'month', 'year']) AS grain,
           unnest([sale_date, {sql.WEEK_END}, last_day(sale_date),
                   make_date(year(sale_date), 12, 31)]) AS period_end
    FROM calendar)
SELECT grain, period_end, coalesce(sum(sales), 0)::BIGINT AS total_sales,
       count(store_id) AS row_count
FROM periods LEFT JOIN store_history USING (sale_date) GROUP BY 1, 2"""


def _decomposition_sql(key_expr: str) -> str:
    """Build SQL for the additive decomposition of monthly sales, grouped by ``key_expr``."""
    return f"""
WITH totals AS (
    SELECT {key_expr} AS store_id, {sql.MONTH_START} AS month_start, sum(sales) AS total
    FROM store_history GROUP BY 1, 2),
calendar AS (
    SELECT store_id, unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))
               ::DATE AS month_start
    FROM totals GROUP BY 1),
trended AS (
    SELECT store_id, month_start, coalesce(total, 0)::BIGINT AS observed,
           if(count(*) OVER (PARTITION BY store_id) >= 24
                  AND count(*) OVER (w ROWS BETWEEN 6 PRECEDING AND 6 FOLLOWING) = 13,
              (avg(observed) OVER (w ROWS BETWEEN 6 PRECEDING AND 5 FOLLOWING)
                  + avg(observed) OVER (w ROWS BETWEEN 5 PRECEDING AND 6 FOLLOWING)) / 2,
              NULL) AS trend
    FROM calendar LEFT JOIN totals USING (store_id, month_start)
    WINDOW w AS (PARTITION BY store_id ORDER BY month_start)),
seasons AS (
    SELECT store_id, month(month_start) AS month_no,
           avg(observed - trend) - avg(avg(observed - trend)) OVER (PARTITION BY store_id)
               AS seasonal
    FROM trended GROUP BY 1, 2)
SELECT t.*, seasonal, observed - trend - seasonal AS residual
FROM trended t JOIN seasons s ON s.store_id = t.store_id AND month_no = month(month_start)"""


def seasonal_decompose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose chain-wide monthly sales into additive trend, seasonal and residual components."""
    return periods.seasonal_decompose(read_history(spark, data_dir))


SEASONAL_DECOMPOSE_SQL = f"SELECT * EXCLUDE (store_id) FROM ({_decomposition_sql('0')})"


def store_seasonal_decompose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose per-store monthly sales into additive trend, seasonal and residual components."""
    return periods.seasonal_decompose(read_history(spark, data_dir), ["store_id"])


STORE_SEASONAL_DECOMPOSE_SQL = _decomposition_sql("store_id")


def growth_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's day-over-day sales change and growth rate."""
    return series.growth_rate(read_history(spark, data_dir))


GROWTH_RATE_SQL = f"""
SELECT *, lag(sale_date) OVER w AS previous_date, day_sales - lag(day_sales) OVER w AS sales_change,
       day_sales / nullif(lag(day_sales) OVER w, 0) - 1 AS growth_rate
FROM {sql.DAILY_SALES} WINDOW w AS (PARTITION BY store_id ORDER BY sale_date)"""


def store_date_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's missing date ranges, which row-based windows silently span."""
    return series.date_gaps(read_history(spark, data_dir))


STORE_DATE_GAPS_SQL = """
SELECT store_id, sale_date + 1 AS gap_start,
       lead(sale_date) OVER (PARTITION BY store_id ORDER BY sale_date) - 1 AS gap_end,
       (gap_end - sale_date)::INT AS missing_days
FROM store_history QUALIFY gap_end >= gap_start"""


def lagged_sales_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales lag and trailing mean features per store-day, without look-ahead leakage."""
    return series.lagged_features(read_history(spark, data_dir))


_LAGS_SQL = ", ".join(
    f"""(SELECT day_sales FROM days WHERE store_id = d.store_id AND sale_date = d.sale_date - {lag})
            AS lag_{lag}"""
    for lag in (1, 7, 42, 364)
)
LAGGED_SALES_FEATURES_SQL = f"""
WITH days AS (SELECT store_id, sale_date, avg(sales) AS day_sales FROM store_history GROUP BY ALL)
SELECT *, {_LAGS_SQL},
    avg(day_sales) OVER (w RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
        AS mean_7,
    avg(day_sales) OVER (w RANGE BETWEEN INTERVAL 60 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
        AS mean_60
FROM days d WINDOW w AS (PARTITION BY store_id ORDER BY sale_date)"""


def store_baseline_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-store error metrics for a naive baseline that predicts sales from 42 days ago."""
    return series.naive_forecast_errors(read_history(spark, data_dir))


STORE_BASELINE_ERRORS_SQL = f"""
SELECT today.store_id, count(*) AS scored_days, avg((past.day_sales - today.day_sales) ** 2) AS mse,
       avg(abs(past.day_sales - today.day_sales)) AS mae, sqrt(mse) AS rmse
FROM {sql.DAILY_SALES} today JOIN {sql.DAILY_SALES} past
    ON past.store_id = today.store_id AND past.sale_date = today.sale_date - 42
GROUP BY 1"""


def sequence_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-store training examples: 60 scaled sales values, with the next as the target."""
    store_series = checkpoint(series.build_store_series(read_history(spark, data_dir)))
    return series.sliding_windows(store_series, series.fit_series_scale(store_series))


SEQUENCE_WINDOWS_SQL = f"""
WITH scaled AS (
    SELECT *, min(day_sales) OVER () AS low, max(day_sales) OVER () AS high,
           if(low = high, -1, 2 * (day_sales - low) / (high - low) - 1) AS target_value
    FROM {sql.DAILY_SALES})
SELECT store_id, sale_date,
       list(target_value) OVER (PARTITION BY store_id ORDER BY sale_date
                                ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING) AS past_values,
       target_value
FROM scaled QUALIFY len(past_values) = 60"""


def store_acf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the autocorrelation of each store's differenced sales up to lag 50."""
    return diagnostics.autocorrelation(read_history(spark, data_dir))


STORE_ACF_SQL = f"""
WITH centred AS (
    SELECT store_id, row_number() OVER (store ORDER BY sale_date) AS i,
           sales_change - avg(sales_change) OVER store AS x
    FROM ({GROWTH_RATE_SQL}) WHERE sales_change IS NOT NULL
    WINDOW store AS (PARTITION BY store_id)
    QUALIFY min(sales_change) OVER store < max(sales_change) OVER store),
products AS (
    SELECT a.store_id, lag_no, sum(a.x * b.x) AS product
    FROM (SELECT *, unnest(range(51))::INT AS lag_no FROM centred) a
    JOIN centred b ON b.store_id = a.store_id AND b.i = a.i + lag_no GROUP BY 1, 2)
SELECT store_id, lag_no,
       product / first(product) OVER (PARTITION BY store_id ORDER BY lag_no) AS acf
FROM products"""


def store_pacf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partial autocorrelation of each store's differenced sales up to lag 50."""
    return diagnostics.partial_autocorrelation(read_history(spark, data_dir))


def store_stationarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each store's sales for stationarity using augmented Dickey-Fuller with seven lags."""
    return diagnostics.stationarity(read_history(spark, data_dir))


def store_stationarity_pvalue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the augmented Dickey-Fuller p-value of each store's sales, selecting lags by AIC."""
    return diagnostics.stationarity_with_p_value(read_history(spark, data_dir))
