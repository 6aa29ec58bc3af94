"""Per-store time-series diagnostics for selecting model lags and checking model assumptions.

Spark builds one series per store, with its length bounded by the calendar. The linear algebra runs
in NumPy inside the task that holds the series, which avoids fifty lag columns and another shuffle.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from numpy.polynomial.polynomial import polyval
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, posexplode

from storecast.operators.series import build_store_series
from storecast.operators.series_tasks import per_series

MAX_LAG = 50
SIGNIFICANCE = 0.05
MIN_OBSERVATIONS = 20

# Asymptotic 5% critical value of the Dickey-Fuller test with a constant.
CRITICAL_VALUE = -2.86

# MacKinnon (1994) approximation for the test with a constant: the p-value is the normal CDF of a
# polynomial in the test statistic. These are the valid range, the cutoff between the two
# polynomials, and their coefficients in ascending order of power.
_STATISTIC_RANGE = (-18.83, 2.74)
_TAIL_LIMIT = -1.61
_TAIL_POLYNOMIAL = (2.1659, 1.4412, 0.038269)
_BODY_POLYNOMIAL = (1.7339, 0.93202, -0.12745, -0.010368)

# Tolerances relative to the magnitude of the series. Anything smaller is floating-point noise.
_DIFFERENCE_TOLERANCE = 1e-15
_REGRESSION_TOLERANCE = 1e-12


def _differenced_acf(values: np.ndarray, max_lag: int) -> np.ndarray | None:
    diffs = np.diff(values)
    if diffs.size == 0 or np.ptp(diffs) <= _DIFFERENCE_TOLERANCE * np.abs(values).max():
        return None
    centred = diffs - diffs.mean()
    lags = min(max_lag, centred.size - 1)
    autocovariances = np.correlate(np.pad(centred, (0, lags)), centred, "valid")
    return autocovariances / autocovariances[0]


def _durbin_levinson(acf: np.ndarray) -> np.ndarray:
    """Compute the PACF recursively as the last Yule-Walker coefficient of each order."""
    ar_coeffs = np.empty(0)
    error_variance = 1.0
    pacf = []
    for order in range(1, acf.size):
        reflection_coeff = (
            acf[order] - ar_coeffs @ acf[order - 1 : 0 : -1]
        ) / error_variance
        ar_coeffs = np.append(
            ar_coeffs - reflection_coeff * ar_coeffs[::-1], reflection_coeff
        )
        error_variance *= 1 - reflection_coeff**2
        pacf.append(reflection_coeff)
    return np.array(pacf)


def autocorrelation(history: DataFrame, max_lag: int = MAX_LAG) -> DataFrame:
    """Return the ACF of each store's first-differenced sales for lags 0 to ``max_lag``.

    Stores whose differenced series is constant or empty are omitted.
    """
    acf = per_series(lambda values: _differenced_acf(values, max_lag), "array<double>")
    return build_store_series(history).select(
        "store_id", posexplode(acf).alias("lag_no", "acf")
    )


def partial_autocorrelation(history: DataFrame, max_lag: int = MAX_LAG) -> DataFrame:
    """Return the PACF of each store's first-differenced sales for lags 1 to ``max_lag``.

    Stores are omitted unless the differenced series is non-constant and longer than
    ``2 * max_lag``.
    """

    def compute_pacf(values: np.ndarray) -> np.ndarray | None:
        acf = _differenced_acf(values, max_lag)
        return None if acf is None else _durbin_levinson(acf)

    return (
        build_store_series(history)
        .where(F.size("values") - 1 > 2 * max_lag)
        .select(
            "store_id",
            posexplode(per_series(compute_pacf, "array<double>")).alias(
                "index", "pacf"
            ),
        )
        .select("store_id", (col("index") + 1).alias("lag_no"), "pacf")
    )


def _regression_columns(values: np.ndarray, lags: int) -> tuple[np.ndarray, ...]:
    """Return the constant, lagged level, lagged differences (latest first) and the response."""
    diffs = sliding_window_view(np.diff(values), lags + 1)[:, ::-1]
    return np.ones(len(diffs)), values[lags:-1], diffs[:, 1:], diffs[:, 0]


def _qr_r_factor(
    values: np.ndarray, *columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the QR factor R and a mask of the columns linearly independent of earlier ones."""
    r_factor = np.linalg.qr(np.column_stack(columns), mode="r")
    is_independent = np.abs(
        r_factor.diagonal()
    ) > _REGRESSION_TOLERANCE * np.linalg.norm(values)
    is_independent[0] = True
    return r_factor, is_independent


def _dickey_fuller_statistic(values: np.ndarray, lags: int) -> float | None:
    """Return the t-statistic of the lagged level, or None if it cannot be estimated."""
    num_observations = values.size - lags - 1
    degrees_of_freedom = num_observations - lags - 2
    if num_observations < MIN_OBSERVATIONS or degrees_of_freedom < 1:
        return None
    constant, lagged_level, lagged_diffs, response = _regression_columns(values, lags)
    # With the lagged level as the last regressor, its t-statistic follows from R's last 2x2 block.
    r_factor, is_independent = _qr_r_factor(
        values, constant, lagged_diffs, lagged_level, response
    )
    if not is_independent.all():
        return None
    residual_std = abs(r_factor[-1, -1]) / math.sqrt(degrees_of_freedom)
    return float(np.sign(r_factor[-2, -2]) * r_factor[-2, -1] / residual_std)


def _select_lag_order(values: np.ndarray) -> int:
    """Return the lag order that minimizes AIC, up to Schwert's bound, using a common sample."""
    size = values.size
    max_lag = min(
        math.ceil(12 * (size / 100) ** 0.25), size // 2 - 2, size - 1 - MIN_OBSERVATIONS
    )
    if max_lag < 1:
        return 0
    # The models are nested, so one factorization gives the residual sum of squares of every order.
    r_factor, is_independent = _qr_r_factor(
        values, *_regression_columns(values, max_lag)
    )
    rss = np.cumsum(r_factor[::-1, -1] ** 2)[::-1][2:]
    noise_floor = (_REGRESSION_TOLERANCE * np.linalg.norm(values)) ** 2
    (orders,) = np.nonzero(
        np.logical_and.accumulate(is_independent)[1:-1] & (rss > noise_floor)
    )
    if orders.size == 0:
        return 0
    aic = (size - max_lag - 1) * np.log(rss[orders]) + 2 * orders
    return int(orders[aic.argmin()])


def dickey_fuller_p_value(statistic: float) -> float:
    """Return the approximate p-value of the statistic under the unit-root null hypothesis."""
    lower_bound, upper_bound = _STATISTIC_RANGE
    if not lower_bound <= statistic <= upper_bound:
        return float(statistic > upper_bound)
    polynomial = _TAIL_POLYNOMIAL if statistic <= _TAIL_LIMIT else _BODY_POLYNOMIAL
    return NormalDist().cdf(polyval(statistic, polynomial))


def stationarity(history: DataFrame, lags: int = 7) -> DataFrame:
    """Run the augmented Dickey-Fuller (ADF) test on each store's sales with a fixed lag order.

    ``is_stationary`` uses the 5% significance level. It is null for a series that is too short,
    degenerate or perfectly fitted.
    """
    num_observations = greatest(F.size("values") - lags - 1, lit(0)).cast("bigint")
    statistic = per_series(
        lambda values: _dickey_fuller_statistic(values, lags), "double"
    )
    return (
        build_store_series(history)
        .select(
            "store_id",
            num_observations.alias("observation_count"),
            statistic.alias("adf_statistic"),
        )
        .withColumn("is_stationary", col("adf_statistic") <= CRITICAL_VALUE)
    )


def stationarity_with_p_value(history: DataFrame) -> DataFrame:
    """Run the ADF test per store, selecting the lag order by AIC and deciding by p-value."""

    def run_adf_test(values: np.ndarray) -> tuple:
        lags = _select_lag_order(values)
        statistic = _dickey_fuller_statistic(values, lags)
        p_value = None if statistic is None else dickey_fuller_p_value(statistic)
        return lags, values.size - lags - 1, statistic, p_value

    result = per_series(
        run_adf_test,
        "lag_order int, observation_count bigint, adf_statistic double, p_value double",
    )
    return (
        build_store_series(history)
        .select("store_id", result.alias("result"))
        .select("store_id", "result.*")
        .withColumn("is_stationary", col("p_value") <= SIGNIFICANCE)
    )
