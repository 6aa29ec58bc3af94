import numpy as np
import pytest

from storecast.operators import quantiles
from storecast.operators.frames import literal_table

FRACTIONS = (0, 0.1, 0.25, 0.5, 0.75, 1)


@pytest.fixture(scope="module")
def distributions():
    rng = np.random.default_rng(5)
    return [
        np.array([42.0]),
        np.array([1.0, 2.0]),
        np.full(500, -7.5),
        rng.normal(0, 1, 20_001),
        rng.uniform(63, 65, 2000),
        rng.uniform(-9000, 9000, 50_000),
        rng.integers(0, 5, 1000).astype(float),
        np.append(np.zeros(3000), rng.lognormal(8, 1, 6000).round()),
        np.array([-0.0, 0.0, 5e-324, -5e-324, 1e308, -1e308]),
        2.0 ** rng.uniform(-1000, 1000, 3000),
        1e15 + rng.permutation(30_000),
        # Adjacent doubles in nested ranges, so every pass still has a bucket to refine.
        1 + np.concatenate([np.arange(3000), 2.0 ** np.arange(12, 45)]) * 2.0**-52,
    ]


@pytest.fixture
def passes(monkeypatch):
    """Return a list that records one entry per pass over the data."""
    calls, original_tally = [], quantiles._tally
    monkeypatch.setattr(
        quantiles, "_tally", lambda *args: calls.append(1) or original_tally(*args)
    )
    return calls


def test_typical_sales_values_need_single_pass(spark, passes):
    quartiles = quantiles.column_quantiles(spark.range(-1000, 20_000), ["id"])["id"]
    assert [quartile.value for quartile in quartiles] == [4249.75, 9499.5, 14749.25]
    assert len(passes) == 1


def test_group_quantiles_match_numpy_within_five_passes(spark, passes, distributions):
    rows = [
        (group, value) for group, values in enumerate(distributions) for value in values
    ]
    df = literal_table(spark, rows, "group int, value double")
    result = quantiles.group_quantiles(df, len(distributions), FRACTIONS)

    assert 2 < len(passes) <= 5
    for group, values in enumerate(distributions):
        for fraction, quantile in zip(FRACTIONS, result[group], strict=True):
            assert quantile.below == np.quantile(values, fraction, method="lower")
            assert quantile.above == np.quantile(values, fraction, method="higher")
            assert quantile.value == pytest.approx(
                np.quantile(values, fraction), rel=1e-12
            )


def test_quantiles_ignore_null_and_nan_but_include_infinity(spark):
    values = [1.0, None, float("nan"), 3.0, float("inf"), float("-inf"), 2.0]
    df = literal_table(
        spark, [(value, None) for value in values], "x double, nothing int"
    )
    result = quantiles.column_quantiles(df, ["x", "nothing"])
    assert [quantile.value for quantile in result["x"]] == [1.0, 2.0, 3.0]
    assert result["nothing"] == []
