import math

import pytest

from examples import START, by_sym, example_bars
from tickframe.operators import pairs, stats


def approx(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return abs(a - b) <= tol * max(1.0, abs(b))


def test_median_iqr_by_position(spark):
    got = by_sym(stats.median_iqr(example_bars(spark), "close"), "median", "iqr")
    assert got == {"AAA": (14.0, 8.0), "BBB": (24.0, 7.0), "CCC": (5.0, 0.0), "DDD": (3.0, 6.0)}


def test_upper_median_of_four(spark):
    df = spark.createDataFrame([("X", START, float(v), v) for v in (1, 2, 3, 4)],
                               "sym string, trade_date date, close double, volume bigint")
    assert by_sym(stats.median_iqr(df, "close"), "median", "iqr") == {"X": (3.0, 2.0)}
    assert by_sym(stats.median_iqr(df, "volume"), "median", "iqr") == {"X": (3, 2)}


def test_mode_takes_smallest_on_tie(spark):
    got = by_sym(stats.mode(example_bars(spark), "close"), "mode", "mode_count")
    assert got == {"AAA": (12.0, 2), "BBB": (22.0, 2), "CCC": (5.0, 4), "DDD": (1.0, 1)}


@pytest.mark.parametrize("literal,expected", [
    (False, {"AAA": 32.0, "BBB": 34.333333, "CCC": 0.0, "DDD": 9.666667}),
    (True, {"AAA": 26.428571, "BBB": 28.428571, "CCC": -1.0, "DDD": 6.25}),
])
def test_variance_modes(spark, literal, expected):
    got = by_sym(stats.variance_sd(example_bars(spark), literal=literal), "var_price", "sd_price")
    for sym, var in expected.items():
        assert approx(got[sym][0], var)
    if literal:
        assert math.isnan(got["CCC"][1])


@pytest.mark.parametrize("literal,expected", [
    (False, {"AAA": 0.1125, "BBB": 1.270751, "CCC": None, "DDD": 2.703924}),
    (True, {"AAA": 2.681671, "BBB": 4.329636, "CCC": float("nan"), "DDD": 25.262667}),
])
def test_kurtosis_modes(spark, literal, expected):
    got = by_sym(stats.kurtosis(example_bars(spark), "close", literal=literal), "kurtosis")
    for sym, k in expected.items():
        assert approx(got[sym][0], k), (sym, got[sym], k)


def test_histogram_right_closed_buckets(spark):
    hist = stats.histogram(example_bars(spark), "close").collect()
    got = {}
    for r in hist:
        got.setdefault(r["sym"], {})[r["bucket"]] = r["frequency"]
    assert got["AAA"] == {1: 1, 3: 2, 5: 1, 10: 1, 13: 1, 20: 1}
    assert got["BBB"] == {1: 1, 11: 2, 13: 1, 18: 1, 19: 1, 20: 1}
    assert got["CCC"] == {1: 4}
    assert got["DDD"] == {1: 1, 3: 1, 6: 1, 20: 1}


@pytest.mark.parametrize("literal,expected", [
    (False, {("AAA", "BBB"): -0.975478, ("AAA", "CCC"): None, ("AAA", "DDD"): 0.919145,
             ("BBB", "CCC"): None, ("BBB", "DDD"): -0.957987, ("CCC", "DDD"): None}),
    (True, {("AAA", "BBB"): -1.011089, ("AAA", "CCC"): float("nan"), ("AAA", "DDD"): -0.038904,
            ("BBB", "CCC"): float("nan"), ("BBB", "DDD"): -0.159419, ("CCC", "DDD"): float("nan")}),
])
def test_correlation_modes(spark, literal, expected):
    rows = pairs.correlation(example_bars(spark), "close", literal=literal).collect()
    got = {(r["sym1"], r["sym2"]): (r["n_shared"], r["pcc"]) for r in rows}
    assert set(got) == set(expected)
    for key, pcc in expected.items():
        assert approx(got[key][1], pcc), (key, got[key], pcc)
    assert got[("AAA", "BBB")][0] == 7 and got[("AAA", "DDD")][0] == 4
