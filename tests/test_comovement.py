"""Correlation windows, links, groups and betas against brute force, on prices made up for the tests."""

import calendar
import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickframe.operators import pairs

BARS = "sym string, trade_date date, close double"
DAY = dt.date(2020, 11, 20)


def _pearson(x, y):
    x, y = np.array(x), np.array(y)
    if np.ptp(x) == 0 or np.ptp(y) == 0:
        return None
    x, y = x - x.mean(), y - y.mean()
    return float((x * y).sum() / np.sqrt((x * x).sum() * (y * y).sum()))


def _bars(seed: int):
    """Levels far from the mean for months at a time, repeated dates, gaps, and a symbol that never moves."""
    draw = random.Random(seed)
    rows = []
    for sym in ("a", "B", "b ", "é", "still"):
        for place in range(0, 700, 3):
            if draw.random() < 0.7:
                level = 1e5 if 200 < place < 600 else 1.0
                price = 7.5 if sym == "still" else level + place * 1e-4 + draw.random() * 1e-3
                rows += [(sym, DAY + dt.timedelta(days=place), price + extra) for extra in ([0.0, 0.01] if sym == "a" and place % 5 == 0 else [0.0])]
    return rows


def test_series_travel_whole_and_usual_dates_are_not_copied(spark, monkeypatch):
    copied, replicate = [], pairs._replicate_to_block_pairs

    def watched(df, blocks):
        copied.append((df.count(), blocks))
        return replicate(df, blocks)

    monkeypatch.setattr(pairs, "_replicate_to_block_pairs", watched)
    rows = [(f"s{i:03}", DAY + dt.timedelta(days=day), float(i * day % 7)) for i in range(300) for day in range(3)]
    df = spark.createDataFrame(rows, BARS)
    assert pairs.align_pairs(df).count() == 3 * 300 * 299 // 2
    assert copied.pop() == (900, 1)
    assert pairs.correlation(df, "close").where("n_shared = 3").count() == 300 * 299 // 2
    assert copied.pop()[0] == 300


def test_blocks_do_not_change_correlations(spark):
    df = spark.createDataFrame(_bars(5), BARS)
    whole = sorted(pairs.pair_sums(df, "close", blocks=1).collect())
    assert {row.sym2: row.n_dates for row in whole if row.sym1 == "a"} == {
        sym: len({row[1] for row in _bars(5) if row[0] == "a"} & {row[1] for row in _bars(5) if row[0] == sym}) for sym in ("b ", "still", "é")}
    for one, other in zip(whole, sorted(pairs.pair_sums(df, "close", blocks=3).collect()), strict=True):
        assert one[:4] == other[:4] and one.pcc == (None if other.pcc is None else pytest.approx(other.pcc, abs=1e-9))


def test_series_travel_packed(spark, monkeypatch):
    sizes, replicate = [], pairs._replicate_to_block_pairs

    def watched(df, blocks):
        packed = [F.length(field.name) for field in df.schema.fields if field.dataType.typeName() == "binary"]
        sizes.append(df.agg(F.sum(sum(packed, F.lit(0)))).first()[0])
        return replicate(df, blocks)

    monkeypatch.setattr(pairs, "_replicate_to_block_pairs", watched)
    rows = [(f"s{i}", DAY + dt.timedelta(days=day), (i * 977 + day * 7919) % 20_000 / 100) for i in range(4) for day in range(2000)]
    assert pairs.correlation(spark.createDataFrame(rows, BARS), "close").count() == 6
    assert 0 < sizes[0] < 4 * len(rows)


@pytest.mark.parametrize("values", [[], [0.07, 123.45, -3.0], [1e300, 0.1 + 0.2], [np.nan, np.inf, 1.0], [2.0 ** 60, 5e-324]])
def test_packed_numbers_read_back(values):
    assert np.array_equal(pairs._unpack(pairs._pack(np.array(values, float)), len(values)), values, equal_nan=True)
