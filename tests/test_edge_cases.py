import datetime as dt

from tickframe.operators import pairs, stats

SCHEMA = "sym string, trade_date date, close double, volume bigint"
D = dt.date(2020, 1, 1)


def day(i):
    return D + dt.timedelta(days=i)


def test_short_series_kurtosis_is_null(spark):
    df = spark.createDataFrame([("T", day(i), float(i), i) for i in range(3)], SCHEMA)
    assert stats.kurtosis(df, "close").first()["kurtosis"] is None
    assert stats.kurtosis(df, "close", literal=True).first()["kurtosis"] is None


def test_disjoint_dates_give_no_pair(spark):
    df = spark.createDataFrame([("A", day(0), 1.0, 1), ("A", day(1), 2.0, 2),
                                ("B", day(5), 3.0, 3), ("B", day(6), 4.0, 4)], SCHEMA)
    assert pairs.correlation(df, "close").count() == 0
    assert pairs.align_pairs(df).count() == 0


def test_repeated_dates_multiply_pairs(spark):
    df = spark.createDataFrame([("A", day(0), 1.0, 1), ("A", day(0), 2.0, 2),
                                ("B", day(0), 3.0, 3), ("B", day(0), 5.0, 4), ("B", day(0), 4.0, 9)], SCHEMA)
    assert pairs.align_pairs(df).count() == 6
    assert pairs.correlation(df, "close").first()["n_shared"] == 6


def test_nulls_are_skipped(spark):
    df = spark.createDataFrame([("N", day(0), None, None), ("N", day(1), 2.0, 5), ("N", day(2), 4.0, None)], SCHEMA)
    s = stats.summary_stats(df).first()
    assert s["n"] == 3 and s["min_price"] == 2.0 and s["mean_price"] == 3.0 and s["max_volume"] == 5
    assert stats.median_iqr(df, "close").first()["median"] == 4.0
    assert stats.mode(df, "volume").first()["mode"] == 5


def test_symbol_case_and_blanks_are_distinct(spark):
    df = spark.createDataFrame([("AB.X", D, 1.0, 1), ("ab.x", D, 2.0, 2), ("AB.X ", D, 3.0, 3)], SCHEMA)
    assert stats.summary_stats(df).count() == 3
