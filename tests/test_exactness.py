"""Exact results where sums cancel, text ends oddly or numbers are far from 1; all rows are made up."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickframe.functions import formatting, parsing
from tickframe.operators import pairs
from tickframe.sources import sinks


@pytest.mark.parametrize("outlier", [1e5, 1e9])
def test_outliers_on_other_dates_change_no_correlation(spark, outlier):
    days = [dt.date(2020, 1, 1) + dt.timedelta(i) for i in range(51)]
    x = [10 + (i * 7 % 11) / 4 for i in range(50)]
    y = [20 + (i * 5 % 13) / 8 + value for i, value in enumerate(x)]
    rows = [*zip(["A"] * 50, days, x, strict=False), ("A", days[50], outlier), *zip(["B"] * 50, days, y, strict=False),
            *zip(["C"] * 50, days, [3.7] * 50, strict=False), ("C", dt.date(1999, 1, 1), outlier)]
    found = {(row.sym1, row.sym2): row.pcc for row in pairs.correlation(spark.createDataFrame(rows, "sym string, trade_date date, close double"), "close").collect()}
    assert found["A", "B"] == pytest.approx(np.corrcoef(x, y)[0, 1], rel=1e-6)
    assert found["A", "C"] is None and found["B", "C"] is None


def test_numbers_print_plainly_and_read_back(spark):
    values = [1e20, 1.2345678901234568e-05, -2.5e-9, 0.0, 12.5, 1234567.891, 123456789012.25, 1e7, 5e-324]
    rows = spark.createDataFrame([(value,) for value in values], "v double").select("v", formatting.plain_number(F.col("v")).alias("text")).collect()
    assert all(float(row.text) == row.v and "E" not in row.text for row in rows)
    assert [row.text for row in rows[:2]] == ["100000000000000000000.0", "0.000012345678901234568"]


def test_only_one_carriage_return_is_removed(spark):
    row = spark.createDataFrame([("a\r\r", "3.5\r")], "line string, number string") \
        .select(parsing.strip_one_cr(F.col("line")), parsing.decimal_or_null(F.col("number"))).first()
    assert tuple(row) == ("a\r", None)


def test_stored_files_keep_their_line_order(spark, scratch):
    lines = spark.range(12_000).select(F.concat(F.lit("in/2026-11-0"), F.col("id") % 3 + 1, F.lit("/f.csv")).alias("file_name"),
                                       F.col("id").cast("int").alias("line_no"), F.col("id").cast("string").alias("line"))
    sinks.store_files_by_folder(lines.orderBy(F.rand(1)), scratch + "/files")
    for row in spark.read.text(scratch + "/files", wholetext=True, recursiveFileLookup=True).collect():
        numbers = [int(line) for line in row.value.split()]
        assert len(numbers) == 4000 and numbers == sorted(numbers)
