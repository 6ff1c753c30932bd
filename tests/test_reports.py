from pyspark.sql import functions as F

from examples import example_bars
from tickframe.functions.formatting import fixed, integer, plain_number, text
from tickframe.operators import pairs, reports, stats
from tickframe.plans.analysis import moments


def one(spark, expr, value, dtype="double"):
    return spark.createDataFrame([(value,)], f"x {dtype}").select(expr(F.col("x")).alias("s")).first()["s"]


def test_fixed_rounds_half_up_from_shortest_decimal(spark):
    assert one(spark, lambda c: fixed(c, 10), 0.125) == "      0.13"
    assert one(spark, lambda c: fixed(c, None), 1.005) == "1.01"
    assert one(spark, lambda c: fixed(c, 6), None) == "   NaN"
    assert one(spark, lambda c: fixed(c, 4), 123456.789) == "123456.79"
    assert one(spark, lambda c: fixed(c, None, 3), float("inf")) == "Infinity"


def test_integer_and_text_pad_without_cutting(spark):
    assert one(spark, lambda c: integer(c, 5), 42, "bigint") == "   42"
    assert one(spark, lambda c: integer(c, 3), None, "bigint") == "NaN"
    assert one(spark, lambda c: text(c, 4), "ABCDEF", "string") == "ABCDEF"
    assert one(spark, lambda c: text(c, 4), "AB", "string") == "  AB"


def test_plain_number(spark):
    assert one(spark, plain_number, 103.0) == "103.0"
    assert one(spark, plain_number, 1e7) == "10000000.0"
    assert one(spark, plain_number, 0.1 + 0.2) == "0.30000000000000004"
    assert one(spark, plain_number, None) is None


def test_summary_report_lines(spark):
    lines = reports.summary_report(moments(example_bars(spark))).orderBy("line_no").collect()
    assert lines[0]["line"] == reports.SUMMARY_HEADER
    assert [r["line_no"] for r in lines] == [1, 2, 3, 4, 5]
    assert lines[1]["line"] == "\t".join([" AAA", "    7", "     10.00", "     26.00", "     16.00",
                                          "       1000", "       2600", "    1600.00"])


def test_matrix_layout(spark):
    lines = reports.correlation_matrix_report(pairs.correlation(example_bars(spark), "close")).orderBy(
        "line_no").collect()
    assert len(lines) == 5
    assert lines[0]["line"] == "     \t  AAA\t  BBB\t  CCC\t  DDD\t"
    assert lines[1]["line"] == "  AAA\t     \t-0.975\tNaN\t0.919\t"
    assert lines[4]["line"] == "  DDD\t     \t     \t     \t     \t"


def test_histogram_report_header_has_trailing_tab(spark):
    lines = reports.histogram_report(stats.histogram(example_bars(spark), "close"),
                                     reports.PRICE_HISTOGRAM_HEADER).orderBy("line_no").collect()
    assert lines[0]["line"].endswith("Frequency\t")
    assert lines[1]["line"] == " AAA\t            1\t        1"


def test_analysis_of_empty_input_gives_headers_only(spark, scratch):
    from tickframe.plans.analysis import REPORT_ORDER, analyze_lines

    empty = spark.createDataFrame([], "file_name string, line_no int, line string")
    out = analyze_lines(empty, scratch).collect()
    assert sorted(r["report"] for r in out) == sorted(REPORT_ORDER)
    assert all(r["line_no"] == 1 for r in out)
    matrix = [r["line"] for r in out if r["report"] == reports.PRICE_PCC_FILE]
    assert matrix == ["     \t"]


def test_matrix_stores_values_as_printed(spark, monkeypatch):
    kept, store = [], reports.stored
    monkeypatch.setattr(reports, "stored", lambda df, name: kept.append(dict(df.dtypes)) or store(df, name))
    found = spark.createDataFrame([("A", "B", 0.0625), ("A", "C", None), ("B", "C", -1.0)], "sym1 string, sym2 string, pcc double")
    lines = [row.line for row in reports.correlation_matrix_report(found).orderBy("line_no").collect()]
    assert [line.split("\t")[2:4] for line in lines[1:3]] == [["0.063", "NaN"], ["     ", "-1.000"]]
    assert "double" not in kept[0].values()
