import datetime as dt

from tickframe.sources import quote_files

# Made-up delivery lines for the tests: headers in different orders, a header
# repeated mid-file, a file without a header, carriage returns, blank lines
# and bad values.
LINES = [
    ("in/2026-11-02/a.csv", 1, "Sym,Date,Open,High,Low,Close,Volume,Adjusted"),
    ("in/2026-11-02/a.csv", 2, "AAA.X,2026-11-02,1.0,2.0,0.5,1.5,100,1.5"),
    ("in/2026-11-02/a.csv", 3, "Sym,Date,Open,High,Low,Close,Volume,Adjusted"),
    ("in/2026-11-02/a.csv", 4, "BBB.X,2026-11-02,N/A,2.0,0.5,1.25,200,-"),
    ("in/2026-11-02/a.csv", 5, ""),
    ("in/2026-11-02/a.csv", 6, "   "),
    ("in/2026-11-02/a.csv", 7, "CCC.X,2026-11-02,1.0,2.0,0.5,1.5,1234.0,1.5"),
    ("in/2026-11-02/a.csv", 8, "DDD.X,2026/11/02,1.0,2.0,0.5,1.5,100,1.5"),
    ("in/2026-11-02/a.csv", 9, "EEE.X,2026-11-02,1.0,2.0,0.5,null,100,1.5"),
    ("in/2026-11-02/a.csv", 10, "FFF.X,2026-11-02,1.0"),
    ("in/2026-11-03/b.csv", 1, "Sym,Volume,Close,Date,Adjusted,Open,Low,High\r"),
    ("in/2026-11-03/b.csv", 2, "AAA.X,300,2.5,2026-11-03,2.5,2.0,1.9,2.6\r"),
    ("in/2026-11-03/b.csv", 3, "sym,Volume,Close,Date,Adjusted,Open,Low,High\r"),
    ("in/2026-11-04/c.csv", 1, "ZZZ.X,2026-11-04,1.0,2.0,0.5,1.5,100,1.5"),
    ("in/2026-11-04/c.csv", 2, "Sym,Date,Open,High,Low,Close,Volume,Adjusted"),
    ("in/2026-11-04/c.csv", 3, "YYY.X,2026-11-04,1.0,2.0,0.5,1.5,-7,1.5"),
]


def lines_df(spark):
    return spark.createDataFrame(LINES, "file_name string, line_no int, line string")


def test_load_binds_by_header_and_types_values(spark):
    rows = {(r["file_name"][-5:], r["line_no"]): r for r in quote_files.load_quote_lines(lines_df(spark)).collect()}
    assert set(rows) == {("a.csv", 2), ("a.csv", 4), ("b.csv", 2), ("c.csv", 3)}
    b = rows[("b.csv", 2)]
    assert (b["sym"], b["trade_date"], b["close"], b["volume"], b["open"], b["low"], b["high"], b["adj_close"]) == (
        "AAA.X", dt.date(2026, 11, 3), 2.5, 300, 2.0, 1.9, 2.6, 2.5)
    a4 = rows[("a.csv", 4)]
    assert a4["open"] is None and a4["adj_close"] is None and a4["close"] == 1.25
    assert rows[("c.csv", 3)]["volume"] == -7


def test_quarantine_reasons_in_order(spark):
    got = {(r["file_name"][-5:], r["line_no"]): r["reason"]
           for r in quote_files.quarantine_quote_lines(lines_df(spark)).collect()}
    assert got == {("a.csv", 7): "bad_volume", ("a.csv", 8): "bad_date", ("a.csv", 9): "bad_close",
                   ("a.csv", 10): "short_line", ("b.csv", 3): "bad_date", ("c.csv", 1): "no_header"}


def test_quarantined_line_keeps_carriage_return(spark):
    rows = quote_files.quarantine_quote_lines(lines_df(spark)).where("line_no = 3 and file_name like '%b.csv'")
    assert rows.first()["line"].endswith("\r")


def test_every_line_has_exactly_one_outcome(spark):
    df = lines_df(spark)
    loaded = quote_files.load_quote_lines(df).count()
    rejected = quote_files.quarantine_quote_lines(df).count()
    headers = 4
    blank = 2
    assert loaded + rejected + headers + blank == len(LINES)


def test_drop_headers_keeps_lowercase_and_blank_lines(spark):
    kept = quote_files.drop_headers(lines_df(spark)).collect()
    assert len(kept) == len(LINES) - 4
    assert any(r["line"].startswith("sym,") for r in kept)


def test_read_quotes_is_independent_of_column_order(spark):
    rows = {r["file_name"][-5:]: r for r in quote_files.read_quotes(lines_df(spark)).where("sym = 'AAA.X'").collect()}
    assert rows["a.csv"]["close"] == "1.5" and rows["b.csv"]["close"] == "2.5"
    assert rows["b.csv"]["date"] == "2026-11-03"


def test_project_metrics_is_lenient(spark):
    rows = {r["line_no"]: r for r in quote_files.project_metrics(lines_df(spark))
            .where("file_name like '%a.csv'").collect()}
    assert rows[7]["volume"] is None and rows[8]["trade_date"] is None and rows[9]["close"] is None
    assert rows[10]["close"] is None and rows[10]["sym"] == "FFF.X"


def test_empty_input_gives_no_rows(spark):
    empty = spark.createDataFrame([], "file_name string, line_no int, line string")
    assert quote_files.load_quote_lines(empty).count() == 0


def test_raw_delivered_files_read_line_by_line(spark, scratch):
    import os

    from tickframe.plans.analysis import read_delivered_files

    folder = os.path.join(scratch, "2026-11-02")
    os.makedirs(folder)
    # Made-up delivery with a carriage return on one line and a trailing newline.
    with open(os.path.join(folder, "a.csv"), "w", newline="") as f:
        f.write("Sym,Date,Open,High,Low,Close,Volume,Adjusted\nAAA.X,2026-11-02,1,2,0.5,1.5,100,1.5\r\n\nZZ\n")
    rows = sorted((r["line_no"], r["line"]) for r in read_delivered_files(spark, scratch).collect())
    assert rows == [(1, "Sym,Date,Open,High,Low,Close,Volume,Adjusted"),
                    (2, "AAA.X,2026-11-02,1,2,0.5,1.5,100,1.5\r"), (3, ""), (4, "ZZ")]
    loaded = quote_files.load_quote_lines(read_delivered_files(spark, scratch)).collect()
    assert len(loaded) == 1 and loaded[0]["close"] == 1.5


def test_merging_the_same_files_again_changes_nothing(spark, scratch):
    from tickframe.operators.bars import stored_versions
    from tickframe.plans.quote_loads import merge_quote_files_into
    from tickframe.sources.tables import BAR_COLUMNS

    # Made-up delivered bars: one older than its file version, one newer.
    bars = spark.createDataFrame(
        [("AAA.X", "X", dt.date(2026, 11, 2), 1.0, 2.0, 0.5, 1.1, 90, 1.1, "f1", dt.datetime(2026, 11, 2, 20)),
         ("AAA.X", "X", dt.date(2026, 11, 3), 1.0, 2.0, 0.5, 1.2, 90, 1.2, "f1", dt.datetime(2026, 11, 9, 20))],
        "sym string, market_code string, trade_date date, open double, high double, low double, close double, "
        "volume bigint, adj_close double, feed string, received_at timestamp").select(*BAR_COLUMNS)
    once = merge_quote_files_into(stored_versions(bars), lines_df(spark), f"{scratch}/one")
    twice = merge_quote_files_into(once, lines_df(spark), f"{scratch}/two")
    assert sorted(map(str, twice.collect())) == sorted(map(str, once.collect()))
    found = {(r["sym"], r["trade_date"].day): (r["source"], r["close"]) for r in once.collect()}
    assert found[("AAA.X", 2)] == ("file", 1.5) and found[("AAA.X", 3)] == ("bars", 1.2)
