import datetime as dt

from tickframe.plans import index_ingest
from tickframe.plans.catalog import limit_rows, run_sql, scan_table, show_tables
from tickframe.sources import index_files

T0 = dt.datetime(2026, 1, 1, 12, 0, 0)

# A made-up download log: index ^AA has an old and a newer successful fetch,
# ^BB one success then a failure, ^CC only a time-out.
FETCHES = [
    (1, "^AA", "u1", T0, 200, 10),
    (2, "^AA", "u2", T0 + dt.timedelta(days=3), 200, 10),
    (3, "^BB", "u3", T0, 200, 10),
    (4, "^BB", "u4", T0 + dt.timedelta(days=3), 503, 10),
    (5, "^CC", "u5", T0, None, None),
]
BODIES = [
    (1, 1, "Date,Open,High,Low,Close,Volume,Adj Close"),
    (1, 2, "2025-12-30,1,2,0.5,1.5,100,1.5"),
    (2, 1, "2025-12-31,1,2,0.5,1.75,200.0,1.75"),
    (2, 2, "2025-12-30,1,2,0.5,1.5,100,1.5"),
    (2, 3, "Date,is,not,first"),
    (2, 4, ""),
    (3, 1, "Date,Open,High,Low,Close,Volume,Adj Close"),
    (3, 2, "2025-12-31,null,null,null,null,null,null"),
    (4, 1, "<html>503</html>"),
]


def frames(spark):
    fetches = spark.createDataFrame(
        FETCHES, "fetch_id bigint, index_sym string, url string, requested_at timestamp, status int, "
                 "content_length bigint")
    lines = spark.createDataFrame(BODIES, "fetch_id bigint, line_no int, line string")
    return fetches, lines


def test_header_dropped_only_in_first_line(spark):
    _, lines = frames(spark)
    kept = {(r["fetch_id"], r["line_no"]) for r in index_files.drop_index_header(lines).collect()}
    assert (1, 1) not in kept and (3, 1) not in kept and (2, 3) in kept and (2, 4) in kept


def test_headerless_body_unchanged(spark):
    _, lines = frames(spark)
    body = lines.where("fetch_id = 2")
    assert index_files.drop_index_header(body).count() == body.count()


def test_positional_parse(spark):
    _, lines = frames(spark)
    rows = {(r["fetch_id"], r["line_no"]): r for r in index_files.read_index(lines).collect()}
    assert rows[(2, 1)]["volume"] == 200.0 and rows[(2, 1)]["close"] == 1.75
    assert rows[(3, 2)]["close"] is None and rows[(3, 2)]["report_date"] == "2025-12-31"
    assert rows[(4, 1)]["report_date"] == "<html>503</html>" and rows[(4, 1)]["open"] is None


def test_fetch_status(spark):
    fetches, _ = frames(spark)
    got = {r["index_sym"]: r for r in index_files.fetch_status(fetches).collect()}
    assert got["^AA"]["current_ok"] and got["^AA"]["last_success_fetch_id"] == 2
    assert not got["^BB"]["current_ok"] and got["^BB"]["last_status"] == 503
    assert got["^BB"]["last_success_fetch_id"] == 3
    assert got["^CC"]["last_status"] is None and got["^CC"]["successes"] == 0
    assert got["^CC"]["last_success_at"] is None


def test_ingest_is_repeatable_and_keeps_failed_index(spark, scratch):
    fetches, lines = frames(spark)
    instruments = spark.createDataFrame([("^AA", "AA"), ("^BB", "BB")], "sym string, ticker string")
    first = index_ingest.ingest(spark, fetches, lines, scratch, instruments, "tf_test_ingest")
    rows1 = sorted(map(tuple, first.collect()), key=str)
    assert {r[0] for r in rows1} == {"^AA", "^BB"}
    assert len([r for r in rows1 if r[0] == "^AA"]) == 3
    failed = spark.read.parquet(f"{scratch}/fetch_log")
    assert {r["fetch_id"] for r in failed.collect()} == {4, 5}
    again = index_ingest.ingest(spark, fetches, lines, scratch, instruments, "tf_test_ingest")
    assert sorted(map(tuple, again.collect()), key=str) == rows1
    # A later run where ^BB is missing from the log leaves its partition in place.
    index_ingest.ingest(spark, fetches.where("index_sym = '^AA'"), lines, scratch, instruments, "tf_test_ingest")
    assert index_ingest.read_index_store(spark, f"{scratch}/store").where("index_sym = '^BB'").count() == 1
    names = sorted(r["table_name"] for r in show_tables(spark, "tf_test_ingest").collect())
    assert names == ["idx_aa", "idx_bb"]
    assert spark.table("TF_TEST_INGEST.IDX_AA").count() == 3
    assert limit_rows(spark, "IDX_AA", 2, "tf_test_ingest").count() == 2
    assert limit_rows(spark, "idx_aa", 100, "tf_test_ingest").count() == 3
    assert scan_table(spark, "IDX_BB", "tf_test_ingest").count() == 1


def test_newer_download_without_rows_empties_its_partition(spark, scratch):
    fetches, lines = frames(spark)
    index_ingest.ingest(spark, fetches, lines, scratch)
    # A made-up later download of ^AA that holds only its header, and a failed one of ^BB.
    later = spark.createDataFrame([(90, "^AA", None, dt.datetime(2030, 1, 1), 200, 5), (91, "^BB", None, dt.datetime(2030, 1, 1), 503, None)],
                                  fetches.schema)
    header = spark.createDataFrame([(90, 1, "Date,Open")], lines.schema)
    rows = index_ingest.ingest(spark, later, header, scratch)
    assert {r["index_sym"] for r in rows.collect()} == {"^BB"}


def test_run_sql_returns_last_statement(spark):
    import pytest
    out = run_sql(spark, ["CREATE OR REPLACE TEMPORARY VIEW tf_v AS SELECT 1 AS a UNION ALL SELECT 2",
                          "SELECT COUNT(*) AS n FROM tf_v"])
    assert out.first()["n"] == 2
    with pytest.raises(ValueError):
        run_sql(spark, [])


def test_manifest_urls(spark):
    inst = spark.createDataFrame([("^AA", "AA", "M1", "index"), ("^BB", "BB", "M2", "index"),
                                  ("^CC", "CC", "M9", "index"), ("S.X", "S", "M1", "stock")],
                                 "sym string, ticker string, market_code string, kind string")
    markets = spark.createDataFrame([("M1", "http://h/a", "plain"), ("M2", "http://h/b", "dated")],
                                    "market_code string, url_base string, url_style string")
    got = {r["index_sym"]: r for r in index_ingest.source_manifest(inst, markets, dt.date(2026, 12, 31)).collect()}
    assert got["^AA"]["url"] == "http://h/a?s=AA"
    assert got["^BB"]["url"] == ("http://h/b?s=%5EBB&d=11&e=31&f=2026&g=d&a=9&b=1&c=1928&ignore=.csv")
    assert got["^CC"]["url"] is None
    assert got["^AA"]["path"] == "stockindex/idx_aa/idx_aa.csv"
    assert set(got) == {"^AA", "^BB", "^CC"}


def test_read_index_folder(spark, scratch):
    import os

    from tickframe.sources.index_files import read_index_folder

    os.makedirs(os.path.join(scratch, "idx_aa"))
    # Made-up stored index file with a header and a Windows line end.
    with open(os.path.join(scratch, "idx_aa", "idx_aa.csv"), "w", newline="") as f:
        f.write("Date,Open,High,Low,Close,Volume,Adj Close\r\n2025-12-31,1,2,0.5,1.5,100.0,1.5\r\n\n")
    rows = read_index_folder(spark, scratch).collect()
    assert [(r["report_date"], r["close"], r["volume"]) for r in rows] == [("2025-12-31", 1.5, 100.0)]
