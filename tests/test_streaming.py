import datetime as dt


from tickframe.operators.bars import latest_bars
from tickframe.operators.stats import summary_stats
from tickframe.streaming import bar_streams, market_days, quote_stream
from tickframe.sources.quote_files import load_quote_lines

T = dt.datetime(2026, 1, 5, 18, 0, 0)
BAR_SCHEMA = ("sym string, market_code string, trade_date date, open double, high double, low double, "
              "close double, volume bigint, adj_close double, feed string, received_at timestamp")


def bar(sym, day, close, received, feed="f1", market="M"):
    return (sym, market, day, close, close, close, close, 100, close, feed, received)


def deliveries():
    d0 = dt.date(2026, 1, 5)
    return [
        [bar("A", d0, 1.0, T), bar("B", d0, 2.0, T)],
        [bar("A", d0, 1.5, T + dt.timedelta(hours=1)), bar("A", d0 + dt.timedelta(days=1), 3.0, T + dt.timedelta(days=1))],
        [bar("B", d0, 9.0, T + dt.timedelta(days=7)), bar("C", d0 + dt.timedelta(days=9), 4.0, T + dt.timedelta(days=9))],
    ]


def land(spark, landing, batch):
    spark.createDataFrame(batch, BAR_SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def run_all(queries):
    for q in queries:
        q.awaitTermination()


def test_summary_and_latest_streams_match_batch_after_restart(spark, scratch):
    landing = f"{scratch}/landing"
    all_rows = [row for batch in deliveries() for row in batch]
    for i, batch in enumerate(deliveries()):
        land(spark, landing, batch)
        run_all([bar_streams.start_summary(spark, landing, f"{scratch}/s", f"{scratch}/cs"),
                 bar_streams.start_latest_bars(spark, landing, f"{scratch}/b", f"{scratch}/cb")])
    # A restart without new deliveries changes nothing.
    run_all([bar_streams.start_summary(spark, landing, f"{scratch}/s", f"{scratch}/cs")])
    batch_df = spark.createDataFrame(all_rows, BAR_SCHEMA)
    expect = sorted(map(tuple, summary_stats(batch_df).collect()))
    got = sorted(map(tuple, bar_streams.current_summary(spark, f"{scratch}/s").select(
        "sym", *bar_streams.SUMMARY_COLUMNS).collect()))
    assert got == expect
    assert sorted(map(tuple, bar_streams.current_bars(spark, f"{scratch}/b").collect())) == sorted(
        map(tuple, latest_bars(batch_df).collect()))


def test_market_day_counts_set_late_rows_aside(spark, scratch):
    landing = f"{scratch}/landing"
    for batch in deliveries():
        land(spark, landing, batch)
        run_all([market_days.start(spark, landing, f"{scratch}/out")])
    got = {(r["market_code"], r["trade_date"]): (r["n_bars"], r["n_symbols"], r["n_late"])
           for r in market_days.market_day_counts(spark, f"{scratch}/out").collect()}
    d0 = dt.date(2026, 1, 5)
    assert got[("M", d0)] == (3, 2, 1)
    assert got[("M", d0 + dt.timedelta(days=1))] == (1, 1, 0)
    assert got[("M", d0 + dt.timedelta(days=9))] == (1, 1, 0)
    closed = {r["trade_date"] for r in market_days.closed_days(spark, f"{scratch}/out").collect()}
    assert closed == {d0, d0 + dt.timedelta(days=1)}
    assert [r["sym"] for r in market_days.late_bars(spark, f"{scratch}/out").collect()] == ["B"]


def test_quote_stream_loads_each_file_once(spark, scratch):
    # Made-up quote files: two files in the first delivery, one in the second.
    files = [
        [("x/2026-11-02/a.csv", 1, "Sym,Date,Open,High,Low,Close,Volume,Adjusted"),
         ("x/2026-11-02/a.csv", 2, "A,2026-11-02,1,1,1,1.5,10,1"),
         ("x/2026-11-02/b.csv", 1, "Sym,Close,Volume,Date,Open,High,Low,Adjusted"),
         ("x/2026-11-02/b.csv", 2, "B,2.5,20,2026-11-02,1,1,1,1")],
        [("x/2026-11-03/c.csv", 1, "C,2026-11-03,1,1,1,1.5,10,1")],
    ]
    landing = f"{scratch}/landing"
    schema = "file_name string, line_no int, line string"
    for batch in files:
        spark.createDataFrame(batch, schema).coalesce(1).write.mode("append").parquet(landing)
        quote_stream.start(spark, landing, f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    quote_stream.start(spark, landing, f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    got = sorted(map(tuple, quote_stream.loaded_bars(spark, f"{scratch}/out").collect()))
    every = spark.createDataFrame([r for b in files for r in b], schema)
    assert got == sorted(map(tuple, load_quote_lines(every).collect()))
    assert quote_stream.quarantined_lines(spark, f"{scratch}/out").select("reason").first()["reason"] == "no_header"
