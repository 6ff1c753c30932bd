"""Tables kept current by streams: compaction, and index partitions replaced by newer downloads, with stops half-way."""

import datetime as dt
import os

import pytest
from pyspark.errors import StreamingQueryException

from test_streaming import BAR_SCHEMA, deliveries, land
from tickframe.operators.bars import latest_bars
from tickframe.sources import index_files
from tickframe.streaming import bar_streams, compaction, index_stream

DAY = dt.datetime(2026, 3, 2, 6)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def snapshots(root):
    folder = f"{root}/_snapshots"
    return sorted(os.listdir(folder)) if os.path.isdir(folder) else []


def test_compacting_after_any_batch_changes_nothing_for_readers(spark, scratch):
    landing, bars = f"{scratch}/landing", f"{scratch}/bars"
    seen = []
    for batch in [*deliveries(), deliveries()[0]]:
        land(spark, landing, batch)
        bar_streams.start_latest_bars(spark, landing, bars, f"{scratch}/checkpoint").awaitTermination()
        seen += batch
        expected = rows_of(latest_bars(spark.createDataFrame(seen, BAR_SCHEMA)))
        assert rows_of(bar_streams.current_bars(spark, bars)) == expected
        assert rows_of(bar_streams.compact_bars(spark, bars)) == expected
        assert rows_of(bar_streams.current_bars(spark, bars)) == expected
        kept = snapshots(bars)
        assert rows_of(bar_streams.compact_bars(spark, bars)) == expected
        assert snapshots(bars) == kept
    assert compaction.compacted_through(spark, bars) == 3


def test_unfinished_snapshots_and_batches_do_not_count(spark, scratch):
    landing, bars = f"{scratch}/landing", f"{scratch}/bars"
    for batch in deliveries():
        land(spark, landing, batch)
    bar_streams.start_latest_bars(spark, landing, bars, f"{scratch}/checkpoint").awaitTermination()
    expected = rows_of(bar_streams.current_bars(spark, bars))
    # A compaction that stopped half-way, and a batch that is still being written.
    spark.createDataFrame(deliveries()[0], BAR_SCHEMA).write.parquet(f"{bars}/_snapshots/through=2-stopped")
    os.remove(f"{bars}/_snapshots/through=2-stopped/_SUCCESS")
    os.rename(f"{bars}/batch_id=1/_SUCCESS", f"{bars}/batch_id=1/_started")
    bar_streams.compact_bars(spark, bars)
    assert compaction.compacted_through(spark, bars) == 0
    os.rename(f"{bars}/batch_id=1/_started", f"{bars}/batch_id=1/_SUCCESS")
    assert rows_of(bar_streams.current_bars(spark, bars)) == expected
    assert rows_of(bar_streams.compact_bars(spark, bars)) == expected


def test_compacting_nothing(spark, scratch):
    assert bar_streams.compact_bars(spark, f"{scratch}/bars").count() == 0


def downloads():
    """Download log and bodies; fetch 3 is the newest of A, and brings no data lines; 4 failed; 6 ties with 5."""
    log = [(1, "^A", 0, 200), (2, "^A", 1, 200), (3, "^A", 5, 200), (4, "^A", 9, 500), (5, "^B", 2, 200), (6, "^B", 2, 200), (7, "^C", 3, None)]
    fetches = [(i, sym, f"http://{sym}", DAY + dt.timedelta(days=day), status, 1) for i, sym, day, status in log]
    lines = [(i, place, f"2026-02-0{place},{i},2,1,1.5,100,1.5") for i, *_ in log for place in (2, 3, 3) if i != 3]
    return fetches, lines + [(i, 1, "Date,Open,High,Low,Close,Volume,Adj Close") for i, *_ in log]


@pytest.mark.parametrize("order", [[[0, 1, 2, 3, 4, 5, 6]], [[2, 5], [0, 3, 6], [1, 4]], [[6], [4], [1], [0], [2, 3], [5]]])
def test_index_tables_follow_the_newest_download(spark, scratch, monkeypatch, order):
    fetches, lines = downloads()
    spark.createDataFrame(lines, "fetch_id bigint, line_no int, line string").write.parquet(f"{scratch}/lines")

    def run():
        index_stream.start(spark, f"{scratch}/landing", f"{scratch}/lines", f"{scratch}/out").awaitTermination()

    write, stops = index_stream.write_batch, [1]

    def stopping(df, batch_id, root):
        if root.endswith("stored") and stops:
            stops.pop()
            raise RuntimeError("stopped after the store was written")
        write(df, batch_id, root)

    monkeypatch.setattr(index_stream, "write_batch", stopping)
    for group in order:
        spark.createDataFrame([fetches[i] for i in group], index_stream.FETCHES_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        if stops:
            with pytest.raises(StreamingQueryException):
                run()
        run()
    log = spark.createDataFrame(fetches, index_stream.FETCHES_SCHEMA)
    expected = index_files.index_rows(log, spark.read.parquet(f"{scratch}/lines"))
    stored = index_stream.index_rows(spark, f"{scratch}/out")
    assert rows_of(stored) == rows_of(expected.select(*stored.columns))
    assert {row.index_sym for row in stored.collect()} == {"^B"}
    assert rows_of(index_stream.stored_downloads(spark, f"{scratch}/out").select("index_sym", "fetch_id")) == [("^A", 3), ("^B", 6)]
    assert rows_of(index_stream.failed_downloads(spark, f"{scratch}/out")) == rows_of(index_files.failed_fetches(log))
