"""The month-wise store of current bars, with files taken in by day, all at once, again, and after a stop half-way."""

import datetime as dt
import glob
import os

import pytest

from tickframe.operators import bars as bar_ops
from tickframe.plans import nightly
from tickframe.sources.quote_files import load_quote_lines
from tickframe.sources.tables import QUOTE_COLUMNS
from tickframe.streaming.batches import BARS_SCHEMA

HEADER = "Sym,Date,Open,High,Low,Close,Volume,Adjusted"


def _bar(sym, day, close, received):
    return (sym, "M", dt.date.fromisoformat(day), close, close, close, close, 10, close, "feed", dt.datetime.fromisoformat(received))


BARS = [_bar("A", "2026-10-05", 1.0, "2026-10-05T18:00:00"), _bar("A", "2026-11-02", 2.0, "2026-11-02T18:00:00"),
        _bar("B", "2026-11-03", 3.0, "2026-12-20T18:00:00"), _bar("A", "2026-09-01", 9.0, "2026-09-01T18:00:00")]
# Made-up deliveries: new bars, a correction, the same bar twice in a day, a bar that a later delivery had replaced, bad lines.
FILES = {"q/2026-11-04/a.csv": ["A,2026-11-02,1,1,1,2.5,5,1", "A,2026-11-04,1,1,1,4,5,1", "A,2026-11-04,1,1,1,4.5,5,1", "B,2026-11-03,1,1,1,8,5,1", "A,nonsense"],
         "q/2026-11-04/b.csv": ["C,2026-10-30,1,1,1,7,5,1"],
         "q/2026-11-05/a.csv": ["A,2026-11-04,1,1,1,4.5,5,1", "C,2026-12-01,1,1,1,7,5,1"],
         "q/2026-11-06/a.csv": ["B,2026-11-03,1,1,1,8,5,1"]}
REPORT = [(dt.date(2026, 11, 4), dt.date(2026, 10, 1), 1, 0), (dt.date(2026, 11, 4), dt.date(2026, 11, 1), 1, 1),
          (dt.date(2026, 11, 5), dt.date(2026, 11, 1), 0, 1), (dt.date(2026, 11, 5), dt.date(2026, 12, 1), 1, 0)]


def _lines(spark, names):
    rows = [(name, place, line) for name in names for place, line in enumerate([HEADER, *FILES[name]], 1)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def _stored_files(root):
    return set(glob.glob(f"{root}/months/**/*.parquet", recursive=True))


def _check(spark, root):
    merged = bar_ops.merge_versions(bar_ops.stored_versions(spark.createDataFrame(BARS, BARS_SCHEMA)), load_quote_lines(_lines(spark, FILES)))
    columns = [*QUOTE_COLUMNS, "source", "delivered_at"]
    assert sorted(map(repr, nightly.read(spark, root).select(columns).collect())) == sorted(map(repr, merged.select(columns).collect()))
    assert sorted(map(tuple, nightly.report(spark, root).collect())) == REPORT
    assert [row.line for row in nightly.quarantined(spark, root).collect()] == ["A,nonsense"]


@pytest.fixture()
def root(spark, scratch):
    nightly.create(spark, scratch, bar_ops.stored_versions(spark.createDataFrame(BARS, BARS_SCHEMA)))
    return scratch


def test_day_by_day_equals_all_at_once(spark, root):
    names = list(FILES)
    for night in (names[:2], names[:3], names[3:], names):
        nightly.take_in(spark, root, _lines(spark, night))
    _check(spark, root)
    nightly.create(spark, root, nightly.read(spark, root).limit(0))
    before = _stored_files(root)
    nightly.take_in(spark, root, _lines(spark, names))
    assert _stored_files(root) == before
    _check(spark, root)


def test_a_stop_loses_nothing_and_other_months_stay(spark, root, monkeypatch):
    write = nightly._write_months

    def stopping(versions, *place):
        write(versions.limit(1), *place)
        os.remove(f"{root}/months/{place[1]}/_SUCCESS")
        raise RuntimeError("stopped while the months were written")

    monkeypatch.setattr(nightly, "_write_months", stopping)
    with pytest.raises(RuntimeError):
        nightly.take_in(spark, root, _lines(spark, FILES))
    assert nightly.read(spark, root).count() == len(BARS)
    assert nightly.report(spark, root).count() == 0
    monkeypatch.setattr(nightly, "_write_months", write)
    nightly.take_in(spark, root, _lines(spark, FILES))
    _check(spark, root)
    months = {month: folder.count("run=0") for month, folder in nightly._month_folders(spark, root).items()}
    assert months == {"2026-09-01": 1, "2026-10-01": 0, "2026-11-01": 0, "2026-12-01": 0}
