import datetime as dt
import hashlib
import os

from tickframe.plans import index_ingest
from tickframe.sources.downloads import current_bodies, download, download_bodies


def test_download_then_ingest(spark, scratch):
    # Made-up index histories served from local files; one URL points nowhere, two are malformed.
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    with open(os.path.join(src, "aa.csv"), "w") as f:
        f.write("Date,Open,High,Low,Close,Volume,Adj Close\n2025-12-31,1,2,0.5,1.5,100,1.5\n"
                "2025-12-30,1,2,0.5,1.25,90,1.25\n")
    with open(os.path.join(src, "bb.csv"), "w") as f:
        f.write("2025-12-31,3,4,2.5,3.5,300.0,3.5\r\n")
    manifest = spark.createDataFrame(
        [("^AA", f"file://{src}/aa.csv"), ("^BB", f"file://{src}/bb.csv"), ("^CC", f"file://{src}/missing.csv"),
         ("^DD", None), ("^FF", "no address"), ("^GG", "http://[::1/gg.csv")], "index_sym string, url string")
    log, lines = download(manifest, os.path.join(scratch, "dl"), tasks=2)
    status = {r["index_sym"]: r["status"] for r in log.collect()}
    assert status == {"^AA": 200, "^BB": 200, "^CC": None, "^FF": None, "^GG": None}
    assert lines.count() == 4
    rows = index_ingest.ingest(spark, log, lines, os.path.join(scratch, "ingest"))
    got = sorted((r["index_sym"], r["report_date"], r["close"], r["volume"]) for r in rows.collect())
    assert got == [("^AA", "2025-12-30", 1.25, 90.0), ("^AA", "2025-12-31", 1.5, 100.0),
                   ("^BB", "2025-12-31", 3.5, 300.0)]


def test_download_and_ingest_registers_tables(spark, scratch):
    # Made-up index history served from a local file.
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    with open(os.path.join(src, "ee.csv"), "w") as f:
        f.write("2025-12-31,3,4,2.5,3.5,300,3.5\n2025-12-30,3,4,2.5,3.25,200,3.25\n")
    manifest = spark.createDataFrame([("^EE", f"file://{src}/ee.csv")], "index_sym string, url string")
    instruments = spark.createDataFrame([("^EE", "EE")], "sym string, ticker string")
    root = os.path.join(scratch, "store")
    rows = index_ingest.download_and_ingest(spark, manifest, root, instruments, "tf_test_download")
    assert rows.count() == 2
    assert spark.table("tf_test_download.IDX_EE").count() == 2
    # A second run whose download fails keeps the stored rows.
    broken = spark.createDataFrame([("^EE", f"file://{src}/gone.csv")], "index_sym string, url string")
    again = index_ingest.download_and_ingest(spark, broken, root, instruments, "tf_test_download")
    assert again.count() == 2


def test_bodies_are_kept_whole_and_failures_leave_them_in_place(spark, scratch):
    # Made-up bodies; the newest successful download of ^AA comes in the first run.
    body = b"Date,Open\r\n2025-12-31,1\r\n\n"
    with open(os.path.join(scratch, "aa.csv"), "wb") as f:
        f.write(body)
    day = dt.datetime(2026, 1, 1)
    schema = "fetch_id bigint, index_sym string, requested_at timestamp, url string"
    runs = [[(2, "^AA", day + dt.timedelta(days=1), f"file://{scratch}/aa.csv"), (4, "^BB", day, "no address")],
            [(1, "^AA", day, "data:,old"), (3, "^AA", day + dt.timedelta(days=2), f"file://{scratch}/gone.csv"),
             (5, "^CC", day, "data:,"), (6, "^DD", day, None)]]
    report = {}
    for run in runs:
        found = download_bodies(spark.createDataFrame(run, schema), f"{scratch}/bodies").collect()
        report |= {r["fetch_id"]: (r["ok"], r["n_bytes"], r["md5"], bool(r["error"])) for r in found}
    failed = (False, None, None, True)
    assert report == {1: (True, 3, hashlib.md5(b"old").hexdigest(), False),
                      2: (True, len(body), hashlib.md5(body).hexdigest(), False), 3: failed, 4: failed,
                      5: (True, 0, hashlib.md5(b"").hexdigest(), False), 6: failed}
    assert {r["index_sym"]: bytes(r["body"]) for r in current_bodies(spark, f"{scratch}/bodies").collect()} == {
        "^AA": body, "^CC": b""}
