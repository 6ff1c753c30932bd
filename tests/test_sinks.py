import glob
import os

from tickframe.sources import sinks

# Made-up text lines, one with a trailing carriage return.
LINES = [("d/2026-11-02/a.csv", 1, "Sym,Date"), ("d/2026-11-02/a.csv", 2, "A,2026-11-02\r"),
         ("d/2026-11-02/b.csv", 1, "é,x"), ("d/2026-12-01/c.csv", 1, "x")]


def lines_df(spark):
    return spark.createDataFrame(LINES, "file_name string, line_no int, line string")


def test_single_text_file_replaces_earlier(spark, scratch):
    df = spark.createDataFrame([(2, "b"), (1, "a"), (3, "c")], "line_no int, line string")
    target = f"{scratch}/out.txt"
    sinks.write_single_text_file(df, target)
    sinks.write_single_text_file(df, target)
    assert os.path.isfile(target)
    assert open(target, encoding="utf-8").read() == "a\nb\nc\n"
    assert not os.path.exists(f"{target}._staging")


def test_write_compressed_uses_gz_and_strips_one_cr(spark, scratch):
    back = sinks.write_compressed(lines_df(spark), f"{scratch}/gz")
    files = [f for f in os.listdir(f"{scratch}/gz") if f.startswith("part-")]
    assert files and all(f.endswith(".gz") for f in files)
    assert sorted(r["line"] for r in back.collect()) == sorted(["Sym,Date", "A,2026-11-02", "é,x", "x"])


def test_append_twice_doubles(spark, scratch):
    df = spark.createDataFrame([(1, "x")], "a int, b string")
    sinks.append_rows(df, f"{scratch}/t")
    sinks.append_rows(df, f"{scratch}/t")
    assert spark.read.parquet(f"{scratch}/t").count() == 2


def test_merge_files_stores_plain_lines_and_lists_them(spark, scratch):
    got = sinks.merge_files(lines_df(spark), "2026-11-", f"{scratch}/m")
    assert sorted(map(tuple, got.collect())) == LINES[:3]
    parts = glob.glob(f"{scratch}/m/text/part-*")
    assert len(parts) == 1
    with open(parts[0], "rb") as file:
        assert file.read() == "Sym,Date\nA,2026-11-02\r\né,x\n".encode()
    assert sinks.merge_files(lines_df(spark), "", f"{scratch}/all", files=2).count() == 4
    assert sum(os.path.getsize(part) for part in glob.glob(f"{scratch}/all/text/part-*")) == sum(len(line.encode()) + 1 for *_, line in LINES)


def test_file_inventory_counts_bytes(spark, scratch):
    sinks.store_files_by_folder(lines_df(spark), f"{scratch}/store")
    got = {r["folder"]: (r["n_files"], r["n_bytes"]) for r in sinks.file_inventory(spark, f"{scratch}/store").collect()}
    first = len("Sym,Date") + 1 + len("A,2026-11-02\r") + 1 + len("é,x".encode()) + 1
    assert got == {"2026-11-02": (2, first), "2026-12-01": (1, 2)}


def test_append_csv_creates_then_appends(spark, scratch):
    df = spark.createDataFrame([(1, "é")], "a int, b string")
    sinks.append_rows(df, f"{scratch}/csv", fmt="csv")
    sinks.append_rows(df, f"{scratch}/csv", fmt="csv")
    assert spark.read.schema("a int, b string").csv(f"{scratch}/csv").count() == 2
