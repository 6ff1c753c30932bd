"""Writers: text reports, compacted and compressed text, appendable bar sets.

All writes go through Spark's DataFrame writers. A report that must be one
named file is written by one task after a shuffle (so the work before it
stays parallel) and its single part is then renamed through the Hadoop
file-system API, which works the same on local disks and shared stores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path``, and the path itself."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def write_single_text_file(lines: DataFrame, path: str, order: str = "line_no") -> str:
    """Write the ``line`` column, sorted by ``order``, as exactly one text file at ``path``.

    An existing file at ``path`` is replaced. The lines are written by one
    task into a staging folder next to the target, and the part file is
    moved into place.
    """
    spark = lines.sparkSession
    fs, target = _hadoop_fs(spark, path)
    staging = f"{path}._staging"
    (lines.repartition(1).sortWithinPartitions(order).select("line")
     .write.mode("overwrite").option("lineSep", "\n").text(staging))
    _, staging_path = _hadoop_fs(spark, staging)
    parts = [s.getPath() for s in fs.listStatus(staging_path) if s.getPath().getName().startswith("part-")]
    if fs.exists(target):
        fs.delete(target, True)
    if parts:
        fs.rename(parts[0], target)
    else:
        fs.create(target, True).close()
    fs.delete(staging_path, True)
    return path


# Lines per part of a report written as several ordered parts.
LINES_PER_PART = 2_000_000


def write_text_parts(lines: DataFrame, path: str, order: str = "line_no", parts: int | None = None) -> str:
    """Write ``line`` as a folder of ordered parts: part i holds a line_no range before part i+1.

    By default there is one part per LINES_PER_PART lines (count ``lines``
    first, so pass a cached frame).
    """
    n = parts or max(1, -(-lines.count() // LINES_PER_PART))
    (lines.repartitionByRange(n, order).sortWithinPartitions(order).select("line")
     .write.mode("overwrite").option("lineSep", "\n").text(path))
    return path


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files line by line, splitting on newline only."""
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")


# Lines per output file of a compaction: few files, none too large for one task.
LINES_PER_COMPACT_FILE = 5_000_000


def merge_files(lines: DataFrame, substring: str, path: str, files: int | None = None) -> DataFrame:
    """Put the lines of every file whose path contains ``substring`` together in a few text files.

    The empty substring selects every file. ``path/text`` gets the plain lines,
    each followed by a newline, in ``files`` files (by default one per
    LINES_PER_COMPACT_FILE selected lines); lines of one source file keep their
    order. Text can't say where a line came from, so ``path/contents`` lists
    the stored lines with their file_name and line_no; that list is returned.
    """
    spark = lines.sparkSession
    selected = lines.where(F.col("file_name").contains(substring)) if substring else lines
    selected.select("file_name", "line_no", "line").write.mode("overwrite").parquet(f"{path}/contents")
    contents = spark.read.schema("file_name STRING, line_no INT, line STRING").parquet(f"{path}/contents")
    n = files or max(1, -(-contents.count() // LINES_PER_COMPACT_FILE))
    (contents.repartitionByRange(n, "file_name", "line_no").sortWithinPartitions("file_name", "line_no").select("line")
     .write.mode("overwrite").option("lineSep", "\n").text(f"{path}/text"))
    return contents


def append_rows(rows: DataFrame, path: str, fmt: str = "parquet", encoding: str = "UTF-8") -> None:
    """Append rows to a dataset, creating it when missing; existing rows are untouched.

    ``fmt`` is any file format Spark writes (Parquet by default; ``csv``
    writes delimited text in ``encoding``).
    """
    writer = rows.write.mode("append").format(fmt)
    if fmt == "csv":
        writer = writer.option("encoding", encoding)
    writer.save(path)


def write_compressed(lines: DataFrame, path: str, codec: str = "gzip") -> DataFrame:
    """Write ``line`` as compressed text (each file named ``*.gz`` for gzip) and read it back.

    An earlier output at ``path`` is replaced. One trailing carriage return
    per line does not survive the round trip.
    """
    lines.select("line").write.mode("overwrite").option("compression", codec) \
        .option("lineSep", "\n").text(path)
    back = read_text_lines(lines.sparkSession, path)
    return back.select(F.regexp_replace("line", r"\r\z", "").alias("line"))


def store_files_by_folder(lines: DataFrame, root: str) -> str:
    """Store each source file's lines, in order, as one text file under its date folder.

    The layout is ``root/folder=<yyyy-MM-dd>/file=<escaped file name>/part-*``:
    all lines of one source file go to one task, which writes exactly one
    file for it; the full name keeps files with equal base names apart.
    """
    date = F.regexp_extract("file_name", r"(\d{4}-\d{2}-\d{2})", 1)
    (lines.select(date.alias("folder"), F.col("file_name").alias("file"), "line_no", "line")
     .repartition("file").sortWithinPartitions("folder", "file", "line_no")
     .select("folder", "file", "line")
     .write.mode("overwrite").option("lineSep", "\n").partitionBy("folder", "file").text(root))
    return root


def file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Per date folder under ``root``: number of stored files and their total bytes."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "part-*").load(root).select("path", "length"))
    folder = F.regexp_extract("path", r"folder=([^/]+)/", 1)
    return (files.groupBy(folder.alias("folder"))
            .agg(F.count(F.lit(1)).alias("n_files"), F.sum("length").cast("bigint").alias("n_bytes")))
