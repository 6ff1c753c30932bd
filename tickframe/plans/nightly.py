"""A store of current bars that takes in each day's quote files and rewrites only the months they change.

Every run writes the months that it changed into a folder of its own, and a
month's current bars are those of its newest complete run. So the files of other
months are never touched, readers see a run as a whole or not at all, and a run
that stops half-way leaves nothing behind that counts; the next one does its
work again. Each file is taken in once, however often it is handed over. Nothing
is deleted: runs whose months were all written again are free to go.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.operators import bars as bar_ops
from tickframe.plans import catalog, quote_loads
from tickframe.session import stored, work_dir
from tickframe.sources.quote_files import folder_date
from tickframe.sources.tables import daily_bars, quote_file_lines
from tickframe.streaming.compaction import complete_folders

VERSIONS_SCHEMA = ("sym STRING, trade_date DATE, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume BIGINT, adj_close DOUBLE, "
                   "source STRING, delivered_at TIMESTAMP, feed STRING, file_name STRING, line_no INT")
REPORT_SCHEMA = "delivered_on DATE, month DATE, n_added BIGINT, n_replaced BIGINT"
KEY = ["sym", "trade_date"]


def _month(date: str = "trade_date"):
    return F.trunc(date, "month")


def _runs(spark: SparkSession, root: str) -> list[str]:
    """Names of the complete runs, oldest first."""
    return [folder.rstrip("/").rsplit("/", 1)[1] for _, folder in complete_folders(spark, f"{root}/months", "run=")]


def _month_folders(spark: SparkSession, root: str) -> dict[str, str]:
    """The folder that holds each month's current bars."""
    current = {}
    for run in _runs(spark, root):
        current |= catalog.partition_folders(spark, f"{root}/months/{run}", "month")
    return current


def _write_months(versions: DataFrame, root: str, run: str) -> None:
    """Store whole months; the run counts from the moment this ends."""
    versions.withColumn("month", _month()).hint("rebalance", "month").write.partitionBy("month").parquet(f"{root}/months/{run}")


def _new_run(number: int) -> str:
    return f"run={number}-{uuid.uuid4().hex[:12]}"


def create(spark: SparkSession, root: str, versions: DataFrame) -> None:
    """Start the store with one version of each bar, in the columns of ``bars.stored_versions``; an existing store stays."""
    if not _runs(spark, root):
        _write_months(versions, root, _new_run(0))


def read(spark: SparkSession, root: str) -> DataFrame:
    """The current version of every bar."""
    folders = list(_month_folders(spark, root).values())
    return spark.read.schema(VERSIONS_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], VERSIONS_SCHEMA)


def _logged(spark: SparkSession, root: str, log: str, schema: str) -> DataFrame:
    runs = [f"{root}/{log}/{run}" for run in _runs(spark, root)[1:]]
    return spark.read.schema(schema).option("basePath", f"{root}/{log}").parquet(*runs).drop("run") if runs else spark.createDataFrame([], schema)


def report(spark: SparkSession, root: str) -> DataFrame:
    """Per delivery day and month, the bars that the day's files added to the store or replaced there."""
    return _logged(spark, root, "reports", REPORT_SCHEMA)


def quarantined(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the files taken in that could not be loaded, with the reason."""
    return _logged(spark, root, "loads", quote_loads.CLASSIFIED_SCHEMA).where("outcome = 'quarantined'") \
        .select("file_name", "line_no", "line", "reason")


def _steps(current: DataFrame, valid: DataFrame) -> DataFrame:
    """For each bar its stored version and the best one of each delivery day, with what the day did to it.

    The days are taken in order, as if each had been a run of its own. ``change``
    is ``added``, ``replaced``, or null where the version before stays.
    """
    files = bar_ops.file_versions(valid).withColumn("delivered_on", folder_date(F.col("file_name")))
    versions = current.withColumn("delivered_on", F.lit(None).cast("date")).unionByName(files)
    best = versions.groupBy(*KEY, "delivered_on").agg(F.max(F.struct(*bar_ops.MERGE_ORDER)).alias("version"))
    before = Window.partitionBy(*KEY).orderBy(F.asc_nulls_first("delivered_on")).rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.max("version").over(before)
    change = F.when(F.col("delivered_on").isNull(), None).when(earlier.isNull(), "added").when(F.col("version") > earlier, "replaced")
    return best.withColumn("change", change)


def take_in(spark: SparkSession, root: str, lines: DataFrame) -> DataFrame:
    """Load the quote files in ``lines`` that the store hasn't seen, and return the report of all runs.

    A night's delivery and a backlog of many days go the same way: invalid
    lines are set aside, and every month that a valid one changes is written
    once.
    """
    run = _new_run(int(_runs(spark, root)[-1].removeprefix("run=").split("-")[0]) + 1)
    seen = _logged(spark, root, "files", "file_name STRING")
    new = lines.join(seen, "file_name", "left_anti")
    new.select("file_name").distinct().write.parquet(f"{root}/files/{run}")
    files = spark.read.parquet(f"{root}/files/{run}")
    if files.isEmpty():
        return report(spark, root)
    valid, _ = quote_loads.load_quote_files_to(lines.join(files, "file_name", "left_semi"), f"{root}/loads/{run}")

    # Months are few, whatever the number of bars, so their names can go through the driver.
    touched = {str(row.month) for row in valid.select(_month().alias("month")).distinct().collect()}
    folders = [folder for month, folder in _month_folders(spark, root).items() if month in touched]
    current = spark.read.schema(VERSIONS_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], VERSIONS_SCHEMA)
    steps = stored(_steps(current, valid), "bar-versions")
    steps.where("change is not null").groupBy("delivered_on", _month().alias("month")).agg(
        F.count_if(F.col("change") == "added").alias("n_added"), F.count_if(F.col("change") == "replaced").alias("n_replaced")) \
        .write.parquet(f"{root}/reports/{run}")
    changed = [row.month for row in spark.read.parquet(f"{root}/reports/{run}").select("month").distinct().collect()]
    latest = steps.where(_month().isin(changed)).groupBy(*KEY).agg(F.max("version").alias("version"))
    _write_months(latest.select(*KEY, *[F.col(f"version.{c}").alias(c) for c in current.columns if c not in KEY]), root, run)
    return report(spark, root)


def nightly_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each day's quote files changed in the stored bars, starting from the current delivered ones."""
    root = work_dir(spark, "nightly")
    create(spark, root, bar_ops.stored_versions(bar_ops.latest_bars(daily_bars(spark, data_dir))))
    return take_in(spark, root, quote_file_lines(spark, data_dir))


# -- SQL statement of the same result, for cross-checking with DuckDB. ----------

NIGHTLY_UPDATE_SQL = f"""
WITH f AS (SELECT DISTINCT sym, trade_date, CAST(regexp_extract(file_name, '\\d{{4}}-\\d{{2}}-\\d{{2}}') AS DATE) AS delivered_on
           FROM ({quote_loads.LOAD_QUOTE_FILES_SQL})),
v AS (SELECT f.*, b.sym IS NULL AND ROW_NUMBER() OVER (PARTITION BY f.sym, f.trade_date ORDER BY delivered_on) = 1 AS added
      FROM f LEFT JOIN ({quote_loads.LATEST_BARS_SQL}) b ON b.sym = f.sym AND b.trade_date = f.trade_date
      WHERE b.sym IS NULL OR CAST(b.received_at AS TIMESTAMP) < CAST(delivered_on + INTERVAL 1 DAY AS TIMESTAMP))
SELECT delivered_on, CAST(DATE_TRUNC('month', trade_date) AS DATE) AS month,
       COUNT(*) FILTER (WHERE added) AS n_added, COUNT(*) FILTER (WHERE NOT added) AS n_replaced
FROM v GROUP BY ALL
"""
