"""Index history downloads: the download log and the downloaded lines.

Each download attempt of an index's daily history is a row of the fetch log
(fetch_id, index_sym, url, requested_at, status, content_length); its body is
stored as rows (fetch_id, line_no, line). Only status-200 bodies carry data.
A body is headerless seven-field CSV, optionally with a first line whose
first field is ``Date``. Fields bind by position.

All per-fetch choices (latest or earliest successful download, first line of
a body) are aggregations over small per-fetch tables joined back to the
lines, so one large body never has to sit in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.parsing import decimal_or_null, field_at, fields, first_field

INDEX_HEADER_TOKEN = "Date"
# Positional columns of an index body: the date text, then six numbers.
INDEX_COLUMNS = ["report_date", "open", "high", "low", "close", "volume", "adj_close"]
OK_STATUS = 200


def successful(fetches: DataFrame) -> DataFrame:
    return fetches.where(F.col("status") == OK_STATUS)


def failed_fetches(fetches: DataFrame) -> DataFrame:
    """Attempts that brought no data: any status but 200, or a time-out (null)."""
    return (fetches.where(~F.coalesce(F.col("status") == OK_STATUS, F.lit(False)))
            .select("fetch_id", "index_sym", "url", "requested_at", "status"))


def fetch_sources(fetches: DataFrame, lines: DataFrame) -> DataFrame:
    """The lines of every status-200 download with its index and request time."""
    ok = successful(fetches).select("fetch_id", "index_sym", "requested_at")
    return (lines.join(ok, "fetch_id")
            .select("fetch_id", "index_sym", "requested_at", "line_no", "line"))


def fetch_status(fetches: DataFrame) -> DataFrame:
    """Per index: attempts, successes, the latest attempt's status and the current download."""
    order = F.struct("requested_at", "fetch_id")
    is_ok = F.coalesce(F.col("status") == OK_STATUS, F.lit(False))
    agg = fetches.groupBy("index_sym").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.sum(is_ok.cast("bigint")).alias("successes"),
        F.max(F.struct(order.alias("o"), F.col("status"))).alias("last"),
        F.max(F.when(is_ok, order)).alias("last_ok"))
    return agg.select(
        "index_sym", "attempts", F.col("successes").cast("bigint").alias("successes"),
        F.col("last.status").cast("int").alias("last_status"),
        F.col("last_ok.fetch_id").alias("last_success_fetch_id"),
        F.col("last_ok.requested_at").alias("last_success_at"),
        F.coalesce(F.col("last.status") == OK_STATUS, F.lit(False)).alias("current_ok"))


def chosen_fetches(fetches: DataFrame, which: str = "latest") -> DataFrame:
    """One status-200 fetch per index: the latest (or earliest) by request time.

    Ties on request time go to the larger fetch_id for ``latest`` and the
    smaller for ``earliest``. Returns (index_sym, fetch_id, requested_at, n_ok).
    """
    order = F.struct("requested_at", "fetch_id")
    pick = F.max(order) if which == "latest" else F.min(order)
    agg = successful(fetches).groupBy("index_sym").agg(
        pick.alias("f"), F.count(F.lit(1)).alias("n_ok"))
    return agg.select("index_sym", F.col("f.fetch_id").alias("fetch_id"),
                      F.col("f.requested_at").alias("requested_at"), "n_ok")


def drop_index_header(lines: DataFrame) -> DataFrame:
    """Remove each body's first line when its first field is exactly ``Date``."""
    first = lines.groupBy("fetch_id").agg(F.min("line_no").alias("_first"))
    is_header = ((F.col("line_no") == F.col("_first"))
                 & (first_field(F.col("line")) == F.lit(INDEX_HEADER_TOKEN)))
    return (lines.join(first, "fetch_id")
            .where(~is_header)
            .select(*lines.columns))


def parse_index_fields(line: str = "line") -> list:
    """Positional index columns from a line: the date as text, six doubles."""
    parts = fields(F.col(line))
    cols = [F.element_at(parts, 1).alias("report_date")]
    for i, name in enumerate(INDEX_COLUMNS[1:], start=2):
        cols.append(decimal_or_null(field_at(parts, F.lit(i))).alias(name))
    return cols


def read_index(lines: DataFrame) -> DataFrame:
    """Typed index rows of every non-empty, non-header line, whatever the fetch status."""
    keep = (F.col("line") != F.lit("")) & (first_field(F.col("line")) != F.lit(INDEX_HEADER_TOKEN))
    return lines.where(keep).select("fetch_id", "line_no", *parse_index_fields())


def index_rows(fetches: DataFrame, lines: DataFrame, which: str = "latest") -> DataFrame:
    """Typed rows of each index's chosen status-200 download.

    The body's header line, if any, and empty lines are dropped; repeated
    dates are kept. Returns index_sym plus the positional index columns.
    """
    chosen = chosen_fetches(fetches, which).select("index_sym", "fetch_id")
    body = drop_index_header(lines.join(chosen, "fetch_id"))
    return (body.where(F.col("line") != F.lit(""))
            .select("index_sym", *parse_index_fields()))


def index_revisions(fetches: DataFrame, lines: DataFrame) -> DataFrame:
    """Dates that each successful download added, removed or changed against the index's previous one.

    Of several lines with one date in a download, the last counts. Numbers
    are compared as numbers, and null equals null.
    """
    order = Window.partitionBy("index_sym").orderBy("requested_at", "fetch_id")
    steps = (successful(fetches).select("index_sym", "fetch_id", "requested_at").distinct()
             .withColumn("previous_fetch_id", F.lag("fetch_id").over(order))
             .where(F.col("previous_fetch_id").isNotNull()).drop("requested_at"))
    values = F.struct(*INDEX_COLUMNS[1:])
    history = (drop_index_header(lines).where(F.col("line") != F.lit(""))
               .select("fetch_id", "line_no", *parse_index_fields())
               .groupBy("fetch_id", "report_date").agg(F.max(F.struct("line_no", values.alias("v")))["v"].alias("v")))
    new = history.join(steps.select("fetch_id"), "fetch_id").withColumnRenamed("v", "new")
    old = (history.withColumnsRenamed({"fetch_id": "previous_fetch_id", "v": "old"})
           .join(steps.select("fetch_id", "previous_fetch_id"), "previous_fetch_id").drop("previous_fetch_id"))
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(~F.col("old").eqNullSafe(F.col("new")), "changed"))
    return (new.join(old, ["fetch_id", "report_date"], "full").withColumn("change", change)
            .where(F.col("change").isNotNull()).join(steps, "fetch_id")
            .select("index_sym", "fetch_id", "previous_fetch_id", "report_date", "change",
                    F.col("old.close").alias("old_close"), F.col("new.close").alias("new_close")))


def read_index_folder(spark, folder: str) -> DataFrame:
    """Typed index rows from a folder of stored index CSV files (headerless or not).

    Every file under ``folder`` is read line by line; a first line whose
    first field is ``Date`` and empty lines are skipped, and fields bind by
    position as in ``read_index``. ``source`` is the file the row came from.
    """
    lines = (spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(folder)
             .select(F.col("_metadata.file_path").alias("source"), F.regexp_replace("value", r"\r\z", "").alias("line")))
    keep = (F.col("line") != F.lit("")) & (first_field(F.col("line")) != F.lit(INDEX_HEADER_TOKEN))
    return lines.where(keep).select("source", *parse_index_fields())
