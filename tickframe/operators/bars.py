"""Delivered daily bars: current versions, validation rules and merges.

A (symbol, trade date) may be delivered several times: re-deliveries of the
same bar and later revisions. Choosing the current version is an aggregation
of one ``max`` over an ordering struct per key, so Spark keeps only the best
row per key on the map side and a key delivered very often costs no more
than one row per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.functions.parsing import ISO_DATE_PATTERN
from tickframe.sources.quote_files import folder_date
from tickframe.sources.tables import BAR_COLUMNS, QUOTE_COLUMNS

# Tie-break among deliveries with the same received_at: the greatest of these
# columns in this order, nulls lowest.
VERSION_ORDER = ["feed", "close", "volume", "open", "high", "low", "adj_close"]
# What ranks the versions of a bar in a merged table; "file" is greater than "bars", so the source itself ranks them.
MERGE_ORDER = ["delivered_at", "source", "file_name", "line_no", *VERSION_ORDER]


def _pick_max(df: DataFrame, keys: list[str], order: list[str], payload: list[str]) -> DataFrame:
    """Per key, the row that is greatest in ``order``; each column travels once, whether it ranks rows or not."""
    columns = list(dict.fromkeys([*order, *payload]))
    best = df.groupBy(*keys).agg(F.max(F.struct(*columns)).alias("_v"))
    return best.select(*keys, *[F.col("_v")[c].alias(c) for c in payload])


def latest_bars(bars: DataFrame) -> DataFrame:
    """One row per (sym, trade_date): the latest received_at wins, ties by VERSION_ORDER."""
    payload = [c for c in BAR_COLUMNS if c not in ("sym", "trade_date")]
    out = _pick_max(bars.select(*BAR_COLUMNS), ["sym", "trade_date"], ["received_at", *VERSION_ORDER], payload)
    return out.select(*BAR_COLUMNS)


def latest_closes(bars: DataFrame) -> DataFrame:
    """``sym``, ``trade_date`` and ``close`` of ``latest_bars``, without moving columns that rank below the close."""
    order = ["received_at", *VERSION_ORDER[:VERSION_ORDER.index("close") + 1]]
    return _pick_max(bars.select("sym", "trade_date", *order), ["sym", "trade_date"], order, ["close"])


def validate_bars(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """One row per (bar, broken rule); bars that break no rule give none.

    The instrument lookup is a left join on the exact symbol, so unknown
    and delisted symbols are found in one pass over the bars. A symbol that is
    listed more than once counts as delisted when its last listing is.
    """
    last = F.max(F.struct(F.col("delisted_on").isNull(), "delisted_on"))["delisted_on"]
    known = instruments.groupBy("sym").agg(last.alias("delisted_on"), F.lit(True).alias("_known"))
    rows = bars.select("sym", "trade_date", "feed", "received_at", "close", "high", "low",
                       "volume").join(known, "sym", "left")
    c, h, lo = F.col("close"), F.col("high"), F.col("low")
    rules = [
        ("null_close", c.isNull()),
        ("bad_close", c.isNotNull() & (c <= 0)),
        ("high_below_low", h.isNotNull() & lo.isNotNull() & (h < lo)),
        ("close_outside_range", h.isNotNull() & lo.isNotNull() & c.isNotNull() & (h >= lo)
         & ((c < lo) | (c > h))),
        ("negative_volume", F.col("volume") < 0),
        ("unknown_symbol", F.col("_known").isNull()),
        ("after_delisting", F.col("delisted_on").isNotNull() & (F.col("trade_date") >= F.col("delisted_on"))),
    ]
    broken = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules])
    return (rows.select("sym", "trade_date", "feed", "received_at",
                        F.explode(F.filter(broken, lambda r: r.isNotNull())).alias("rule")))


def utc_instant(day: Column, hour: int = 0, minute: int = 0, second: float = 0.0) -> Column:
    """The instant of a wall-clock time in UTC on ``day``, whatever the session time zone."""
    return F.make_timestamp(F.year(day), F.month(day), F.dayofmonth(day), F.lit(hour), F.lit(minute),
                            F.lit(second).cast("decimal(8,6)"), F.lit("UTC"))


def file_delivery_time(file_name: Column) -> Column:
    """A file row counts as delivered at the last microsecond of its folder date (UTC)."""
    return utc_instant(folder_date(file_name), 23, 59, 59.999999)


def stored_versions(bars: DataFrame) -> DataFrame:
    """Delivered bars in the layout of the merged table."""
    return bars.select(*QUOTE_COLUMNS, F.lit("bars").alias("source"), F.col("received_at").alias("delivered_at"),
                       "feed", F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("int").alias("line_no"))


def merge_versions(stored: DataFrame, file_bars: DataFrame) -> DataFrame:
    """Upsert loaded quote-file bars into stored versions: the last delivery wins.

    ``stored`` has the columns of ``stored_versions``, as has the result, so
    a merged table can be merged into again; the same files then change
    nothing. ``file_bars`` has the columns of a loaded quote file (file_name,
    line_no, and the typed quote columns). Ties on delivery time: a file row
    beats a bars row; file rows by larger file_name then line_no; bars rows
    by VERSION_ORDER.
    """
    payload = [c for c in stored.columns if c not in ("sym", "trade_date")]
    merged = _pick_max(stored.unionByName(file_versions(file_bars)), ["sym", "trade_date"], MERGE_ORDER, payload)
    return merged.select(*stored.columns)


def file_versions(file_bars: DataFrame) -> DataFrame:
    """Loaded quote-file bars in the layout of the merged table."""
    return file_bars.select(
        *QUOTE_COLUMNS, F.lit("file").alias("source"), file_delivery_time(F.col("file_name")).alias("delivered_at"),
        F.lit(None).cast("string").alias("feed"), "file_name", "line_no")


def index_quotes(index_rows: DataFrame) -> DataFrame:
    """Index rows in the canonical quote layout.

    Rows whose report_date is not a ``yyyy-MM-dd`` date are dropped; volume
    loses any fraction (toward zero); everything else is kept as it is.
    """
    text = F.col("report_date")
    trade_date = F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))
    return (index_rows.select(
        F.col("index_sym").alias("sym"), trade_date.alias("trade_date"),
        "open", "high", "low", "close",
        F.col("volume").try_cast("bigint").alias("volume"), "adj_close")
        .where(F.col("trade_date").isNotNull()))


def canonical_quotes(merged: DataFrame, index_quote_rows: DataFrame) -> DataFrame:
    """Current stock and fund bars followed by the index series, one schema."""
    return merged.select(*QUOTE_COLUMNS).unionByName(index_quote_rows.select(*QUOTE_COLUMNS))


def monthly_bars(bars: DataFrame) -> DataFrame:
    """Roll daily bars up to one bar per symbol and calendar month.

    open is the first non-null open of the month by date, close the last
    non-null close, high and low the extremes, volume the sum, n_days the
    number of daily rows. One aggregation, combined on the map side.
    """
    month = F.trunc("trade_date", "month")

    def dated(column: str) -> Column:
        return F.when(F.col(column).isNotNull(), F.col("trade_date"))

    return bars.groupBy("sym", month.alias("month")).agg(
        F.min_by("open", dated("open")).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", dated("close")).alias("close"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("n_days"))
