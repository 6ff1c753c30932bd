"""Raw multi-symbol quote CSV deliveries: header binding, validation, typing.

A delivery is a text file whose lines are stored as rows
(file_name, line_no, line). A line whose first comma-separated field is
``Sym`` is a header, and the first header of a file fixes the position of
each column name for the whole file, so files with columns in any order load
alike. Lines are split on commas without quoting.

Binding works file by file without grouping a file's lines into one task:
the first header of every file is found by an aggregation (one small row per
file) and joined back to the data lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.functions.parsing import (
    decimal_or_null, field_at, fields, first_field, integer_or_null, is_blank,
    iso_date_or_null, strip_one_cr)

HEADER_TOKEN = "Sym"
# Header names of a quote file and the text columns they bind to.
QUOTE_HEADER = [("Sym", "sym"), ("Date", "date"), ("Open", "open"), ("High", "high"),
                ("Low", "low"), ("Close", "close"), ("Volume", "volume"), ("Adjusted", "adjusted")]
HEADER_LINE = ",".join(name for name, _ in QUOTE_HEADER)

# Reasons a data line cannot be loaded, in the order they are checked.
REASONS = ["no_header", "short_line", "bad_date", "bad_close", "bad_volume"]

TYPED_COLUMNS = ["file_name", "line_no", "sym", "trade_date", "open", "high", "low", "close",
                 "volume", "adj_close"]


def drop_headers(lines: DataFrame, token: str = HEADER_TOKEN) -> DataFrame:
    """Drop every line whose first field is exactly ``token``, wherever it is."""
    return lines.where(~first_field(F.col("line")).eqNullSafe(F.lit(token)))


def _prepared(lines: DataFrame) -> DataFrame:
    text = strip_one_cr(F.col("line"))
    kind = (F.when(is_blank(text), F.lit("blank"))
            .when(first_field(text) == F.lit(HEADER_TOKEN), F.lit("header"))
            .otherwise(F.lit("data")))
    return lines.select("file_name", "line_no", "line", text.alias("text"), kind.alias("kind"))


def file_headers(lines: DataFrame) -> DataFrame:
    """(file_name, header_line_no, header_fields): each file's first header."""
    prepared = _prepared(lines)
    first = (prepared.where(F.col("kind") == "header")
             .groupBy("file_name")
             .agg(F.min(F.struct("line_no", "text")).alias("h")))
    return first.select("file_name", F.col("h.line_no").alias("header_line_no"),
                        fields(F.col("h.text")).alias("header_fields"))


def bound_lines(lines: DataFrame) -> DataFrame:
    """Every data line with its fields and its file's header, if any came before.

    Blank lines and header lines are left out. ``has_header`` is false for a
    line with no header earlier in its file.
    """
    prepared = _prepared(lines)
    data = prepared.where(F.col("kind") == "data")
    joined = data.join(file_headers(lines), "file_name", "left")
    has_header = F.coalesce(F.col("header_line_no") < F.col("line_no"), F.lit(False))
    parts = fields(F.col("text"))
    cols = [F.col("file_name"), F.col("line_no"), F.col("line"), has_header.alias("has_header"),
            F.size(parts).alias("n_fields"),
            F.when(has_header, F.size("header_fields")).alias("n_header")]
    for name, column in QUOTE_HEADER:
        pos = F.array_position(F.col("header_fields"), name).cast("int")
        cols.append(F.when(has_header, field_at(parts, pos)).alias(column))
    return joined.select(*cols)


def read_quotes(lines: DataFrame) -> DataFrame:
    """All data fields of every line bound by header name, as text, unchecked."""
    bound = bound_lines(lines).where("has_header")
    return bound.select("file_name", "line_no", *[c for _, c in QUOTE_HEADER])


def project_metrics(lines: DataFrame) -> DataFrame:
    """Symbol, date, close and volume cast leniently: a bad value becomes null."""
    quotes = read_quotes(lines)
    return quotes.select(
        "file_name", "line_no", "sym",
        iso_date_or_null(F.col("date")).alias("trade_date"),
        decimal_or_null(F.col("close")).alias("close"),
        integer_or_null(F.col("volume")).alias("volume"))


def _reason(trade_date: Column, close: Column, volume: Column) -> Column:
    return (F.when(~F.col("has_header"), F.lit("no_header"))
            .when(F.col("n_fields") < F.col("n_header"), F.lit("short_line"))
            .when(trade_date.isNull(), F.lit("bad_date"))
            .when(close.isNull(), F.lit("bad_close"))
            .when(volume.isNull(), F.lit("bad_volume")))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every data line, typed, with the first reason it cannot be loaded (or null).

    Close and Volume must be valid (a decimal and an integer); Open, High,
    Low and Adjusted that are not decimals become null; the symbol is kept
    exactly as written.
    """
    bound = bound_lines(lines)
    trade_date = iso_date_or_null(F.col("date"))
    close = decimal_or_null(F.col("close"))
    volume = integer_or_null(F.col("volume"))
    return bound.select(
        "file_name", "line_no", "line", "sym",
        trade_date.alias("trade_date"),
        decimal_or_null(F.col("open")).alias("open"),
        decimal_or_null(F.col("high")).alias("high"),
        decimal_or_null(F.col("low")).alias("low"),
        close.alias("close"),
        volume.alias("volume"),
        decimal_or_null(F.col("adjusted")).alias("adj_close"),
        _reason(trade_date, close, volume).alias("reason"))


def valid_bars(classified: DataFrame) -> DataFrame:
    """The loadable lines of ``classify_lines`` as typed daily bars."""
    return classified.where(F.col("reason").isNull()).select(*TYPED_COLUMNS)


def quarantined(classified: DataFrame) -> DataFrame:
    """The lines of ``classify_lines`` that cannot be loaded, with their reason."""
    return classified.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def load_quote_lines(lines: DataFrame) -> DataFrame:
    """Valid typed bars from raw quote-file lines (invalid lines left out)."""
    return valid_bars(classify_lines(lines))


def quarantine_quote_lines(lines: DataFrame) -> DataFrame:
    """Quote-file lines that cannot be loaded, each with the first failing rule."""
    return quarantined(classify_lines(lines))


def folder_date(file_name: Column) -> Column:
    """The delivery date of a file: the ``yyyy-MM-dd`` folder in its path."""
    return F.to_date(F.regexp_extract(file_name, r"(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")
