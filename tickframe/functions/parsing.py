"""Column expressions that parse raw delimited text into typed values.

All checks are regular expressions and ``try_`` casts evaluated inside the
JVM, so parsing stays in whole-stage code generation and a bad value gives a
null or a reason instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal text: optional sign, digits, optional point followed by digits.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# Integer text: optional minus sign and digits only.
INTEGER_PATTERN = r"^-?[0-9]+\z"
# ISO calendar date text, four-digit year.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def strip_one_cr(line: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def is_blank(line: Column) -> Column:
    """True for an empty line or one made only of blanks."""
    return F.trim(line) == F.lit("")


def fields(line: Column) -> Column:
    """Split on commas; there is no quoting, and empty fields are kept."""
    return F.split(line, ",", -1)


def first_field(line: Column) -> Column:
    return F.substring_index(line, ",", 1)


def field_at(parts: Column, position: Column) -> Column:
    """The 1-based field ``position`` of ``parts``, null when absent or 0."""
    return F.when(position > 0, F.try_element_at(parts, position))


def decimal_or_null(text: Column) -> Column:
    """A double from decimal text, else null."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.cast("double"))


def integer_or_null(text: Column) -> Column:
    """A bigint from integer text (no fraction, no exponent), else null."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def iso_date_or_null(text: Column) -> Column:
    """A date from ``yyyy-MM-dd`` text that names a real calendar day, else null."""
    return F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))
