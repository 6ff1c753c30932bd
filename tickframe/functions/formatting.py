"""printf-style report fields as JVM column expressions.

``format_string`` uses Java's formatter, which rounds ``%.2f`` half up from
the shortest decimal form of a double (0.125 -> 0.13, 1.005 -> 1.01) and
pads on the left without ever cutting. Nulls are printed as ``NaN``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fixed(value: Column, width: int | None = None, decimals: int = 2) -> Column:
    """``%{width}.{decimals}f``; null and NaN print as NaN, infinities as Infinity."""
    spec = f"%{width or ''}.{decimals}f"
    return F.format_string(spec, F.coalesce(value.cast("double"), F.lit(float("nan"))))


def integer(value: Column, width: int) -> Column:
    """``%{width}d``; a null prints as NaN padded to the width."""
    return F.when(value.isNull(), F.lpad(F.lit("NaN"), width, " ")).otherwise(
        F.format_string(f"%{width}d", value.cast("bigint")))


def text(value: Column, width: int) -> Column:
    """``%{width}s``: pad on the left, never cut."""
    return F.format_string(f"%{width}s", value)


def tab_join(*parts: Column) -> Column:
    return F.concat_ws("\t", *parts)


def plain_number(value: Column) -> Column:
    """A double in plain notation: the shortest decimal that reads back as the
    same double, never an exponent, at least one digit after the point.

    Spark prints large and small doubles with an exponent; the decimal point
    of their digits is shifted by it. Infinities and NaN print as they are.
    """
    shown = value.cast("double").cast("string")
    pattern = r"^(-?)(\d)\.(\d+)E(-?\d+)\z"
    sign, whole, rest = (F.regexp_extract(shown, pattern, i) for i in (1, 2, 3))
    digits = F.concat(whole, F.regexp_replace(rest, r"^0\z", ""))
    point = F.regexp_extract(shown, pattern, 4).cast("int") + 1
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits)
    large = F.when(F.length(digits) > point, F.concat(F.left(digits, point), F.lit("."), F.substring(digits, point + 1, F.length(digits)))).otherwise(
        F.concat(F.rpad(digits, point, "0"), F.lit(".0")))
    return F.when(shown.rlike(pattern), F.concat(sign, F.when(point <= 0, small).otherwise(large))).otherwise(shown)
