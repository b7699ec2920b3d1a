"""Column expressions used across the package.

All are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder that workbooks and exports use for a missing value.
MISSING_MARKER = "..."


def parse_double(text: Column) -> Column:
    """Text to double; empty, ``NaN``, the missing marker or junk give null.

    ``try_cast`` keeps ANSI mode from failing on junk, and ``nanvl`` turns a
    parsed NaN into null so that it cannot poison averages or maxima.
    """
    trimmed = F.trim(text)
    cleaned = F.when((trimmed == "") | (trimmed == MISSING_MARKER), None).otherwise(trimmed)
    as_double = cleaned.try_cast("double")
    return F.nanvl(as_double, F.lit(None).cast("double"))


def round_half_even(value: Column, decimals: int) -> Column:
    """Round to ``decimals`` places, ties to even, as NumPy does.

    ``rint(v * 10^n) / 10^n`` matches NumPy's ``round`` on binary doubles,
    where ``bround`` works on the decimal expansion and differs on ties.
    """
    scale = float(10 ** decimals)
    return F.rint(value * F.lit(scale)) / F.lit(scale)


def round_to_int(value: Column) -> Column:
    """Nearest integer, ties to even, as an ``int`` column."""
    return F.rint(value).cast("int")


def make_month_date(year: Column, month: Column) -> Column:
    """First day of the given month; invalid parts give null."""
    return F.when(month.between(1, 12), F.make_date(year, month, F.lit(1)))


def year_to_date(year: Column) -> Column:
    """1 January of the given year."""
    return F.make_date(year, F.lit(1), F.lit(1))


def strip_footnote(label: Column) -> Column:
    """Remove one trailing footnote marker (a digit and ``)``) and trim.

    ``'St. Xy 2)'`` becomes ``'St. Xy'``; other characters, case and
    accents are kept.
    """
    return F.trim(F.regexp_replace(label, r"\s*[0-9]\)$", ""))


def reading_value(float_reading: Column, int_reading: Column) -> Column:
    """The value of a reading: the float column, else the integer one."""
    return F.coalesce(float_reading, int_reading.cast("double"))


def decode_latin1(raw: Column) -> Column:
    """Latin-1 bytes to a string; every byte is a valid character."""
    return F.decode(raw, "ISO-8859-1")
