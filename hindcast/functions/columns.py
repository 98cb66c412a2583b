"""Scalar Column expressions shared by the operators.

Everything here is a native Spark expression, so it stays inside
whole-stage code generation; nothing is evaluated in Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters:
# tab, LF, VT, FF, CR, space, NEL, no-break space, ogham space mark,
# en quad .. hair space, line separator, paragraph separator,
# narrow no-break space, medium mathematical space, ideographic space.
WHITE_SPACE = (
    "\t\n\u000b\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Leading decimal number after white space: optional sign, digits with an
# optional fraction (or a bare fraction), optional exponent.
LEADING_NUMBER = rf"^[{WHITE_SPACE}]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)"

# A whole string that is one decimal number, white space allowed around it.
WHOLE_NUMBER = r"^\s*[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\s*$"

ISO_DATE_SHAPE = r"^\d{4}-\d{2}-\d{2}$"

# The same shape with white space allowed around it.
SPACED_ISO_DATE = rf"^[{WHITE_SPACE}]*(\d{{4}}-\d{{2}}-\d{{2}})[{WHITE_SPACE}]*$"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; Spark's avg would otherwise propagate NaN."""
    return F.nanvl(col_(c), F.lit(None).cast("double"))


def is_number(c: Column | str) -> Column:
    """True for a double that is neither NULL nor NaN."""
    c = col_(c)
    return c.isNotNull() & ~F.isnan(c)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col_(ts)) / 86400).cast("int"))


def ntz_date(ts: Column | str) -> Column:
    """Date of a zone-less timestamp: the time of day is dropped, no shift."""
    return F.to_date(col_(ts))


def unicode_trim(c: Column | str) -> Column:
    return F.btrim(col_(c), F.lit(WHITE_SPACE))


def clean_provider(c: Column | str) -> Column:
    """Provider name as the dashboard reads it: trimmed, lower case, null as ''."""
    return F.lower(unicode_trim(F.coalesce(col_(c), F.lit(""))))


def iso_date(c: Column | str, trim: bool = True) -> Column:
    """A real calendar date written exactly as yyyy-mm-dd, else NULL."""
    c = col_(c)
    if trim:
        return F.regexp_extract(c, SPACED_ISO_DATE, 1).try_cast("date")
    return F.when(c.rlike(ISO_DATE_SHAPE), c.try_cast("date"))


def lenient_number(c: Column | str) -> Column:
    """Leading decimal number of the trimmed text; NULL if absent or infinite.

    '12.5C' reads as 12.5 and '1,5' as 1. The pattern never matches NaN or
    Infinity spelled out, and an overflowing exponent is nulled afterwards.
    One pattern skips the white space and finds the number, because Spark
    repeats these expressions in filters and conditions.
    """
    d = F.regexp_extract(col_(c), LEADING_NUMBER, 1).try_cast("double")
    return F.when(~d.isin(float("inf"), float("-inf")), d)
