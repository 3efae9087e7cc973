"""Column builders shared by every job.

All of these return ``pyspark.sql.Column`` expressions, so they stay inside whole-stage
code generation; none of them runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed when a value is stripped: the characters that Python's str.strip()
# treats as whitespace (ASCII controls tab to carriage return, the four information
# separators, space, next line, no-break space, and the Unicode space separators).
STRIP_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove leading and trailing Unicode whitespace (tabs included)."""
    return F.trim(col_(c), F.lit(STRIP_CHARS))


def is_blank(c: str | Column) -> Column:
    """True for null, empty or whitespace-only text; never null."""
    return F.coalesce(strip(c) == F.lit(""), F.lit(True))


def clean_text(c: str | Column) -> Column:
    """Stripped text, or null when nothing is left."""
    s = strip(c)
    return F.when(s != F.lit(""), s)


# Text accepted as a number: optional sign, digits with an optional fraction and
# exponent, or inf / infinity / nan, with optional surrounding spaces.
NUMBER_TEXT = r"(?i)^\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity|nan)\s*$"


def number(c: str | Column) -> Column:
    """A double with NaN turned into null; for numeric columns."""
    return F.nanvl(col_(c).cast("double"), F.lit(None).cast("double"))


def text_number(c: str | Column) -> Column:
    """A double from text, null unless the whole text reads as a number; NaN is null."""
    s = col_(c)
    return F.nanvl(F.when(s.rlike(NUMBER_TEXT), s.try_cast("double")),
                   F.lit(None).cast("double"))


def number_of(df, name: str) -> Column:
    """``number`` or ``text_number`` depending on the column's type in ``df``."""
    if df.schema[name].dataType.typeName() == "string":
        return text_number(name)
    return number(name)


def safe_divide(a: Column, b: Column) -> Column:
    """a / b, null when either side is null or b is zero."""
    return F.try_divide(a, b)


def clip01(c: Column) -> Column:
    """Clip to [0, 1]; null stays null (unlike least/greatest, which skip nulls)."""
    return F.when(c.isNull(), F.lit(None).cast("double")) \
        .when(c < 0, F.lit(0.0)).when(c > 1, F.lit(1.0)).otherwise(c.cast("double"))


def fulfillment_rate(invoiced: str | Column = "Quantity_Invoiced",
                     ordered: str | Column = "Quantity_Ordered") -> Column:
    """Invoiced / ordered with NaN as null and no value for a zero order; unclipped."""
    return safe_divide(number(invoiced), number(ordered))


# Band limits of a clipped fulfilment rate, in ascending order: a rate below a limit gets
# that band; a rate at or above the last limit is OK.
BAND_LIMITS = (
    (0.25, "Critical"),
    (0.50, "High"),
    (0.75, "Medium"),
    (0.99, "Low"),
)
TOP_BAND = "OK"
BAND_ORDER = ("Critical", "High", "Medium", "Low", "OK")


def risk_band(rate: Column, limits=BAND_LIMITS, top: str = TOP_BAND) -> Column:
    """Operational risk band of a rate; null or NaN is the lowest band."""
    r = F.nanvl(rate.cast("double"), F.lit(None).cast("double"))
    expr = F.when(r.isNull(), F.lit(limits[0][1]))
    for limit, band in limits:
        expr = expr.when(r < F.lit(limit), F.lit(band))
    return expr.otherwise(F.lit(top))


def valid_ymd(c: str | Column) -> Column:
    """Parse a whole year-month-day string (4-digit year, 1-2 digit month and day)."""
    s = col_(c)
    return F.when(s.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$") & ~s.startswith("0000"),
                  F.try_to_date(s, "yyyy-M-d"))


def valid_dmy(c: str | Column) -> Column:
    """Parse a whole day/month/year string (1-2 digit day and month, 4-digit year)."""
    s = col_(c)
    return F.when(s.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$") & ~s.endswith("/0000"),
                  F.try_to_date(s, "d/M/yyyy"))


def count_if(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (null counts as false)."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def round_cents(c: Column) -> Column:
    """x * 100 rounded half to even, divided by 100, in doubles."""
    return F.rint(c * F.lit(100.0)) / F.lit(100.0)


def mode_or_unknown(c: str | Column, unknown: str = "UNKNOWN") -> Column:
    """Aggregate: most common stripped non-blank value, smallest on ties, else UNKNOWN."""
    return F.coalesce(F.mode(clean_text(c), True), F.lit(unknown))
