"""Column functions.  Every function returns a ``Column`` built from Spark
built-ins, so it stays inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeworks.functions.colutil import as_col

TWO_POW_32 = 4294967296.0
MICROS_PER_DAY = 86_400_000_000


def normalize_symbol(c) -> Column:
    """Ticker text trimmed and upper-cased."""
    return F.upper(F.trim(as_col(c)))


def parse_date(c, fmt: str = "yyyy-MM-dd") -> Column:
    """Date from text in exactly ``fmt``; anything else is NULL."""
    text = as_col(c)
    pattern = {"yyyy-MM-dd": r"^\d{4}-\d{2}-\d{2}$"}.get(fmt)
    parsed = F.try_to_timestamp(text, F.lit(fmt)).cast("date")
    if pattern is None:
        return parsed
    return F.when(text.rlike(pattern), parsed)


def digits_to_int(c) -> Column:
    """Integer of a text made only of ASCII digits, else NULL."""
    text = as_col(c)
    return F.when(text.rlike(r"^[0-9]+$"), text.try_cast("int"))


def parse_utc_timestamp(c, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Timestamp from text written in UTC, independent of the session time zone."""
    return F.try_to_timestamp(F.concat(as_col(c), F.lit(" +0000")), F.lit(fmt + " Z"))


def utc_date(c) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros = F.unix_micros(as_col(c))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_year(c) -> Column:
    """Calendar year of a timestamp in UTC."""
    return F.year(utc_date(c))


def days_in_year(year) -> Column:
    """365 or 366 by the Gregorian leap-year rule."""
    return F.dayofyear(F.make_date(as_col(year), F.lit(12), F.lit(31)))


def keyed_uniform(*parts) -> Column:
    """Repeatable uniform draw in [0, 1) from a key.

    The key parts are joined with ``|``; the first eight hex digits of the MD5
    of that text are read as an unsigned 32-bit integer and divided by 2^32.
    Unlike ``rand(seed)`` the draw does not depend on partitioning.
    """
    text = F.concat_ws("|", *[as_col(p).cast("string") if not isinstance(p, str) else F.lit(p) for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long") / F.lit(TWO_POW_32)


def date_in_year(year, u: Column) -> Column:
    """1 January of ``year`` plus ``floor(u * days in year)`` days."""
    y = as_col(year)
    offset = F.floor(u * days_in_year(y)).cast("int")
    return F.date_add(F.make_date(y, F.lit(1), F.lit(1)), offset)


def to_money(c) -> Column:
    """Text or number to ``decimal(18,2)``; thousands commas are removed and bad text is NULL."""
    col = as_col(c)
    return F.regexp_replace(col.cast("string"), ",", "").try_cast("decimal(18,2)")


def scale_money(c, factor: int) -> Column:
    """A ``decimal(18,2)`` amount scaled by an integer unit factor (exact)."""
    return (as_col(c) * F.lit(factor).cast("decimal(10,0)")).cast("decimal(18,2)")


def round_half_even(c, digits: int = 0) -> Column:
    """Round a double half to even after scaling, as NumPy does (``rint``)."""
    scale = float(10**digits)
    return F.rint(as_col(c) * F.lit(scale)) / F.lit(scale)


def truncate(c) -> Column:
    """Double to integer toward zero."""
    return as_col(c).cast("long")


def ratio(a, b, percent: bool = False, digits: int | None = 2, round_ratio_first: bool = False) -> Column:
    """``a / b`` as a decimal, optionally as a percentage; NULL when ``b`` is 0 or NULL.

    With ``round_ratio_first`` the ratio is rounded before the percentage is taken,
    which leaves whole percents.
    """
    q = F.try_divide(as_col(a), as_col(b))
    if percent:
        if round_ratio_first and digits is not None:
            q = q.cast(f"decimal(18,{digits})")
        q = q * F.lit(100)
    if digits is not None:
        q = q.cast(f"decimal(18,{digits})")
    return q
