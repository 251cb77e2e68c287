"""Column expressions for the catalogue and the rating log.

Everything here is a native Catalyst expression, so it stays inside whole-stage
code generation and never runs Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def release_date(released: Column | str = "released") -> Column:
    """The release date as written: the first ten characters read as ``yyyy-MM-dd``.

    Null when the text is null, shorter than ten characters or not a valid date.
    A time-zone offset after the date is ignored, so the session time zone has no
    effect (``2001-01-01T00:00:00.000+02:00`` is 1 January 2001).
    """
    head = F.substring(_col(released), 1, 10)
    return F.when(
        head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(head, "yyyy-MM-dd")
    )


def release_year(released: Column | str = "released") -> Column:
    """Calendar year of :func:`release_date`, as an int."""
    return F.year(release_date(released))


def profit_pct(cost: Column | str = "cost", revenue: Column | str = "revenue") -> Column:
    """Percentage profit ``(revenue - cost) / cost * 100`` in double precision.

    Divides first and scales second. Null when cost is 0.
    """
    c = _col(cost)
    r = _col(revenue)
    diff = F.coalesce(F.try_subtract(r, c).cast("double"), r.cast("double") - c.cast("double"))
    return F.try_divide(diff, c.cast("double")) * F.lit(100.0)


def word_count(text: Column | str = "summary", missing: str = "zero") -> Column:
    """Number of U+0020 spaces plus one.

    Repeated, leading and trailing spaces add words; tabs and line breaks do not;
    an empty text has one word. A null text gives null with ``missing="null"``,
    0 with ``missing="zero"`` and 1 with ``missing="one"``.
    """
    t = _col(text)
    n = (F.length(t) - F.length(F.replace(t, F.lit(" "), F.lit("")))) + F.lit(1)
    if missing == "null":
        return n
    if missing == "zero":
        return F.coalesce(n, F.lit(0))
    if missing == "one":
        return F.coalesce(n, F.lit(1))
    raise ValueError(f"missing must be 'null', 'zero' or 'one', not {missing!r}")


def period(year: Column | str, since: int = 2000, width: int = 5, n_periods: int | None = None) -> Column:
    """1-based bucket of ``width`` years starting at ``since``; null before ``since``.

    Open-ended by default. With ``n_periods`` the years past the last period are
    pooled as period 0.
    """
    y = _col(year)
    p = (F.floor((y - F.lit(since)) / F.lit(width)) + F.lit(1)).cast("int")
    if n_periods is not None:
        p = F.when(p > F.lit(n_periods), F.lit(0)).otherwise(p)
    return F.when(y >= F.lit(since), p)


def utc_day(ts: Column | str = "rated_at") -> Column:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    secs = F.unix_seconds(_col(ts))
    return F.date_from_unix_date(F.floor(secs / F.lit(86400)).cast("int"))


def utc_month(ts: Column | str = "rated_at") -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_day(ts), "month")
