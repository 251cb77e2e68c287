"""Column expressions shared by the jobs. All are built-in Spark expressions."""

from reelstats.functions.columns import (
    period,
    profit_pct,
    release_date,
    release_year,
    utc_day,
    utc_month,
    word_count,
)

__all__ = ["period", "profit_pct", "release_date", "release_year", "utc_day", "utc_month", "word_count"]
