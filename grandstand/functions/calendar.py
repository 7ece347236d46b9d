"""Date and baseball season helpers. Season expressions require a prior join to the seasons table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    explode,
    expr,
    lit,
    regexp_replace,
    sequence,
    trunc,
    when,
)

# Season phases in chronological order: (name, end date column in seasons, whether the end date is inclusive).
SEASON_PARTS = (
    ("Offseason", "pre_season_start_date", False),
    ("Preseason", "regular_season_start_date", False),
    ("Reg Season 1st Half", "last_date_1st_half", True),
    ("All-Star Break", "first_date_2nd_half", False),
    ("Reg Season 2nd Half", "regular_season_end_date", True),
    ("Between Reg and Postseason", "post_season_start_date", False),
    ("Postseason", "post_season_end_date", True),
)
DAYS_PER_YEAR = 365


def in_season(day: Column) -> Column:
    """Check whether the date is from opening day through the end of the postseason; false if either bound is null."""
    return coalesce(
        day.between(col("regular_season_start_date"), col("post_season_end_date")),
        lit(False),
    )


def season_part(day: Column) -> Column:
    """Return the first season phase that has not ended by the date, skipping phases with a null end date."""
    phase_cases = [
        when(day <= col(end) if inclusive else day < col(end), name)
        for name, end, inclusive in SEASON_PARTS
    ]
    return coalesce(*phase_cases, when(day > col("post_season_end_date"), "Offseason"))


def whole_years_between(start_date: Column | str, end_date: Column | str) -> Column:
    """Return the number of 365-day years between two dates, truncated toward zero."""
    return (datediff(end_date, start_date) / DAYS_PER_YEAR).cast("int")


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month, aliased as ``month_start``."""
    return trunc(day, "month").alias("month_start")


def parse_compact_date(text: Column) -> Column:
    """Parse a date in strict yyyyMMdd format, returning null for invalid input."""
    pattern = r"\A(?!0000)([0-9]{4})([0-9]{2})([0-9]{2})\z"
    return when(
        text.rlike(pattern), regexp_replace(text, pattern, "$1-$2-$3").try_cast("date")
    )


def explode_date_range(start_date: Column, end_date: Column) -> Column:
    """Generate one row per day in the inclusive range, or no rows if ``end_date`` is null or before the start."""
    return explode(when(start_date <= end_date, sequence(start_date, end_date)))


def is_in_dates(
    column: str, days: Collection[dt.date], compact: bool = False
) -> Column:
    """Build a predicate matching any of ``days`` in a date column, or a yyyyMMdd string column if ``compact``.

    The predicate supports file and partition pruning. Unlike ``isin``, it avoids one JVM call per date.
    """
    literals = ", ".join(
        f"'{day}'".replace("-", "") if compact else f"DATE '{day}'"
        for day in sorted(days)
    )
    return expr(f"`{column}` IN ({literals})") if days else lit(False)
