"""Build dates and timestamps from incomplete or malformed input."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    split,
    substring_index,
    try_make_timestamp_ntz,
    when,
)


def release_date(
    year_col: str = "release_year",
    month_col: str = "release_month",
    day_col: str = "release_day",
) -> Column:
    """Build a date from its components, defaulting a missing month or day to 1.

    Return null for a missing year or an invalid date. The day is ignored if the month is missing.
    """
    default_part, midnight = lit(1), [lit(0)] * 3
    known_day = when(col(month_col).isNotNull(), col(day_col))
    timestamp = try_make_timestamp_ntz(
        col(year_col),
        coalesce(month_col, default_part),
        coalesce(known_day, default_part),
        *midnight
    )
    return when(col(year_col).between(1, 9999), timestamp.cast("date"))


def date_parts(text: Column | str) -> dict[str, Column]:
    """Extract year, month and day from ``yyyy-MM-dd`` without validation, ignoring any time."""
    parts = split(substring_index(text, " ", 1), "-").try_cast("array<int>")
    return {
        name: get(parts, index) for index, name in enumerate(("year", "month", "day"))
    }


def strict_timestamp(text: Column) -> Column:
    """Parse a timestamp formatted exactly as ``yyyy-MM-dd HH:mm:ss``; return null if invalid."""
    is_well_formed = text.rlike(
        r"\A(?!0000)[0-9]{4}(-[0-9]{2}){2} [0-9]{2}(:[0-9]{2}){2}\z"
    )
    return when(is_well_formed, text.try_cast("timestamp_ntz"))
