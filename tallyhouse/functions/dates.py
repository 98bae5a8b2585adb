"""Date and time helpers that are independent of the session time zone."""

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    date_format,
    date_from_unix_date,
    dayofmonth,
    floor,
    lit,
    month,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_seconds,
    year,
)

# Orders dated before this day are flagged for audit.
AUDIT_CUTOFF = date(2019, 8, 1)

# Date patterns for a month's display label ('Aug-2019') and sortable key ('201908').
MONTH_LABEL_PATTERN = "MMM-yyyy"
MONTH_KEY_PATTERN = "yyyyMM"

GRAINS = ("day", "month", "year")

_SECONDS_PER_DAY = 86_400


def date_key(date_col: Column | str) -> Column:
    """Return the date as a yyyyMMdd integer."""
    return year(date_col) * 10_000 + month(date_col) * 100 + dayofmonth(date_col)


def month_key(date_col: Column | str) -> Column:
    """Return the month as a sortable string, such as '201908'."""
    return date_format(date_col, MONTH_KEY_PATTERN)


def date_attributes(date_col: Column | str) -> dict[str, Column]:
    """Return the date dimension attributes, keyed by column name."""
    return {
        "date_key": date_key(date_col),
        "day_number": dayofmonth(date_col),
        "month_number": month(date_col),
        "year_number": year(date_col),
        "mmmyyyy": date_format(date_col, MONTH_LABEL_PATTERN),
        "yyyymm": month_key(date_col),
    }


def period_start(date_col: str, grain: str) -> Column:
    """Truncate a date to the start of its day, month or year."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}, not {grain!r}")
    return col(date_col) if grain == "day" else trunc(date_col, grain)


def period_index(date_col: str, grain: str) -> Column:
    """Return an index that increases by one per calendar day, month or year."""
    if grain == "day":
        return unix_date(date_col)
    return year(date_col) * 12 + month(date_col) if grain == "month" else year(date_col)


def flag_before(date_col: str, cutoff: date = AUDIT_CUTOFF) -> Column:
    """Return true for dates strictly before the cutoff, and false for other dates and nulls."""
    return coalesce(col(date_col) < lit(cutoff), lit(False))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(date_col: Column | str) -> Column:
    """Return the timestamp at the start of the date in UTC."""
    return timestamp_seconds(unix_date(date_col).cast("long") * _SECONDS_PER_DAY)


def utc_run_time(run_time: datetime | None = None) -> datetime:
    """Return the run time in UTC, defaulting to now. Naive datetimes are treated as UTC."""
    if run_time is None:
        return datetime.now(timezone.utc)
    if run_time.tzinfo is None:
        return run_time.replace(tzinfo=timezone.utc)
    return run_time.astimezone(timezone.utc)
