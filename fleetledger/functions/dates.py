"""Calendar expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_label(day: Column) -> Column:
    """'yyyy-MM' of a date or timestamp (NULL stays NULL)."""
    return F.date_format(day, "yyyy-MM")


def week_start(day: Column) -> Column:
    """The Monday on or before the day (ISO weeks start on Monday)."""
    return F.date_trunc("week", day).cast("date")


def iso_week(day: Column) -> Column:
    return F.weekofyear(day)


def iso_year(day: Column) -> Column:
    """ISO-8601 week-numbering year: the year of the week's Thursday."""
    return F.year(F.date_add(week_start(day), 3))


def ntz_literal(text: str) -> Column:
    """A TIMESTAMP_NTZ constant, folded at planning time."""
    return F.lit(text).cast("timestamp_ntz")


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 of a TIMESTAMP_NTZ wall-clock time.

    Built from the date and time-of-day fields, so no session time zone (and
    no daylight-saving shift) enters the arithmetic.
    """
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("bigint")
    return days * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def audit_timestamp(day: Column, time_text: Column) -> Column:
    """Date plus 'HH:mm:ss' text as TIMESTAMP_NTZ; malformed text raises an error."""
    ts = F.to_timestamp_ntz(
        F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit(" "), time_text),
        F.lit("yyyy-MM-dd HH:mm:ss"),
    )
    bad = F.concat(F.lit("malformed change time: "), F.coalesce(time_text, F.lit("NULL")))
    return F.when(ts.isNull() & day.isNotNull(), F.raise_error(bad)).otherwise(ts)
