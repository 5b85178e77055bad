"""Certificate validity times: parsing, whole days left, status and UTC dates.

Certificates carry times as text such as ``Jun  5 01:02:03 2025 GMT``: an English
month abbreviation in any case, a day that may be space-padded, a 24-hour time, a
four-digit year and GMT. Parsing builds the instant from its parts in UTC, so the
session time zone never matters, and text that does not fit or names a date that
does not exist gives NULL rather than an error.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from certwatch.config import RUN_DATE_FORMAT
from certwatch.functions._util import as_col, floor_div

# English month abbreviations, January first; a month's number is its position.
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
# Whole text: month, day, HH:MM:SS, year and GMT, separated by runs of spaces.
CERT_TIME_PATTERN = (
    r"(?i)\A[a-z]{3} +[0-9]{1,2} +(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9] +[0-9]{4} +GMT\z"
)
MICROS_PER_DAY = 86_400_000_000


def parse_cert_time(text: Column | str) -> Column:
    """UTC timestamp of certificate time text, or NULL when it does not parse."""
    t = as_col(text)
    parts = F.split(t, "[ :]+")
    month = F.array_position(
        F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), F.lower(F.get(parts, 0))
    ).cast("int")
    # try_cast: these also feed the guard below, which must not raise on junk text.
    year = F.get(parts, 5).try_cast("int")
    stamp = F.try_make_timestamp(
        year,
        month,
        F.get(parts, 1).cast("int"),
        F.get(parts, 2).cast("int"),
        F.get(parts, 3).cast("int"),
        F.get(parts, 4).cast("int"),
        F.lit("UTC"),
    )
    return F.when(t.rlike(CERT_TIME_PATTERN) & (month > 0) & (year > 0), stamp)


def days_until(later: Column | str, now: Column | str) -> Column:
    """Whole 24-hour periods from ``now`` to ``later``, rounded toward minus infinity."""
    delta = F.unix_micros(as_col(later)) - F.unix_micros(as_col(now))
    return floor_div(delta, MICROS_PER_DAY).cast("int")


def expiry_status(not_after: Column | str, now: Column | str, days: Column, threshold_days: int) -> Column:
    """``expired`` after not_after; else ``expiring soon`` within the threshold; else ``valid``."""
    return (
        F.when(as_col(now) > as_col(not_after), F.lit("expired"))
        .when(days <= F.lit(threshold_days), F.lit("expiring soon"))
        .otherwise(F.lit("valid"))
    )


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session zone."""
    return F.date_from_unix_date(floor_div(F.unix_micros(as_col(ts)), MICROS_PER_DAY).cast("int"))


def utc_date_text(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp as ``yyyy-MM-dd`` text."""
    return utc_date(ts).cast("string")


def timestamp_literal(value: datetime) -> Column:
    """A timestamp literal for an aware datetime, independent of the session zone."""
    return F.timestamp_micros(F.lit(round(value.timestamp() * 1_000_000)))


def run_time(run_date: Column | str) -> Column:
    """The UTC time of a run stamp such as ``2024-02-01 12:00:00``, in any session zone; NULL for other texts."""
    return F.try_to_timestamp(F.concat(as_col(run_date), F.lit("Z")), F.lit(f"{RUN_DATE_FORMAT}XXX"))
