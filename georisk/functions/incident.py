"""Per-row incident rules: risk label, time and date parts, hour buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Incident types that make a record risky regardless of severity; matched
# exactly, case and spaces included.
HIGH_RISK_TYPES = [
    "Assault", "Chain Snatching", "Domestic Violence", "Kidnapping",
    "Murder", "Robbery", "Sexual Harassment",
]

# Whole-text H:M with hour 0-23 and minute 0-59, one or two digits each.
TIME_PATTERN = r"^(2[0-3]|[01]?[0-9]):([0-5]?[0-9])\z"
# Four-digit year, one- or two-digit month and day, joined by hyphens.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"

FALLBACK_HOUR = 12


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def risk_label(severity="severity", crime_type="crime_type") -> Column:
    """1 when severity >= 4 or the type is a high-risk type; null never counts."""
    sev, ct = _col(severity), _col(crime_type)
    risky = F.coalesce(sev >= 4, F.lit(False)) | F.coalesce(ct.isin(HIGH_RISK_TYPES), F.lit(False))
    return F.when(risky, 1).otherwise(0).cast("int")


def parsed_hour(time_str="time_str") -> Column:
    """Hour of a readable time text, else null."""
    t = _col(time_str)
    return F.when(t.rlike(TIME_PATTERN), F.regexp_extract(t, TIME_PATTERN, 1).cast("int"))


def parsed_minute(time_str="time_str") -> Column:
    t = _col(time_str)
    return F.when(t.rlike(TIME_PATTERN), F.regexp_extract(t, TIME_PATTERN, 2).cast("int"))


def time_feature_columns(time_str="time_str") -> dict[str, Column]:
    """Hour, minute and day-part flags; unreadable text gives 12:00 and no flags.

    Hour 6 is both night and morning, and the fallback hour is no afternoon.
    """
    h = parsed_hour(time_str)
    m = parsed_minute(time_str)

    def flag(cond: Column) -> Column:
        return F.when(cond, 1).otherwise(0).cast("int")

    return {
        "hour": F.coalesce(h, F.lit(FALLBACK_HOUR)).cast("int"),
        "minute": F.coalesce(m, F.lit(0)).cast("int"),
        "is_night": flag((h >= 22) | (h <= 6)),
        "is_evening": flag(h.between(18, 21)),
        "is_morning": flag(h.between(6, 11)),
        "is_afternoon": flag(h.between(12, 17)),
    }


def parsed_date(date_str="date_str") -> Column:
    """Calendar date of a readable date text, else null."""
    d = _col(date_str)
    return F.when(d.rlike(DATE_PATTERN), F.try_to_date(d, "yyyy-M-d"))


def date_feature_columns(date_str="date_str") -> dict[str, Column]:
    """Weekday (Monday 0), month, day and weekend flag; unreadable gives 0, 1, 1, 0."""
    d = parsed_date(date_str)
    dow = F.weekday(d)
    return {
        "day_of_week": F.coalesce(dow, F.lit(0)).cast("int"),
        "month": F.coalesce(F.month(d), F.lit(1)).cast("int"),
        "day": F.coalesce(F.dayofmonth(d), F.lit(1)).cast("int"),
        "is_weekend": F.when(dow >= 5, 1).otherwise(0).cast("int"),
    }


def prefix_hour(time_str="time_str") -> Column:
    """The integer before the first colon (surrounding spaces allowed), else null."""
    head = F.trim(F.substring_index(_col(time_str), ":", 1))
    return F.when(head.rlike(r"^[+-]?[0-9]{1,9}\z"), head.cast("int"))


def utc_wall(ts) -> Column:
    """A timestamp shifted so that rendering it in the session zone shows UTC wall-clock time."""
    return F.to_utc_timestamp(_col(ts), F.current_timezone())


def utc_date(ts) -> Column:
    return F.to_date(utc_wall(ts))


def utc_text(ts, fmt: str) -> Column:
    return F.date_format(utc_wall(ts), fmt)
