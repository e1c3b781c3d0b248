"""Durations, deadlines and calendar steps. Sessions run on UTC."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
FRIDAY = 4


def to_utc(moment: datetime) -> datetime:
    """The time in UTC. A time without a zone is UTC, whatever the machine's zone is."""
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def timestamp_literal(moment: datetime | None) -> Column:
    """A timestamp literal, null for None."""
    return F.lit(moment and to_utc(moment)).cast("timestamp")


def date_range(first: date, last: date) -> list[date]:
    """All dates from the first to the last, both included."""
    if last < first:
        raise ValueError(f"the range {first} to {last} holds no date")
    return [first + timedelta(days) for days in range((last - first).days + 1)]


def on_dates(column: str, dates: Iterable[date]) -> Column:
    """Whether a date or time column falls on one of the dates.

    Their whole span is stated too, since a scan can test that against the statistics of a file.
    """
    if not (days := sorted(set(map(str, dates)))):
        return F.lit(False)
    moment = F.col(column)
    start = F.to_date(F.lit(days[0]))
    end = F.date_add(F.lit(days[-1]), 1)
    return (moment >= start) & (moment < end) & moment.cast("date").isin(days)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def minutes_between(start: Column | str, end: Column | str) -> Column:
    return micros_between(start, end) / MICROS_PER_MINUTE


def hours_between(start: Column | str, end: Column | str) -> Column:
    return micros_between(start, end) / MICROS_PER_HOUR


def clamp_non_negative(amount: Column) -> Column:
    """The amount, at least 0. Unlike with `greatest`, an unknown amount stays unknown."""
    return F.when(amount < 0, 0).otherwise(amount)


def add_days(moment: Column | str, days: Column | int) -> Column:
    return F.timestamp_add("DAY", F.lit(days), moment)


def next_day_at(data_date: Column | str, at: time) -> Column:
    """The given time on the day after the data date."""
    midnight = F.date_add(data_date, 1).cast("timestamp")
    return F.timestamp_add("MINUTE", F.lit(60 * at.hour + at.minute), midnight)


def next_business_day(moment: Column | str) -> Column:
    """The same time of day on the first later date that is a Monday to Friday."""
    weekday = F.weekday(moment)
    return add_days(moment, F.when(weekday >= FRIDAY, 7 - weekday).otherwise(1))


def trunc_to_month(day: Column | str) -> Column:
    return F.trunc(day, "month")


def trunc_to_week(day: Column | str) -> Column:
    """The Monday on or before the day."""
    return F.trunc(day, "week")
