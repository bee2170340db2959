"""The daily time index shared by all series."""

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.literals import collect_bounded, collection_literal

# 100 years. Limits the size of the broadcast calendar and of every daily or weekly array.
MAX_DAYS = 36_525


@dataclass(frozen=True)
class Timeline:
    """Converts between dates, day numbers and indices into a series' daily and weekly arrays.

    Attributes:
        first_date: Date of day 1.
        days: Day number of the last day with sales history.
        week_keys: Week key of each calendar day, including days after the history ends.
    """

    first_date: dt.date
    days: int
    week_keys: tuple[int, ...]

    @classmethod
    def from_calendar(cls, calendar_df: DataFrame) -> "Timeline":
        """Build a timeline with no history from a calendar, which must have one row per consecutive day."""
        rows = collect_bounded(
            calendar_df.select("date", "d", "wm_yr_wk"), MAX_DAYS, "calendar days"
        )
        if not rows or any(None in tuple(row) for row in rows):
            raise ValueError(
                "the calendar is empty, or has a day without date, d or wm_yr_wk"
            )
        rows.sort()
        for offset, row in enumerate(rows):
            if row.d != f"d_{offset + 1}" or (row.date - rows[0].date).days != offset:
                raise ValueError(
                    f"the calendar must run from d_1 without gaps or repeats, but breaks at {row.d}"
                )
        return cls(rows[0].date, 0, tuple(row.wm_yr_wk for row in rows))

    def with_history(self, days: int) -> "Timeline":
        """Return a timeline with ``days`` days of history, which the calendar must cover."""
        if len(self.week_keys) < days:
            raise ValueError(
                f"the calendar does not cover the day column d_{len(self.week_keys) + 1}"
            )
        return Timeline(self.first_date, days, self.week_keys)

    @property
    def last_date(self) -> dt.date:
        """Date of the last day with sales history."""
        return self.date(self.days)

    @property
    def calendar_end(self) -> dt.date:
        """Last date of the calendar."""
        return self.date(len(self.week_keys))

    @property
    def weeks(self) -> list[int]:
        """Distinct week keys in date order, matching the layout of a series' weekly arrays."""
        return list(dict.fromkeys(self.week_keys))

    @property
    def week_positions(self) -> list[int]:
        """Weekly array index for each calendar day."""
        index_by_week = {week: index for index, week in enumerate(self.weeks)}
        return [index_by_week[week] for week in self.week_keys]

    def date(self, day: int) -> dt.date:
        """Convert a day number to a date."""
        return self.first_date + dt.timedelta(day - 1)

    def day(self, date: dt.date) -> int:
        """Convert a date to a day number."""
        return (date - self.first_date).days + 1

    def until(self, date: dt.date) -> "Timeline":
        """Return a timeline whose history is extended, if necessary, to include ``date``."""
        return Timeline(self.first_date, max(self.days, self.day(date)), self.week_keys)

    def tail(self, days: int) -> "Timeline":
        """Return a timeline with only the last ``days`` days of history."""
        offset = max(self.days - days, 0)
        return Timeline(
            self.date(offset + 1), self.days - offset, self.week_keys[offset:]
        )

    def date_sql(self, day: str) -> str:
        """Return SQL that converts a day number to a date."""
        return f"date_add(DATE'{self.date(0)}', {day})"

    def day_sql(self, date: str = "date") -> str:
        """Return SQL that converts a date to a day number."""
        return f"datediff({date}, DATE'{self.date(0)}')"

    def position_sql(self, lag: int = 0) -> str:
        """Return SQL for the daily array index ``lag`` days before the row's ``date``."""
        return f"datediff(date, DATE'{self.date(1 + lag)}')"

    def week_position(self, lag: int = 0) -> Column:
        """Return the weekly array index ``lag`` days before the row's ``date``, or null outside the calendar."""
        return F.get(
            collection_literal(self.week_positions, "array<int>"),
            F.expr(self.position_sql(lag)),
        )

    def dates(self, first_day: int = 1, last_day: int | None = None) -> Column:
        """Return an array of the dates between two day numbers, inclusive. Defaults to the full history."""
        first_day = max(first_day, 1)
        last_day = self.days if last_day is None else last_day
        if first_day > last_day:
            return F.expr("cast(array() AS array<date>)")
        return F.expr(
            f"sequence(DATE'{self.date(first_day)}', DATE'{self.date(last_day)}')"
        )

    def dates_of(self, days: Iterable[int]) -> Column:
        """Return an array of the dates for the given day numbers."""
        return collection_literal(
            [self.date(day).isoformat() for day in days], "array<date>"
        )

    def last_dates(self, count: int) -> Column:
        """Return an array of the last ``count`` dates of the history."""
        return self.dates(self.days - count + 1)

    def next_dates(self, count: int) -> Column:
        """Return an array of the first ``count`` dates after the history."""
        return self.dates(self.days + 1, self.days + count)
