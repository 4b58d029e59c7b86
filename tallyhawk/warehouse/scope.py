"""Period ranges and filters that determine which entries are comparable."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhawk.functions.dates import shift_months
from tallyhawk.settings import Settings


@dataclass(frozen=True)
class Periods:
    """An inclusive range of accounting months. The range is empty if ``last`` is None."""

    first: date
    last: date | None

    def contains(self, period_col: str = "period") -> Column:
        if self.last is None:
            return F.lit(False)
        return F.expr(
            f"{period_col} >= DATE '{self.first}' AND {period_col} <= DATE '{self.last}'"
        )

    def through(self, cutoff: date) -> "Periods":
        is_empty = self.last is None or cutoff < self.first
        return Periods(self.first, None if is_empty else min(self.last, cutoff))


def closed_periods(latest_period: date | None, settings: Settings) -> Periods:
    """Return the calendar months past the late-arrival window. Members can file expenses months after the fact."""
    if latest_period is None:
        return Periods(settings.calendar_start, None)
    calendar = Periods(settings.calendar_start, settings.calendar_end.replace(day=1))
    return calendar.through(shift_months(latest_period, -settings.maturation_months))


def comparable_periods(closed: Periods, first_break: date | None) -> Periods:
    """Return the closed months before the first publication break (a change in what the source publishes)."""
    if first_break is None:
        return closed
    return closed.through(shift_months(first_break, -1 if first_break.day == 1 else 0))


def filter_target_term(entries: DataFrame, settings: Settings) -> DataFrame:
    return entries.filter(f"term = {settings.target_term}")


def filter_member_entries(entries: DataFrame, settings: Settings) -> DataFrame:
    """Filter to member entries in the target term. Office accounts are excluded because they have no peer group."""
    return filter_target_term(entries, settings).filter("NOT is_office")
