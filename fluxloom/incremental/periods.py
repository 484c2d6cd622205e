"""Time spans and the calendar periods used to partition stored tables."""

import calendar
from collections.abc import Iterable
from datetime import date, datetime, time, timedelta
from enum import Enum
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from fluxloom.functions.times import Duration, as_timedelta


class Span(NamedTuple):
    """A time range from ``first`` to ``last``, inclusive."""

    first: datetime
    last: datetime

    def widened(self, before: Duration = "0s", after: Duration = "0s") -> "Span":
        """Return the span extended by ``before`` and ``after``, clamped to the datetime range."""
        return Span(
            self.first - min(as_timedelta(before), self.first - datetime.min),
            self.last + min(as_timedelta(after), datetime.max - self.last),
        )

    def overlaps(self, other: "Span") -> bool:
        """Return whether the two spans overlap, including at an endpoint."""
        return self.first <= other.last and other.first <= self.last


class Period(Enum):
    """Partition granularity. Choose one that is coarse enough to avoid small files."""

    DAY = "day"
    MONTH = "month"
    YEAR = "year"

    @property
    def coarser(self) -> "Period":
        """The next coarser granularity, for tables with far fewer rows."""
        return Period.MONTH if self is Period.DAY else Period.YEAR

    def sql(self, time_col: str) -> str:
        """Return SQL that truncates ``time_col`` to the first day of its period."""
        date_sql = f"date(`{time_col}`)"
        return date_sql if self is Period.DAY else f"trunc({date_sql}, '{self.value}')"

    def of(self, time_col: str) -> Column:
        """Truncate ``time_col`` to the first day of its period."""
        return expr(self.sql(time_col))

    def span(self, day: date) -> Span:
        """Return the full span of the period that contains ``day``."""
        if self is Period.YEAR:
            first = date(day.year, 1, 1)
            last = date(day.year, 12, 31)
        elif self is Period.MONTH:
            n_days = calendar.monthrange(day.year, day.month)[1]
            first = day.replace(day=1)
            last = day.replace(day=n_days)
        else:
            first = last = day
        return Span(datetime.combine(first, time.min), datetime.combine(last, time.max))

    def covering(self, spans: Iterable[Span]) -> set[date]:
        """Return the start dates of all periods that overlap any of the spans."""
        start_dates = set()
        for span in spans:
            period = self.span(span.first.date())
            start_dates.add(period.first.date())
            while period.last < span.last:
                period = self.span(period.last.date() + timedelta(days=1))
                start_dates.add(period.first.date())
        return start_dates


def collect_daily_spans(df: DataFrame, time_col: str) -> list[Span]:
    """Collect each day's min and max timestamp. The driver receives one row per day with data."""
    daily_bounds = (
        df.where(col(time_col).isNotNull())
        .groupBy(Period.DAY.of(time_col))
        .agg(F.min(time_col), F.max(time_col))
    )
    return [Span(first, last) for _, first, last in daily_bounds.collect()]


def merge_overlapping_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping spans into a sorted list of disjoint spans."""
    merged: list[Span] = []
    for span in sorted(spans):
        if merged and merged[-1].overlaps(span):
            merged[-1] = Span(merged[-1].first, max(merged[-1].last, span.last))
        else:
            merged.append(span)
    return merged


def coalesce_spans(spans: Iterable[Span], max_spans: int) -> list[Span]:
    """Cover the given spans with at most ``max_spans`` spans, splitting at the largest gaps."""
    merged = merge_overlapping_spans(spans)
    if len(merged) <= max_spans:
        return merged
    indices_by_gap = sorted(
        range(1, len(merged)), key=lambda i: merged[i - 1].last - merged[i].first
    )
    split_indices = [0, *sorted(indices_by_gap[: max_spans - 1]), len(merged)]
    return [
        Span(merged[start].first, merged[end - 1].last)
        for start, end in pairwise(split_indices)
    ]
