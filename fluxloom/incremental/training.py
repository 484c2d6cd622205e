"""Incremental maintenance of the training table."""

from bisect import bisect_left, bisect_right
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fluxloom.concurrency import run_concurrently
from fluxloom.functions.times import as_timedelta
from fluxloom.incremental.catalogue import CatalogueStore
from fluxloom.incremental.ledger import new_files
from fluxloom.incremental.periods import Period, Span
from fluxloom.incremental.series import SeriesStore
from fluxloom.incremental.tables import PeriodTable
from fluxloom.plans.training import HOUR_AHEAD, TrainingConfig, training_table
from fluxloom.sources import filesystem


class TrainingStore:
    """Store for features and labels, along with their upstream series and catalogue tables.

    A row depends on the series from one window before it to one horizon after it, and on all
    events since the previous row, regardless of the gap between them.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        period: Period = Period.DAY,
        settings: TrainingConfig = HOUR_AHEAD,
    ):
        self._root = root
        self._period = period
        self._settings = settings
        self._longest_window = max(map(as_timedelta, settings.windows))
        self.series = SeriesStore(spark, root, period=period)
        self.catalogue = CatalogueStore(spark, root, period.coarser)
        self.table = PeriodTable(
            spark, f"{root}/training_table", settings.schema, period, "time"
        )
        self._index = f"{root}/training_table_last_rows.json"

    def merge_new_files(
        self, samples: DataFrame, report_lines: DataFrame, export_lines: DataFrame
    ) -> None:
        """Merge previously unprocessed files and refresh the affected rows."""
        inputs = {"samples": samples, "reports": report_lines, "exports": export_lines}
        with new_files(f"{self._root}/merged_files", **inputs) as (
            new_samples,
            *new_lines,
        ):
            series_changes, catalogue_changes = run_concurrently(
                self.table.spark,
                lambda: self.series.merge(new_samples),
                lambda: self.catalogue.merge(*new_lines),
            )
            self._refresh(series_changes + catalogue_changes)

    def _refresh(self, changed_spans: list[Span]) -> None:
        last_times = sorted(self._last_rows())
        affected_spans = [self._affected_by(span, last_times) for span in changed_spans]
        periods = self.series.table.periods_within(affected_spans)
        if not periods:
            return
        unchanged_times = [
            time for time in last_times if self._start_of(time) not in periods
        ]
        input_spans = [self._needed_for(period, unchanged_times) for period in periods]
        series, catalogue = (
            store.table.read(store.table.periods_within(input_spans))
            for store in (self.series, self.catalogue)
        )
        self.table.replace(
            training_table(series, catalogue, settings=self._settings), periods
        )
        last_times = unchanged_times + self._find_last_rows(self.table.read(periods))
        filesystem.write_json(
            self.table.spark, self._index, sorted(map(str, last_times))
        )

    def _last_rows(self) -> list[datetime]:
        """Return each period's last timestamp, scanning the table only if the index is missing."""
        indexed_times = filesystem.read_json(self.table.spark, self._index)
        if indexed_times is None:
            return self._find_last_rows(self.table.read())
        return [datetime.fromisoformat(time) for time in indexed_times]

    def _find_last_rows(self, df: DataFrame) -> list[datetime]:
        per_period = df.groupBy(self._period.of("time")).agg(F.max("time"))
        return [last_time for _, last_time in per_period.collect()]

    def _start_of(self, time: datetime) -> date:
        return self._period.span(time.date()).first.date()

    def _affected_by(self, changed_span: Span, sorted_times: list[datetime]) -> Span:
        """Return the span a change can affect, extended to a later row that an event may map to."""
        padded_span = changed_span.widened(
            before=self._settings.horizon, after=self._longest_window
        )
        next_idx = bisect_right(sorted_times, padded_span.last)
        return Span(
            padded_span.first,
            sorted_times[next_idx] if next_idx < len(sorted_times) else datetime.max,
        )

    def _needed_for(self, period: date, sorted_times: list[datetime]) -> Span:
        """Return a period's input span, back to an earlier row that bounds the event lookback."""
        period_span = self._period.span(period)
        n_earlier = bisect_left(sorted_times, period_span.first)
        previous_time = sorted_times[n_earlier - 1] if n_earlier else datetime.min
        return Span(previous_time, period_span.last).widened(
            self._longest_window, self._settings.horizon
        )
