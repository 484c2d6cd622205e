"""Track which time ranges of a series a batch changes, including its effects across gaps."""

from collections.abc import Collection, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    inline,
    lit,
    struct,
    when,
)

from fluxloom.functions.times import Duration, bin_index, bin_start
from fluxloom.incremental.periods import (
    Period,
    Span,
    collect_daily_spans,
    coalesce_spans,
)
from fluxloom.incremental.tables import PeriodTable
from fluxloom.operators.axis import Axis, with_neighbour
from fluxloom.operators.joins import LookupTable

_HOUR = timedelta(hours=1)
# Every scanned row is tested against each range, so cap the ranges regardless of batch size.
_N_SCAN_RANGES = 8


class Changes:
    """The hours in which a batch has rows, for each series.

    Attributes:
        hours: The series keys and ``_hour``, the index of each changed hour.
        spans: Daily time spans covering the changed hours across all series.
    """

    def __init__(self, batch_df: DataFrame, keys: Sequence[str], time: str):
        self._keys = list(keys)
        changed_hours = batch_df.where(col(time).isNotNull()).select(
            *keys, bin_index(time, _HOUR).alias("_hour")
        )
        self._touched = LookupTable(changed_hours.distinct())
        self.hours = self._touched.rows
        hour_start_spans = collect_daily_spans(
            self.hours.select(bin_start("_hour", _HOUR).alias("start")), "start"
        )
        self.spans = [
            span.widened(after=_HOUR - timedelta.resolution)
            for span in hour_start_spans
        ]

    def stored_rows(self, table: PeriodTable, time: str) -> DataFrame:
        """Read the rows of ``table`` that fall within the changed hours."""
        df = table.read(table.period.covering(self.spans))
        # Files are sorted by time, so range filters enable data skipping. The join drops the rest.
        range_predicates = [
            f"`{time}` >= TIMESTAMP_NTZ '{first}' AND `{time}` <= TIMESTAMP_NTZ '{last}'"
            for first, last in coalesce_spans(self.spans, _N_SCAN_RANGES)
        ]
        return self._join_hours(
            df.where(" OR ".join(range_predicates) or "false"), time, "left_semi"
        )

    def untouched_rows(self, df: DataFrame, time: str) -> DataFrame:
        """Return the rows of ``df`` that fall outside the changed hours."""
        return self._join_hours(df, time, "left_anti")

    def _join_hours(self, df: DataFrame, time: str, how: str) -> DataFrame:
        binned_df = df.withColumn("_hour", bin_index(time, _HOUR))
        return binned_df.join(self._touched.side, [*self._keys, "_hour"], how).drop(
            "_hour"
        )


class BoundaryIndex:
    """Index of a stored series' first and last rows per period, overall and with a non-null value.

    A gap can last years. Boundary rows supply the values on its far side, so changed periods can be
    recomputed without reading others. Every batch reads the whole index, so it is stored by year.
    """

    def __init__(self, table: PeriodTable, axis: Axis, value_col: str):
        self._table = table
        self._axis = axis
        self._has_value = col(value_col).isNotNull()
        path = f"{table.path}_edges"
        self._edges = PeriodTable(
            table.spark, path, table.schema, Period.YEAR, axis.time
        )

    def context(self, periods: Collection[date]) -> DataFrame:
        """Return all rows of the given periods, plus the boundary rows of all other periods."""
        other_boundaries = self._edges.read().where(~self._table.holds(periods))
        return self._table.read(periods).unionByName(other_boundaries)

    def refresh(self, changes: Changes, reach: Duration) -> list[Span]:
        """Update the index after changes to the table and return the potentially affected spans.

        These extend ``reach`` around each changed hour and the nearest value on either side of it.
        """
        if not changes.spans:
            return []
        periods = self._table.period.covering(changes.spans)
        new_boundaries = self._edges_of(self._table.read(periods))
        is_unchanged = ~self._table.holds(periods)
        self._edges.rewrite(
            self._edges.period.covering(changes.spans),
            lambda existing_df: existing_df.where(is_unchanged).unionByName(
                new_boundaries
            ),
        )
        neighbour_spans = collect_daily_spans(
            self._nearest_values(self.context(periods), changes), "nearest"
        )
        return [span.widened(reach, reach) for span in changes.spans + neighbour_spans]

    def _edges_of(self, df: DataFrame) -> DataFrame:
        keys, time = self._axis.keys, self._axis.time
        row = struct(time, *(name for name in df.columns if name not in (*keys, time)))
        non_null_row = when(self._has_value, row)
        boundaries = array(
            F.min(row), F.max(row), F.min(non_null_row), F.max(non_null_row)
        )
        return (
            df.groupBy(*keys, self._table.period.of(time))
            .agg(array_distinct(array_compact(boundaries)).alias("_ends"))
            .select(*keys, inline("_ends"))
        )

    def _nearest_values(self, df: DataFrame, changes: Changes) -> DataFrame:
        """Return the times of the nearest non-null values around each run of changed hours."""
        keys, time = self._axis.keys, self._axis.time
        hourly_df = (
            df.where(self._has_value)
            .select(*keys, bin_index(time, _HOUR).alias("_hour"), time)
            .unionByName(changes.hours.withColumn("_touched", lit(True)), True)
            .groupBy(*keys, "_hour")
            .agg(
                F.min(time).alias("_first"),
                F.max(time).alias("_last"),
                F.max("_touched").alias("_touched"),
            )
            .withColumn(time, bin_start("_hour", _HOUR))
        )
        hourly_axis = Axis(keys, time, step=_HOUR, chunk="240d")
        with_next_df = with_neighbour(
            hourly_df, hourly_axis, "_next", struct("_first", "_touched"), 1
        )
        neighbour_times_sql = (
            "array(IF(_touched, _next._first, NULL), IF(_next._touched, _last, NULL))"
        )
        return with_next_df.selectExpr(f"explode({neighbour_times_sql}) AS nearest")
