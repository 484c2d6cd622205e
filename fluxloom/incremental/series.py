"""Incrementally maintained minute means and clean series."""

from pyspark.sql import DataFrame, SparkSession

from fluxloom import schemas
from fluxloom.concurrency import run_concurrently
from fluxloom.functions.times import as_timedelta
from fluxloom.incremental.changes import Changes, BoundaryIndex
from fluxloom.incremental.ledger import new_files
from fluxloom.incremental.periods import Period, Span
from fluxloom.incremental.tables import PeriodTable
from fluxloom.operators.axis import Axis
from fluxloom.plans import series
from fluxloom.schemas import BOOLEAN, DOUBLE, LONG, TEXT, TIME


def _with_key_fields(axis: Axis, fields: dict) -> dict:
    return {key: schemas.SAMPLES[key].dataType for key in axis.keys} | fields


class MinuteStore:
    """Store for minute means that handles arbitrarily late-arriving samples.

    A late file can supersede samples that are already part of a mean, so raw samples are retained.
    Storing a sample twice is harmless because samples are deduplicated by timestamp.
    """

    def __init__(
        self, spark: SparkSession, root: str, axis: Axis, period: Period = Period.DAY
    ):
        self._axis = axis
        sample_fields = _with_key_fields(
            axis, {"sample_time": TIME, "src": TEXT, "ord": LONG, "flux": DOUBLE}
        )
        minute_fields = _with_key_fields(
            axis, {axis.time: TIME, "n_samples": LONG, "flux": DOUBLE}
        )
        self._samples = PeriodTable(
            spark,
            f"{root}/samples",
            schemas.build_schema(sample_fields),
            period,
            "sample_time",
        )
        self.table = PeriodTable(
            spark,
            f"{root}/minute_means",
            schemas.build_schema(minute_fields),
            period,
            axis.time,
        )

    def merge(self, samples: DataFrame) -> Changes:
        """Append samples and recompute the means for only the affected hours."""
        changes, _ = run_concurrently(
            self.table.spark,
            lambda: Changes(samples, self._axis.keys, "sample_time"),
            lambda: self._samples.append(series.drop_null_times(samples)),
        )
        means = series.minute_means(
            changes.stored_rows(self._samples, "sample_time"), self._axis
        )
        updated_df = means.select(*self.table.schema.names)
        self.table.rewrite(
            self.table.period.covering(changes.spans),
            lambda existing_df: updated_df.unionByName(
                changes.untouched_rows(existing_df, self._axis.time)
            ),
        )
        return changes


class SeriesStore:
    """Store for the clean series, always equal to a full rebuild from the samples merged so far."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        axis: Axis = series.MERGED_AXIS,
        period: Period = Period.DAY,
    ):
        self._root, self._axis = root, axis
        self._minutes = MinuteStore(spark, root, axis, period)
        self._edges = BoundaryIndex(self._minutes.table, axis, "flux")
        fields = _with_key_fields(
            axis, {axis.time: TIME, "flux_log": DOUBLE, "filled": BOOLEAN}
        )
        self.table = PeriodTable(
            spark,
            f"{root}/clean_series",
            schemas.build_schema(fields),
            period,
            axis.time,
        )

    def merge_new_files(self, samples: DataFrame) -> None:
        """Merge the samples from files that have not already been merged."""
        with new_files(f"{self._root}/merged_files", samples=samples) as (new_samples,):
            self.merge(new_samples)

    def merge(self, samples: DataFrame) -> list[Span]:
        """Insert, update and delete minutes for the samples. Return the potentially affected spans.

        A changed mean affects the interpolated minutes next to it and at the far end of its gaps.
        """
        max_fill_duration = series.FILL_LIMIT * as_timedelta(self._axis.step)
        affected_spans = self._edges.refresh(
            self._minutes.merge(samples), max_fill_duration
        )
        periods = self.table.period.covering(affected_spans)
        self.table.replace(
            series.interpolate_and_log_transform(
                self._edges.context(periods), self._axis
            ),
            periods,
        )
        return affected_spans
