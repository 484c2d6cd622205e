"""Build the training table: trailing log flux statistics labelled with upcoming flare severity."""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, explode, lag, when
from pyspark.sql.types import StructType

from fluxloom import schemas
from fluxloom.functions.classes import LABELS, severity
from fluxloom.functions.flux import is_finite
from fluxloom.functions.times import Duration, ceil_time, interval
from fluxloom.operators.asof import asof_join, limit_forward_fill
from fluxloom.operators.axis import Axis, Chunks, union_by_bucket
from fluxloom.operators.rolling import (
    forward_max,
    gather_with_trailing_stats,
    forward_max_column,
    stat_columns,
    trailing_stats,
)
from fluxloom.plans.series import MERGED_AXIS


@dataclass(frozen=True)
class TrainingConfig:
    """Feature and label configuration for a training table.

    Attributes:
        windows: The lengths of the trailing windows, as they appear in the column names.
        horizon: The forecast horizon of the label.
        label_mode: ``aligned`` first aligns events to rows, see ``training_table``; ``strict``
            uses the exact event timestamps, see ``strict_labels``.
    """

    windows: tuple[str, ...] = ("15min", "30min", "60min", "180min")
    horizon: str = "60min"
    label_mode: Literal["aligned", "strict"] = "aligned"

    def __post_init__(self) -> None:
        if self.label_mode not in ("aligned", "strict"):
            raise ValueError(f"unknown label mode {self.label_mode!r}")

    @property
    def features(self) -> list[str]:
        """The column names of the log flux and its statistics, in table order."""
        return ["flux_log", *stat_columns("flux_log", self.windows)]

    @property
    def schema(self) -> StructType:
        """The training table schema for a single series."""
        feature_types = dict.fromkeys(self.features, schemas.DOUBLE)
        return schemas.build_schema(
            {"time": schemas.TIME, **feature_types, "label": schemas.LONG}
        )


HOUR_AHEAD = TrainingConfig()
DAY_AHEAD = TrainingConfig(windows=("6h", "24h", "168h"), horizon="24h")


def event_severities(catalogue: DataFrame) -> DataFrame:
    """Return ``event_time`` and ``severity`` for every catalogued flare."""
    return catalogue.select(
        col("datetime").alias("event_time"), severity(col("class")).alias("severity")
    )


def with_features(
    series: DataFrame,
    axis: Axis = MERGED_AXIS,
    settings: TrainingConfig = HOUR_AHEAD,
    min_rows: int = 1,
    n_lanes: int | None = None,
) -> DataFrame:
    """Add the trailing mean and standard deviation of ``flux_log`` for each window."""
    finite_rows = series.where(is_finite("flux_log"))
    return trailing_stats(
        finite_rows, axis, "flux_log", settings.windows, min_rows, n_lanes=n_lanes
    )


def with_complete_features(
    series: DataFrame, axis: Axis = MERGED_AXIS, settings: TrainingConfig = HOUR_AHEAD
) -> DataFrame:
    """Apply ``with_features``, dropping rows with a single-row window (no standard deviation)."""
    return with_features(series, axis, settings, min_rows=2)


def align_events(
    timeline: DataFrame, events: DataFrame, axis: Axis = MERGED_AXIS
) -> DataFrame:
    """As-of join each row to the latest event in ``[previous row's time, time]``.

    Adds ``event_time`` and ``severity``, which are null and 0 for unmatched rows. The latest
    event is selected regardless of severity, with no limit on its age. The timeline is
    read twice.
    """
    matched = asof_join(timeline, events, axis, "event_time")
    return limit_forward_fill(matched, axis, "event_time", ["severity"]).fillna(
        {"severity": 0}
    )


def strict_labels(
    df: DataFrame,
    events: DataFrame,
    axis: Axis = MERGED_AXIS,
    horizon: Duration = HOUR_AHEAD.horizon,
    name: str = "label",
) -> DataFrame:
    """Add the maximum event severity in ``(time, time + horizon]``, or 0 if there are no events.

    Includes events that fall in a gap of the series or after its end.
    """
    preceding_step_time = ceil_time("event_time", axis.step) - interval(axis.step)
    severity_per_step = (
        events.where("event_time IS NOT NULL")
        .groupBy(preceding_step_time.alias(axis.time))
        .agg(F.max("severity").alias("_severity"))
    )
    combined, bucket_axis = union_by_bucket(df, severity_per_step, axis)
    labelled = forward_max(combined, bucket_axis, "_severity", horizon, LABELS, name)
    return labelled.where("_severity IS NULL").drop("_severity", *bucket_axis.keys)


def training_table(
    series: DataFrame,
    catalogue: DataFrame,
    axis: Axis = MERGED_AXIS,
    settings: TrainingConfig = HOUR_AHEAD,
) -> DataFrame:
    """Build the training table with the keys, ``time``, the features and ``label``.

    Rows with an undefined standard deviation are dropped but still contribute to later windows.
    In ``aligned`` mode, events are then aligned to the remaining rows as in ``align_events``, and
    the label is the maximum aligned severity in ``[time, time + horizon)``. Events with the same
    timestamp resolve to the most severe, so the catalogue need not be deduplicated.

    Materialize ``series`` first, as it is read more than once. ``aligned`` mode shuffles it three
    times, never with the feature columns: twice with only keys and timestamps, to find the few
    rows that match events, and once to compute all windows.
    """
    series = series.select(*axis.keys, axis.time, "flux_log").where(
        is_finite("flux_log")
    )
    events = event_severities(catalogue)
    if settings.label_mode == "strict":
        features = with_complete_features(series, axis, settings)
        labelled = strict_labels(features, events, axis, settings.horizon)
    else:
        window_steps = [axis.steps(window) for window in settings.windows]
        event_rows = _event_label_rows(
            _rows_with_predecessor(series, axis, min(window_steps)), events, axis
        )
        chunks = Chunks(
            axis, before=max(window_steps) - 1, after=axis.steps(settings.horizon) - 1
        )
        chunked = (
            chunks.spread(series.unionByName(event_rows, allowMissingColumns=True))
            .withColumn("label", forward_max_column(chunks, "severity", LABELS))
            .where("severity IS NULL")
        )
        labelled = gather_with_trailing_stats(
            chunked, chunks, "flux_log", settings.windows, min_rows=2
        )
    return labelled.select(*axis.keys, axis.time, *settings.features, "label")


def _rows_with_predecessor(series: DataFrame, axis: Axis, n_steps: int) -> DataFrame:
    """Return the keys and timestamps of rows less than ``n_steps`` after the previous row."""
    chunks = Chunks(axis, before=n_steps - 1)
    step_delta = col("_step") - lag("_step").over(chunks.window)
    times = chunks.spread(series.select(*axis.keys, axis.time)).withColumn(
        "_pause", step_delta
    )
    return chunks.gather(times.where(col("_pause") < n_steps)).drop("_pause")


def _event_label_rows(timeline: DataFrame, events: DataFrame, axis: Axis) -> DataFrame:
    """Return rows with a nonzero ``align_events`` severity, at most two per event and series."""
    time = col(axis.time)
    event_time = col("event_time")
    aligned_times = array(
        F.min(when(time == event_time, time)), F.min(when(time > event_time, time))
    )
    return (
        asof_join(timeline, events, axis, "event_time")
        .where("severity > 0")
        .groupBy(*axis.keys, "event_time", "severity")
        .agg(array_compact(aligned_times).alias("_times"))
        .select(*axis.keys, explode("_times").alias(axis.time), "severity")
    )
