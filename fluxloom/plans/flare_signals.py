"""Flare analysis on sensor data: detection, peak validation, fluence and mean profiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from fluxloom.functions.classes import class_letter, flux_to_letter
from fluxloom.functions.times import Duration, floor_time, interval
from fluxloom.operators.axis import Axis, Chunks
from fluxloom.operators.intervals import aggregate_intervals
from fluxloom.operators.joins import range_join, lookup_join
from fluxloom.operators.runs import merge_runs
from fluxloom.plans.records import select_flare_records, is_flare
from fluxloom.plans.series import MERGED_AXIS, PER_SENSOR_AXIS, filter_above_noise_floor
from fluxloom.plans.training import event_severities
from fluxloom.workspace import materialize

# A flare is a strictly increasing run of at least this many minutes, rising by at least this factor.
MIN_RISE_MINUTES, MIN_RISE_FACTOR = 4, 1.4
# Maximum time after the peak to search for the end of a flare.
MAX_DECAY = "180min"
SECONDS_PER_MINUTE = 60


def find_rises(minutes: DataFrame, axis: Axis = PER_SENSOR_AXIS) -> DataFrame:
    """Return the start and peak time and flux of rises that meet the minimum duration and factor."""
    means = filter_above_noise_floor(minutes).select(*axis.keys, axis.time, "flux")
    step_interval = interval(axis.step)
    chunks = Chunks(axis, before=1)
    previous_flux = F.max("flux").over(chunks.window.rangeBetween(-1, -1))
    rising_minutes = (
        chunks.gather(chunks.spread(means).withColumn("start_flux", previous_flux))
        .where("flux > start_flux")
        .withColumns({"start_time": col(axis.time), "end_time": col(axis.time)})
        .withColumnRenamed("flux", "peak_flux")
    )
    return (
        merge_runs(
            rising_minutes, axis, axis.step, {"start_flux": F.min, "peak_flux": F.max}
        )
        .withColumn("start_time", col("start_time") - step_interval)
        .withColumnRenamed("end_time", "peak_time")
        .where(
            col("peak_time")
            >= col("start_time") + step_interval * (MIN_RISE_MINUTES - 1)
        )
        .where(col("peak_flux") >= MIN_RISE_FACTOR * col("start_flux"))
    )


def detect_flares(minutes: DataFrame, axis: Axis = PER_SENSOR_AXIS) -> DataFrame:
    """Detect flares as strictly increasing runs of minute means that meet the rise thresholds.

    A flare ends at the first minute after its peak with flux at or below the midpoint of its start
    and peak flux; ``end_time`` is null if there is none within ``MAX_DECAY``.
    """
    means = materialize(
        filter_above_noise_floor(minutes).select(*axis.keys, axis.time, "flux")
    )
    rises = materialize(find_rises(means, axis))
    end_times = (
        range_join(rises, means, axis, "peak_time", range(1, axis.steps(MAX_DECAY) + 1))
        .where("flux <= (start_flux + peak_flux) / 2")
        .groupBy(*axis.keys, "start_time")
        .agg(F.min(axis.time).alias("end_time"))
    )
    return rises.join(end_times, [*axis.keys, "start_time"], "left").select(
        *axis.keys, "start_time", "peak_time", "end_time", "start_flux", "peak_flux"
    )


def check_peaks(
    records: DataFrame, minutes: DataFrame, tolerance: Duration = "5min"
) -> DataFrame:
    """Compare each flare record's class letter with the maximum minute mean around its peak."""
    flares = select_flare_records(records).select(
        "record_id",
        "fl_goescls",
        floor_time("event_peaktime", MERGED_AXIS.step).alias("peak_minute"),
    )
    offsets = range(-MERGED_AXIS.steps(tolerance), MERGED_AXIS.steps(tolerance) + 1)
    measured_peaks = (
        range_join(
            flares.select("peak_minute").distinct(),
            minutes,
            MERGED_AXIS,
            "peak_minute",
            offsets,
        )
        .groupBy("peak_minute")
        .agg(F.max("flux").alias("measured_flux"))
    )
    measured_letter = flux_to_letter(col("measured_flux"))
    return lookup_join(flares, measured_peaks, ["peak_minute"]).select(
        "record_id",
        "fl_goescls",
        "measured_flux",
        measured_letter.alias("measured_letter"),
        (measured_letter == class_letter(col("fl_goescls"))).alias("agrees"),
    )


def fluence(records: DataFrame, minutes: DataFrame) -> DataFrame:
    """Integrate the minute means over each flare record, in J/m^2. Gaps are not filled."""
    intervals = records.where(
        is_flare() & (col("event_starttime") <= col("event_endtime"))
    ).select("record_id", "event_starttime", "event_endtime")
    totals = aggregate_intervals(
        intervals, minutes, MERGED_AXIS, "flux", "event_starttime", "event_endtime"
    )
    return totals.selectExpr(
        "record_id",
        "n_rows AS n_minutes",
        f"{SECONDS_PER_MINUTE} * total AS fluence",
        "peak AS peak_flux",
    )


def superposed_profile(
    catalogue: DataFrame,
    series: DataFrame,
    before: Duration = "60min",
    after: Duration = "120min",
) -> DataFrame:
    """Compute the mean log flux at each offset from the catalogued peaks, per severity.

    Events with the same minute and severity are aggregated before the join and weighted by count.
    """
    peaks = (
        event_severities(catalogue)
        .groupBy(
            "severity", floor_time("event_time", MERGED_AXIS.step).alias("peak_minute")
        )
        .agg(count("*").alias("weight"))
    )
    offsets = range(-MERGED_AXIS.steps(before), MERGED_AXIS.steps(after) + 1)
    return (
        range_join(peaks, series, MERGED_AXIS, "peak_minute", offsets)
        .groupBy("severity", col("offset").alias("offset_minutes"))
        .agg(
            F.sum("weight").alias("n_events"),
            expr("sum(weight * flux_log) / sum(weight) AS mean_flux_log"),
        )
    )
