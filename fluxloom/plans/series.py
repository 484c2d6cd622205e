"""Build the clean series from raw flux samples: deduplicate, resample, interpolate, log-transform.

The ``axis`` argument sets the grouping. ``MERGED_AXIS`` treats all sensors as one series and
``PER_SENSOR_AXIS`` partitions by sensor.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, log10, struct, when

from fluxloom.functions.flux import FLUX_FLOOR, clipped_log, finite_or_null
from fluxloom.functions.times import bin_index, bin_start, interval
from fluxloom.operators.axis import Axis
from fluxloom.operators.dedup import keep_first
from fluxloom.operators.gaps import find_gaps, interpolate
from fluxloom.operators.resample import complete_grid, resample_mean, roll_up

MERGED_AXIS = Axis()
PER_SENSOR_AXIS = Axis(keys=("sensor_id",))

# Maximum number of minutes to interpolate from each side of a gap.
FILL_LIMIT = 5
# A sample is late if its file arrived more than this long after the sample time.
LATENESS_THRESHOLD = "24h"
ROLLUP_GRAINS = ("5min", "1h", "1d")


def is_late() -> Column:
    """Return a boolean column flagging late samples. A null timestamp counts as not late."""
    deadline = col("sample_time") + interval(LATENESS_THRESHOLD)
    return coalesce(col("arrived_at") > deadline, lit(False))


def drop_null_times(samples: DataFrame) -> DataFrame:
    """Drop samples with a null ``sample_time``."""
    return samples.where("sample_time IS NOT NULL")


def deduplicate_samples(samples: DataFrame, axis: Axis = MERGED_AXIS) -> DataFrame:
    """Keep the first sample per series and timestamp, ordered by file name and position.

    The ordering ignores flux, so a first sample with missing flux takes precedence over a valid
    later one. Non-finite flux values are replaced with null.
    """
    candidates = drop_null_times(samples).select(
        *axis.keys, "sample_time", "src", "ord", "flux"
    )
    deduplicated = keep_first(candidates, [*axis.keys, "sample_time"], ["src", "ord"])
    return deduplicated.withColumn("flux", finite_or_null("flux"))


def minute_means(samples: DataFrame, axis: Axis = MERGED_AXIS) -> DataFrame:
    """Average the linear flux of the deduplicated samples per minute, including negative values."""
    return resample_mean(
        deduplicate_samples(samples, axis), axis, "sample_time", "flux"
    )


def sampled_minutes(samples: DataFrame, axis: Axis = PER_SENSOR_AXIS) -> DataFrame:
    """Return the distinct minutes in which each series has at least one sample."""
    step = bin_index("sample_time", axis.step).alias("_step")
    minutes = drop_null_times(samples).select(*axis.keys, step).distinct()
    return minutes.select(*axis.keys, bin_start("_step", axis.step).alias(axis.time))


def interpolate_and_log_transform(
    minutes: DataFrame, axis: Axis = MERGED_AXIS, limit: int = FILL_LIMIT
) -> DataFrame:
    """Interpolate minute means on the linear scale, then add the clipped ``flux_log``."""
    interpolated = interpolate(minutes, axis, "flux", limit)
    return interpolated.select(
        *axis.keys, axis.time, "flux", clipped_log("flux").alias("flux_log"), "filled"
    )


def clean_series(
    samples: DataFrame, axis: Axis = MERGED_AXIS, limit: int = FILL_LIMIT
) -> DataFrame:
    """Build the gap-filled series: the keys, ``time``, ``flux``, ``flux_log`` and ``filled``."""
    return interpolate_and_log_transform(minute_means(samples, axis), axis, limit)


def observed_log_flux(minutes: DataFrame, axis: Axis = PER_SENSOR_AXIS) -> DataFrame:
    """Return the clipped ``flux_log`` for minutes with a non-null mean, without look-ahead."""
    observed = minutes.where("flux IS NOT NULL")
    return observed.select(*axis.keys, axis.time, clipped_log("flux").alias("flux_log"))


def filter_above_noise_floor(minutes: DataFrame) -> DataFrame:
    """Keep the minutes whose mean flux exceeds the noise floor and add ``flux_log``."""
    return minutes.where(col("flux") > FLUX_FLOOR).withColumn("flux_log", log10("flux"))


def build_minute_grid(minutes: DataFrame, axis: Axis = MERGED_AXIS) -> DataFrame:
    """Reindex minute means to a dense grid; empty minutes get zero samples and a null flux."""
    grid = complete_grid(
        minutes.select(*axis.keys, axis.time, "n_samples", "flux"), axis
    )
    return grid.fillna({"n_samples": 0})


def find_minute_gaps(
    minutes: DataFrame, axis: Axis = MERGED_AXIS, limit: int = FILL_LIMIT
) -> DataFrame:
    """Return each run of empty minutes and how many of them the clean series interpolates."""
    return find_gaps(minutes, axis, "flux", limit).withColumnRenamed(
        "n_steps", "n_minutes"
    )


def build_rollups(samples: DataFrame, axis: Axis = PER_SENSOR_AXIS) -> DataFrame:
    """Compute count, mean and range of the deduplicated samples at each of ``ROLLUP_GRAINS``."""
    return roll_up(
        deduplicate_samples(samples, axis),
        axis.keys,
        "sample_time",
        "flux",
        ROLLUP_GRAINS,
    )


def late_sample_impact(samples: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Return the minutes of the clean series that differ when late samples are included.

    Both versions are built in one pass, which selects the first on-time sample and the first
    sample overall for each timestamp.
    """
    sample = struct("src", "ord", "flux")
    versions = (
        drop_null_times(samples)
        .groupBy("sample_time")
        .agg(F.min(when(~is_late(), sample)).alias("old"), F.min(sample).alias("new"))
        .selectExpr(
            "sample_time", "stack(2, false, old, true, new) AS (is_new, winner)"
        )
        .where("winner IS NOT NULL")
        .select("is_new", "sample_time", "winner.flux")
        .withColumn("flux", finite_or_null("flux"))
    )
    axis = replace(MERGED_AXIS, keys=("is_new",))
    versioned_series = interpolate_and_log_transform(
        resample_mean(versions, axis, "sample_time", "flux"), axis
    )
    old = col("old_flux_log")
    new = col("new_flux_log")
    change_type = (
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(F.abs(new - old) > tolerance, "changed")
    )
    return (
        versioned_series.groupBy("time")
        .agg(
            expr("max(flux_log) FILTER (WHERE NOT is_new) AS old_flux_log"),
            expr("max(flux_log) FILTER (WHERE is_new) AS new_flux_log"),
        )
        .select("time", change_type.alias("change"), old, new)
        .where("change IS NOT NULL")
    )
