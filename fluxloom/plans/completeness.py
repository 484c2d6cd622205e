"""Catalogue completeness: reconcile flares measured by the sensors with catalogued events."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, explode, sequence, struct

from fluxloom.functions.flux import is_finite
from fluxloom.functions.times import Duration, bin_index, bin_start
from fluxloom.operators.asof import asof_join, nearest_per_step
from fluxloom.operators.runs import find_consecutive_runs
from fluxloom.plans.series import MERGED_AXIS, sampled_minutes
from fluxloom.workspace import materialize

# A catalogued event matches a measured flare if their peaks are at most this far apart.
CATALOGUE_MATCH_TOLERANCE = "5min"


def measured_flares(rises: DataFrame) -> DataFrame:
    """Transitively merge overlapping flux rises (endpoints inclusive) from all sensors into flares.

    Returns each flare's earliest ``start_time``, the ``peak_time`` and ``peak_flux`` of its highest
    rise (the earliest on ties), and ``n_detecting``, the number of sensors that detected it.

    To avoid a self-join, a flare is defined as a run of consecutive minutes in which some rise
    continues into the next minute, and each rise is as-of joined to the latest run start.
    ``rises`` should be materialized.
    """
    start_step = bin_index("start_time", MERGED_AXIS.step)
    peak_step = bin_index("peak_time", MERGED_AXIS.step)
    rising_minutes = (
        rises.select(explode(sequence(start_step, peak_step - 1)).alias("step"))
        .distinct()
        .select(bin_start("step", MERGED_AXIS.step).alias(MERGED_AXIS.time))
    )
    onsets = materialize(
        find_consecutive_runs(rising_minutes, MERGED_AXIS).selectExpr(
            "start_time AS onset"
        )
    )
    highest_peak = F.min(struct(-col("peak_flux"), "peak_time", "peak_flux"))
    return (
        asof_join(rises, onsets, replace(MERGED_AXIS, time="start_time"), "onset")
        .groupBy(col("onset").alias("start_time"))
        .agg(
            highest_peak.alias("highest"),
            count_distinct("sensor_id").alias("n_detecting"),
        )
        .select("start_time", "highest.peak_time", "highest.peak_flux", "n_detecting")
    )


def with_observer_count(flares: DataFrame, samples: DataFrame) -> DataFrame:
    """Add ``n_observing``, the number of sensors with finite flux in the ``peak_time`` minute."""
    observer_counts = (
        sampled_minutes(samples.where(is_finite("flux")))
        .groupBy(col("time").alias("peak_time"))
        .agg(count("*").alias("n_observing"))
    )
    joined = flares.join(observer_counts, "peak_time", "left").fillna(
        {"n_observing": 0}
    )
    return joined.select(*flares.columns, "n_observing")


def with_catalogue_entry(
    flares: DataFrame,
    catalogue: DataFrame,
    tolerance: Duration = CATALOGUE_MATCH_TOLERANCE,
) -> DataFrame:
    """Add ``catalogue_time`` and ``catalogue_class`` of the event nearest to each ``peak_time``.

    Ties are broken by earliest time. Both columns are null if no event is within ``tolerance``,
    meaning the flare is missing from the catalogue and therefore from every label.
    """
    entries = catalogue.selectExpr(
        "datetime AS catalogue_time", "class AS catalogue_class"
    )
    peak_axis = replace(MERGED_AXIS, time="peak_time")
    nearest = nearest_per_step(entries, peak_axis, "catalogue_time", tolerance)
    return flares.join(nearest, "peak_time", "left").select(
        *flares.columns, *entries.columns
    )
