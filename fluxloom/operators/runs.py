"""Merge time intervals into runs (gaps and islands) without sorting a whole series in one task."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, when

from fluxloom.functions.times import Duration, bin_index, bin_start, interval
from fluxloom.operators.axis import Axis

Combiners = Mapping[str, Callable[[str], Column]]


def merge_runs(
    intervals: DataFrame, axis: Axis, max_gap: Duration, combiners: Combiners
) -> DataFrame:
    """Merge consecutive intervals separated by at most ``max_gap`` into runs of any length.

    Intervals span ``start_time`` to ``end_time``. Within a series they must not overlap, and at
    most one may start per step. ``combiners`` maps each additional column to keep to an aggregate
    that can be reapplied to its partial results, such as ``F.sum`` or ``F.max``.

    Runs are merged within each chunk first. Only those near a chunk boundary, at most two per
    chunk, can extend further, so only they are merged across chunks in the second pass.
    """
    gap = interval(max_gap)

    def merge_per_group(df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*axis.keys, "_group").orderBy("start_time")
        continues_run = col("start_time") <= lag("end_time").over(window) + gap
        return (
            df.withColumn("_opens", when(continues_run, 0).otherwise(1))
            .withColumn("_run", F.sum("_opens").over(window))
            .groupBy(*axis.keys, "_group", "_run")
            .agg(
                F.min("start_time").alias("start_time"),
                F.max("end_time").alias("end_time"),
                *(agg_func(name).alias(name) for name, agg_func in combiners.items()),
            )
            .drop("_run")
        )

    chunk_runs = merge_per_group(
        intervals.withColumn("_group", bin_index("start_time", axis.chunk))
    )
    chunk_start = bin_start("_group", axis.chunk)
    is_interior = (col("start_time") - gap >= chunk_start) & (
        col("end_time") + gap < chunk_start + interval(axis.chunk)
    )
    regrouped = chunk_runs.withColumn("_group", when(is_interior, col("_group")))
    return merge_per_group(regrouped).drop("_group")


def find_consecutive_runs(df: DataFrame, axis: Axis) -> DataFrame:
    """Return the keys, ``start_time`` and ``end_time`` of each maximal run of consecutive steps."""
    time = col(axis.time)
    intervals = df.select(*axis.keys, time.alias("start_time"), time.alias("end_time"))
    return merge_runs(intervals, axis, axis.step, {})
