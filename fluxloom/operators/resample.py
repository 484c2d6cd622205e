"""Resampling of irregular time series onto a regular grid."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, expr, inline, lit, struct

from fluxloom.functions.times import bin_index, bin_start, floor_time
from fluxloom.operators.axis import Axis, with_neighbour


def resample_mean(
    samples: DataFrame, axis: Axis, time_col: str, value_col: str
) -> DataFrame:
    """Compute the mean of ``value_col`` for every time step that contains a sample.

    ``n_rows`` counts a step's samples and ``n_samples`` the non-null ones. A step whose samples
    are all null is kept with a null mean, because it still determines the extent of the grid.
    """
    bins = samples.groupBy(
        *axis.keys, bin_index(time_col, axis.step).alias("_step")
    ).agg(
        count("*").alias("n_rows"),
        count(value_col).alias("n_samples"),
        avg(value_col).alias(value_col),
    )
    time = bin_start("_step", axis.step).alias(axis.time)
    return bins.select(*axis.keys, time, "n_rows", "n_samples", value_col)


def complete_grid(df: DataFrame, axis: Axis) -> DataFrame:
    """Add a row of nulls for every missing step between a series' first and last row.

    Each row is exploded into the steps up to the next row. Gaps are split into chunks first, so
    that even a multi-year gap is distributed across the cluster.
    """
    step = bin_index(axis.time, axis.step)
    chunk_width = axis.steps(axis.chunk)
    masked_values = {
        name: expr(f"IF(_at = _step, `{name}`, NULL)")
        for name in df.columns
        if name not in (*axis.keys, axis.time)
    }
    return (
        with_neighbour(df.withColumn("_step", step), axis, "_next", col("_step"), 1)
        .selectExpr("*", "coalesce(_next - 1, _step) AS _last")
        .selectExpr("*", f"explode(sequence(_step, _last, {chunk_width})) AS _first")
        .repartition(
            df.sparkSession.sparkContext.defaultParallelism, *axis.keys, "_first"
        )
        .selectExpr(
            "*",
            f"explode(sequence(_first, least(_first + {chunk_width - 1}, _last))) AS _at",
        )
        .withColumns({axis.time: bin_start("_at", axis.step), **masked_values})
        .select(*df.columns)
    )


def roll_up(
    samples: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    grains: Sequence[str],
) -> DataFrame:
    """Compute the count, mean, min and max per bin at each of ``grains``, listed finest first.

    The samples are aggregated once, to the finest grain; coarser grains are rolled up from it.
    """
    finest_axis = Axis(step=grains[0])
    for grain in grains:
        finest_axis.steps(grain)
    fine_bins = (
        samples.where(col(value_col).isNotNull())
        .groupBy(*keys, bin_index(time_col, finest_axis.step).alias("_step"))
        .agg(
            count("*").alias("_count"),
            F.sum(value_col).alias("_sum"),
            F.min(value_col).alias("_min"),
            F.max(value_col).alias("_max"),
        )
        .withColumn("_start", bin_start("_step", finest_axis.step))
    )
    containing_bins = [
        struct(
            lit(grain).alias("grain"), floor_time("_start", grain).alias("bin_start")
        )
        for grain in grains
    ]
    return (
        fine_bins.select("*", inline(array(*containing_bins)))
        .groupBy(*keys, "grain", "bin_start")
        .agg(
            F.sum("_count").alias("n_samples"),
            (F.sum("_sum") / F.sum("_count")).alias(f"mean_{value_col}"),
            F.min("_min").alias(f"min_{value_col}"),
            F.max("_max").alias(f"max_{value_col}"),
        )
    )
