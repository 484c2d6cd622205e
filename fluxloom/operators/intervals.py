"""Aggregate a time series over intervals that may be long and may overlap heavily."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from fluxloom.functions.times import bin_index, next_bin_index
from fluxloom.operators.axis import Axis
from fluxloom.operators.joins import lookup_join

_FAN_OUT = 16


def aggregate_intervals(
    intervals: DataFrame,
    series: DataFrame,
    axis: Axis,
    value_col: str,
    start_col: str,
    end_col: str,
    n_levels: int = 5,
) -> DataFrame:
    """Add ``n_rows``, ``total`` and ``peak`` of ``value_col`` from ``start_col`` to ``end_col``.

    Both bounds are inclusive. An interval with no values gets 0, null and null respectively.

    The series is pre-aggregated into blocks of 1, 16, 256, ... steps, over ``n_levels`` sizes. Each
    distinct interval is decomposed into the largest blocks that fit, at most 30 of each smaller
    size, so its cost is logarithmic in its length and duplicate intervals are computed once.
    """
    block_sizes = [_FAN_OUT**level for level in range(n_levels)]
    exploded_sizes = expr(
        f"explode(array({', '.join(f'{size}L' for size in block_sizes)}))"
    )
    block_stats = (
        series.where(col(value_col).isNotNull())
        .withColumn("_step", bin_index(axis.time, axis.step))
        .withColumn("_size", exploded_sizes)
        .groupBy(*axis.keys, "_size", expr("_step div _size AS _block"))
        .agg(
            count("*").alias("n_rows"),
            F.sum(value_col).alias("total"),
            F.max(value_col).alias("peak"),
        )
    )

    # Step and block ranges are half-open from here on.
    step_ranges = intervals.withColumns(
        {
            "_from": next_bin_index(start_col, axis.step),
            "_to": bin_index(end_col, axis.step) + 1,
        }
    )
    interval_key = [*axis.keys, "_from", "_to"]
    interval_blocks = (
        step_ranges.select(*interval_key)
        .distinct()
        .withColumn("_size", exploded_sizes)
        .selectExpr(
            "*", "(_from + _size - 1) div _size AS _first", "_to div _size AS _last"
        )
        .selectExpr(
            "*",
            f"_first + pmod(-_first, {_FAN_OUT}) AS _covered_from",
            f"_last - pmod(_last, {_FAN_OUT}) AS _covered_to",
        )
        .selectExpr(
            "*",
            f"_size < {block_sizes[-1]} AND _covered_from < _covered_to AS _covered",
        )
        .selectExpr(
            "*",
            """stack(2, _first, IF(_covered, _covered_from, _last),
                        IF(_covered, _covered_to, _last), _last) AS (_left, _right)""",
        )
        .where("_left < _right")
        .select(
            *interval_key,
            "_size",
            expr("explode(sequence(_left, _right - 1)) AS _block"),
        )
    )
    interval_stats = (
        lookup_join(
            interval_blocks, block_stats, [*axis.keys, "_size", "_block"], "inner"
        )
        .groupBy(*interval_key)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("total").alias("total"),
            F.max("peak").alias("peak"),
        )
    )
    return lookup_join(step_ranges, interval_stats, interval_key).select(
        *intervals.columns, coalesce("n_rows", lit(0)).alias("n_rows"), "total", "peak"
    )
