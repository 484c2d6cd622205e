"""Trailing and forward windows over a series. Windows are time-based, so gaps mean fewer rows.

Spark recomputes a sliding frame for every row, which costs O(rows * window length). These
operators use only expanding frames, so a one-week window costs no more per row than 15 minutes.
"""

import math
from collections.abc import Sequence
from dataclasses import replace

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, lit, pmod, when, xxhash64
from pyspark.sql.types import StructType

from fluxloom.functions.times import Duration, bin_start
from fluxloom.operators.axis import Axis, Chunks

# Running-total terms for the mean and variance of a value split into high and low parts.
_MOMENT_TERMS = {
    "n": "1L",
    "h": "_high",
    "l": "_low",
    "hh": "_high * _high",
    "hl": "_high * _low",
    "ll": "_low * _low",
}
_MAX_ABS_LOG = 512.0


def stat_columns(value_col: str, windows: Sequence[str]) -> list[str]:
    """Return the names of the columns that ``trailing_stats`` adds, in order."""
    return [
        f"{value_col}_{stat}_{window}" for window in windows for stat in ("mean", "std")
    ]


def trailing_stats(
    df: DataFrame,
    axis: Axis,
    value_col: str,
    windows: Sequence[str],
    min_rows: int = 1,
    bound: float = _MAX_ABS_LOG,
    n_lanes: int | None = None,
) -> DataFrame:
    """Add the mean and sample standard deviation of ``value_col`` over each window ``(t - w, t]``.

    Partial windows are included; the standard deviation is null for a single row and 0 for constant
    values. A row with fewer than ``min_rows`` in any of its windows is dropped, but still
    contributes to later windows.

    A window's sums are the difference of two running totals. Floating-point cancellation would lose
    the variance of a nearly constant signal, so each value is split into two integers whose sums
    and products are exact. The resolution is about 1e-14 of ``bound``, the maximum absolute value
    allowed; the default covers the logarithm of any double. Null or out-of-bounds values raise an
    error.

    With ``n_lanes``, the series in each time chunk are hashed into at most that many partitions.
    The output can then be written by day without shuffling the statistics.
    """
    chunks = Chunks(axis, before=max(map(axis.steps, windows)) - 1)
    # Repartition and sort up front, or Spark would do so with all moment terms added to each row.
    chunked = chunks.spread(df)
    if n_lanes and axis.keys:
        n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        bucketed = chunked.withColumn("_lane", pmod(xxhash64(*axis.keys), lit(n_lanes)))
        partitioned = bucketed.repartition(n_partitions, "_lane", "_chunk")
        chunks = replace(chunks, axis=replace(axis, keys=(*axis.keys, "_lane")))
    else:
        partitioned = chunked.repartition(*axis.keys, "_chunk")
    ordered = partitioned.sortWithinPartitions(*chunks.axis.keys, "_chunk", "_step")
    return gather_with_trailing_stats(
        ordered, chunks, value_col, windows, min_rows, bound
    ).drop("_lane")


def gather_with_trailing_stats(
    chunked: DataFrame,
    chunks: Chunks,
    value_col: str,
    windows: Sequence[str],
    min_rows: int = 1,
    bound: float = _MAX_ABS_LOG,
) -> DataFrame:
    """Compute ``trailing_stats`` on ``Chunks.spread`` output, so operators can share a shuffle."""
    axis = chunks.axis
    lengths = [axis.steps(window) for window in windows]
    bits = (60 - chunks.max_rows.bit_length()) // 2
    high_scale = 2.0 ** (bits - math.ceil(math.log2(bound)))
    low_scale = 2.0 ** (bits + 1)

    scaled_sql = f"""
        CASE WHEN abs(`{value_col}`) <= {bound}D THEN `{value_col}` * {high_scale}D
             ELSE raise_error('{value_col} must be a number of magnitude at most {bound}') END"""
    fixed_point = chunked.withColumn("_scaled", expr(scaled_sql)).selectExpr(
        "* EXCEPT (_scaled)",
        "coalesce(bigint(rint(_scaled)), 0) AS _high",
        f"coalesce(bigint(rint((_scaled - rint(_scaled)) * {low_scale}D)), 0) AS _low",
    )
    running_totals = fixed_point.selectExpr(
        "*",
        *(
            f"""sum({term}) OVER ({axis.window_sql("_chunk")}
                RANGE BETWEEN UNBOUNDED PRECEDING AND {lag} PRECEDING) AS _{name}_{lag}"""
            for lag in sorted({0, *lengths})
            for name, term in _MOMENT_TERMS.items()
        ),
    )
    stats = [
        expression
        for length in lengths
        for expression in _mean_and_stddev_sql(
            value_col, length, 1 / high_scale, 1 / low_scale
        )
    ]
    has_min_rows = f"_n_0 - coalesce(_n_{min(lengths)}, 0) >= {min_rows}"
    return chunks.gather(running_totals.where(has_min_rows)).selectExpr(
        *(f"`{name}`" for name in chunked.columns if name not in ("_step", "_chunk")),
        *(
            f"{stat} AS `{name}`"
            for stat, name in zip(stats, stat_columns(value_col, windows))
        ),
    )


def _mean_and_stddev_sql(
    value_col: str, length: int, high_unit: float, low_unit: float
) -> tuple[str, str]:
    """Build the SQL expressions for one window's mean and standard deviation.

    The sums are centred on the current row's value in integer arithmetic. Branches and nullable
    terms are avoided on purpose: they prevent subexpression elimination, so Spark generates a
    method too large for the JVM to JIT-compile, which runs five times slower.
    """
    n, h, lo, hh, hl, ll = (
        f"(coalesce(_{name}_0, 0) - coalesce(_{name}_{length}, 0))"
        for name in _MOMENT_TERMS
    )
    high_sum = f"({h} - {n} * _high)"
    low_sum = f"({lo} - {n} * _low)"
    high_squares = f"({hh} - _high * ({h} + {high_sum}))"
    products = f"({hl} - _high * {lo} - _low * {high_sum})"
    low_squares = f"({ll} - _low * ({lo} + {low_sum}))"

    total = f"({high_sum} + {low_sum} * {low_unit}D)"
    squares = f"({high_squares} + (2D * {products} + {low_squares} * {low_unit}D) * {low_unit}D)"
    variance = f"try_divide(abs({squares} - {total} * ({total} / {n})), {n} - 1)"
    return (
        f"`{value_col}` + ({total} / {n}) * {high_unit}D",
        f"sqrt({variance}) * {high_unit}D",
    )


def forward_max(
    df: DataFrame,
    axis: Axis,
    value_col: str,
    horizon: Duration,
    levels: Sequence[int],
    output_col: str,
) -> DataFrame:
    """Add the maximum of a low-cardinality ``value_col`` over ``[t, t + horizon)``.

    Nulls are treated as the lowest of ``levels``.
    """
    chunks = Chunks(axis, after=axis.steps(horizon) - 1)
    return chunks.gather(
        chunks.spread(df).withColumn(
            output_col, forward_max_column(chunks, value_col, levels)
        )
    )


def forward_max_column(chunks: Chunks, value_col: str, levels: Sequence[int]) -> Column:
    """Build the ``forward_max`` expression for chunked rows, with ``chunks.after`` as look-ahead.

    A level is in the window if and only if its last occurrence before the window's end is at or
    after ``t``.
    """
    expanding_window = chunks.window.rangeBetween(
        Window.unboundedPreceding, chunks.after
    )
    min_level, *higher_levels = sorted(levels)
    max_level = lit(min_level)
    for level in higher_levels:
        last_seen = expr(f"max(CASE WHEN `{value_col}` = {level} THEN _step END)").over(
            expanding_window
        )
        max_level = when(last_seen >= col("_step"), level).otherwise(max_level)
    return max_level.cast("bigint")


def trailing_median(
    df: DataFrame, axis: Axis, value_col: str, window: Duration
) -> DataFrame:
    """Return the keys, time and value, with ``n_rows`` and the exact ``median`` of ``(t - w, t]``.

    A median cannot be derived from running totals, so each chunk uses the pandas rolling median,
    which keeps the window sorted as it slides.
    """
    length = axis.steps(window)
    chunks = Chunks(axis, before=length - 1)
    chunk_width = chunks.width

    def compute_rolling_median(chunk: pd.DataFrame) -> pd.DataFrame:
        chunk = chunk.sort_values("_step")
        # Treat each step as one second, so that any date stays within the range pandas supports.
        elapsed = pd.to_timedelta(chunk["_step"] - chunk["_step"].iloc[0], unit="s")
        windows = pd.Series(chunk[value_col].to_numpy(), index=elapsed).rolling(
            f"{length}s"
        )
        chunk["n_rows"] = windows.count().to_numpy("int64")
        chunk["median"] = windows.median().to_numpy()
        return chunk[chunk["_step"] // chunk_width == chunk["_chunk"]]

    chunked = chunks.spread(df).select(*axis.keys, "_chunk", "_step", value_col)
    schema = (
        StructType(list(chunked.schema)).add("n_rows", "long").add("median", "double")
    )
    time = bin_start("_step", axis.step).alias(axis.time)
    return (
        chunked.groupBy(*axis.keys, "_chunk")
        .applyInPandas(compute_rolling_median, schema)
        .select(*axis.keys, time, value_col, "n_rows", "median")
    )
