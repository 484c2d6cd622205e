"""Batched Pearson correlations. A result is null with fewer than two pairs or a constant input.

Spark's built-in aggregate updates each correlation row by row, which dominates the runtime when
there are dozens of them. Here each task reduces its rows to central moments with NumPy, and Spark
merges the partial moments from all tasks.
"""

from collections.abc import Iterable, Iterator
from dataclasses import replace
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from fluxloom.functions.times import as_timedelta
from fluxloom.operators.axis import Axis, Chunks

_MOMENTS = (
    "n",
    "mean_x",
    "mean_y",
    "sxx",
    "syy",
    "sxy",
    "min_x",
    "max_x",
    "min_y",
    "max_y",
)
_MOMENTS_SCHEMA = ", ".join(["id long", *(f"{name} double" for name in _MOMENTS)])
_STEPS_PER_CHUNK = 32768


def column_correlations(df: DataFrame, columns: list[str]) -> DataFrame:
    """Return ``column_a``, ``column_b`` and ``correlation`` for every column pair, in one pass."""
    pairs = list(combinations(sorted(columns), 2))

    def compute_batch_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = {name: np.asarray(batch[name], np.float64) for name in columns}
            yield _compute_moments((values[a], values[b]) for a, b in pairs)

    moments = df.select(*columns).mapInArrow(compute_batch_moments, _MOMENTS_SCHEMA)
    column_a, column_b = (lit(list(names))[col("id")] for names in zip(*pairs))
    return _merge_moments(moments, len(pairs)).select(
        column_a.alias("column_a"), column_b.alias("column_b"), "correlation"
    )


def autocorrelation(
    df: DataFrame, axis: Axis, value_col: str, max_lag: int
) -> DataFrame:
    """Compute the autocorrelation of ``value_col`` at lags of 1 to ``max_lag`` steps.

    Returns ``lag``, ``n_pairs`` and ``correlation``. Pairs are formed within each series, then
    pooled across all series.
    """
    chunks = Chunks(
        replace(axis, chunk=as_timedelta(axis.step) * _STEPS_PER_CHUNK), after=max_lag
    )
    width = chunks.width

    def compute_chunk_moments(chunk: pa.Table) -> pa.Table:
        dense = np.full(width + max_lag, np.nan)
        dense[chunk["_step"].to_numpy() - chunk["_chunk"][0].as_py() * width] = chunk[
            value_col
        ]
        indices = np.flatnonzero(~np.isnan(dense[:width]))
        values = dense[indices]
        return pa.table(
            _compute_moments(
                (values, dense[indices + lag]) for lag in range(1, max_lag + 1)
            )
        )

    moments = (
        chunks.spread(df)
        .select(*axis.keys, "_chunk", "_step", value_col)
        .groupBy(*axis.keys, "_chunk")
        .applyInArrow(compute_chunk_moments, _MOMENTS_SCHEMA)
    )
    return _merge_moments(moments, max_lag).selectExpr(
        "int(id + 1) AS lag", "n_pairs", "correlation"
    )


def _compute_moments(
    array_pairs: Iterable[tuple[np.ndarray, np.ndarray]],
) -> pa.RecordBatch:
    """Compute one indexed row of moments per array pair, skipping positions where either is NaN."""
    rows = []
    for x, y in array_pairs:
        is_valid = ~np.isnan(x + y)
        x, y = x[is_valid], y[is_valid]
        if len(x):
            mean_x, mean_y = x.mean(), y.mean()
            dx, dy = x - mean_x, y - mean_y
            sums = (dx * dx).sum(), (dy * dy).sum(), (dx * dy).sum()
            rows.append(
                (len(x), mean_x, mean_y, *sums, x.min(), x.max(), y.min(), y.max())
            )
        else:
            rows.append(np.zeros(len(_MOMENTS)))
    return pa.record_batch(
        [np.arange(len(rows)), *np.transpose(rows)], ["id", *_MOMENTS]
    )


def _merge_moments(moments: DataFrame, n_ids: int) -> DataFrame:
    """Merge moments into ``n_pairs`` and ``correlation`` per ``id``, including IDs with no data."""
    id_window = Window.partitionBy("id")
    mean_deltas = {
        f"d{variable}": col(f"mean_{variable}")
        - expr(f"sum(n * mean_{variable})").over(id_window) / F.sum("n").over(id_window)
        for variable in "xy"
    }
    correlation_sql = """
        CASE WHEN min(min_x) < max(max_x) AND min(min_y) < max(max_y) THEN try_divide(
            sum(sxy + n * dx * dy), sqrt(sum(sxx + n * dx * dx) * sum(syy + n * dy * dy)))
        END"""
    pooled = (
        moments.where("n > 0")
        .withColumns(mean_deltas)
        .groupBy("id")
        .agg(
            expr("bigint(sum(n)) AS n_pairs"),
            expr(correlation_sql).alias("correlation"),
        )
    )
    all_ids = moments.sparkSession.range(n_ids, numPartitions=1)
    return all_ids.join(pooled, "id", "left").fillna({"n_pairs": 0})
