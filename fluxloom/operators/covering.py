"""Compute the maximum value over all spans that cover each point, for spans of any length.

A range join would pair every point with every covering span, and a running maximum cannot evict
spans that have ended. Instead, spans are split along progressively finer grids. Spans that cover a
whole cell yield identical segments and aggregate into one row, so each grid holds at most two
segments per span and one per cell. Cells with no points are pruned at each level.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, lit, zeroifnull

from fluxloom.operators.joins import lookup_join

_FAN_OUT = 32


def with_covering_max(
    points: DataFrame,
    position_col: str,
    spans: DataFrame,
    value_col: str,
    fan_out: int = _FAN_OUT,
) -> DataFrame:
    """Add the maximum ``value_col`` of the spans covering the integer ``position_col``, or null.

    A span runs from ``first`` to ``last`` inclusive, and a null endpoint is unbounded. ``points``
    is read once per grid level, so it should be materialized.
    """
    low, high = points.agg(
        zeroifnull(F.min(position_col)), zeroifnull(F.max(position_col))
    ).first()
    segments = spans.select(
        (greatest("first", lit(low)) - low).alias("first"),
        (least("last", lit(high)) - low).alias("last"),
        value_col,
    ).where("first <= last")

    width = 1
    while width * fan_out <= high - low:
        width *= fan_out
    while width > 1:
        occupied_cells = points.selectExpr(
            f"(`{position_col}` - {low}) div {width} AS cell"
        ).distinct()
        segments = lookup_join(
            _split_spans(segments, width, value_col),
            occupied_cells,
            ["cell"],
            "left_semi",
        )
        width //= fan_out
    max_by_position = _split_spans(segments, 1, value_col).select(
        (col("cell") + low).alias(position_col), value_col
    )
    return points.join(max_by_position, position_col, "left").select(
        *points.columns, value_col
    )


def _split_spans(spans: DataFrame, width: int, value_col: str) -> DataFrame:
    return (
        spans.withColumn(
            "cell", expr(f"explode(sequence(first div {width}, last div {width}))")
        )
        .groupBy(
            "cell",
            greatest("first", col("cell") * width).alias("first"),
            least("last", col("cell") * width + (width - 1)).alias("last"),
        )
        .agg(F.max(value_col).alias(value_col))
    )
