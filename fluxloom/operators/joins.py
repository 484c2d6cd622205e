"""Equi-joins that tolerate skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    struct,
    to_json,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from fluxloom.functions.times import bin_index
from fluxloom.operators.axis import Axis
from fluxloom.workspace import reduce_partitions, materialize_and_aggregate

BROADCAST_LIMIT_BYTES = 16 * 1024 * 1024


class LookupTable:
    """A table with one row per key, prepared for joins with large and possibly skewed tables.

    The table is materialized to estimate its size, and broadcast only if it is small. Materializing
    also helps large tables: adaptive query execution splits a skewed join partition only when both
    sides come directly from a shuffle, which is not the case after aggregating on the join key.
    """

    def __init__(self, df: DataFrame):
        row_bytes = _estimate_bytes(struct(*df.columns), df.schema)
        self.rows, self.n_bytes = materialize_and_aggregate(
            reduce_partitions(df), F.sum(row_bytes)
        )

    @property
    def side(self) -> DataFrame:
        """The table with a join strategy hint, for use as the right side of a join."""
        # Without a hint, Spark could underestimate a large table's size and broadcast it.
        return self.rows.hint(
            "broadcast" if self.n_bytes <= BROADCAST_LIMIT_BYTES else "merge"
        )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one row per ``key``. See ``LookupTable``."""
    return df.join(LookupTable(lookup_df).side, list(key), how)


def range_join(
    anchors: DataFrame,
    series: DataFrame,
    axis: Axis,
    anchor_time_col: str,
    offsets: range,
) -> DataFrame:
    """Join each anchor to the rows of its series at the given step ``offsets`` from the anchor.

    Adds the series' columns and ``offset``. The join key includes a time bucket, so an anchor is
    shuffled once for each of the few buckets its range overlaps rather than once per offset.
    """
    bucket_width = max(len(offsets) // 3, 1)
    first, last = offsets[0], offsets[-1]
    buckets_sql = f"sequence((_anchor + {first}) div {bucket_width}, (_anchor + {last}) div {bucket_width})"
    bucketed_anchors = anchors.withColumn(
        "_anchor", bin_index(anchor_time_col, axis.step)
    ).withColumn("_cell", expr(f"explode({buckets_sql})"))
    bucketed_series = series.withColumn(
        "_step", bin_index(axis.time, axis.step)
    ).withColumn("_cell", expr(f"_step div {bucket_width}"))
    return (
        bucketed_anchors.join(bucketed_series, [*axis.keys, "_cell"])
        .withColumn("offset", expr("int(_step - _anchor)"))
        .where(col("offset").between(first, last))
        .drop("_anchor", "_step", "_cell")
    )


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the size in bytes of a value in Spark's row format."""
    word_bytes = lit(8).cast("bigint")
    if isinstance(kind, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in kind),
            word_bytes,
        )
    if isinstance(kind, StringType | BinaryType):
        return word_bytes + coalesce(octet_length(value), lit(0))
    if isinstance(kind, ArrayType | MapType):
        return _estimate_bytes(to_json(value), StringType())
    return word_bytes
