"""Running aggregates over a totally ordered table, for rows that are not on a regular grid.

Rows are split into blocks by range partitioning, which adapts to the data distribution: a skewed
key, day or single timestamp is split like any other range of the sort order.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    isnotnull,
    lit,
    spark_partition_id,
)

from fluxloom.workspace import materialize


def with_row_index(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a zero-based row index in the given sort order."""
    return with_preceding_sum(df, order_by, {output_col: lit(1).cast("bigint")})


def with_preceding_max(
    df: DataFrame,
    order_by: Sequence[str],
    exprs: dict[str, Column],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add each expression's maximum over preceding rows with the same ``keys``, or null if none."""
    return _aggregate_preceding_rows(df, keys, order_by, exprs, F.max)


def with_preceding_sum(
    df: DataFrame,
    order_by: Sequence[str],
    exprs: dict[str, Column],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add each expression's sum over preceding rows with the same ``keys``, or 0 if none."""
    summed = _aggregate_preceding_rows(df, keys, order_by, exprs, F.sum)
    return summed.withColumns({name: coalesce(name, lit(0)) for name in exprs})


def _aggregate_preceding_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    exprs: dict[str, Column],
    agg_func: Callable[[str], Column],
) -> DataFrame:
    # Range boundaries are sampled, so materialize the blocks before reading them twice.
    blocks = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_block", spark_partition_id()
        )
    ).withColumns(exprs)

    # Even without keys, each window partition holds at most one row per block.
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_prefixes = (
        blocks.groupBy("_block", *keys)
        .agg(*(agg_func(name).alias(name) for name in exprs))
        .withColumns({name: agg_func(name).over(preceding_blocks) for name in exprs})
        .where(reduce(or_, map(isnotnull, exprs)))
    )
    preceding_rows = (
        Window.partitionBy("_block", *keys)
        .orderBy(asc_nulls_first("_is_row"), *order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        blocks.withColumn("_is_row", lit(True))
        .unionByName(block_prefixes, allowMissingColumns=True)
        .withColumns({name: agg_func(name).over(preceding_rows) for name in exprs})
        .where("_is_row")
        .drop("_block", "_is_row")
    )
