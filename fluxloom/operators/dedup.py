"""Deduplicate rows by key.

These operators use aggregates rather than windows: each task partially aggregates before the
shuffle, so a key costs one shuffled row per task however many duplicates it has. All other columns
are shuffled too, so select only the required ones first.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def keep_first(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the lowest ``order_cols`` values for each key."""
    return _deduplicate(df, key_cols, order_cols, F.min)


def deduplicate_keep_last(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_cols`` values for each key."""
    return _deduplicate(df, key_cols, order_cols, F.max)


def _deduplicate(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    other_cols = [name for name in df.columns if name not in (*key_cols, *order_cols)]
    deduplicated = df.groupBy(*key_cols).agg(
        agg_func(struct(*order_cols, *other_cols)).alias("_kept")
    )
    return deduplicated.select(*key_cols, "_kept.*").select(*df.columns)
