"""Distributed quickselect for finding the k-th smallest key in a DataFrame.

Each pass samples random keys as pivots and computes exact counts of the rows below, equal to and
above each pivot. Either a pivot is the target key, or the search narrows to the rows between two
pivots. Only the pivots are sorted, and each task sends only its pivots and counts.
"""

import json
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    from_json,
    lit,
    rand,
    sort_array,
    to_json,
)
from pyspark.sql.types import ArrayType

from fluxloom.workspace import materialize_narrow

# Each pass retains about 1/30 of the rows, so 100 billion rows take eight passes.
_N_PIVOTS = 63


def kth_smallest(
    df: DataFrame, key: Column, k: int, n_pivots: int = _N_PIVOTS
) -> Column:
    """Return the ``k``-th smallest ``key`` (1-based) as a constant column.

    Keys may be structs and may contain duplicates, but must not be null. ``df`` is scanned three
    times, so it should be materialized first.
    """
    candidates = df.select(key.alias("key"))
    key = col("key")
    pivots_type = ArrayType(candidates.schema["key"].dataType)
    for seed in count():
        sampled = (
            candidates.withColumn("draw", rand(seed)).orderBy("draw").limit(n_pivots)
        )
        pivots_json = sampled.agg(to_json(sort_array(collect_set(key)))).first()[0]
        pivots = from_json(lit(pivots_json), pivots_type)

        # Zone 2i holds keys between pivots i - 1 and i; zone 2i + 1 holds keys equal to pivot i.
        with_zones = candidates.select(key, pivots.alias("pivots")).select(
            key, expr(_zone_search_sql(0, len(json.loads(pivots_json)))).alias("zone")
        )
        zone, k = _locate_rank(sorted(with_zones.groupBy("zone").count().collect()), k)
        if zone % 2:
            return pivots[zone // 2]
        candidates = materialize_narrow(
            with_zones.where(col("zone") == zone).select(key)
        )


def _zone_search_sql(low: int, high: int) -> str:
    """Build SQL that finds a key's zone by binary search, with a three-way comparison per pivot."""
    if low == high:
        return str(2 * low)
    middle = (low + high) // 2
    return (
        f"CASE WHEN key < pivots[{middle}] THEN {_zone_search_sql(low, middle)} "
        f"WHEN key = pivots[{middle}] THEN {2 * middle + 1} ELSE {_zone_search_sql(middle + 1, high)} END"
    )


def _locate_rank(counts: list[tuple[int, int]], k: int) -> tuple[int, int]:
    """Return the zone containing the ``k``-th row and the row's 1-based rank within that zone."""
    for zone, n_rows in counts:
        if 1 <= k <= n_rows:
            return zone, k
        k -= n_rows
    raise ValueError("k must lie between 1 and the number of rows")
