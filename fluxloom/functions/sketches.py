"""Approximate aggregates that use a fixed-size sketch per group and have a small, known error."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    hll_sketch_agg,
    lit,
    map_from_arrays,
    percentile_approx,
)

# The relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2000
# A sketch with 2^14 buckets has a standard error of 0.8%.
_LOG2_BUCKETS = 14


def approx_percentiles(value_col: str, percentiles: Sequence[int]) -> Column:
    """Return a map from each percentile to its approximate value, drawn from the group's values."""
    fractions = [percentile / 100 for percentile in percentiles]
    estimates = percentile_approx(value_col, fractions, _RANK_ACCURACY)
    return map_from_arrays(lit(list(percentiles)), estimates)


def distinct_sketch(value: Column) -> Column:
    """Build a HyperLogLog sketch of the distinct values, which ``hll_union_agg`` can merge."""
    return hll_sketch_agg(value, _LOG2_BUCKETS)
