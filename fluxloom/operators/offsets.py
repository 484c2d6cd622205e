"""Least-squares offsets between members that measure the same groups.

The model is ``value = member offset + group effect``. Eliminating the group effects leaves one
linear equation per member. Spark aggregates the rows into these normal equations; only arrays
whose size depends on the number of members are collected to the driver.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, collect_list, count, inline, struct

from fluxloom.workspace import materialize

# The normal equations form a dense matrix, which takes 128 MB at this limit.
MAX_MEMBERS = 4096
_GROUPS_PER_BATCH = 2048


def fit_offsets(
    df: DataFrame, member_col: str, group_col: str, value_col: str
) -> DataFrame:
    """Fit each member's ``offset`` and count the groups it shares with others as ``n_groups``.

    Member IDs must be integers, with at most one row per member and group. The offsets sum to 0
    within each connected component of members linked by shared groups.
    """
    groups = materialize(
        df.groupBy(group_col)
        .agg(
            collect_list(struct(member_col, value_col)).alias("_rows"),
            avg(value_col).alias("_mean"),
        )
        .where("size(_rows) > 1")
    )
    member_totals = (
        groups.select(inline("_rows"), "_mean")
        .groupBy(member_col)
        .agg(
            count("*").alias("n_groups"),
            F.sum(col(value_col) - col("_mean")).alias("_excess"),
        )
        .toArrow()
        .sort_by(member_col)
    )
    members, counts, residual_sums = (
        column.to_numpy() for column in member_totals.columns
    )
    if len(members) > MAX_MEMBERS:
        raise ValueError(
            f"one fit takes {MAX_MEMBERS} members at most, not {len(members)}"
        )
    weights = _compute_cooccurrence_weights(
        groups.select(col("_rows")[member_col]), members
    )
    reachability = np.sign(weights)
    for _ in range(len(members).bit_length()):
        reachability = np.sign(reachability @ reachability)
    # Adding the reachability matrix constrains each connected component's offsets to sum to 0.
    offsets = pa.array(
        np.linalg.solve(np.diag(counts) - weights + reachability, residual_sums),
        pa.float64(),
    )
    return df.sparkSession.createDataFrame(
        member_totals.drop_columns("_excess").append_column("offset", offsets)
    )


def _compute_cooccurrence_weights(
    id_lists: DataFrame, members: np.ndarray
) -> np.ndarray:
    """For each pair of members, sum 1 / group size over the groups that contain both."""
    partials = id_lists.toDF("ids").mapInArrow(
        partial(_compute_partial_weights, members=members), "cell long, part double"
    )
    flat_indices, sums = partials.groupBy("cell").sum("part").toArrow().columns
    size = len(members)
    return np.bincount(flat_indices.to_numpy(), sums.to_numpy(), size * size).reshape(
        size, size
    )


def _compute_partial_weights(
    batches: Iterator[pa.RecordBatch], members: np.ndarray
) -> Iterator[pa.RecordBatch]:
    weights = np.zeros((len(members), len(members)))
    for batch in batches:
        for start in range(0, len(batch), _GROUPS_PER_BATCH):
            id_lists = batch["ids"].slice(start, _GROUPS_PER_BATCH)
            incidence = np.zeros((len(id_lists), len(members)))
            group_indices = np.repeat(
                np.arange(len(id_lists)), id_lists.value_lengths()
            )
            incidence[group_indices, np.searchsorted(members, id_lists.flatten())] = 1
            weights += incidence.T @ (incidence / incidence.sum(axis=1, keepdims=True))
    flat_indices = np.flatnonzero(weights)
    yield pa.record_batch({"cell": flat_indices, "part": weights.ravel()[flat_indices]})
