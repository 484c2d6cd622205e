"""Hierarchical k-means partitioning in which any two nearby vectors share at least one cell.

Oversized cells are split level by level, each with its own centroids. The centroids are stored in a
table and shuffled only to the tasks that split their cell, so the number of cells is unbounded.

A vector's *primary* cell is that of its nearest centroid, and it has a *replica* in each cell whose
boundary is nearby. If two vectors within ``radius`` lie on opposite sides of a boundary, their
distances to it sum to at most ``radius``, so replicating across boundaries within half the radius
is enough. At deeper levels a replica cannot rely on the other vector being replicated in return,
so it is replicated across boundaries within the full radius.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    floor,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from fluxloom.llm.kmeans import iter_cosine_blocks, fit_centroids, normalize_vectors
from fluxloom.llm.tasks import sizes_to_offsets, iter_sorted_groups
from fluxloom.operators.joins import LookupTable
from fluxloom.workspace import materialize_as_table

# A cell is split once its primary vectors exceed this multiple of the target size.
OVERSIZE_FACTOR = 2
# Maximum centroid values (centroids x dimensions) per split. Larger cells need several levels.
SPLIT_VALUES = 1 << 16

# If a cell retains more than this fraction of its parent's vectors, they are nearly parallel.
_MAX_RETAINED_FRACTION = 0.9
_VALUES_PER_SALT = 1 << 20
_ROUNDING_TOLERANCE = 1e-7
_ASSIGNMENT_COLUMNS = ("node", "leads", "origin", "ceded")


def assign_cells(
    vectors: DataFrame, radius: float, cell_rows: int, split_values: int = SPLIT_VALUES
) -> DataFrame:
    """Assign vectors to cells, returning one row per ``node`` and cell (``group``).

    Only vectors with the same ``label`` and ``embedding`` dimension share a cell. ``leads`` is true
    in a node's primary cell. Of two nodes within ``radius``, at least one appears in the other's
    primary cell. If both do, the pair must be counted only once: skip it where the primary's
    ``ceded`` list contains the replica's ``origin`` cell.
    """
    embeddings = vectors.select("node", "embedding")
    assignments = vectors.selectExpr(
        "struct(label, size(embedding) AS n_dims, 0L AS cell) AS group",
        "node",
        "true AS leads",
        "0L AS origin",
        "CAST(array() AS array<bigint>) AS ceded",
        "CAST(NULL AS bigint) AS n_in_parent",
    )
    leaves = []
    while (
        oversized := LookupTable(
            _find_oversized_cells(assignments, cell_rows, split_values)
        )
    ).n_bytes:
        leaves.append(assignments.join(oversized.side, "group", "left_anti"))
        members = assignments.join(oversized.side, "group").join(embeddings, "node")
        centroids = fit_centroids(members.where("leads")).join(oversized.side, "group")
        assignments = materialize_as_table(
            _split_cells(members, materialize_as_table(centroids), radius)
        )
    return reduce(DataFrame.unionByName, leaves, assignments).select(
        "group", *_ASSIGNMENT_COLUMNS
    )


def _find_oversized_cells(
    assignments: DataFrame, cell_rows: int, split_values: int
) -> DataFrame:
    """Return the cells to split, with the number of centroids and salt buckets for each."""
    n_vectors = col("n_vectors")
    n_dims = col("group.n_dims")
    max_centroids = greatest(floor(split_values / n_dims), lit(2))
    has_shrunk = coalesce(
        n_vectors <= _MAX_RETAINED_FRACTION * col("n_in_parent"), lit(True)
    )
    return (
        assignments.groupBy("group", "n_in_parent")
        .agg(count_if("leads").alias("n_vectors"), count("*").alias("n_members"))
        .where((n_vectors > OVERSIZE_FACTOR * cell_rows) & has_shrunk)
        .select(
            "group",
            "n_vectors",
            least(ceil(n_vectors / cell_rows), max_centroids).alias("n_centroids"),
            ceil(col("n_members") * n_dims / _VALUES_PER_SALT).alias("n_lanes"),
        )
    )


def _split_cells(members: DataFrame, centroids: DataFrame, radius: float) -> DataFrame:
    """Assign members to child cells in bounded salt buckets, each with its centroids sorted first."""
    salt = pmod(xxhash64("node"), "n_lanes").alias("lane")
    salted_centroids = centroids.selectExpr(
        "group",
        "explode(sequence(0, n_lanes - 1)) AS lane",
        "centroids",
        "xxhash64(group.cell) AS first_cell",
    )
    group_type = members.schema["group"].dataType.simpleString()
    return (
        members.select("group", salt, *_ASSIGNMENT_COLUMNS, "n_vectors", "embedding")
        .unionByName(salted_centroids, allowMissingColumns=True)
        .withColumn("lane", struct("group", "lane"))
        .repartition("lane")
        .sortWithinPartitions("lane", isnull("centroids"))
        .mapInArrow(
            partial(_assign_to_centroids, radius=radius),
            f"group {group_type}, node long, n_in_parent long, cell long, leads boolean, origin long, "
            "ceded array<long>",
        )
        .withColumn("group", col("group").withField("cell", col("cell")))
        .drop("cell")
    )


def _assign_to_centroids(
    batches: Iterator[pa.RecordBatch], radius: float
) -> Iterator[pa.RecordBatch]:
    for bucket in iter_sorted_groups(batches, "lane"):
        if len(bucket) == 1:
            continue
        unit_vectors = normalize_vectors(bucket["embedding"][1:])
        centroids = np.frombuffer(bucket["centroids"][0].as_py()).reshape(
            -1, unit_vectors.shape[1]
        )
        cell_ids = bucket["first_cell"][0].as_py() ^ np.arange(len(centroids))
        for start, cosines in iter_cosine_blocks(unit_vectors, centroids):
            members = bucket.slice(1 + start, len(cosines))
            nearest = cosines.argmax(axis=1)
            # The distance to a boundary is the cosine difference divided by the centroid distance.
            distances = np.sqrt(np.abs(2 - 2 * centroids[nearest] @ centroids.T))
            margin = np.where(members["leads"], radius / 2, radius)[:, None]
            is_near = (
                cosines.max(axis=1, keepdims=True) - cosines
                <= margin * distances + _ROUNDING_TOLERANCE
            )
            yield _replicate_to_cells(members, cell_ids, nearest, is_near)


def _replicate_to_cells(
    members: pa.RecordBatch,
    cell_ids: np.ndarray,
    nearest: np.ndarray,
    is_near: np.ndarray,
) -> pa.RecordBatch:
    """Return a row per member and nearby cell. ``ceded`` lists a primary's earlier replica cells."""
    row, child = np.nonzero(is_near)
    was_primary = np.asarray(members["leads"])[row]
    is_primary = was_primary & (child == nearest[row])
    is_deferred = was_primary & (child < nearest[row])

    inherited = members["ceded"]
    member_indices = np.append(
        np.arange(len(members)).repeat(inherited.value_lengths()), row[is_deferred]
    )
    deferred = np.concatenate([inherited.flatten(), cell_ids[child[is_deferred]]])[
        member_indices.argsort()
    ]
    n_deferred = np.bincount(member_indices, minlength=len(members))[row] * is_primary
    return pa.record_batch(
        {
            "group": members["group"].take(row),
            "node": members["node"].take(row),
            "n_in_parent": members["n_vectors"].take(row),
            "cell": cell_ids[child],
            "leads": is_primary,
            "origin": np.where(
                was_primary, cell_ids[nearest[row]], members["origin"].take(row)
            ),
            "ceded": pa.ListArray.from_arrays(sizes_to_offsets(n_deferred), deferred),
        }
    )


def is_paired_elsewhere(
    members: pa.RecordBatch, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Return a mask of the member pairs that also share another cell and are counted there."""
    origins, origin_indices = np.unique(members["origin"], return_inverse=True)
    member_indices = np.arange(len(members)).repeat(members["ceded"].value_lengths())
    deferred = members["ceded"].flatten().to_numpy()
    is_origin = np.isin(deferred, origins)
    is_deferred = np.zeros((len(members), len(origins)), bool)
    is_deferred[
        member_indices[is_origin], origins.searchsorted(deferred[is_origin])
    ] = True
    return is_deferred[a, origin_indices[b]] | is_deferred[b, origin_indices[a]]
