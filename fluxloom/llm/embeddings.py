"""Near-duplicate embedding detection using k-means cells and blockwise cosine similarity.

Each vector has one primary cell and is replicated to cells with a nearby boundary (see ``cells``).
No matches are missed, so centroid quality affects only the number of comparisons.

Identical vectors are deduplicated before comparison. Large cells are split into tiles, each of
which returns match counts and a spanning forest instead of its pairs. One vector is kept per
connected component.
"""

from collections.abc import Iterator
from functools import partial
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exists,
    first,
    forall,
    isnotnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from fluxloom.llm.cells import (
    OVERSIZE_FACTOR,
    SPLIT_VALUES,
    is_paired_elsewhere,
    assign_cells,
)
from fluxloom.llm.kmeans import normalize_vectors
from fluxloom.llm.tiles import Tile, deal_tiles, map_tiles, with_components
from fluxloom.operators.joins import lookup_join
from fluxloom.workspace import materialize_as_table, materialize_narrow

_LINKED_NODES_SCHEMA = "node long, n_linked long, root long"


def dedup_embeddings(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    cell_rows: int = 1024,
    reach: float = 1.0,
    split_values: int = SPLIT_VALUES,
) -> DataFrame:
    """Return the match count and component of each (``vec_id``, ``embedding``, ``label``) row.

    Vectors with the same label and dimension match if their similarity is at least ``min_cosine``.
    ``n_links`` counts a row's direct matches, ``component_id`` is the smallest id in its connected
    component, and the row with that id is ``kept``. ``cell_rows`` is the target cell size, and
    ``split_values`` bounds the centroids held by one task; neither affects the result. A ``reach``
    below 1 shrinks the replication radius, which is cheaper but may miss matches.

    A row with a null label, or whose vector is null, empty, zero or has a null or non-finite
    element, matches nothing. Duplicate rows match each other, and are all kept if their id is the
    smallest. ``component_id`` is null only if every id in the component is null. Other columns are
    ignored, and empty input produces empty output.
    """
    fingerprint = struct(
        *(xxhash64(lit(seed), "label", "embedding") for seed in (1, 2))
    )
    keyed = embeddings.select(
        col("vec_id").cast("long").alias("vec_id"),
        "label",
        "embedding",
        when(isnotnull("label") & _is_finite_nonzero("embedding"), fingerprint).alias(
            "key"
        ),
    )
    nodes = materialize_as_table(
        keyed.where("key IS NOT NULL")
        .groupBy("key", "label")
        .agg(
            first("embedding").alias("embedding"),
            count("*").alias("copies"),
            F.min("vec_id").alias("first_id"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    radius = reach * sqrt(max(2 - 2 * min_cosine, 0))
    assignments = assign_cells(nodes, radius, cell_rows, split_values)
    tiles = deal_tiles(
        assignments.withColumn("weight", lit(1)), OVERSIZE_FACTOR * cell_rows
    )
    tile_vectors = tiles.join(nodes.select("node", "copies", "embedding"), "node")
    compare = partial(_compare_tiles, min_cosine=min_cosine)
    matches = materialize_as_table(
        map_tiles(tile_vectors, compare, _LINKED_NODES_SCHEMA)
    )

    match_counts = matches.groupBy("node").agg(F.sum("n_linked").alias("n_linked"))
    node_stats = lookup_join(
        nodes.select("node", "key", "copies", "first_id"), match_counts, ["node"]
    )
    components = with_components(
        node_stats, "node", matches.selectExpr("node AS a", "root AS b")
    )
    duplicates = materialize_narrow(components.where("copies > 1 OR n_linked > 0"))
    component_ids = duplicates.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    results = lookup_join(duplicates, component_ids, ["component"]).selectExpr(
        "key", "copies - 1 + coalesce(n_linked, 0) AS n_links", "component_id"
    )
    return lookup_join(keyed.select("vec_id", "key"), results, ["key"]).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
        "coalesce(component_id, vec_id) <=> vec_id AS kept",
    )


def _is_finite_nonzero(vector_col: str) -> Column:
    # Spark orders NaN above infinity, and a null element makes the whole predicate null.
    is_finite = forall(vector_col, lambda value: F.abs(value) < float("inf"))
    return is_finite & exists(vector_col, lambda value: value != 0)


def _compare_tiles(
    tiles: Iterator[Tile], min_cosine: float
) -> Iterator[pa.RecordBatch]:
    """Yield each matched ``node`` with its match count and component ``root`` within each tile."""
    for rows, left, right, pair_mask in tiles:
        unit_vectors = normalize_vectors(rows["embedding"])
        left_idx, right_idx = np.nonzero(
            pair_mask & (unit_vectors[left] @ unit_vectors[right].T >= min_cosine)
        )
        edges = np.stack([left[left_idx], right[right_idx]])
        a, b = edges[:, ~is_paired_elsewhere(rows, *edges)]
        nodes = rows["node"].to_numpy()
        copies = rows["copies"].to_numpy()
        n_matches = np.bincount(a, copies[b], len(rows)) + np.bincount(
            b, copies[a], len(rows)
        )
        result = pa.record_batch(
            {
                "node": nodes,
                "n_linked": n_matches.astype(np.int64),
                "root": nodes[_find_component_roots(len(rows), a, b)],
            }
        )
        yield result.filter(n_matches > 0)


def _find_component_roots(n_rows: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the lowest row index in each row's connected component, given edges ``(a, b)``."""
    root = np.arange(n_rows)
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
        is_unmerged = root[a] != root[b]
        a, b = root[a[is_unmerged]], root[b[is_unmerged]]
    return root
