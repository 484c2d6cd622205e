"""Connected components by randomised contraction.

Implements the algorithm of Bögeholz, Brand and Todor, "In-database connected component analysis"
(ICDE 2020). It needs a logarithmic number of iterations even on one long chain, and never has to
collect a node's neighbours or a whole component into one partition.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, struct

from fluxloom.operators.joins import LookupTable, lookup_join
from fluxloom.workspace import materialize_narrow


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the undirected edges ``(a, b)`` to its ``component`` representative.

    Self-loops and edges with a null endpoint are ignored. Each iteration maps every node to the
    neighbour, itself included, with the lowest hash; the relabelled edges form a contracted graph
    for the next iteration. Within one Arrow batch, transitive connections are resolved at no extra
    cost, which avoids a long tail of iterations over an almost fully contracted graph.
    """
    mappings = []
    remaining_edges = _materialize_distinct_edges(edges)
    while not remaining_edges.isEmpty():
        mapping = LookupTable(_find_min_hash_roots(remaining_edges, seed=len(mappings)))
        mappings.append(mapping.rows)
        for endpoint in ("a", "b"):
            joined = remaining_edges.join(
                mapping.side.toDF(endpoint, "_moved"), endpoint
            )
            remaining_edges = joined.drop(endpoint).withColumnRenamed(
                "_moved", endpoint
            )
        remaining_edges = _materialize_distinct_edges(remaining_edges)

    if not mappings:
        return remaining_edges.toDF("node", "component")
    components = mappings.pop()
    for mapping in reversed(mappings):
        components = lookup_join(
            mapping, components.toDF("component", "_final"), ["component"]
        ).select("node", coalesce("_final", "component").alias("component"))
    return components


def _materialize_distinct_edges(edges: DataFrame) -> DataFrame:
    """Materialize the distinct edges as a table, so their size statistics are accurate.

    A checkpoint would keep the optimizer's size estimate. Each iteration would cube that estimate,
    and after a dozen iterations the planner would spend minutes on big-integer multiplication.
    """
    normalized = edges.where("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize_narrow(normalized.distinct())


def _find_min_hash_roots(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to the lowest-hash node connected to it within any batch of edges."""
    node_type = edges.schema["a"].dataType.simpleString()
    hashed = edges.selectExpr(
        "*", *(f"xxhash64({seed}, {endpoint}) AS rank_{endpoint}" for endpoint in "ab")
    )
    return (
        hashed.mapInArrow(
            _find_local_roots, f"node {node_type}, rank long, root {node_type}"
        )
        .groupBy("node")
        .agg(F.min(struct("rank", "root"))["root"].alias("component"))
    )


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # Index the batch's nodes by ascending hash, so the lowest index has the lowest hash.
        endpoints = pa.concat_arrays([batch["a"], batch["b"]])
        hashes = np.concatenate([batch["rank_a"], batch["rank_b"]])
        nodes = endpoints.take(np.argsort(hashes)).unique()
        edges = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)

        root = np.arange(len(nodes))
        while (root[edges[0]] != root[edges[1]]).any():
            np.minimum.at(root, root[edges].max(axis=0), root[edges].min(axis=0))
            while (root[root] != root).any():
                root = root[root]
        node_hashes = hashes[pc.index_in(nodes, endpoints).to_numpy()]
        yield pa.record_batch(
            {"node": nodes, "rank": node_hashes[root], "root": nodes.take(root)}
        )
