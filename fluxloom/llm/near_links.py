"""Link all near-duplicate texts that share a bucket, without enumerating every pair.

1. A bucket's *hub* is its best-connected node. Near-duplicates share most of their buckets, so all
   buckets with the same hub are processed together as that hub's *neighbourhood*.
2. Each node is aligned with its highest-ranked hub. This connects most of a duplicate cluster,
   regardless of size, at a cost of one alignment per member.
3. Neighbourhoods that still span multiple components are merged if they share the same largest
   component. Nodes outside that component are *leaders*: they are compared with all other members
   in tiles, using fingerprints only. A few outliers next to a very large cluster therefore cost
   only one row per member.
4. The tile count is quadratic in the number of leaders, which can be large (e.g. when many texts
   quote the same passage). If tiling would produce more rows than there are prefix words, the
   nodes are grouped by prefix word instead (prefix filtering).
5. Only nodes that pass the fingerprint filter are joined with their words and aligned.

Every bound is derived from the edit similarity (see ``word_bags``), so the links produce exactly
the same components as aligning every pair in every bucket.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    max_by,
    pmod,
    struct,
    xxhash64,
)

from fluxloom.llm.banded import within_edit_distance
from fluxloom.llm.order_minhash import Similarity
from fluxloom.llm.tasks import slice_batches
from fluxloom.llm.tiles import Tile, deal_tiles, map_tiles
from fluxloom.llm.word_bags import (
    Fingerprints,
    count_shared_words,
    list_prefixes,
    unpack_words,
)
from fluxloom.operators.components import connected_components
from fluxloom.operators.joins import lookup_join
from fluxloom.workspace import materialize_as_table

# Fixed per-text weight added to the word count. Caps the number of short texts in a block.
_BASE_TEXT_WEIGHT = 256
_WEIGHT_EXPR = f"n_words + {_BASE_TEXT_WEIGHT} AS weight"
# Word hashes use several times the memory of fingerprints, and aligning them is costlier still.
_FINGERPRINT_BLOCKS_PER_WORD_BLOCK = 8
_LINKS_SCHEMA = "a long, b long"


def build_neighbourhoods(nodes: DataFrame) -> DataFrame:
    """Return the distinct (``hub``, ``node``) pairs for buckets with more than one node.

    A bucket's hub is the node with the highest ``reach``, the total size of that node's buckets.
    The hub is in every bucket of its neighbourhood, so the number of buckets per neighbourhood is
    at most the number of signatures in a ``sketch``.
    """
    # Range partitioning spreads a skewed bucket over many tasks but keeps small ones co-located.
    entries = materialize_as_table(
        nodes.select("node", explode("sketch").alias("bucket"))
        .repartitionByRange("bucket", "node")
        .sortWithinPartitions("bucket")
        .mapInArrow(_drop_singleton_buckets, "node long, bucket long")
    )
    bucket_sizes = materialize_as_table(
        entries.groupBy("bucket").count().where("count > 1")
    )
    reach = F.sum("count").over(Window.partitionBy("node")).alias("reach")
    members = materialize_as_table(
        lookup_join(entries, bucket_sizes, ["bucket"], "inner").select(
            "bucket", "node", reach
        )
    )
    hubs = members.groupBy("bucket").agg(F.max(struct("reach", "node")).alias("hub"))
    return materialize_as_table(
        lookup_join(members, hubs, ["bucket"]).select("hub", "node").distinct()
    )


def link_to_hubs(
    members: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return a link ``(a, b)`` from each node to its highest-ranked hub if the two texts match.

    ``texts`` provides each node's ``words``. The join is salted on ``lane`` to avoid skew, with the
    hub row replicated for each salt value.
    """
    n_salts = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = (
        members.groupBy(col("node").alias("a"))
        .agg(F.max("hub")["node"].alias("b"))
        .where("a != b")
        .withColumn("lane", pmod(xxhash64("a"), lit(n_salts)))
    )
    member_words = pairs.join(texts.selectExpr("node AS a", "words AS a_words"), "a")
    salted_hubs = pairs.select("b", "lane").distinct()
    hub_words = salted_hubs.join(texts.selectExpr("node AS b", "words AS b_words"), "b")
    pairs_with_words = member_words.join(hub_words, ["b", "lane"])
    return pairs_with_words.mapInArrow(
        partial(_align_pairs, similarity=similarity), _LINKS_SCHEMA
    )


def link_components(
    members: DataFrame, texts: DataFrame, similarity: Similarity, block_words: int
) -> DataFrame:
    """Return links ``(a, b)`` between components of near-duplicates sharing a group and a bucket.

    ``members`` has the columns ``group``, ``node``, ``component`` and ``n_words``. ``texts``
    provides each node's ``words`` and fingerprint (``print``).
    """
    candidates = _select_candidate_members(
        _merge_groups(members, similarity, block_words), similarity, block_words
    )
    candidates = _split_oversized_groups(candidates, texts, similarity, block_words)
    fingerprint_tiles = deal_tiles(candidates, block_words).join(
        texts.select("node", "print"), "node"
    )
    fingerprint_links = map_tiles(
        fingerprint_tiles,
        partial(_match_fingerprints, similarity=similarity),
        _LINKS_SCHEMA,
    )

    nodes = candidates.select("node", "component", "n_words").distinct()
    fingerprint_groups = (
        connected_components(fingerprint_links)
        .toDF("node", "group")
        .join(nodes, "node")
    )
    block_words = max(block_words // _FINGERPRINT_BLOCKS_PER_WORD_BLOCK, 1)
    alignment_candidates = _select_candidate_members(
        fingerprint_groups, similarity, block_words
    ).drop("crowded")
    word_tiles = deal_tiles(alignment_candidates, block_words).join(texts, "node")
    return map_tiles(
        word_tiles, partial(_align_tiles, similarity=similarity), _LINKS_SCHEMA
    )


def _merge_groups(
    members: DataFrame, similarity: Similarity, block_words: int
) -> DataFrame:
    """Merge groups with the same largest component, dropping single-component groups.

    The more near-duplicates a text has, the more neighbourhoods each of them appears in. Processing
    those separately would list and compare the same nodes repeatedly.
    """
    members = materialize_as_table(members)
    candidates = lookup_join(
        members,
        _find_multi_component_groups(members, similarity, block_words),
        ["group"],
        "inner",
    )
    return candidates.selectExpr(
        "largest AS group", "node", "component", "n_words"
    ).distinct()


def _select_candidate_members(
    members: DataFrame, similarity: Similarity, block_words: int
) -> DataFrame:
    """Return members of multi-component groups, adding ``weight``, ``crowded`` and ``leads``."""
    members = materialize_as_table(members)
    candidates = lookup_join(
        members,
        _find_multi_component_groups(members, similarity, block_words),
        ["group"],
        "inner",
    )
    return materialize_as_table(
        candidates.selectExpr(
            *members.columns, _WEIGHT_EXPR, "crowded", "component != largest AS leads"
        )
    )


def _find_multi_component_groups(
    members: DataFrame, similarity: Similarity, block_words: int
) -> DataFrame:
    """Return each ``group`` that spans multiple components, with its ``largest`` component.

    A group is flagged ``crowded`` if tiling would replicate its members more than grouping by
    prefix word would.
    """
    prefix_length = (1 - similarity.min_similarity) * col("n_words") + 1
    total_weight = F.sum("weight")
    n_leader_blocks = (F.sum("weight") - F.max("weight")) / block_words
    return (
        members.selectExpr("*", _WEIGHT_EXPR)
        .groupBy("group", "component")
        .agg(
            F.sum("weight").alias("weight"),
            F.sum(col("weight") * prefix_length).alias("split"),
        )
        .groupBy("group")
        .agg(
            max_by("component", "weight").alias("largest"),
            (total_weight * n_leader_blocks > F.sum("split")).alias("crowded"),
            count("*").alias("n_components"),
        )
        .where("n_components > 1")
    )


def _split_oversized_groups(
    candidates: DataFrame, texts: DataFrame, similarity: Similarity, block_words: int
) -> DataFrame:
    """Regroup the members of ``crowded`` groups into one group per prefix word.

    Each node's prefix is emitted once, even if the node is in several oversized groups. Prefix
    words that occur in only one component are dropped before any fingerprints are fetched.
    """
    oversized = candidates.where("crowded")
    result = candidates.where("NOT crowded")
    if not oversized.isEmpty():
        nodes = materialize_as_table(
            oversized.select("node", "component", "n_words").distinct()
        )
        prefixes = list_prefixes(texts.join(nodes, "node", "left_semi"), similarity)
        prefix_groups = prefixes.join(nodes, "node").withColumnRenamed("word", "group")
        result = result.unionByName(
            _select_candidate_members(prefix_groups, similarity, block_words)
        )
    return result.drop("crowded")


def _drop_singleton_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Drop single-node buckets, the common case, from batches sorted by bucket.

    The first and last bucket of a batch are always kept, as they may continue in another batch.
    """
    for batch in filter(len, batches):
        may_be_shared = np.pad(np.diff(batch["bucket"]) == 0, 1, constant_values=True)
        yield batch.filter(may_be_shared[:-1] | may_be_shared[1:])


def _align_pairs(
    batches: Iterator[pa.RecordBatch], similarity: Similarity
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "a_words"):
        pairs = zip(unpack_words(batch["a_words"]), unpack_words(batch["b_words"]))
        yield batch.select(["a", "b"]).filter(
            [_is_near_duplicate(a, b, similarity) for a, b in pairs]
        )


def _match_fingerprints(
    tiles: Iterator[Tile], similarity: Similarity
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of the nodes with similar fingerprints."""
    for tile in tiles:
        nodes = tile.rows["node"].to_numpy()
        roots = nodes.copy()
        for row, candidates in _iter_candidates(tile, roots, similarity):
            roots[np.isin(roots, roots[candidates])] = roots[row]
        yield from _emit_root_changes(nodes, roots)


def _align_tiles(
    tiles: Iterator[Tile], similarity: Similarity
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of the components whose texts share a signature and align."""
    for tile in tiles:
        components, words = tile.rows["component"].to_numpy(), unpack_words(
            tile.rows["words"]
        )
        roots = components.copy()
        sketches = np.array([similarity.sketch(hashes) for hashes in words])
        for a, candidates in _iter_candidates(tile, roots, similarity):
            for b in candidates[(sketches[candidates] == sketches[a]).any(axis=1)]:
                if roots[a] != roots[b] and _is_near_duplicate(
                    words[a], words[b], similarity
                ):
                    roots[roots == roots[b]] = roots[a]
        yield from _emit_root_changes(components, roots)


def _iter_candidates(
    tile: Tile, roots: np.ndarray, similarity: Similarity
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each row index with its candidate matches from other components.

    The caller updates ``roots`` in place while iterating. Pairs that already share a root are
    skipped.
    """
    rows, left, right, pair_mask = tile
    components = rows["component"].to_numpy()
    pair_mask = pair_mask & (components[left, None] != components[right])
    fingerprints = Fingerprints(
        rows["print"].to_pylist(), rows["n_words"].to_numpy(), similarity
    )
    for index in np.flatnonzero(pair_mask.any(axis=1)):
        row = left[index]
        right_rows = right[pair_mask[index]]
        if len(
            candidates := fingerprints.plausible(
                row, right_rows[roots[right_rows] != roots[row]]
            )
        ):
            yield row, candidates


def _emit_root_changes(
    before: np.ndarray, after: np.ndarray
) -> Iterator[pa.RecordBatch]:
    if (changed := before != after).any():
        yield pa.record_batch({"a": before[changed], "b": after[changed]})


def _is_near_duplicate(a: np.ndarray, b: np.ndarray, similarity: Similarity) -> bool:
    n_words = max(len(a), len(b))
    max_edits = int(similarity.max_edits(n_words))
    return bool(
        count_shared_words(a, b) >= n_words - max_edits
    ) and within_edit_distance(a, b, max_edits)
