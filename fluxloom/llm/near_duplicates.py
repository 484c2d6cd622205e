"""Near-duplicate document clustering using Order MinHash and banded alignment.

Identical texts are collapsed into one *node*. Nodes that share a signature fall into the same
bucket, and any two nodes in a bucket are a candidate pair. The resulting clusters are the same as
if every candidate pair were aligned, but ``near_links`` finds them without enumerating the pairs.

Buckets and links hold only numeric values. Word hashes are fetched only for nodes that share a
bucket.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from xxhash import xxh3_128_digest

from fluxloom.llm.corpus import (
    DOCUMENT_KEY_TYPE,
    pack_and_join,
    document_key,
    select_text_bytes,
    unpack_rows,
)
from fluxloom.llm.near_links import link_components, link_to_hubs, build_neighbourhoods
from fluxloom.llm.order_minhash import Similarity, hash_words
from fluxloom.llm.tasks import sizes_to_offsets, slice_batches, decode_texts
from fluxloom.llm.tiles import with_components
from fluxloom.llm.word_bags import compute_fingerprint
from fluxloom.operators.joins import lookup_join
from fluxloom.workspace import materialize_as_table

# The fingerprints for one block take about 1 MB.
_BLOCK_WORDS = 1 << 21


def find_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_words: int = _BLOCK_WORDS,
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and a ``kept`` flag for each row.

    A class is a cluster of transitively connected near-duplicates (see ``Similarity``). Its
    id is its smallest ``doc_id``, and one row with that id is kept. Case and whitespace differences
    are ignored. ``block_words`` limits the memory per comparison and does not affect the result.

    Texts with no words, including nulls, are duplicates of each other. A text shorter than a k-mer
    only matches identical texts, and long texts are never truncated. Repeated rows are duplicates.
    ``class_id`` is null only if every id in the cluster is null. Other columns are ignored, and
    empty input produces empty output.
    """
    return _assign_classes(docs, similarity, block_words).selectExpr(
        "rank.key.doc_id",
        "head.key.doc_id AS class_id",
        "class_size",
        "rank = head AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_words: int = _BLOCK_WORDS,
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps, with all their columns."""
    duplicates = _assign_classes(docs, similarity, block_words).where("class_size > 1")
    keep_flags = duplicates.selectExpr(
        "rank.key", "rank.key = head.key AS stays"
    ).distinct()
    flagged = pack_and_join(docs, document_key(), keep_flags)
    representatives = flagged.where("stays").dropDuplicates(["key"])
    return unpack_rows(flagged.where("stays IS NULL").unionByName(representatives))


def _assign_classes(
    docs: DataFrame, similarity: Similarity, block_words: int
) -> DataFrame:
    """Return each row's ``rank``, the lowest rank in its cluster (``head``) and ``class_size``."""
    texts = select_text_bytes(docs, document_key().alias("key"))
    rank_expr = "struct(isnull(key.doc_id) AS no_id, key, monotonically_increasing_id() AS row) AS rank"
    sketches = materialize_as_table(
        texts.mapInArrow(
            partial(_compute_signatures, similarity=similarity),
            f"key {DOCUMENT_KEY_TYPE}, digest binary, n_words long, sketch array<long>",
        ).selectExpr(rank_expr, "digest", "n_words", "sketch")
    )
    # Each node takes its id and sketch from its lowest-ranked row.
    nodes = materialize_as_table(
        sketches.groupBy("digest", "n_words").agg(
            F.min("rank").alias("first"), count("*").alias("n_rows")
        )
    ).withColumn("node", col("first.row"))
    multi_row_nodes = nodes.where("n_rows > 1").select("digest", "node")
    members = build_neighbourhoods(
        lookup_join(sketches, multi_row_nodes, ["digest"])
        .where("node IS NULL OR node = rank.row")
        .selectExpr("rank.row AS node", "sketch")
    )
    word_hashes = _fetch_word_hashes(texts, nodes, members)

    hub_links = link_to_hubs(members, word_hashes, similarity)
    hub_components = materialize_as_table(with_components(nodes, "node", hub_links))
    group_members = members.selectExpr("hub.node AS group", "node").join(
        hub_components.select("node", "component", "n_words"), "node"
    )
    component_links = link_components(
        group_members, word_hashes, similarity, block_words
    )
    final_components = materialize_as_table(
        with_components(hub_components, "component", component_links)
    )

    cluster_stats = final_components.groupBy("component").agg(
        F.min("first").alias("head"), F.sum("n_rows").alias("class_size")
    )
    duplicate_nodes = lookup_join(
        final_components, cluster_stats.where("class_size > 1"), ["component"], "inner"
    )
    assignments = lookup_join(
        sketches, duplicate_nodes.select("digest", "head", "class_size"), ["digest"]
    )
    return assignments.selectExpr(
        "rank", "coalesce(head, rank) AS head", "coalesce(class_size, 1) AS class_size"
    )


def _fetch_word_hashes(
    texts: DataFrame, nodes: DataFrame, members: DataFrame
) -> DataFrame:
    member_keys = nodes.select("node", "first.key").join(members, "node", "left_semi")
    member_texts = lookup_join(texts, member_keys, ["key"], "inner").select(
        "node", "text"
    )
    hashed = member_texts.mapInArrow(
        _hash_words, "node long, words binary, print binary"
    )
    return materialize_as_table(hashed.dropDuplicates(["node"]))


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], similarity: Similarity
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        hashed_texts = [hash_words(text) for text in decode_texts(batch["text"])]
        signatures = np.concatenate(
            [similarity.sketch(words) for words in hashed_texts]
        )
        offsets = sizes_to_offsets([similarity.sketch_size] * len(hashed_texts))
        yield pa.record_batch(
            {
                "key": batch["key"],
                "digest": [xxh3_128_digest(words) for words in hashed_texts],
                "n_words": [len(words) for words in hashed_texts],
                "sketch": pa.ListArray.from_arrays(offsets, signatures),
            }
        )


def _hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        hashed_texts = [hash_words(text) for text in decode_texts(batch["text"])]
        yield pa.record_batch(
            {
                "node": batch["node"],
                "words": [words.tobytes() for words in hashed_texts],
                "print": [compute_fingerprint(words) for words in hashed_texts],
            }
        )
