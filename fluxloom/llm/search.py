"""Exact top-k inner product search for any number of queries.

Queries are hash-partitioned into size-bounded *blocks* and vectors into *lanes*, with one task per
(block, lane) pair. Each task keeps its queries in memory, indexes the streamed vectors one shard at
a time, and searches each shard with MaxScore using the thresholds from earlier shards. Only ``k``
rows per query and lane are shuffled for the final merge. Nothing is broadcast or collected.

Each lane is sorted by descending vector norm, so thresholds rise early while shard upper bounds
fall, until all terms are non-essential. The sort also makes duplicate vectors adjacent, and only
the duplicates that can still reach the top k are indexed.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    forall,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from fluxloom.llm.maxscore import IndexShard, TopK, prune_duplicate_vectors
from fluxloom.workspace import materialize_as_table

# Number of query vector components held in memory per task (32 MB).
_BLOCK_VALUES = 1 << 22
# Per-row overhead, measured in components. Limits the number of low-dimensional vectors per block.
_ROW_VALUES = 64
# Min and max rows per lane. Smaller lanes would spend most of their time establishing thresholds,
# and larger ones would make tasks run for hours.
_PARTITION_ROW_LIMITS = (2048, 1 << 18)
# Start with small shards, since they are searched with a weak pruning threshold or none at all.
_FIRST_SHARD_ROWS = 128
_SHARD_GROWTH = 4
_SHARD_VALUES = 1 << 20
_QUERIES_PER_BATCH = 1024


def search_top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    scale: float = 1024,
    skip_own_id: bool = True,
    block_values: int = _BLOCK_VALUES,
    lane_rows: tuple[int, int] = _PARTITION_ROW_LIMITS,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` vectors.

    Both inputs need ``vec_id`` and ``embedding`` columns. Each component ``x`` is quantized to
    ``floor(scale * x)``, and the score is the exact inner product, clamped to the range of a long.
    Ranks start at 1 and ties are broken by ascending id. A query with fewer than ``k`` candidates
    returns all of them. ``skip_own_id`` excludes vectors with the same id as the query.
    ``block_values`` and the ``lane_rows`` range control task size and do not affect the result.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Vectors may
    have any dimension; shorter or empty vectors are treated as zero-padded. Duplicate vectors are
    ranked separately, and duplicate queries each get their own results. Other columns are ignored.
    The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _prepare_vectors(queries, scale)
    vectors = _prepare_vectors(vectors, scale)
    n_values = queries.agg(F.sum(F.size("embedding") + _ROW_VALUES)).first()[0] or 1
    n_blocks = ceil(n_values / block_values)
    n_rows = vectors.count()
    n_tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    max_lanes, min_lanes = (ceil(n_rows / size) for size in lane_rows)
    n_lanes = max(min(ceil(n_tasks / n_blocks), max_lanes), min_lanes, 1)

    # Partition by generated row id so that duplicate vectors or ids cannot cause skew.
    def hash_partition(n: int) -> Column:
        return pmod(xxhash64("row"), lit(n)).cast("int")

    def explode_partitions(n: int) -> Column:
        return explode(sequence(lit(0), lit(n - 1)))

    def assign_partitions(
        df: DataFrame, is_query: bool, block: Column, lane: Column
    ) -> DataFrame:
        return df.withColumns({"is_query": lit(is_query), "block": block, "lane": lane})

    candidates = (
        assign_partitions(
            queries, True, hash_partition(n_blocks), explode_partitions(n_lanes)
        )
        .unionByName(
            assign_partitions(
                vectors, False, explode_partitions(n_blocks), hash_partition(n_lanes)
            )
        )
        .repartitionById(n_blocks * n_lanes, col("block") * n_lanes + col("lane"))
        .sortWithinPartitions(
            desc("is_query"), desc("squared_length"), "vector_hash", "vec_id"
        )
        .mapInArrow(
            partial(_search_partition, k=k, scale=scale, skip_own_id=skip_own_id),
            "query long, query_id long, vec_id long, score long",
        )
    )
    rank = row_number().over(
        Window.partitionBy("query").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _prepare_vectors(df: DataFrame, scale: float) -> DataFrame:
    """Drop invalid vectors and add row ids and sort keys.

    The result is materialized so that partition assignment is stable across task retries.
    """
    # Spark orders NaN above infinity, and a null component makes the whole predicate null.
    is_finite = forall(
        "embedding", lambda x: F.abs(x.cast("double") * scale) < float("inf")
    )
    squares = transform(col("embedding").cast("array<double>"), lambda x: x * x)
    return materialize_as_table(
        df.select(col("vec_id").cast("long").alias("vec_id"), "embedding")
        .where(isnotnull("vec_id") & is_finite)
        .withColumns(
            {
                "row": monotonically_increasing_id(),
                "squared_length": aggregate(squares, lit(0.0), lambda acc, x: acc + x),
                "vector_hash": xxhash64("embedding"),
            }
        )
    )


def _search_partition(
    batches: Iterator[pa.RecordBatch], k: int, scale: float, skip_own_id: bool
) -> Iterator[pa.RecordBatch]:
    """Find each query's top ``k`` within a partition. Query rows must precede vector rows."""
    searches: list[tuple[int, int, TopK]] = []
    shard_rows = _FIRST_SHARD_ROWS
    for batch in batches:
        for rows, matrix in _quantize_vectors(batch.filter(batch["is_query"]), scale):
            for row_id, query_id, query in zip(
                rows["row"].to_pylist(), rows["vec_id"].to_pylist(), matrix
            ):
                searches.append(
                    (
                        row_id,
                        query_id,
                        TopK(query, k, query_id if skip_own_id else None),
                    )
                )
        for rows, matrix in _quantize_vectors(
            batch.filter(pc.invert(batch["is_query"])), scale
        ):
            ids, matrix = prune_duplicate_vectors(rows["vec_id"].to_numpy(), matrix, k)
            while searches and len(ids):
                n_rows = min(shard_rows, ceil(_SHARD_VALUES / (matrix.shape[1] + 1)))
                shard = IndexShard(ids[:n_rows], matrix[:n_rows])
                for _, _, top_k in searches:
                    top_k.visit(shard)
                ids = ids[n_rows:]
                matrix = matrix[n_rows:]
                shard_rows = n_rows * _SHARD_GROWTH

    for start in range(0, len(searches), _QUERIES_PER_BATCH):
        rows, query_ids, results = zip(*searches[start : start + _QUERIES_PER_BATCH])
        n_matches = [len(top_k.ids) for top_k in results]
        yield pa.record_batch(
            {
                "query": np.repeat(rows, n_matches),
                "query_id": np.repeat(query_ids, n_matches),
                "vec_id": np.concatenate([top_k.ids for top_k in results]),
                "score": np.concatenate([top_k.scores for top_k in results]),
            }
        )


def _quantize_vectors(
    batch: pa.RecordBatch, scale: float
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Group rows by vector dimension, and yield each group with its quantized float64 matrix."""
    dimensions = pc.list_value_length(batch["embedding"]).to_numpy()
    for n_dims in np.unique(dimensions):
        rows = batch.filter(dimensions == n_dims)
        values = rows["embedding"].flatten().cast(pa.float64()).to_numpy()
        yield rows, np.floor(scale * values).reshape(len(rows), n_dims)
