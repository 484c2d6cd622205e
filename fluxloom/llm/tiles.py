"""Tiled pairwise comparison within groups of any size, and connected components of the matches.

Each group is split into blocks, and a tile is a bounded-size pair of blocks handled by one task.
Tasks compare the blocks in bulk and emit only enough edges to preserve connectivity, so a group's
pairs are never materialized as rows.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    when,
)

from fluxloom.llm.tasks import iter_sorted_groups
from fluxloom.operators.components import connected_components
from fluxloom.operators.joins import lookup_join


class Tile(NamedTuple):
    """A tile's ``rows``, ``left`` and ``right`` indices, and ``due`` mask of pairs to compare."""

    rows: pa.RecordBatch
    left: np.ndarray
    right: np.ndarray
    due: np.ndarray


def deal_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Replicate each row (with ``group``, ``node``, ``weight`` and ``leads``) to all its tiles.

    Two rows of a group are compared in exactly one tile if either has ``leads`` set, and never
    otherwise. A group's cost is thus its lead rows times its total rows, or zero without lead rows.
    """
    # A row cannot be split across blocks, so cap its weight at one block.
    weight = least("weight", lit(block_weight))
    n_lead_blocks = ceil(F.sum(when(col("leads"), weight)) / block_weight)
    n_other_blocks = ceil(F.sum(when(col("leads"), 0).otherwise(weight)) / block_weight)
    block_counts = (
        members.groupBy("group")
        .agg(
            n_lead_blocks.alias("n_lead"),
            when(F.sum("weight") > block_weight, n_other_blocks)
            .otherwise(0)
            .alias("n_other"),
            count("*").alias("n_members"),
        )
        .where("n_lead > 0 AND n_members > 1")
    )
    block_id = expr(
        "if(leads OR n_other = 0, pmod(xxhash64(node), n_lead), "
        "n_lead + pmod(xxhash64(node), n_other))"
    )
    partner_blocks = expr("sequence(0, n_lead + if(block < n_lead, n_other, 0) - 1)")
    return (
        lookup_join(members, block_counts, ["group"], "inner")
        .withColumn("block", block_id)
        .withColumn("partner", explode(partner_blocks))
        .select(
            expr(
                "struct(group, least(block, partner), greatest(block, partner)) AS tile"
            ),
            expr("block <= partner AS on_left"),
            expr("block >= partner AS on_right"),
            *(name for name in members.columns if name not in ("group", "weight")),
        )
    )


def map_tiles(
    tiled_df: DataFrame,
    compare: Callable[[Iterator[Tile]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Repartition the output of ``deal_tiles`` by tile and stream the tiles to ``compare``."""

    def iter_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Tile]:
        for rows in iter_sorted_groups(batches, "tile"):
            flags = rows.select(["on_left", "on_right", "leads"]).columns
            on_left, on_right, is_lead = map(np.asarray, flags)
            left = np.flatnonzero(on_left)
            right = np.flatnonzero(on_right)
            mask = is_lead[left, None] | is_lead[right]
            yield Tile(
                rows,
                left,
                right,
                np.triu(mask, 1) if on_left[0] and on_right[0] else mask,
            )

    # Comparison is expensive for its input size, so set the partition count to prevent coalescing.
    n_partitions = int(tiled_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned_df = tiled_df.repartition(n_partitions, "tile").sortWithinPartitions(
        "tile"
    )
    return partitioned_df.mapInArrow(
        lambda batches: compare(iter_tiles(batches)), schema
    )


def with_components(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Set ``component`` to the connected component of ``node_col``, given edges ``(a, b)``."""
    components = connected_components(edges).toDF(node_col, "linked_to")
    joined = lookup_join(df, components, [node_col])
    return joined.withColumn("component", coalesce("linked_to", node_col)).drop(
        "linked_to"
    )
