"""Deduplicate lines shared by many documents, without shuffling the line text.

Each line is shuffled as a 128-bit hash. Rows are range-partitioned by hash and document, so a line
that occurs in every document is spread across tasks to avoid skew, then sorted by hash, document
and position. A single streaming pass reads each line's occurrences in order, buffering only enough
rows to determine whether the line is common. The output is a compressed bitmap per document that
marks the lines to keep.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_prepend,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    flatten,
    isnull,
    lit,
    row_number,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from fluxloom.llm.corpus import (
    DOCUMENT_KEY_TYPE,
    pack_and_join,
    document_key,
    let,
    select_text_bytes,
    unpack_rows,
)
from fluxloom.llm.tasks import slice_batches, run_start_mask
from fluxloom.workspace import materialize_as_table

_OCCURRENCES_SCHEMA = (
    f"line binary, key {DOCUMENT_KEY_TYPE}, n_lines int, positions array<int>"
)
# States assigned by the streaming pass: the first document containing a common line, a later
# document, or undecided until combined with rows from other range partitions.
_FIRST, _LATER, _UNDECIDED = range(3)


def dedup_lines(
    docs: DataFrame, min_documents: int = 10, keep_first: bool = False
) -> DataFrame:
    """Remove common lines from ``text`` and add ``n_lines`` and ``n_dropped`` columns.

    Lines are split on ``\\n`` and compared after trimming ASCII whitespace and lowercasing A-Z. A
    line in at least ``min_documents`` documents is removed from all of them. With ``keep_first``,
    its first occurrence in the document with the lowest id (nulls first) is kept. Blank lines are
    always kept.

    A null text counts as one empty line and stays null. A document with every line removed is kept
    with an empty text. Texts are never truncated. Rows with the same id and text count as one
    document and get the same result; null ids are supported. Other columns pass through unless they
    share a name with an added column. Empty input produces empty output.
    """
    return apply_bitmaps(docs, build_keep_bitmaps(docs, min_documents, keep_first))


def build_keep_bitmaps(
    docs: DataFrame, min_documents: int = 10, keep_first: bool = False
) -> DataFrame:
    """Return ``key``, ``n_dropped`` and a ``keep`` bitmap for each document with lines to drop.

    Bitmaps are run-length encoded as the ``start`` and ``length`` of each run of kept lines.
    """
    if min_documents < 1:
        raise ValueError("min_documents must be at least 1")
    texts = select_text_bytes(docs, document_key().alias("key"))
    # Range partitioning samples its bounds in a separate pass; materialize to avoid hashing twice.
    occurrences = materialize_as_table(
        texts.mapInArrow(_hash_lines, _OCCURRENCES_SCHEMA).withColumn(
            "salt", spark_partition_id()
        )
    )
    classified = materialize_as_table(
        occurrences.repartitionByRange("line", "key", "salt")
        .drop("salt")
        .sortWithinPartitions("line", "key", "positions")
        .mapInArrow(
            partial(_stream, min_documents=min_documents),
            f"{_OCCURRENCES_SCHEMA}, state byte",
        )
    )
    resolved = classified.where(col("state") != _UNDECIDED)
    common_lines = resolved.unionByName(
        _resolve_range_boundaries(classified, min_documents)
    )

    n_to_keep = ((col("state") == _FIRST) & lit(keep_first)).cast("int")
    positions_to_drop = F.slice("positions", n_to_keep + 1, size("positions"))
    dropped = sort_array(array_distinct(flatten(collect_set(positions_to_drop))))
    return (
        common_lines.groupBy("key", "n_lines")
        .agg(dropped.alias("dropped"))
        .where("size(dropped) > 0")
        .select(
            "key",
            size("dropped").cast("long").alias("n_dropped"),
            _runs_between(col("dropped"), col("n_lines")).alias("keep"),
        )
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter lines using ``build_keep_bitmaps`` output. Documents with no bitmap keep all lines."""
    all_lines = split(coalesce("row.text", lit("")), "\n")

    def rebuild_text(lines: Column) -> Column:
        runs = transform(
            "keep", lambda run: F.slice(lines, run["start"] + 1, run["length"])
        )
        return concat_ws("\n", flatten(runs))

    return unpack_rows(
        pack_and_join(docs, document_key(), bitmaps),
        text=when(isnull("keep"), col("row.text")).otherwise(
            let(all_lines, rebuild_text)
        ),
        n_lines=size(all_lines).cast("long"),
        n_dropped=coalesce("n_dropped", lit(0)),
    )


def _hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit one row per distinct non-blank line per document, with its hash and sorted positions."""
    for batch in slice_batches(batches, "text"):
        hashes = []
        positions = []
        n_distinct = []
        n_lines = []
        for text in batch["text"].to_pylist():
            # On bytes, lower() and strip() only affect ASCII characters.
            lines = text.lower().split(b"\n")
            positions_by_line = defaultdict(list)
            for position, line in enumerate(lines):
                positions_by_line[line.strip()].append(position)
            positions_by_line.pop(b"", None)
            hashes += map(xxhash.xxh3_128_digest, positions_by_line)
            positions += positions_by_line.values()
            n_distinct.append(len(positions_by_line))
            n_lines.append(len(lines))
        doc_indices = np.repeat(np.arange(len(batch)), n_distinct)
        yield pa.record_batch(
            {
                "line": pa.array(hashes, pa.binary()),
                "key": batch["key"].take(doc_indices),
                "n_lines": np.array(n_lines, np.int32)[doc_indices],
                "positions": pa.array(positions, pa.list_(pa.int32())),
            }
        )


def _stream(
    batches: Iterator[pa.RecordBatch], min_documents: int
) -> Iterator[pa.RecordBatch]:
    """Assign a ``state`` to occurrences of common lines in a sorted partition and drop the rest.

    Only the head of a line's run (its first ``min_documents`` documents) depends on adjacent rows.
    The head of each batch's last run is buffered for the next batch. The heads of the partition's
    first and last runs are left undecided, since those runs may extend into other partitions.
    """
    buffered_rows = first_line = None
    for batch in filter(len, batches):
        if first_line is None:
            first_line = batch["line"][0]
            buffered_rows = batch.slice(0, 0)
        rows = pa.concat_batches([buffered_rows, batch])
        rows = rows.filter(run_start_mask(rows["line"]) | run_start_mask(rows["key"]))

        is_run_start = run_start_mask(rows["line"])
        run_ids = np.cumsum(is_run_start) - 1
        rank = np.arange(len(rows)) - np.flatnonzero(is_run_start)[run_ids]
        in_head = rank < min_documents
        is_buffered = in_head & (run_ids == run_ids[-1])
        is_undecided = in_head & (run_ids == 0) & (rows["line"][0] == first_line)
        is_common = np.bincount(run_ids)[run_ids] >= min_documents

        state = np.select([is_undecided, rank == 0], [_UNDECIDED, _FIRST], _LATER)
        yield _with_state(rows, state).filter(~is_buffered & (is_common | is_undecided))
        buffered_rows = rows.filter(is_buffered)
    if buffered_rows is not None:
        yield _with_state(buffered_rows, np.full(len(buffered_rows), _UNDECIDED))


def _with_state(rows: pa.RecordBatch, state: np.ndarray) -> pa.RecordBatch:
    return rows.append_column("state", pa.array(state, pa.int8()))


def _resolve_range_boundaries(classified: DataFrame, min_documents: int) -> DataFrame:
    """Resolve undecided rows at partition boundaries, keeping only common lines.

    The windows are small: a line has at most ``min_documents`` undecided rows per range partition.
    """
    line_window = Window.partitionBy("line")
    is_first = row_number().over(line_window.orderBy("key")) == 1
    return (
        classified.where(col("state") == _UNDECIDED)
        .distinct()
        .withColumn("state", when(is_first, _FIRST).otherwise(_LATER).cast("byte"))
        .withColumn("n_documents", count("*").over(line_window))
        .where(col("n_documents") >= min_documents)
        .drop("n_documents")
    )


def _runs_between(dropped: Column, n_lines: Column) -> Column:
    def build_run(before: Column, after: Column) -> Column:
        return struct((before + 1).alias("start"), (after - before - 1).alias("length"))

    runs = zip_with(
        array_prepend(dropped, -1), array_append(dropped, n_lines), build_run
    )
    return F.filter(runs, lambda run: run["length"] > 0)
