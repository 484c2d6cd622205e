"""Remove long repeated substrings by merging sharded Burrows-Wheeler transforms (BWTs).

A merged index of the whole corpus would not fit in one task, but only identical windows need to be
co-located. Texts are therefore split into overlapping, content-defined *pieces*. A window's *core*
is a fixed-length substring starting at its minimiser, so identical windows have identical cores.
All windows in a piece share a core, which serves as the bucketing key. Map tasks compute the BWT
of their pieces, one shard per bucket, and shuffle the transforms. Each bucket's shards are then
merged to find the repeated intervals.

Three optimizations reduce the data to merge without missing any repeats. Cores that occur only
once are filtered out. Pieces are deduplicated by a 128-bit hash and carry an occurrence count; a
duplicated piece that is the only one for its core is a full repeat and skips the merge. If a skewed
core has too many distinct pieces for one task, they are recursively split with longer cores, down
to single windows.

Symbols are either the bytes of a text or the hashes of its words.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    expr,
    get,
    inline,
    isnull,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)
from xxhash import xxh3_64_intdigest

from fluxloom.llm import bwt
from fluxloom.llm.corpus import (
    pack_and_join,
    document_key,
    let,
    select_text_bytes,
    unpack_rows,
)
from fluxloom.llm.tasks import slice_batches, iter_sorted_groups, run_start_mask
from fluxloom.llm.words import Words, build_translation_table
from fluxloom.operators.joins import lookup_join
from fluxloom.workspace import (
    materialize,
    materialize_as_table,
    materialize_narrow,
    scratch_tables,
)

# Keep buckets small enough to be merged within the CPU cache.
_BUCKET_BYTES = 128 << 10
_MAX_CORE_BYTES = 512 << 10
_RESPLIT_FACTOR = 16
_BYTES_PER_WORD = 4
_WHITESPACE_TABLE = build_translation_table(b"\t\n\x0b\x0c\r")
_WINDOWS_PER_CHUNK = 1 << 16
# Fibonacci hashing: an odd multiplier (2 ** 64 / golden ratio) mixes 8 bytes into the high bits.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15

_PIECE_ID_TYPE = "struct<core: bigint, body: bigint>"
_SHARDS_SCHEMA = (
    "bucket long, transform binary, "
    f"strings array<struct<id: {_PIECE_ID_TYPE}, has_copies: boolean, length: int, first_row: bigint>>"
)


class _WindowConfig(NamedTuple):
    """Sliding window settings: width in symbols, maximum windows per piece and bytes per symbol."""

    width: int
    per_piece: int
    symbol_bytes: int


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 400, max_core_bytes: int = _MAX_CORE_BYTES
) -> DataFrame:
    """Add ``spans`` (repeated UTF-8 byte ranges) and ``kept`` (the remaining bytes) to ``docs``.

    A byte is removed if it is part of a substring of ``min_bytes`` that also occurs at another
    position, in the same document or a different one. All occurrences are removed. Spans are
    maximal and half-open, and may split a multi-byte character, so ``kept`` is binary.
    ``max_core_bytes`` limits memory use per merge and does not affect the result.

    Null, empty or short texts have no spans. Texts are never truncated. Duplicate rows count as
    repeats of each other, and null ids are allowed. Other columns are preserved, except that
    existing ``spans`` and ``kept`` columns are replaced. Empty input produces an empty result.
    """
    joined = pack_and_join(
        docs, document_key(), find_repeated_spans(docs, min_bytes, max_core_bytes)
    )
    content = coalesce(col("row.text").cast("binary"), lit(b""))
    remaining_bytes = let(
        content, lambda text_bytes: _bytes_outside(text_bytes, col("spans"))
    )
    return unpack_rows(
        joined,
        spans=coalesce("spans", array()),
        kept=when(isnull("spans"), content).otherwise(remaining_bytes),
    )


def find_repeated_spans(
    docs: DataFrame, min_bytes: int = 400, max_core_bytes: int = _MAX_CORE_BYTES
) -> DataFrame:
    """Return ``key`` and ``spans`` for each document that contains repeated substrings.

    See ``remove_repeated_substrings`` for details.
    """
    texts = select_text_bytes(docs, document_key().alias("id"))
    return _find_repeated_spans(texts, min_bytes, 1, max_core_bytes)


def find_repeated_passages(
    docs: DataFrame, min_words: int = 51, max_core_bytes: int = _MAX_CORE_BYTES
) -> DataFrame:
    """Find repeats like ``find_repeated_spans``, with ``spans`` and the minimum length in words.

    This detects passages of short words that fall below a byte threshold, and copies that differ
    in line breaks. Words are compared case-sensitively by their 32-bit hashes.
    """
    texts = select_text_bytes(docs, document_key().alias("id"))
    hashed = texts.mapInArrow(_hash_words, texts.schema)
    return _find_repeated_spans(hashed, min_words, _BYTES_PER_WORD, max_core_bytes)


def _find_repeated_spans(
    texts: DataFrame, width: int, symbol_bytes: int, max_core_bytes: int
) -> DataFrame:
    if width < 1:
        raise ValueError("a repeat must be at least 1 long")
    # Longer pieces overlap less, but their shorter cores cause more chance matches between texts.
    windows = _WindowConfig(width, max(width * 16 // 25, 1), symbol_bytes)
    span = struct(col("first").alias("start"), (col("last") + width).alias("end"))
    with scratch_tables(texts.sparkSession):
        runs = _find_repeated_windows(
            texts.withColumn("copies", expr("1L")), windows, max_core_bytes
        )
        return materialize(
            runs.groupBy(col("id").alias("key"))
            .agg(sort_array(collect_set(span)).alias("spans"))
            .withColumn("spans", _merge_spans(col("spans")))
        )


def _find_repeated_windows(
    texts: DataFrame, windows: _WindowConfig, max_core_bytes: int
) -> DataFrame:
    """Find runs of consecutive repeated windows.

    Returns ``id`` and the start offsets, in symbols, of each run's ``first`` and ``last`` window.
    """
    id_type = texts.schema["id"].dataType.simpleString()
    piece_hashes = materialize_as_table(
        texts.mapInArrow(
            partial(_split_texts, windows=windows),
            f"id {id_type}, copies long, core long, body long, start int, length int",
        )
    )
    repeated_cores = (
        piece_hashes.groupBy("core")
        .agg(F.sum("copies").alias("n"))
        .where("n > 1")
        .select("core")
    )
    occurrences = materialize_narrow(
        lookup_join(piece_hashes, repeated_cores, ["core"], "left_semi")
        .groupBy("id", "start", "length", "core", "body")
        .agg(F.sum("copies").alias("copies"), count("*").alias("n_rows"))
    )
    # A core that spans a full window has only one distinct piece, so it is never split again.
    byte_limit = (
        max_core_bytes
        if windows.per_piece > 1
        else windows.width * windows.symbol_bytes
    )
    distinct_pieces = _dedup_pieces(occurrences, byte_limit)
    pieces = _fetch_pieces(texts, distinct_pieces.where("NOT is_whole_copy"))

    bytes_by_skew = dict(pieces.groupBy("crowded").agg(F.sum("length")).collect())
    runs = _merge_buckets(
        pieces.where("NOT crowded"), bytes_by_skew.get(False, 0), windows
    )
    if True in bytes_by_skew:
        skewed_pieces = pieces.where("crowded").select("id", "text", "copies")
        resplit_config = windows._replace(
            per_piece=-(-windows.per_piece // _RESPLIT_FACTOR)
        )
        runs = runs.unionByName(
            _find_repeated_windows(skewed_pieces, resplit_config, max_core_bytes)
        )

    start, length = (
        f"{name} div {windows.symbol_bytes}" for name in ("start", "length")
    )
    full_repeats = distinct_pieces.where("is_whole_copy").selectExpr(
        "core", "body", "0L AS first", f"{length} - {windows.width} AS last"
    )
    piece_runs = materialize_as_table(runs.select("id.*", "first", "last")).union(
        full_repeats
    )
    return lookup_join(occurrences, piece_runs, ["core", "body"], "inner").selectExpr(
        "id", f"{start} + first AS first", f"{start} + last AS last"
    )


def _dedup_pieces(occurrences: DataFrame, max_core_bytes: int) -> DataFrame:
    """Deduplicate pieces, keeping a total count (``copies``) and one source location (``place``).

    ``crowded`` flags skewed cores whose distinct pieces total more than ``max_core_bytes``.
    ``is_whole_copy`` flags a duplicated piece that is the only one for its core.
    """
    distinct_pieces = materialize_narrow(
        occurrences.groupBy("core", "body", "length").agg(
            F.sum("copies").alias("copies"),
            F.min(struct("n_rows", "id", "start")).alias("place"),
        )
    )
    cores_to_merge = (
        distinct_pieces.groupBy("core")
        .agg(
            (F.sum("length") > max_core_bytes).alias("crowded"),
            ((count("*") > 1) | (F.min("copies") == 1)).alias("is_open"),
        )
        .where("is_open")
        .drop("is_open")
    )
    return lookup_join(distinct_pieces, cores_to_merge, ["core"]).withColumn(
        "is_whole_copy", isnull("crowded")
    )


def _fetch_pieces(texts: DataFrame, distinct_pieces: DataFrame) -> DataFrame:
    """Extract each distinct piece's ``text``, keeping its ``copies`` count and ``crowded`` flag."""
    piece = struct(
        "core", "body", "copies", "crowded", "place.n_rows", "place.start", "length"
    )
    pieces_by_text = distinct_pieces.groupBy("place.id").agg(
        collect_list(piece).alias("pieces")
    )
    # Use a sort-merge join: the pieces are too large to broadcast for all but the smallest corpora.
    joined = texts.select("id", "text").join(pieces_by_text.hint("merge"), "id")
    # Extract substrings before exploding to avoid copying the full text for each piece.
    with_text = transform(
        "pieces",
        lambda p: p.withField("text", substring("text", p.start + 1, p.length)),
    )
    fetched = materialize_as_table(
        joined.select(inline(with_text))
        .withColumn("id", struct("core", "body"))
        .drop("core", "body", "start")
    )
    # Duplicate input rows each emit the same pieces, so deduplicate only those.
    return fetched.where("n_rows = 1").union(fetched.where("n_rows > 1").distinct())


def _merge_buckets(
    pieces: DataFrame, total_bytes: int, windows: _WindowConfig
) -> DataFrame:
    bucket = pmod("id.core", lit(total_bytes // _BUCKET_BYTES + 1))
    # The merge is CPU-heavy for its input size, so fix the partition count to prevent coalescing.
    n_partitions = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    merge = partial(_merge_shards, windows=windows)
    return (
        pieces.select(
            bucket.alias("bucket"), "id", "text", expr("copies > 1 AS has_copies")
        )
        .sortWithinPartitions("bucket")
        .mapInArrow(
            partial(_transform_shards, symbol_bytes=windows.symbol_bytes),
            _SHARDS_SCHEMA,
        )
        .repartition(n_partitions, "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(merge, f"id {_PIECE_ID_TYPE}, first long, last long")
    )


def _hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        words = Words(batch["text"].to_pylist(), _WHITESPACE_TABLE)
        hashes = words.crcs()
        texts = [hashes[start:end].tobytes() for start, end in pairwise(words.firsts)]
        yield pa.record_batch({"id": batch["id"], "text": texts})


def _split_texts(
    batches: Iterator[pa.RecordBatch], windows: _WindowConfig
) -> Iterator[pa.RecordBatch]:
    """Emit one row per piece with its location, ``core`` hash and full content hash (``body``)."""
    for batch in slice_batches(batches, "text"):
        pieces = [
            (
                row_index,
                xxh3_64_intdigest(core),
                xxh3_64_intdigest(text[start:end], 1),
                start,
                end,
            )
            for row_index, text in enumerate(batch["text"].to_pylist())
            for start, end, core in split_text(text, *windows)
        ]
        row_indices, core_hashes, body_hashes, starts, ends = (
            np.array(pieces, np.uint64).reshape(-1, 5).T
        )
        yield pa.record_batch(
            {
                "id": batch["id"].take(row_indices),
                "copies": batch["copies"].take(row_indices),
                "core": core_hashes.astype(np.int64),
                "body": body_hashes.astype(np.int64),
                "start": starts.astype(np.int32),
                "length": (ends - starts).astype(np.int32),
            }
        )


def split_text(
    text: bytes, width: int, max_windows: int, symbol_bytes: int = 1
) -> Iterator[tuple[int, int, bytes]]:
    """Split ``text`` into pieces, yielding each one's start and end byte offsets and its core.

    Every window belongs to exactly one piece. In periodic text, the minimiser advances while the
    core stays the same. All such runs except the first are merged, so that a repeated core still
    has more than one piece.
    """
    start, end, core, prev_core = 0, 0, b"", b""
    for run_start, run_end, core_start in _minimiser_runs(
        text, width, max_windows, symbol_bytes
    ):
        next_core = text[
            core_start
            * symbol_bytes : (core_start + width - max_windows + 1)
            * symbol_bytes
        ]
        if core and not (
            prev_core == core == next_core and run_end - start <= max_windows
        ):
            yield start * symbol_bytes, end * symbol_bytes, core
            start, prev_core = run_start, core
        end, core = run_end - 1 + width, next_core
    if core:
        yield start * symbol_bytes, end * symbol_bytes, core


def _minimiser_runs(
    text: bytes, width: int, max_windows: int, symbol_bytes: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (start, exclusive end, minimiser position) for each run of windows sharing a minimiser.

    A window's minimiser is the position, among its first ``max_windows``, whose byte n-gram has the
    lowest hash. Ties resolve to the leftmost position. It depends only on the window's contents.
    """
    n_symbols = len(text) // symbol_bytes
    n_windows = n_symbols - width + 1
    core_bytes = (width - max_windows + 1) * symbol_bytes
    ngrams = np.ndarray(n_symbols, "<u8", text + bytes(7), strides=symbol_bytes)
    # Shifting the multiplier discards any n-gram bytes that extend past the end of a short core.
    multiplier = np.uint64((_HASH_MULTIPLIER << 8 * max(8 - core_bytes, 0)) % (1 << 64))
    for chunk_start in range(0, n_windows, _WINDOWS_PER_CHUNK):
        chunk_end = min(chunk_start + _WINDOWS_PER_CHUNK, n_windows)
        min_hashes = (
            ngrams[chunk_start : chunk_end + max_windows - 1] * multiplier >> 32 << 32
        )
        min_hashes |= np.arange(
            chunk_start, chunk_start + len(min_hashes), dtype=np.uint64
        )
        n_covered = 1
        while n_covered < max_windows:
            step = min(n_covered, max_windows - n_covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            n_covered = n_covered + step
        run_starts = np.flatnonzero(np.append(True, min_hashes[1:] != min_hashes[:-1]))
        minimisers = (min_hashes[run_starts] & 0xFFFFFFFF).tolist()
        bounds = [*(chunk_start + run_starts).tolist(), chunk_end]
        yield from zip(bounds, bounds[1:], minimisers)


def _transform_shards(
    batches: Iterator[pa.RecordBatch], symbol_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", _BUCKET_BYTES):
        bounds = np.append(np.flatnonzero(run_start_mask(batch["bucket"])), len(batch))
        shards = bwt.transform(batch["text"].to_pylist(), np.diff(bounds), symbol_bytes)
        piece_metadata = pa.StructArray.from_arrays(
            [
                batch["id"],
                batch["has_copies"],
                pc.binary_length(batch["text"]),
                shards.first_rows,
            ],
            ["id", "has_copies", "length", "first_row"],
        )
        transforms = np.split(shards.content, np.cumsum(shards.n_rows)[:-1])
        yield pa.record_batch(
            {
                "bucket": batch["bucket"].take(bounds[:-1]),
                "transform": [content.tobytes() for content in transforms],
                "strings": pa.ListArray.from_arrays(bounds, piece_metadata),
            }
        )


def _merge_shards(
    batches: Iterator[pa.RecordBatch], windows: _WindowConfig
) -> Iterator[pa.RecordBatch]:
    for bucket in iter_sorted_groups(batches, "bucket"):
        ids, *metadata_fields = bucket["strings"].flatten().flatten()
        has_copies, lengths, first_rows = map(np.asarray, metadata_fields)
        content = b"".join(bucket["transform"].to_pylist())
        symbol_bytes = windows.symbol_bytes
        shards = bwt.ShardTransforms(
            np.frombuffer(content, f"<u{symbol_bytes}"),
            pc.binary_length(bucket["transform"]).to_numpy() // symbol_bytes,
            first_rows,
            bucket["strings"].value_lengths().to_numpy(),
        )
        is_repeated = bwt.find_repeated_windows(
            shards, lengths // symbol_bytes, has_copies, windows.width
        )
        piece_indices, run_bounds = np.nonzero(
            np.diff(is_repeated, prepend=False, append=False)
        )
        yield pa.record_batch(
            {
                "id": ids.take(piece_indices[::2]),
                "first": run_bounds[::2],
                "last": run_bounds[1::2] - 1,
            }
        )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. The input must be sorted and have no nested spans."""

    def has_gap_after(index: Column) -> Column:
        return coalesce(get(spans, index).end < get(spans, index + 1).start, lit(True))

    first_spans = F.filter(spans, lambda _, index: has_gap_after(index - 1))
    last_spans = F.filter(spans, lambda _, index: has_gap_after(index))
    return zip_with(
        first_spans, last_spans, lambda first, last: first.withField("end", last.end)
    )


def _bytes_outside(content: Column, spans: Column) -> Column:
    starts = array_prepend(spans["end"], lit(0).cast("long"))
    ends = array_append(spans["start"], octet_length(content).cast("long"))
    # concat_ws only joins arrays of strings. Casting to string and back preserves the bytes.
    parts = zip_with(
        starts,
        ends,
        lambda start, end: substring(content, start + 1, end - start).cast("string"),
    )
    return concat_ws("", parts).cast("binary")
