"""Read text files as numbered lines, splitting large files across tasks.

A split is a byte range. It owns the lines that start within it and reads past its end to complete
the last one. Lines are terminated by LF, CR or CRLF.

A crashed writer or a corrupt download can leave gigabytes of null bytes that parse as one line.
Such a line is *overlong*: the split that owns it stops reading at a size limit and flags it, and
the other splits it spans skip it. Subsequent line numbers are unaffected.
"""

import codecs
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, zeroifnull

from fluxloom import schemas
from fluxloom.sources.filesystem import arrow_location
from fluxloom.sources.manifests import Manifest, spread

SPLIT_BYTES = 16 * 1024 * 1024
MAX_LINE_BYTES = 64 * 1024 * 1024

_LINE_FEED, _RETURN = b"\n\r"
_INITIAL_READ_AHEAD_BYTES = 4096


def read_lines(
    files: Manifest,
    split_bytes: int = SPLIT_BYTES,
    max_line_bytes: int = MAX_LINE_BYTES,
) -> DataFrame:
    """Read text files into rows of ``src``, ``ord`` and ``line``.

    ``line`` is null if it exceeds ``max_line_bytes``, including its terminator. Line numbers depend
    on the preceding splits, so a first pass counts their lines. Single-split files skip that pass.
    """
    single_split_df, multi_split_df = plan_file_splits(files, split_bytes)
    line_counts_df = spread(multi_split_df).mapInArrow(
        partial(_count_lines, uri=files.uri),
        f"{multi_split_df.schema.toDDL()}, n_lines long",
    )
    first_line = col("first_line") + zeroifnull(
        F.sum("n_lines").over(preceding_splits_window())
    )
    splits_df = single_split_df.unionByName(
        line_counts_df.withColumn("first_line", first_line).drop("n_lines")
    )
    read_splits = partial(_read_lines, uri=files.uri, max_line_bytes=max_line_bytes)
    return spread(splits_df).mapInArrow(read_splits, schemas.LINES_SCHEMA)


def plan_file_splits(files: Manifest, split_bytes: int) -> tuple[DataFrame, DataFrame]:
    """Return the ``start``/``end`` byte ranges of single-split and multi-split files separately."""
    splits_df = (
        files.entries.where("n_bytes > 0")
        .withColumn("start", expr(f"explode(sequence(0, n_bytes - 1, {split_bytes}))"))
        .withColumn("end", least(col("start") + split_bytes, "n_bytes"))
    )
    is_single_split = col("n_bytes") <= split_bytes
    return splits_df.where(is_single_split), splits_df.where(~is_single_split)


def preceding_splits_window() -> WindowSpec:
    """Return a window over the preceding splits of a file. A 1 TiB file has only 65,536 splits."""
    return (
        Window.partitionBy("path")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def open_splits(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[tuple[dict, pa.NativeFile]]:
    """Yield each split with an open handle to its file.

    Raises ``OSError`` if the file size has changed since listing. Reading such a file could mix two
    versions or truncate a line, and ``M1.5`` truncated to ``M1`` is still a valid flare class.
    """
    arrow_fs, base_path = arrow_location(uri)
    for split in (row for batch in batches for row in batch.to_pylist()):
        with arrow_fs.open_input_file(f"{base_path}/{split['path']}") as stream:
            if stream.size() != split["n_bytes"]:
                raise OSError(
                    f"{split['path']} has changed since it was listed; list it again"
                )
            yield split, stream


class SplitLines:
    """The lines that start in a split. Line ``i`` is ``content[bounds[i]:bounds[i + 1]]``.

    ``content`` starts at ``offset`` in the file. A byte order mark is excluded from the first line.
    If the last line ``is_overlong``, only a prefix longer than ``max_line_bytes`` is loaded.
    """

    def __init__(self, split: dict, stream: pa.NativeFile, max_line_bytes: int):
        # Detecting a line start requires both the current byte and the previous one.
        self.offset = max(split["start"] - 1, 0)
        self.content = stream.read_at(split["end"] - self.offset, self.offset)
        line_starts = _find_line_starts(self.content)
        if split["start"] == 0:
            has_bom = (
                split["first_line"] == 0 and stream.read_at(3, 0) == codecs.BOM_UTF8
            )
            line_starts = np.append(3 * has_bom, line_starts)
        if len(line_starts) and split["end"] < split["n_bytes"]:
            read_limit = self.offset + int(line_starts[-1]) + max_line_bytes + 1
            self._finish_last_line(stream, min(read_limit, split["n_bytes"]))
        self.bounds = np.append(line_starts, len(self.content))
        self.is_overlong = np.diff(self.bounds) > max_line_bytes

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def _finish_last_line(self, stream: pa.NativeFile, limit: int) -> None:
        chunk_size = _INITIAL_READ_AHEAD_BYTES
        position = self.offset + len(self.content)
        while position < limit and (
            chunk := stream.read_at(min(chunk_size, limit - position), position)
        ):
            if len(line_starts := _find_line_starts(self.content[-1:] + chunk)):
                self.content += chunk[: line_starts[0] - 1]
                return
            self.content += chunk
            chunk_size = 2 * chunk_size
            position = position + len(chunk)


def slice_byte_ranges(content: bytes, bounds: np.ndarray) -> pa.LargeBinaryArray:
    """Return zero-copy slices of ``content`` between consecutive ``bounds``."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def decode_lines(lines: pa.LargeBinaryArray) -> pa.StringArray:
    """Decode lines as UTF-8 and strip their terminators. Invalid bytes become U+FFFD."""
    try:
        text = lines.cast(pa.string())
    except pa.ArrowInvalid:
        text = pa.array(
            [line.decode(errors="replace") for line in lines.to_pylist()], pa.string()
        )
    return pc.ascii_rtrim(text, "\r\n")


def _find_line_starts(content: bytes) -> np.ndarray:
    """Return the offset of each byte that follows a line terminator. Offset 0 is never included."""
    byte_values = np.frombuffer(content, np.uint8)
    is_line_feed = byte_values == _LINE_FEED
    return (
        np.flatnonzero(
            is_line_feed[:-1] | ((byte_values[:-1] == _RETURN) & ~is_line_feed[1:])
        )
        + 1
    )


def _count_lines(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    for split, stream in open_splits(batches, uri):
        # Counting only needs line starts, so avoid reading ahead into the next split.
        n_lines = (
            len(SplitLines(split, stream, 0)) if split["end"] < split["n_bytes"] else 0
        )
        yield pa.RecordBatch.from_pylist([split | {"n_lines": n_lines}])


def _read_lines(
    batches: Iterator[pa.RecordBatch], uri: str, max_line_bytes: int
) -> Iterator[pa.RecordBatch]:
    for split, stream in open_splits(batches, uri):
        if lines := SplitLines(split, stream, max_line_bytes):
            raw_lines = slice_byte_ranges(lines.content, lines.bounds)
            if lines.is_overlong.any():
                raw_lines = raw_lines.take(
                    pa.array(np.arange(len(lines)), mask=lines.is_overlong)
                )
            yield pa.record_batch(
                {
                    "src": pa.repeat(split["src"], len(lines)),
                    "ord": split["first_line"] + np.arange(len(lines)),
                    "line": decode_lines(raw_lines),
                }
            )
