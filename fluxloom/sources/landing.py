"""Write archived files to a landing folder under their original names.

Spark's writers generate their own file names, so tasks write through Arrow file systems instead.
Each file is written to a hidden temporary path and then moved into place, so readers never see a
partial file and task retries are idempotent. Each writer returns a manifest of the files it wrote.
"""

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    collect_list,
    concat,
    expr,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema

from fluxloom.sources import filesystem
from fluxloom.sources.filesystem import arrow_location
from fluxloom.sources.manifests import CONTINUATION_PREFIX, ENTRY_SCHEMA, Manifest
from fluxloom.workspace import materialize

_LINES_PER_BLOCK = 16_384


def land_payloads(files: DataFrame, folder: str) -> Manifest:
    """Write each ``payload`` to ``folder/src``."""
    return _land_files(files.selectExpr("src", "0L AS first_line", "payload"), folder)


def land_lines(lines: DataFrame, folder: str) -> Manifest:
    """Write each file's lines to ``folder/src`` in ``ord`` order.

    Lines are sorted and concatenated into blocks across the cluster. The task writing a file only
    appends one block at a time, so it never holds a huge file in memory or sorts its lines.
    """
    sorted_blocks = (
        _blocks(lines).repartition("src").sortWithinPartitions("src", "first_line")
    )
    return _land_files(
        sorted_blocks.selectExpr("src", "0L AS first_line", "payload"), folder
    )


def land_in_blocks(lines: DataFrame, folder: str) -> Manifest:
    """Like ``land_lines``, but split long files into continuation files written in parallel."""
    return _land_files(_blocks(lines), folder)


def validate_file_name(name: str) -> str:
    """Return ``name`` if it is a bare file name that cannot escape its folder; otherwise raise."""
    if "/" in name or name in ("", ".", ".."):
        raise ValueError(f"{name!r} is not a bare file name")
    return name


def _blocks(lines: DataFrame) -> DataFrame:
    sorted_lines = sort_array(collect_list(struct("ord", "line")))["line"]
    text = concat(array_join(sorted_lines, "\n"), lit("\n"))
    first_line = expr(f"ord - ord % {_LINES_PER_BLOCK} AS first_line")
    return lines.groupBy("src", first_line).agg(text.cast("binary").alias("payload"))


def _land_files(chunks: DataFrame, folder: str) -> Manifest:
    filesystem.make_folder(chunks.sparkSession, folder)
    write_partition = partial(
        _write_files, uri=filesystem.uri(chunks.sparkSession, folder)
    )
    return Manifest(
        folder, materialize(chunks.mapInArrow(write_partition, ENTRY_SCHEMA))
    )


def _write_files(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    """Write consecutive rows with the same ``src`` and ``first_line`` to a single file."""
    arrow_fs, base_path = arrow_location(uri)
    rows = (row for batch in batches for row in batch.to_pylist())
    entries = []
    for (name, first_line), chunks in groupby(rows, itemgetter("src", "first_line")):
        path = validate_file_name(name)
        if first_line:
            arrow_fs.create_dir(f"{base_path}/{CONTINUATION_PREFIX}{first_line}")
            path = f"{CONTINUATION_PREFIX}{first_line}/{name}"
        temp_path = f"{base_path}/.{uuid.uuid4().hex}.part"
        with arrow_fs.open_output_stream(temp_path) as stream:
            n_bytes = sum(stream.write(chunk["payload"]) for chunk in chunks)
        arrow_fs.move(temp_path, f"{base_path}/{path}")
        entries.append(
            {"src": name, "path": path, "first_line": first_line, "n_bytes": n_bytes}
        )
    yield pa.RecordBatch.from_pylist(entries, to_arrow_schema(ENTRY_SCHEMA))
