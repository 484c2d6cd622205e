"""Helpers for running Python code in Spark tasks with bounded memory."""

import uuid
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from fluxloom.sources.filesystem import arrow_location

Built = TypeVar("Built")

_SLICE_BYTES = 1 << 20


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty slices with at most ``target_bytes`` of ``column``, plus one extra row."""
    for batch in filter(len, batches):
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // target_bytes
        for start, end in pairwise(
            [0, *np.flatnonzero(np.diff(slice_ids)) + 1, len(batch)]
        ):
            yield batch.slice(start, end - start)


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode texts as UTF-8, replacing invalid bytes (which Spark allows) with U+FFFD."""
    return [text.decode(errors="replace") for text in texts.to_pylist()]


def run_start_mask(values: pa.Array) -> np.ndarray:
    """Return a mask of the values that differ from the previous value. Nulls compare equal."""
    if pa.types.is_struct(values.type):
        return np.logical_or.reduce(
            [run_start_mask(field) for field in values.flatten()]
        )
    prev, curr = values[:-1], values[1:]
    differs = pc.coalesce(
        pc.not_equal(prev, curr), pc.xor(prev.is_null(), curr.is_null())
    )
    return np.concatenate([[True], differs.to_numpy(zero_copy_only=False)])


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per distinct value of ``column``. The input must be sorted by that column.

    Each group is buffered in memory, so the caller must bound the group size.
    """
    slices: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(batch[column])), len(batch)]
        ):
            if slices and (start or slices[0][column][0] != batch[column][0]):
                yield pa.concat_batches(slices)
                slices = []
            slices.append(batch.slice(start, end - start))
    if slices:
        yield pa.concat_batches(slices)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def cache_per_worker(
    spark: SparkSession, factory: Callable[[Any], Built], source: Any
) -> Callable[[], Built]:
    """Return a getter for tasks that computes ``factory(source)`` once per Python worker.

    ``source`` (a vocabulary, for example) is broadcast, so its size must not grow with the data.
    """
    broadcast = spark.sparkContext.broadcast({"source": source})

    def get_or_create() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(cache["source"])
        return cache["built"]

    return get_or_create


class MemoCache(dict):
    """Memoization cache that is cleared when a new entry would exceed ``capacity``.

    A cache hit is a plain dictionary lookup, which matters when every word of a corpus is looked
    up. Arguments longer than ``max_length`` are not cached.
    """

    def __init__(
        self, compute: Callable[[Any], Any], capacity: int, max_length: int = 64
    ):
        self._compute = compute
        self._capacity = capacity
        self._max_length = max_length

    def __missing__(self, argument: Hashable) -> Any:
        result = self._compute(argument)
        if len(argument) <= self._max_length:
            if len(self) >= self._capacity:
                self.clear()
            self[argument] = result
        return result


@contextmanager
def new_file(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so task retries are idempotent."""
    fs, folder = arrow_location(folder_uri)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.part"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_SLICE_BYTES
    ) as stream:
        yield stream
    fs.move(temp_path, f"{folder}/{name}")


def open_file(folder_uri: str, name: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, folder = arrow_location(folder_uri)
    return fs.open_input_file(f"{folder}/{name}")
