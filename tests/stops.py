"""Fault injection helpers that simulate a cluster failure partway through a merge."""

import shutil
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from fluxloom.incremental.replay import BatchReplay
from fluxloom.incremental.tables import PartitionedTable
from fluxloom.streaming.job import StreamJob


@contextmanager
def stop_while_replacing(table_name: str) -> Iterator[None]:
    """Fail the next overwrite of the named table after deleting the old partitions."""
    original_replace = PartitionedTable.replace

    def delete_partitions_and_fail(table: PartitionedTable, df, partitions) -> None:
        if Path(table.path).name != table_name:
            return original_replace(table, df, partitions)
        for value in partitions:
            for partition_dir in Path(table.path).glob(f"*={value}"):
                shutil.rmtree(partition_dir)
        raise RuntimeError("stopped for the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="for the test"
    ):
        patch.setattr(PartitionedTable, "replace", delete_partitions_and_fail)
        yield


def backfill_with_restart(
    job_factory: Callable[[], StreamJob], replay: BatchReplay
) -> StreamJob:
    """Fail a backfill between writing and committing its second batch, then restart it."""
    processed_batch_ids = []

    def make_instrumented_job() -> StreamJob:
        job = job_factory()
        original_process = job.process

        def process_and_fail(batch_df, batch_id):
            original_process(batch_df, batch_id)
            processed_batch_ids.append(batch_id)
            if processed_batch_ids == [0, 1]:
                raise RuntimeError("stopped for the test")

        job.process = process_and_fail
        return job

    with pytest.raises(StreamingQueryException, match="for the test"):
        make_instrumented_job().backfill(replay)
    for _ in range(2):
        (job := make_instrumented_job()).backfill(replay)
    assert processed_batch_ids == [0, 1, *range(1, len(replay.cuts))]
    return job
