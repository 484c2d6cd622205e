"""Tests that streaming jobs match batch results with daily partitions, restarts and replays."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from fluxloom.incremental.replay import BatchReplay
from fluxloom.plans.series import is_late
from fluxloom.queries.archive import Archive
from fluxloom.streaming.alerts import FluxAlerts
from fluxloom.streaming.catalogue import LiveCatalogue
from fluxloom.streaming.coverage import LiveLabels, SensorOutages
from fluxloom.streaming.ingest import FileIngest, SampleDeduplicator
from fluxloom.streaming.job import StreamJob
from fluxloom.streaming.series import (
    MinuteMeans,
    SensorFeatures,
    SensorSeries,
    OnTimeSamplesJob,
)
from tests.builders import DAY, at, make_df, make_netcdf_bytes, make_samples_df
from tests.compare import assert_same_rows, run_reference_query
from tests.stops import backfill_with_restart


def fail_once_before_commit(job: StreamJob, failing_batch: int) -> list[int]:
    """Patch the job to fail once between writing and committing a batch, then restart immediately.

    Returns a list that records the ID of each batch the job processes.
    """
    batch_ids = []
    original_process = job.process
    original_catch_up = job.catch_up

    def process_and_fail(batch_df, batch_id):
        original_process(batch_df, batch_id)
        batch_ids.append(batch_id)
        if batch_ids.count(batch_id) == 1 and batch_id == failing_batch:
            raise RuntimeError("stopped for the test")

    def catch_up_and_restart(*streams):
        try:
            original_catch_up(*streams)
        except StreamingQueryException as exc:
            assert "stopped for the test" in str(exc)
            original_catch_up(*streams)

    job.process, job.catch_up = process_and_fail, catch_up_and_restart
    return batch_ids


@pytest.mark.parametrize(
    "job_type, feeds, result",
    [
        (SampleDeduplicator, ["samples"], "stream_dedup_samples"),
        (MinuteMeans, ["samples"], "stream_minute_means"),
        (SensorSeries, ["samples"], "stream_clean_series"),
        (SensorFeatures, ["samples"], "stream_rolling_features"),
        (FluxAlerts, ["samples"], "stream_flux_alerts"),
        (SensorOutages, ["samples"], "stream_sensor_outages"),
        (LiveLabels, ["samples", "records"], "stream_labels"),
        (LiveCatalogue, ["records"], "stream_catalogue_merge"),
    ],
)
def test_restart_does_not_lose_or_duplicate_rows(
    spark, awkward_tables, tmp_path, job_type, feeds, result
):
    archive = Archive(spark, awkward_tables)
    sources = {
        "samples": (archive.samples(), "arrived_at"),
        "records": (archive.records(), "archived_at"),
    }
    replay = BatchReplay(*map(sources.get, feeds), n_batches=4)
    job = backfill_with_restart(lambda: job_type(spark, str(tmp_path)), replay)

    assert len(replay.cuts) == 4
    assert_same_rows(job.read(), run_reference_query(result, awkward_tables))
    if isinstance(job, OnTimeSamplesJob):
        assert_same_rows(job.late_samples(), archive.samples().where(is_late()))


def test_backfill_resumes_after_new_records_are_archived(
    spark, awkward_tables, tmp_path
):
    full_replay = BatchReplay((Archive(spark, awkward_tables).records(), "archived_at"))
    (first_batch_df,) = next(
        iter(BatchReplay((full_replay.tables[0], "archived_at"), n_batches=2))
    )
    LiveCatalogue(spark, str(tmp_path)).backfill(
        BatchReplay((first_batch_df, "archived_at"), n_batches=1)
    )
    result_df = LiveCatalogue(spark, str(tmp_path)).backfill(full_replay)
    assert_same_rows(
        result_df, run_reference_query("stream_catalogue_merge", awkward_tables)
    )


def test_multi_day_alert_is_extended_then_split_by_gap_at_midnight(spark, tmp_path):
    def collect_alerts():
        return sorted(
            (row.start_time, row.end_time, row.level) for row in job.read().collect()
        )

    job = FluxAlerts(spark, str(tmp_path))
    job.merge(
        make_samples_df(spark, "b", dict.fromkeys(range(700, 3 * DAY + 100), 2e-5))
    )
    job.merge(make_samples_df(spark, "c", {3 * DAY + 100: 1e-4}))
    assert collect_alerts() == [(at(700), at(3 * DAY + 100), "X")]

    job.merge(make_samples_df(spark, "a", {2 * DAY - 1: None}))
    assert collect_alerts() == [
        (at(700), at(2 * DAY - 2), "M"),
        (at(2 * DAY), at(3 * DAY + 100), "X"),
    ]


def test_ingest_logs_each_unreadable_file_once_and_continues(spark, tmp_path):
    # All files, including the corrupt ones, are synthetic.
    file_batches = [
        {"a.nc": make_netcdf_bytes([0, 0], flux=[1, 2]), "no_bytes.nc": b""},
        {
            "b.nc": make_netcdf_bytes([0], flux=[3]),
            "page.nc": b"<html>",
            "c.nc.tmp": b"CDF",
        },
    ]
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    sensor_lookup_df = make_df(
        spark, "src string, sensor_id long", [("a.nc", 1), ("b.nc", 2)]
    )
    job = FileIngest(spark, str(tmp_path), str(raw_dir), sensor_lookup_df)
    fail_once_before_commit(job, failing_batch=1)
    # The second batch arrives with modification times years older than those of the first.
    for files, mtime in zip(file_batches, (1.7e9, 1.6e9)):
        for name, payload in files.items():
            (raw_dir / name).write_bytes(payload)
            os.utime(raw_dir / name, (mtime, mtime))
        job.discover()
        job.catch_up()

    assert sorted(job.read().collect()) == [
        ("a.nc", 0, 1, at(0), 1),
        ("b.nc", 0, 2, at(0), 3),
    ]
    skipped = sorted(job.skipped_files().select("src", "reason").collect())
    assert skipped == [("no_bytes.nc", "unreadable"), ("page.nc", "unreadable")]
