"""Tests that incremental tables match a full rebuild regardless of batching or interruptions."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import desc

from fluxloom.incremental.catalogue import CatalogueStore
from fluxloom.incremental.periods import Period, Span
from fluxloom.incremental.replay import BatchReplay
from fluxloom.incremental.revisions import RevisionStore
from fluxloom.incremental.series import SeriesStore
from fluxloom.incremental.training import TrainingStore
from fluxloom.queries.archive import Archive
from tests.builders import (
    DAY,
    at,
    collect_by_minute,
    make_df,
    make_lines_df,
    make_samples_df,
)
from tests.compare import assert_same_rows, run_reference_query
from tests.stops import stop_while_replacing


def list_data_files(path: str) -> set[Path]:
    return set(Path(path).glob("*=*/*.parquet"))


def get_rewritten_days(files_before: set[Path], path: str) -> set[int]:
    """Return the day of the month of each partition whose files have changed."""
    return {int(file.parent.name[-2:]) for file in files_before ^ list_data_files(path)}


def test_period_covering_handles_calendar_boundaries():
    leap_span = Span(datetime(2024, 1, 31, 23, 59), datetime(2024, 2, 29, 23, 59))
    assert Period.MONTH.covering([leap_span]) == {date(2024, 1, 1), date(2024, 2, 1)}
    assert len(Period.DAY.covering([leap_span.widened(after="1min")])) == 31
    boundary_spans = [
        Span(bound, bound).widened("1d", "1d") for bound in (datetime.min, datetime.max)
    ]
    assert Period.YEAR.covering(boundary_spans) == {date(1, 1, 1), date(9999, 1, 1)}


def test_replay_does_not_split_files_when_sizes_are_skewed(spark):
    rows = [("big", at(2))] * 90 + [(name, at(n)) for n, name in enumerate("abcdef")]
    replay = BatchReplay(
        (make_df(spark, "src string, arrived_at timestamp_ntz", rows), "arrived_at")
    )
    batches = [sorted({row.src for row in batch.collect()}) for (batch,) in replay]
    assert batches == [["a", "b"], ["big", "c", "d"], ["e", "f"]]


def test_late_file_rewrites_only_own_and_gap_boundary_partitions(spark, tmp_path):
    store = SeriesStore(spark, str(tmp_path))
    noon_samples = {day * DAY + 720: 1e-6 for day in (0, 1, 2, 9, 10)}
    store.merge_new_files(make_samples_df(spark, "c", noon_samples))
    initial_series = collect_by_minute(store.table.read(), "flux_log")
    files = list_data_files(store.table.path)

    store.merge_new_files(make_samples_df(spark, "b", {5 * DAY + 720: 1e-3}))
    assert get_rewritten_days(files, store.table.path) == {12, 15, 19}
    assert collect_by_minute(store.table.read(), "flux_log")[2 * DAY + 725] > -6

    # A reissued file whose name sorts first supersedes that sample, emptying a whole partition.
    store.merge_new_files(make_samples_df(spark, "a", {5 * DAY + 720: None}))
    assert collect_by_minute(store.table.read(), "flux_log") == initial_series

    files = list_data_files(store.table.path)
    store.merge_new_files(make_samples_df(spark, "c", noon_samples))
    assert list_data_files(store.table.path) == files


def test_late_event_lowers_label_across_long_gap(spark, tmp_path):
    def make_export_df(name: str, day: int, flare_class: str):
        lines = ["event_peaktime,fl_goescls", f"{at(day * DAY + 720)},{flare_class}"]
        return make_lines_df(spark, {name: lines})

    store = TrainingStore(spark, str(tmp_path))
    empty_lines_df = make_lines_df(spark, {})
    flux = {day * DAY + minute: 1e-6 for day in (-70, 8, 9) for minute in (720, 721)}
    store.merge_new_files(
        make_samples_df(spark, "a", flux),
        empty_lines_df,
        make_export_df("x", -60, "X1"),
    )
    first_after_gap = 8 * DAY + 716
    assert collect_by_minute(store.table.read(), "label")[first_after_gap] == 4

    files = list_data_files(store.table.path)
    # Temporarily corrupt the oldest file to verify that the batch does not read it.
    original_bytes = min(files).read_bytes()
    min(files).write_bytes(b"corrupt")
    store.merge_new_files(
        make_samples_df(spark, "b", {}), empty_lines_df, make_export_df("c", -30, "C1")
    )
    min(files).write_bytes(original_bytes)
    assert collect_by_minute(store.table.read(), "label")[first_after_gap] == 2
    assert get_rewritten_days(files, store.table.path) == {18}


def test_training_store_recovers_from_interrupted_write_to_each_table(
    spark, awkward_tables, tmp_path
):
    archive = Archive(spark, awkward_tables)
    tables = archive.samples(), archive.report_lines(), archive.export_lines()
    failure_points = [
        "minute_means",
        "minute_means_edges",
        "clean_series",
        "flare_catalogue",
    ]
    failure_points.append("training_table")
    first_batch, *later_batches = BatchReplay(
        *((df, "arrived_at") for df in tables), n_batches=len(failure_points) + 1
    )

    store = TrainingStore(spark, str(tmp_path))
    store.merge_new_files(*first_batch)
    for batch, table_name in zip(later_batches, failure_points, strict=True):
        with stop_while_replacing(table_name):
            store.merge_new_files(*batch)
        store = TrainingStore(spark, str(tmp_path))
        store.merge_new_files(*batch)

    series_df = store.series.table.read().drop("filled")
    assert_same_rows(
        series_df, run_reference_query("clean_flux_series", awkward_tables)
    )
    assert_same_rows(
        store.table.read(), run_reference_query("training_table", awkward_tables)
    )


def test_catalogue_is_independent_of_arrival_order(spark, awkward_tables, tmp_path):
    archive = Archive(spark, awkward_tables)
    store = CatalogueStore(spark, str(tmp_path))
    tables = archive.report_lines(), archive.export_lines()
    for batch in [
        *reversed(list(BatchReplay(*((df, "arrived_at") for df in tables)))),
        tables,
    ]:
        store.merge_new_files(*batch)
    expected = run_reference_query("incremental_catalogue_merge", awkward_tables)
    assert_same_rows(store.table.read(), expected)


def test_older_revision_does_not_overwrite_newer(spark, awkward_tables, tmp_path):
    records_df = Archive(spark, awkward_tables).records()
    store = RevisionStore(spark, str(tmp_path), n_buckets=3)
    (old_df,), (middle_df,), (new_df,) = BatchReplay((records_df, "archived_at"))
    store.merge(middle_df)
    with stop_while_replacing("current_events"):
        store.compact()
    for batch in (new_df, old_df, middle_df):
        store.merge(batch)

    expected = run_reference_query("event_revision_upsert", awkward_tables)
    assert_same_rows(store.read().select(*expected.schema.names), expected)
    store.compact()
    assert_same_rows(store.table.read().select(*expected.schema.names), expected)
    assert_same_rows(store.quarantine.read(), records_df.where("event_id IS NULL"))


def test_upsert_writes_only_new_or_updated_records(spark, medium_tables, tmp_path):
    records_df = Archive(spark, medium_tables).records()
    store = RevisionStore(spark, str(tmp_path))
    latest_df = records_df.orderBy(desc("archived_at"), "record_id").limit(100)
    store.merge(records_df.join(latest_df, "record_id", "anti"))
    files = list_data_files(store.table.path)
    n_rows = store.table.read().count()

    store.merge(latest_df)
    assert files < (files := list_data_files(store.table.path))
    assert n_rows < store.table.read().count() <= n_rows + 100
    store.merge(records_df)
    assert list_data_files(store.table.path) == files


def test_store_rejects_mismatched_partition_period(spark, tmp_path):
    (tmp_path / "samples" / "day=2024-03-10").mkdir(parents=True)
    with pytest.raises(ValueError, match="not partitioned by month"):
        SeriesStore(spark, str(tmp_path), period=Period.MONTH)
