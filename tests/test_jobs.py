"""Tests for the batch jobs, from raw file ingestion to the training table."""

import json
import math
from collections import defaultdict
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fluxloom import schemas
from fluxloom.__main__ import main
from fluxloom.jobs import catalogue, clean_series, compaction, fetch, full_run
from fluxloom.jobs.layout import Dataset
from fluxloom.jobs.training_table import build_training_table
from fluxloom.plans.records import ExtractConfig
from fluxloom.plans.training import HOUR_AHEAD
from fluxloom.queries import catalogue as catalogue_queries
from fluxloom.queries import sensor_files as file_queries
from fluxloom.queries.archive import RUN_DATE, Archive
from fluxloom.queries.streams import stream_file_ingest
from fluxloom.queries.training import raw_to_training_table
from fluxloom.sources.sinks import write_parquet
from tests import awkward
from tests.builders import (
    DAY,
    FILL_VALUE,
    START,
    at,
    collect_by_minute,
    make_df,
    make_lines_df,
    make_netcdf_bytes,
    write_archive,
)
from tests.compare import assert_same_rows, run_reference_query

XRS_SENSORS = (1, 4)


@pytest.fixture(scope="module")
def samples() -> list[tuple]:
    """Return edge-case samples storable in files: deduplicated, timestamped and reindexed.

    Uses file names that Spark's built-in readers would skip or fail on.
    """
    samples_by_file = defaultdict(dict)
    for sensor, name, position, time, flux, arrived_at in awkward.tables()[
        "flux_samples"
    ]:
        if time:
            samples_by_file[sensor, f"{'_.:'[sensor % 3]}{name}", arrived_at][
                position
            ] = (time, flux)
    return [
        (sensor, name, position, time, flux, arrived_at)
        for (sensor, name, arrived_at), file_samples in samples_by_file.items()
        for position, (time, flux) in enumerate(file_samples.values())
    ]


@pytest.fixture(scope="module")
def packed(samples, tmp_path_factory) -> str:
    """Write an archive containing the same samples as both table rows and NetCDF files."""
    samples_by_file = defaultdict(list)
    for sensor, name, _, time, flux, arrived_at in samples:
        stored_flux = FILL_VALUE if flux is None else flux
        samples_by_file[name, sensor, arrived_at].append(
            ((time - START).total_seconds(), stored_flux)
        )
    files = [
        (name, sensor, START, START, arrived_at, make_netcdf_bytes(offsets, xrsb=flux))
        for (name, sensor, arrived_at), file_samples in samples_by_file.items()
        for offsets, flux in [zip(*file_samples)]
    ]
    # Add two synthetic corrupt files.
    files += [
        ("0.nc", 1, START, START, START, b""),
        ("1.nc", 1, START, START, START, b"<html>"),
    ]
    tables = awkward.tables() | {"flux_samples": samples, "sensor_files": files}
    return write_archive(tmp_path_factory.mktemp("packed"), **tables)


@pytest.fixture(scope="module")
def table_from_raw(samples, tmp_path_factory):
    """Return the expected training table for a full run, using only the inputs it fetches."""
    tables = awkward.tables()
    event_lines = [
        f'{peak_time.isoformat()},"{flare_class}"'
        for _, _, event_type, _, peak_time, _, flare_class, *_ in tables["flare_events"]
        if event_type == "FL" and flare_class and flare_class >= "A0.1"
        if peak_time and date(2018, 1, 1) <= peak_time.date() <= RUN_DATE
    ]
    csv_lines = ["event_peaktime,fl_goescls", *event_lines]
    archive_path = write_archive(
        tmp_path_factory.mktemp("fetched"),
        flux_samples=[row for row in samples if row[0] in XRS_SENSORS],
        report_lines=[
            row for row in tables["report_lines"] if row[0].lower().startswith("goes")
        ],
        event_csv_lines=[
            ("a.csv", number, line, START) for number, line in enumerate(csv_lines)
        ],
    )
    return run_reference_query("training_table", archive_path)


def test_series_from_netcdf_files_matches_series_from_samples(spark, packed):
    series_df = file_queries.clean_series_from_files(spark, packed)
    assert_same_rows(series_df, run_reference_query("clean_flux_series", packed))


def test_batch_and_streaming_ingestion_round_trip_samples(
    spark, samples, packed, caplog
):
    first_row_by_key = {}
    for sensor, name, position, time, flux, _ in samples:
        finite_flux = flux if flux is not None and math.isfinite(flux) else None
        first_row_by_key.setdefault(
            (name, time), (name, position, sensor, "xrsb", time, finite_flux)
        )

    ingested_df = file_queries.ingest_sensor_files(spark, packed)
    expected_df = make_df(spark, ingested_df.schema, first_row_by_key.values())
    assert_same_rows(ingested_df, expected_df)
    assert "0.nc | unreadable" in caplog.text and "1.nc | unreadable" in caplog.text
    assert_same_rows(stream_file_ingest(spark, packed), expected_df.drop("variable"))


def test_audit_counts_match_ingested_samples(spark, medium_tables):
    audit_df = file_queries.sensor_file_audit(spark, medium_tables)
    assert audit_df.count() == Archive(spark, medium_tables).sensor_files().count()
    loaded_df = audit_df.where("status = 'loaded'").selectExpr(
        "src", "n_samples - n_repeated AS count"
    )
    counts_df = (
        file_queries.ingest_sensor_files(spark, medium_tables).groupBy("src").count()
    )
    assert loaded_df.count() > audit_df.count() / 2
    assert_same_rows(counts_df, loaded_df)


def test_full_run_uses_only_fetched_inputs(spark, packed, table_from_raw):
    assert_same_rows(raw_to_training_table(spark, packed), table_from_raw)


def test_interrupted_run_resumes_from_incomplete_stage(
    spark, packed, table_from_raw, tmp_path, monkeypatch
):
    root = str(tmp_path)

    def interrupt_after_partial_write(*_):
        partial_df = make_df(spark, schemas.CATALOGUE, [(at(160), "X9")])
        write_parquet(partial_df, Dataset.CATALOGUE.under(root))
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(full_run, "build_catalogue", interrupt_after_partial_write)
        full_run.run_all(spark, packed, root, RUN_DATE)
    series_files = set(Path(Dataset.CLEAN_SERIES.under(root)).iterdir())

    reports = full_run.run_all(spark, packed, root, RUN_DATE)
    assert set(Path(Dataset.CLEAN_SERIES.under(root)).iterdir()) == series_files
    assert_same_rows(
        reports["training_table"].read(spark, HOUR_AHEAD.schema), table_from_raw
    )
    assert reports["clean_series"].counts["files_unreadable"] == 2
    assert reports["training_table"].counts == {"rows_written": table_from_raw.num_rows}

    monkeypatch.setattr(fetch, "fetch_sensor_files", interrupt_after_partial_write)
    assert full_run.run_all(spark, packed, root, RUN_DATE) == reports
    with pytest.raises(KeyboardInterrupt):
        full_run.run_all(spark, packed, root, date(2026, 1, 1))


def test_full_run_ignores_stale_files_from_previous_run(spark, tmp_path):
    def make_sensor_file_row(day: int) -> tuple:
        payload = make_netcdf_bytes(
            [86_400 * day + 60 * n for n in range(5)], xrsb=[1e-6] * 5
        )
        return f"{day}.nc", 1, at(day * DAY), at(day * DAY + 5), START, payload

    # This synthetic ID would inject an X flare record if its newline were read as a row delimiter.
    event_id = f'a\n,{at(3)},,X9.9,"'
    record = (
        1,
        event_id,
        "FL",
        None,
        at(2),
        None,
        "C1.0",
        None,
        None,
        None,
        None,
        START,
    )
    archive_path = write_archive(
        tmp_path / "tables",
        sensors=[(1, "one", "XRS")],
        sensor_files=map(make_sensor_file_row, (-5, 0, 5)),
        flare_events=[record],
    )
    root = tmp_path / "root"
    full_run.run_all(spark, archive_path, str(root), RUN_DATE)
    (root / Dataset.EXPORTS.value / "old.csv").write_text(
        f"event_peaktime,fl_goescls\n{at(3)},X1"
    )

    options = full_run.RunOptions(start_date=START.date())
    reports = full_run.run_all(spark, archive_path, str(root), START.date(), options)
    training_df = reports["training_table"].read(spark, HOUR_AHEAD.schema)
    assert collect_by_minute(training_df, "label") == {1: 2, 2: 2, 3: 2, 4: 0}

    command = f"run --tables {archive_path} --root {root} --run-date {RUN_DATE} --min-class M1"
    assert main(command.split(), spark) == 1


def test_reads_reports_and_exports_with_special_file_names(spark, tmp_path):
    tables = awkward.tables()
    for name, src_template in (
        ("report_lines", "_a:{}"),
        ("event_csv_lines", ".{}.gz"),
    ):
        tables[name] = [
            (src_template.format(src), *rest) for src, *rest in tables[name]
        ]
    archive_path = write_archive(tmp_path, **tables)
    merged_df = catalogue_queries.merged_flare_catalogue(spark, archive_path)
    assert_same_rows(
        merged_df, run_reference_query("merged_flare_catalogue", archive_path)
    )


def test_quarantines_all_unusable_exports(spark, tmp_path):
    exports_dir = tmp_path / Dataset.EXPORTS.value
    exports_dir.mkdir(parents=True)
    for number in range(150):
        (exports_dir / f"{number}.csv").write_text("event_peaktime\n")
    assert (
        catalogue.build_catalogue(spark, str(tmp_path)).counts["exports_unusable"]
        == 150
    )
    quarantined_df = spark.read.parquet(Dataset.UNUSABLE_EXPORTS.under(str(tmp_path)))
    assert {row.src for row in quarantined_df.collect()} == {
        path.name for path in exports_dir.iterdir()
    }


def test_series_is_written_in_time_order(spark, packed, tmp_path, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    report = clean_series.build_from_samples(
        spark, str(tmp_path), f"{packed}/flux_samples.parquet"
    )
    part_files = sorted(Path(report.output).glob("*.parquet"))
    times = [
        time for path in part_files for time in pq.read_table(path)["time"].to_pylist()
    ]
    assert len(part_files) > 1
    assert times == sorted(times) and len(times) == report.counts["rows_written"]


def test_jobs_without_input_log_and_skip_write(spark, tmp_path, caplog):
    invalid_samples = [
        (1, "a.nc", 0, at(0), None, at(1)),
        (1, "a.nc", 1, None, 1e-6, at(1)),
    ]
    archive_path = write_archive(tmp_path / "tables", flux_samples=invalid_samples)
    root = tmp_path / "root"
    reports = [
        clean_series.build_from_files(spark, str(root)),
        clean_series.build_from_samples(spark, str(root)),
        clean_series.build_from_samples(
            spark, str(root), f"{archive_path}/flux_samples.parquet"
        ),
        catalogue.build_catalogue(spark, str(root)),
        build_training_table(spark, str(root)),
        fetch.fetch_reports(make_lines_df(spark, {"notes.txt": ["a"]}), str(root)),
    ]
    assert [report.output for report in reports] == [None] * len(reports)
    assert caplog.text.count("nothing was written") == len(reports)
    assert not root.exists()


def test_training_job_rejects_incomplete_or_invalid_inputs(spark, tmp_path):
    root = str(tmp_path)
    write_parquet(
        make_df(spark, "time string", [("noon",)]), Dataset.CLEAN_SERIES.under(root)
    )
    Path(Dataset.CATALOGUE.under(root)).mkdir()
    assert build_training_table(spark, root).output is None
    write_parquet(
        schemas.empty(spark, schemas.CATALOGUE), Dataset.CATALOGUE.under(root)
    )
    with pytest.raises(schemas.SchemaError, match="clean_series"):
        build_training_table(spark, root)


def test_catalogue_builds_from_single_source_and_logs_skipped_input(
    spark, tmp_path, caplog
):
    # A synthetic report with a malformed line, and an export missing the class column.
    files = {
        f"{Dataset.REPORTS.value}/r2024.txt": "24 070 0000 0230 M1.0 G15\n24 070 0 9999 C1 G15\n",
        f"{Dataset.EXPORTS.value}/e.csv": "event_peaktime\n2024-03-10 00:00:00\n",
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(parents=True)
        (tmp_path / name).write_text(content)

    report = catalogue.build_catalogue(spark, str(tmp_path), verbose=True)
    assert report.read(spark, schemas.CATALOGUE).collect() == [(at(150), "M1.0")]
    assert list(report.counts.items()) == [
        ("exports_unusable", 1),
        ("records_damaged", 0),
        ("report_events", 1),
        ("csv_events", 0),
        ("lines_skipped", 2),
        ("events_combined", 1),
        ("rows_written", 1),
    ]
    assert (
        "9999 C1 G15 | bad_time" in caplog.text
        and "lack a required column" in caplog.text
    )


def test_export_without_matches_writes_header_only(spark, packed, tmp_path):
    config = ExtractConfig(RUN_DATE, start_year=2020, end_year=2021)
    report = fetch.export_events(
        Archive(spark, packed).records(), config, str(tmp_path)
    )
    assert report.counts == {
        "records_in_2020": 0,
        "records_in_2021": 0,
        "rows_written": 0,
    }
    csv_contents = [path.read_text() for path in Path(report.output).glob("*.csv")]
    assert csv_contents == [",".join(schemas.EVENT_EXPORT_SCHEMA.names) + "\n"]


def test_export_rejects_name_resolving_to_another_directory(spark, packed, tmp_path):
    with pytest.raises(ValueError, match="not a bare file name"):
        fetch.export_events(
            Archive(spark, packed).records(), ExtractConfig(RUN_DATE), str(tmp_path), ""
        )


def test_compaction_is_idempotent(spark, awkward_tables, tmp_path):
    first_root = str(tmp_path / "once")
    second_root = str(tmp_path / "twice")
    samples = Archive(spark, awkward_tables).samples()
    compaction.compact_samples(samples, first_root)
    compaction.compact_samples(compaction.read_archive(spark, first_root), second_root)
    assert_same_rows(
        compaction.read_archive(spark, second_root),
        compaction.read_archive(spark, first_root),
    )
    quarantined_df = spark.read.parquet(Dataset.UNTIMED_SAMPLES.under(first_root))
    assert_same_rows(quarantined_df, samples.where("sample_time IS NULL"))
    assert Path(
        Dataset.SAMPLE_ARCHIVE.under(first_root), "sample_date=2024-03-10"
    ).is_dir()
    with pytest.raises(ValueError, match="overwritten while it is read"):
        compaction.compact_samples(
            compaction.read_archive(spark, first_root), first_root
        )


def test_cli_runs_individual_jobs(spark, packed, tmp_path, capsys):
    def run_cli(command: str) -> int:
        return main([*command.split(), "--root", str(tmp_path)], spark)

    assert run_cli("training-table") == 1
    assert run_cli(f"fetch-files --tables {packed} --end 2025-01-01") == 0
    assert (
        run_cli(f"export-events --tables {packed} --min-class M1 --compare magnitude")
        == 0
    )
    assert run_cli("clean-series") == run_cli("catalogue") == 0
    assert run_cli("training-table --windows 1h --horizon 2h --label-mode strict") == 0

    training_df = spark.read.parquet(
        json.loads(capsys.readouterr().out.splitlines()[-1])["output"]
    )
    assert training_df.columns == [
        "time",
        "flux_log",
        "flux_log_mean_1h",
        "flux_log_std_1h",
        "label",
    ]
    assert {row.label for row in training_df.collect()} == {0, 3, 4}


def test_cli_writes_query_result(spark, packed, tmp_path):
    assert (
        main(
            ["query", "series_gaps", "--tables", packed, "--root", str(tmp_path)], spark
        )
        == 0
    )
    result_df = spark.read.parquet(str(tmp_path / "results" / "series_gaps"))
    assert_same_rows(result_df, run_reference_query("series_gaps", packed))
