"""Tests that jobs quarantine unreadable raw files and process the rest. All files are synthetic."""

import os
from pathlib import Path

from fluxloom import schemas
from fluxloom.__main__ import main
from fluxloom.jobs import catalogue, clean_series
from fluxloom.jobs.layout import Dataset
from fluxloom.sources.manifests import list_folder
from fluxloom.sources.sensor_files import MAX_FILE_BYTES
from fluxloom.sources.text_files import MAX_LINE_BYTES
from tests.builders import at, collect_by_minute, make_netcdf_bytes


def make_raw_dir(
    root: Path, dataset: Dataset, files: dict[str, bytes], broken_links: list[str]
) -> Path:
    raw_dir = root / dataset.value
    raw_dir.mkdir(parents=True)
    for name, content in files.items():
        (raw_dir / name).write_bytes(content)
    for name in broken_links:
        (raw_dir / name).symlink_to(root / "absent")
    return raw_dir


def append_after_sparse_hole(path: Path, hole_bytes: int, text: str) -> None:
    """Append text after a sparse hole to simulate a crashed writer. The hole uses no disk space."""
    with path.open("r+b") as stream:
        stream.seek(hole_bytes, os.SEEK_END)
        stream.write(text.encode())


def read_quarantine_reasons(spark, root: Path, dataset: Dataset) -> dict[str, str]:
    return dict(
        spark.read.parquet(dataset.under(str(root))).select("src", "reason").collect()
    )


def test_series_job_quarantines_missing_files_and_non_utf8_names(spark, tmp_path):
    names = ["kept.nc", "removed.nc", os.fsdecode(b"caf\xe9.nc")]
    files = {
        name: make_netcdf_bytes([60 * n], flux=[1e-6]) for n, name in enumerate(names)
    }
    raw_dir = make_raw_dir(tmp_path, Dataset.SENSOR_FILES, files, ["dangling.nc"])
    manifest = list_folder(spark, str(raw_dir))
    (raw_dir / "removed.nc").unlink()

    report = clean_series.build_from_files(spark, str(tmp_path), files=manifest)
    assert collect_by_minute(report.read(spark, schemas.CLEAN_SERIES), "flux_log") == {
        0: -6.0
    }
    assert (report.counts["files_unreadable"], report.counts["files_inaccessible"]) == (
        1,
        2,
    )
    assert read_quarantine_reasons(spark, tmp_path, Dataset.SKIPPED_FILES) == {
        "removed.nc": "unreadable"
    }
    assert read_quarantine_reasons(spark, tmp_path, Dataset.INACCESSIBLE_FILES) == {
        "dangling.nc": "missing",
        r"caf\xe9.nc": "name_not_utf8",
    }


def test_catalogue_job_quarantines_inaccessible_files_until_restored(
    spark, tmp_path, capsys
):
    report_files = {"r2024.txt": b"24 070 0000 0230 M1.0 G15\n"}
    export_files = {"a.csv": f"event_peaktime,fl_goescls\n{at(0)},C1.0\n".encode()}
    make_raw_dir(tmp_path, Dataset.REPORTS, report_files, ["r2023.txt", "notes.md"])
    make_raw_dir(tmp_path, Dataset.EXPORTS, export_files, ["b.csv"])

    assert main(["catalogue", "--root", str(tmp_path)], spark) == 0
    stdout = capsys.readouterr().out
    assert '"exports_inaccessible": 1, "reports_inaccessible": 1' in stdout
    assert '"rows_written": 2' in stdout
    assert read_quarantine_reasons(spark, tmp_path, Dataset.INACCESSIBLE_REPORTS) == {
        "r2023.txt": "missing"
    }
    assert read_quarantine_reasons(spark, tmp_path, Dataset.INACCESSIBLE_EXPORTS) == {
        "b.csv": "missing"
    }

    (tmp_path / "absent").touch()
    assert (
        "exports_inaccessible"
        not in catalogue.build_catalogue(spark, str(tmp_path)).counts
    )
    assert read_quarantine_reasons(spark, tmp_path, Dataset.INACCESSIBLE_REPORTS) == {}
    assert read_quarantine_reasons(spark, tmp_path, Dataset.INACCESSIBLE_EXPORTS) == {}


def test_recovery_reports_counts_without_output_when_all_exports_are_inaccessible(
    spark, tmp_path
):
    make_raw_dir(tmp_path, Dataset.EXPORTS, {}, ["a.csv"])
    report = catalogue.recover_exports(spark, str(tmp_path))
    assert (report.output, report.counts) == (None, {"exports_inaccessible": 1})


def test_sparse_hole_in_report_or_export_rejects_only_affected_line(spark, tmp_path):
    report_files = {"r2024.txt": b"24 070 0000 0230 M1.0 G15\n24 071 0000 0230 M"}
    export_files = {
        "a.csv": f"event_peaktime,fl_goescls\n{at(0)},C1.0\n{at(1)},C".encode()
    }
    reports_dir = make_raw_dir(tmp_path, Dataset.REPORTS, report_files, [])
    exports_dir = make_raw_dir(tmp_path, Dataset.EXPORTS, export_files, [])
    append_after_sparse_hole(
        reports_dir / "r2024.txt", 2 * MAX_LINE_BYTES, "\n24 072 0000 0230 M3.0 G15\n"
    )
    append_after_sparse_hole(
        exports_dir / "a.csv", 2 * MAX_LINE_BYTES, f"\n{at(2)},C3.0\n"
    )

    root = str(tmp_path)
    catalogue_df = catalogue.build_catalogue(spark, root, verbose=True).read(
        spark, schemas.CATALOGUE
    )
    assert sorted(row["class"] for row in catalogue_df.collect()) == [
        "C1.0",
        "C3.0",
        "M1.0",
        "M3.0",
    ]
    assert read_quarantine_reasons(spark, tmp_path, Dataset.REJECTED_LINES) == {
        "r2024.txt": "too_long"
    }
    assert read_quarantine_reasons(spark, tmp_path, Dataset.DAMAGED_RECORDS) == {
        "a.csv": "too_long"
    }

    recovered_df = spark.read.parquet(catalogue.recover_exports(spark, root).output)
    damaged_df = recovered_df.where("status = 'damaged'").select(
        "ord", "event_peaktime", "fl_goescls"
    )
    assert damaged_df.collect() == [(2, at(1), None)]


def test_oversized_sensor_file_is_quarantined_without_being_read(spark, tmp_path):
    files = {"kept.nc": make_netcdf_bytes([0], flux=[1e-6]), "huge.nc": b"CDF\x01"}
    raw_dir = make_raw_dir(tmp_path, Dataset.SENSOR_FILES, files, [])
    append_after_sparse_hole(raw_dir / "huge.nc", 2 * MAX_FILE_BYTES, "end")

    report = clean_series.build_from_files(spark, str(tmp_path))
    assert collect_by_minute(report.read(spark, schemas.CLEAN_SERIES), "flux_log") == {
        0: -6.0
    }
    assert read_quarantine_reasons(spark, tmp_path, Dataset.SKIPPED_FILES) == {
        "huge.nc": "unreadable"
    }
