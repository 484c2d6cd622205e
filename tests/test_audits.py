"""Tests for the audits of unreadable files and detected flares missing from the catalogue."""

from datetime import datetime, timedelta

from fluxloom import schemas
from fluxloom.jobs import audits
from fluxloom.plans.completeness import measured_flares
from tests.builders import (
    DAY,
    FILL_VALUE,
    at,
    make_df,
    make_netcdf_bytes,
    make_samples_df,
)

RISES_SCHEMA = "sensor_id long, start_time timestamp_ntz, peak_time timestamp_ntz, peak_flux double"


def unreadable_files(spark, root, files) -> list:
    rows = [
        (name, 1, start, end, at(0), payload) for name, start, end, payload in files
    ]
    report = audits.audit_unreadable_files(
        make_df(spark, schemas.SENSOR_FILES, rows), str(root)
    )
    audit_rows = spark.read.parquet(report.output).collect()
    assert report.counts == {"files_unreadable": len(audit_rows)}
    return audit_rows


def test_unreadable_files_report_cause_and_uncovered_minutes(spark, tmp_path):
    valid_payload = make_netcdf_bytes(
        [0, 30, 60, 180], flux=[1e-6, 1e-6, FILL_VALUE, 1e-6]
    )
    # The corrupt payloads are synthetic.
    files = [
        ("good.nc", at(0), at(3), valid_payload),
        ("ignored.NC", at(0), at(9), make_netcdf_bytes([120], flux=[1e-6])),
        ("nothing.nc", at(0, 59), at(4, 1), b""),
        ("cut.nc", at(1), at(1), valid_payload[:-1]),
        ("head.nc", at(1), at(2), valid_payload[:30]),
        ("hdf.nc", datetime.min, datetime.max, b"\x89HDF\r\n"),
        ("wide.nc", at(0, 2), at(0, 1), b"CDF\x02"),
        ("page.nc", None, at(5), b"<html>"),
        ("stub.nc", at(3), at(3, 1), b"CDF"),
    ]
    max_minutes = (datetime.max - datetime.min) // timedelta(minutes=1) + 1
    rows = unreadable_files(spark, tmp_path, files)
    details = {row.src: row.detail for row in rows}
    assert all(details.values()) and "ends within its header" in details["head.nc"]
    assert {
        row.src: (row.n_bytes, row.cause, row.n_listed, row.n_uncovered) for row in rows
    } == {
        "nothing.nc": (0, "no_bytes", 5, 3),
        "cut.nc": (len(valid_payload) - 1, "cut_short", 1, 1),
        "head.nc": (30, "cut_short", 2, 2),
        "hdf.nc": (6, "unsupported_format", max_minutes, max_minutes - 2),
        "wide.nc": (4, "unsupported_format", None, None),
        "page.nc": (6, "not_netcdf", None, None),
        "stub.nc": (3, "not_netcdf", 1, 0),
    }
    assert unreadable_files(spark, tmp_path, files[:2]) == []


def test_merges_overlapping_rises_but_not_adjacent_ones(spark):
    overlapping = [
        (day % 3, at(day * DAY), at((day + 1) * DAY), min(day, 5.0))
        for day in range(10)
    ]
    contained = (7, at(5), at(9), 1.0)
    adjacent = (1, at(10 * DAY + 1), at(10 * DAY + 4), 9.0)
    assert sorted(
        measured_flares(
            make_df(spark, RISES_SCHEMA, [*overlapping, contained, adjacent])
        ).collect()
    ) == [
        (at(0), at(6 * DAY), 5.0, 4),
        (at(10 * DAY + 1), at(10 * DAY + 4), 9.0, 1),
    ]


def test_detected_flares_are_counted_as_listed_or_missed(spark, tmp_path):
    flux = {
        start + step: 1e-6 * 2**step for start in (0, 100, 200) for step in range(4)
    }
    events = [(at(-2), "early"), (at(8), "late"), (at(108, 0.5), "too late")]
    samples_df = make_samples_df(spark, "a.nc", flux)
    catalogue_df = make_df(spark, schemas.CATALOGUE, events)
    report = audits.audit_detected_flares(samples_df, catalogue_df, str(tmp_path))
    assert report.counts == {"flares_listed": 1, "flares_missed": 2}
    flares = sorted(spark.read.parquet(report.output).collect())
    assert [flare.catalogue_class for flare in flares] == ["early", None, None]
