"""Tests for file readers and writers. All inputs, including the corrupt ones, are synthetic."""

import csv
import io
from datetime import datetime

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from fluxloom import schemas
from fluxloom.sources import filesystem, sensor_files
from fluxloom.sources.csv_records import read_records
from fluxloom.sources.landing import land_in_blocks, land_lines, land_payloads
from fluxloom.sources.manifests import list_folder
from fluxloom.sources.netcdf import Measurement, read_classic
from fluxloom.sources.sinks import read_csv, write_csv
from fluxloom.sources.tables import read_parquet
from fluxloom.sources.text_files import read_lines
from fluxloom.workspace import materialize_as_table, scratch_tables
from tests.builders import FILL_VALUE, at, make_df, make_lines_df, make_netcdf_bytes
from tests.compare import assert_same_rows

PAYLOAD_SCHEMA = "src string, payload binary"


def test_netcdf_time_units_are_decoded_with_microsecond_precision():
    payloads = make_netcdf_bytes(
        [-0.5, 1e9 + 0.000125], flux=[1, 2]
    ), make_netcdf_bytes([-500, 1e12 + 0.125], "milliseconds", flux=[1, 2])
    for payload in payloads:
        times = read_classic(payload, ["flux"]).times.tolist()
        assert times == [at(0, -0.5), datetime(2055, 11, 17, 1, 46, 40, 125)]


def test_file_truncated_at_any_offset_is_unreadable(spark):
    payload = make_netcdf_bytes([0, 1], flux=[1, 2], other=[3, 4])
    files_df = make_df(
        spark, PAYLOAD_SCHEMA, [(f"{n}.nc", payload[:n]) for n in range(len(payload))]
    )
    assert {row.status for row in sensor_files.decode_payloads(files_df).collect()} == {
        "unreadable"
    }


def test_decode_assigns_file_status_and_keeps_first_sample_per_timestamp(spark):
    preferred_flux = [FILL_VALUE, 2.0, float("inf"), 4.0]
    valid_payload = make_netcdf_bytes(
        [5, 5, 1, 9], flux=[1.0] * 4, xrsb=[1.0] * 4, xrsb_flux=preferred_flux
    )
    payloads = {
        "good.nc": valid_payload,
        "good.NC": valid_payload,
        "page.nc": b"<html>",
        "other.nc": make_netcdf_bytes([0], XRSB=[1.0]),
        "none.nc": make_netcdf_bytes([], flux=[], xrsb=[]),
    }
    decoded_df = sensor_files.decode_payloads(
        make_df(spark, PAYLOAD_SCHEMA, payloads.items())
    )
    assert {row.src: row[1:6] for row in decoded_df.collect()} == {
        "good.nc": ("loaded", "xrsb_flux", 4, 1, 2),
        "good.NC": ("ignored", None, None, None, None),
        "page.nc": ("unreadable", None, None, None, None),
        "other.nc": ("no_variable", None, None, None, None),
        "none.nc": ("empty", "xrsb", 0, 0, 0),
    }
    samples = (
        sensor_files.explode_samples(decoded_df)
        .select("ord", "sample_time", "flux")
        .collect()
    )
    assert sorted(samples) == [
        (0, at(0, 5), None),
        (2, at(0, 1), None),
        (3, at(0, 9), 4.0),
    ]


def test_unreadable_file_reports_error_detail(spark):
    payload = make_netcdf_bytes([], flux=[])
    records_payload = payload[:7] + b"\3" + payload[8:]
    files_df = make_df(
        spark, PAYLOAD_SCHEMA, [("page.nc", b"<html>"), ("records.nc", records_payload)]
    )
    html_row, records_row = sorted(
        sensor_files.skipped_files(sensor_files.decode_payloads(files_df)).collect()
    )
    assert html_row.reason == records_row.reason == "unreadable"
    assert (
        "not a classic" in html_row.detail
        and "unlimited dimension" in records_row.detail
    )


def test_decode_accepts_custom_decoder(spark):
    def decode_npz(payload, names):
        arrays = np.load(io.BytesIO(payload))
        name = next(name for name in names if name in arrays)
        return Measurement(name, arrays["time"], arrays[name])

    buffer = io.BytesIO()
    np.savez(buffer, time=np.array([at(1)], "datetime64[us]"), xrsb=[2.5])
    decoded_df = sensor_files.decode_payloads(
        make_df(spark, PAYLOAD_SCHEMA, [("a.nc", buffer.getvalue())]), decode_npz
    )
    assert decoded_df.first().samples == [(0, at(1), 2.5)]


def test_landed_payloads_round_trip_and_match_directory_listing(spark, tmp_path):
    payloads = {
        "a.nc": b"\x00\xff",
        "b c+%20.nc": b"x" * 70_000,
        "empty.nc": b"",
        "d.nc.gz": b"1",
    }
    payloads |= {"_a.nc": b"2", ".a.nc": b"3", "a:b.nc": b"4", "[a]*.nc": b"5"}
    raw_dir = tmp_path / "raw files"
    files_df = make_df(spark, PAYLOAD_SCHEMA, payloads.items())
    for _ in range(2):
        manifest = land_payloads(files_df, str(raw_dir))
        assert {path.name: path.read_bytes() for path in raw_dir.iterdir()} == payloads
    assert_same_rows(list_folder(spark, str(raw_dir)).entries, manifest.entries)
    assert_same_rows(
        sensor_files.read_payloads(manifest), files_df.where("src LIKE '%.nc'")
    )


def test_land_payloads_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(Exception, match="not a bare file name"):
        land_payloads(
            make_df(spark, PAYLOAD_SCHEMA, [("../a.nc", b"1")]), str(tmp_path / "raw")
        )
    assert not (tmp_path / "a.nc").exists()


@pytest.mark.parametrize("land, n_files", [(land_lines, 5), (land_in_blocks, 7)])
def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, land, n_files):
    files = {
        "long.txt": [f"line {n} é" * (n % 3) for n in range(40_000)],
        "odd name+%41 é.txt": ["", " \xa0", "a\u2028b\x85", ""],
        "_hidden.txt": ["x" * 10_000, "y"],
        ".a:b.txt": ['"'],
        "plain.csv.gz": ["z"],
    }
    lines_df = make_lines_df(spark, files)
    raw_dir = str(tmp_path / "raw files")
    manifest = land(lines_df.repartition(5), raw_dir)
    assert manifest.entries.count() == n_files
    assert_same_rows(list_folder(spark, raw_dir).entries, manifest.entries)
    assert_same_rows(read_lines(manifest, split_bytes=4096), lines_df)
    assert read_lines(manifest.where(col("src").contains(" name+%41"))).count() == 4


@pytest.mark.parametrize("split_bytes", [1, 4, 1000])
def test_reads_mixed_line_endings_invalid_utf8_and_quoted_newlines(
    spark, tmp_path, split_bytes
):
    (tmp_path / "part").mkdir()
    (tmp_path / "part" / "_SUCCESS").write_bytes(b"a marker")
    (tmp_path / "part" / "a.csv").write_bytes(
        b'\xef\xbb\xbfone\r\n"a\n""b""\n",c\rtw\xffo'
    )
    manifest = list_folder(spark, str(tmp_path), nested=True)
    expected_lines = ["one", '"a', '""b""', '",c', "tw�o"]
    assert sorted(read_lines(manifest, split_bytes).drop("src").collect()) == list(
        enumerate(expected_lines)
    )
    records_df = read_records(manifest, split_bytes).select("src", "ord", "line")
    expected_records = ["one", '"a\n""b""\n",c', "tw�o"]
    assert sorted(records_df.collect()) == [
        ("part/a.csv", *record) for record in enumerate(expected_records)
    ]


def test_missing_and_empty_directories_return_no_rows(spark, tmp_path):
    for directory in (str(tmp_path), str(tmp_path / "absent")):
        assert read_lines(list_folder(spark, directory)).count() == 0
        assert sensor_files.read_payloads(list_folder(spark, directory)).count() == 0


def test_write_csv_preserves_values_and_always_writes_header(spark, tmp_path):
    def read_part_file(directory):
        (part_file,) = directory.glob("*.csv")
        with part_file.open(newline="") as stream:
            return list(csv.reader(stream))

    df = make_df(
        spark, "time timestamp_ntz, note string", [(at(150, 1e-6), ' a "b",\nc\\ ')]
    )
    assert write_csv(df.coalesce(1), str(tmp_path / "full")) == 1
    expected = [["time", "note"], ["2024-03-10 02:30:00.000001", ' a "b",\nc\\ ']]
    assert read_part_file(tmp_path / "full") == expected
    assert write_csv(df.limit(0), str(tmp_path / "none")) == 0
    assert read_part_file(tmp_path / "none") == expected[:1]


def test_csv_round_trip(spark, tmp_path):
    notes = [
        None,
        "",
        " ",
        "NA",
        'a "b",\nc\\ ',
        "x\r\ny",
        "x\ry",
        "#",
        '"',
        "\\",
        "é\t",
    ]
    values = [None, float("nan"), float("-inf"), -0.0, 1e-300, *range(6)]
    times = [None, datetime.min, datetime.max, *(at(150, n * 1e-6) for n in range(8))]
    df = make_df(
        spark, "time timestamp_ntz, note string, x double", zip(times, notes, values)
    )
    write_csv(df, str(tmp_path))
    assert_same_rows(read_csv(spark, str(tmp_path), df.schema), df)


@pytest.mark.parametrize(
    "kind", [pa.timestamp("ns"), pa.timestamp("us", "UTC")], ids=str
)
def test_external_parquet_timestamps_are_read_as_utc_microseconds(
    spark, tmp_path, kind
):
    times = [datetime(1969, 12, 31, 23, 59, 59, 5), at(150, 1e-6), None]
    pq.write_table(
        pa.table({"time": pa.array(times, kind), "flux_log": [1.0] * 3}), tmp_path / "s"
    )
    df = read_parquet(spark, str(tmp_path / "s"), schemas.CLEAN_SERIES)
    assert [row.time for row in df.collect()] == times


def test_scratch_tables_deletes_only_tables_created_in_its_context(spark):
    existing_df = materialize_as_table(spark.range(3))
    with scratch_tables(spark):
        scratch_files = materialize_as_table(existing_df).inputFiles()
    assert scratch_files and not any(
        filesystem.exists(spark, path) for path in scratch_files
    )
    assert existing_df.count() == 3


def test_read_json_treats_truncated_file_as_missing(spark, tmp_path):
    filesystem.write_json(spark, str(tmp_path / "whole"), {"a": [1]})
    (tmp_path / "cut").write_text('{"a": [')
    actual = [
        filesystem.read_json(spark, str(tmp_path / name))
        for name in ("whole", "cut", "no")
    ]
    assert actual == [{"a": [1]}, None, None]


def test_schema_validation_widens_numeric_types_and_reports_all_errors(spark):
    float_df = make_df(spark, "extra int, flux_log float, time timestamp_ntz", [])
    assert (
        schemas.validate(float_df, schemas.CLEAN_SERIES, "series").schema
        == schemas.CLEAN_SERIES
    )
    with pytest.raises(
        schemas.SchemaError, match="time is string.*flux_log is missing"
    ):
        schemas.validate(
            make_df(spark, "time string", []), schemas.CLEAN_SERIES, "series"
        )
