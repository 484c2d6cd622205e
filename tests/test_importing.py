"""Tests that importing externally written tables preserves all rows and timestamps."""

from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fluxloom import schemas
from fluxloom.__main__ import main
from fluxloom.jobs.importing import import_table
from fluxloom.jobs.training_table import build_training_table
from fluxloom.plans.training import HOUR_AHEAD
from tests.builders import at, collect_by_minute

# Edge cases: pre-epoch, in the session time zone's DST gap, and near the max nanosecond timestamp.
TIMES = [
    datetime(1678, 1, 1, 0, 0, 0, 1),
    at(150, 0.25),
    datetime(2261, 12, 31, 23, 59, 59, 999999),
]
CLASSES = [" m1.0 ", "X2", ""]


def store(path, **columns) -> str:
    pq.write_table(pa.table(columns), path)
    return str(path)


def write_catalogue(path, times) -> str:
    return store(
        path,
        **{"class": pa.array(CLASSES[: len(times)], pa.string()), "datetime": times},
    )


def read_catalogue_rows(spark, report) -> list[tuple]:
    return sorted(map(tuple, report.read(spark, schemas.CATALOGUE).collect()))


@pytest.mark.parametrize(
    "times",
    [
        pa.array(TIMES, pa.timestamp("ns")),
        pa.array(TIMES, pa.timestamp("ns", "UTC")),
        pa.array(TIMES, pa.timestamp("us", "UTC")),
        pa.array([str(time) for time in TIMES]),
        pa.array([f"{time.isoformat()}999" for time in TIMES]),
    ],
    ids=lambda times: str(times.type),
)
def test_import_detects_timestamp_type_and_preserves_values(spark, tmp_path, times):
    report = import_table(
        spark, write_catalogue(tmp_path / "stored", times), f"{tmp_path}/root"
    )
    assert report.counts == {"rows_imported": 3}
    assert read_catalogue_rows(spark, report) == list(zip(TIMES, CLASSES))


def test_training_job_reads_imported_tables(spark, tmp_path):
    timestamps = pa.array(
        [at(minute) for minute in range(100, 160)], pa.timestamp("ns")
    )
    series_path = store(
        tmp_path / "series",
        flux_log=pa.array([-6.0] * 60, pa.float32()),
        time=timestamps,
    )
    flares_path = store(
        tmp_path / "flares", **{"datetime": [str(at(130))], "class": ["M1.0"]}
    )
    root = f"{tmp_path}/root"
    for path in (series_path, flares_path):
        assert main(["import-table", path, "--root", root], spark) == 0
    labels = collect_by_minute(
        build_training_table(spark, root).read(spark, HOUR_AHEAD.schema), "label"
    )
    assert len(labels) == 59 and labels[101] == 3 and labels[140] == 0


def test_missing_or_invalid_input_leaves_table_unchanged(spark, tmp_path):
    root = f"{tmp_path}/root"
    initial_report = import_table(
        spark, write_catalogue(tmp_path / "good", pa.array(TIMES)), root
    )
    (tmp_path / "bare").mkdir()
    for name in ("absent", "bare"):
        assert import_table(spark, f"{tmp_path}/{name}", root).output is None
    for path in (
        store(tmp_path / "other", when=TIMES),
        write_catalogue(tmp_path / "words", ["2023-02-29 00:00:00"]),
        write_catalogue(tmp_path / "numbers", [1.5]),
    ):
        with pytest.raises(schemas.SchemaError):
            import_table(spark, path, root)
    in_place_report = import_table(spark, initial_report.output, root)
    assert read_catalogue_rows(spark, in_place_report) == list(zip(TIMES, CLASSES))

    empty_path = write_catalogue(tmp_path / "empty", pa.array([], pa.timestamp("ns")))
    assert read_catalogue_rows(spark, import_table(spark, empty_path, root)) == []
