"""Test data builders for timestamps, DataFrames, archives and sensor files."""

import struct
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from fluxloom import schemas
from fluxloom.sources.tables import ARCHIVE_SCHEMAS, table_path

# Two hours before daylight saving time starts in the test session's time zone.
START = datetime(2024, 3, 10)
DAY = 1440
FILL_VALUE = -9999.0


def at(minute: float, second: float = 0) -> datetime:
    """Return the timestamp at the given offset from ``START``."""
    return START + timedelta(minutes=minute, seconds=second)


def minutes_since_start(time: datetime) -> float:
    """Return the offset from ``START`` in minutes (the inverse of ``at``)."""
    return (time - START) / timedelta(minutes=1)


def make_df(
    spark: SparkSession, schema: str | StructType, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from a schema and rows."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(struct_type, rows), struct_type)


def make_lines_df(spark: SparkSession, files: dict[str, Sequence[str]]) -> DataFrame:
    """Create a DataFrame of numbered lines from a mapping of file names to lines."""
    rows = [(name, *line) for name, lines in files.items() for line in enumerate(lines)]
    return make_df(spark, schemas.LINES_SCHEMA, rows)


def make_samples_df(
    spark: SparkSession, file_name: str, flux_by_minute: dict
) -> DataFrame:
    """Create a samples DataFrame for a single sensor file, with no late arrivals."""
    rows = [
        (1, file_name, position, at(minute), flux, at(min(flux_by_minute)))
        for position, (minute, flux) in enumerate(flux_by_minute.items())
    ]
    return make_df(spark, schemas.SAMPLES, rows)


def collect_by_minute(df: DataFrame, column: str) -> dict[float, object]:
    """Collect a time series column into a dict keyed by minutes since ``START``."""
    rows = df.select("time", column).collect()
    values = {minutes_since_start(time): value for time, value in rows}
    assert len(values) == len(rows), "a minute occurs twice"
    return values


def write_archive(archive_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write an archive with the given rows and return its path. Omitted tables are empty."""
    archive_dir.mkdir(exist_ok=True)
    for name, schema in ARCHIVE_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(schema, tables.get(name, [])),
            table_path(str(archive_dir), name),
        )
    return str(archive_dir)


def make_netcdf_bytes(
    offsets: Sequence[float], unit: str = "seconds", **flux: Sequence[float]
) -> bytes:
    """Build a synthetic NetCDF classic file with time offsets relative to ``START``."""

    def pack_ints(*values: int) -> bytes:
        return struct.pack(f">{len(values)}i", *values)

    def pack_str(value: str) -> bytes:
        return pack_ints(len(value)) + value.encode() + bytes(-len(value) % 4)

    fill_attr = pack_str("_FillValue") + pack_ints(6, 1) + struct.pack(">d", FILL_VALUE)
    units_attr = pack_str("units") + pack_ints(2) + pack_str(f"{unit} since {START}")
    variables = [
        *((name, fill_attr, values) for name, values in flux.items()),
        ("time", units_attr, offsets),
    ]
    n_bytes = 8 * len(offsets)

    def build_header(data_start: int) -> bytes:
        dimension = pack_ints(0, 10, 1) + pack_str("time") + pack_ints(len(offsets))
        entries = [
            pack_str(name)
            + pack_ints(1, 0, 12, 1)
            + attr
            + pack_ints(6, n_bytes, data_start + i * n_bytes)
            for i, (name, attr, _) in enumerate(variables)
        ]
        return (
            b"CDF\x01"
            + dimension
            + pack_ints(0, 0, 11, len(variables))
            + b"".join(entries)
        )

    data = [struct.pack(f">{len(values)}d", *values) for _, _, values in variables]
    return build_header(len(build_header(0))) + b"".join(data)


def _to_arrow_table(schema: StructType, rows: Iterable[Sequence]) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))
