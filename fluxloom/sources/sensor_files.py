"""Unpacking binary sensor files into samples. A bad file gets a status and stops nothing."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline
from pyspark.sql.types import ArrayType, BinaryType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from fluxloom import schemas
from fluxloom.schemas import DOUBLE, LONG, TEXT, TIME
from fluxloom.sources.filesystem import arrow_location
from fluxloom.sources.manifests import Manifest, spread
from fluxloom.sources.netcdf import Decoder, read_classic

SUFFIX = ".nc"
# The names under which a file may hold the long-channel flux, best first.
FLUX_VARIABLES = ("xrsb_flux", "xrsb", "flux")
# A batch of payloads cannot exceed 2 GiB in Arrow, and a file may share one with smaller ones.
MAX_FILE_BYTES = 2_100_000_000

_PAYLOAD_SCHEMA = schemas.build_schema({"src": TEXT, "payload": BinaryType()})
_DECODE_RESULT_SCHEMA = schemas.build_schema(
    {
        "status": TEXT,
        "variable": TEXT,
        "n_samples": LONG,
        "n_repeated": LONG,
        "n_missing": LONG,
        "detail": TEXT,
    }
)
_SAMPLE_SCHEMA = schemas.build_schema(
    {"ord": LONG, "sample_time": TIME, "flux": DOUBLE}
)
_EMPTY_SAMPLES = (np.empty(0, np.int64), np.empty(0, "datetime64[us]"), np.empty(0))
_BYTES_PER_BATCH = 16 * 1024 * 1024


def read_payloads(files: Manifest) -> DataFrame:
    """``src`` and ``payload`` of those files that are named like sensor files, empty ones too.

    A file that has been removed or locked since it was listed has a null payload, and so has one of
    over ``MAX_FILE_BYTES``. Other errors may be passing ones, and fail the task so that it is tried
    again.
    """
    return _select_sensor_files(files).mapInArrow(
        partial(_read_files, uri=files.uri), _PAYLOAD_SCHEMA
    )


def read_and_decode_files(
    files: Manifest, decoder: Decoder = read_classic
) -> DataFrame:
    """``unpack`` of ``read_payloads`` in one step, so that no payload passes through the JVM."""
    read = partial(_read_files, uri=files.uri)
    return _select_sensor_files(files).mapInArrow(
        lambda entries: _decode_batches(read(entries), decoder),
        _build_decoded_schema(_PAYLOAD_SCHEMA),
    )


def decode_payloads(files: DataFrame, decoder: Decoder = read_classic) -> DataFrame:
    """Replace each file's ``payload`` by a verdict on it and by its ``samples``.

    ``status`` is ``ignored`` (wrong suffix), ``unreadable``, ``no_variable``, ``empty`` or
    ``loaded``. For the last two, ``variable`` names the flux, and ``n_samples``, ``n_repeated``
    and ``n_missing`` count what the file holds. ``samples`` has the first sample of each time,
    even if its flux is missing; a missing flux never falls back to another variable. ``detail``
    says why a file is unreadable.
    """
    unpack_batches = partial(_decode_batches, decoder=decoder)
    return files.mapInArrow(unpack_batches, _build_decoded_schema(files.schema))


def explode_samples(unpacked: DataFrame) -> DataFrame:
    """One row per unpacked sample: the file's columns, ``ord``, ``sample_time`` and ``flux``."""
    return unpacked.select("*", inline("samples")).drop("samples")


def skipped_files(unpacked: DataFrame) -> DataFrame:
    """``src``, ``reason`` and ``detail`` of the files that gave no sample."""
    return unpacked.where("status != 'loaded'").selectExpr(
        "src", "status AS reason", "detail"
    )


def _select_sensor_files(files: Manifest) -> DataFrame:
    return spread(
        files.entries.where(col("src").endswith(SUFFIX)).select("src", "path")
    )


def _build_decoded_schema(files: StructType) -> StructType:
    passed_on = [field for field in files if field.name != "payload"]
    return StructType([*passed_on, *_DECODE_RESULT_SCHEMA]).add(
        "samples", ArrayType(_SAMPLE_SCHEMA)
    )


def _decode_batches(
    batches: Iterator[pa.RecordBatch], decoder: Decoder
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        verdicts, samples = zip(
            *(
                _decode_file(name.as_py(), payload.as_py(), decoder)
                for name, payload in zip(batch["src"], batch["payload"])
            )
        )
        passed_on = batch.drop_columns("payload")
        judged = pa.RecordBatch.from_pylist(
            list(verdicts), to_arrow_schema(_DECODE_RESULT_SCHEMA)
        )
        yield pa.record_batch(
            [*passed_on.columns, *judged.columns, _build_sample_list_array(samples)],
            [*passed_on.column_names, *judged.column_names, "samples"],
        )


def _decode_file(
    name: str, payload: bytes | None, decoder: Decoder
) -> tuple[dict, tuple]:
    if not name.endswith(SUFFIX):
        return {"status": "ignored"}, _EMPTY_SAMPLES
    if payload is None:
        detail = f"the file is gone, forbidden or larger than {MAX_FILE_BYTES:,} bytes"
        return {"status": "unreadable", "detail": detail}, _EMPTY_SAMPLES
    try:
        measurement = decoder(payload, FLUX_VARIABLES)
    except (ImportError, MemoryError):
        # These are faults of the executor, not of the file.
        raise
    except Exception as error:
        return {
            "status": "unreadable",
            "detail": f"{type(error).__name__}: {error}",
        }, _EMPTY_SAMPLES
    if measurement is None:
        return {"status": "no_variable"}, _EMPTY_SAMPLES

    variable, times, values = measurement
    distinct_times, first = np.unique(times, return_index=True)
    verdict = {
        "status": "loaded" if len(times) else "empty",
        "variable": variable,
        "n_samples": len(times),
        "n_repeated": len(times) - len(first),
        "n_missing": np.count_nonzero(~np.isfinite(values)),
    }
    return verdict, (first, distinct_times, values[first])


def _build_sample_list_array(samples: tuple[tuple, ...]) -> pa.ListArray:
    positions, times, values = (np.concatenate(column) for column in zip(*samples))
    flux = pa.array(values, mask=~np.isfinite(values))
    flat = pa.StructArray.from_arrays(
        [positions, times, flux], _SAMPLE_SCHEMA.fieldNames()
    )
    offsets = np.cumsum([0, *(len(file[0]) for file in samples)])
    return pa.ListArray.from_arrays(offsets, flat)


def _read_files(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    store, base = arrow_location(uri)
    schema = to_arrow_schema(_PAYLOAD_SCHEMA)
    files = []
    n_bytes = 0
    for entry in (row for batch in batches for row in batch.to_pylist()):
        payload = _read_file(store, f"{base}/{entry['path']}")
        files.append({"src": entry["src"], "payload": payload})
        n_bytes += len(payload or b"")
        if n_bytes >= _BYTES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(files, schema)
            files, n_bytes = [], 0
    if files:
        yield pa.RecordBatch.from_pylist(files, schema)


def _read_file(store: fs.FileSystem, path: str) -> bytes | None:
    try:
        with store.open_input_file(path) as stream:
            return stream.read() if stream.size() <= MAX_FILE_BYTES else None
    except (FileNotFoundError, PermissionError):
        return None
