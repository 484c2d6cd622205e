"""Decode a single variable and its timestamps from the bytes of a NetCDF file."""

import io
import struct
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

# Magic bytes of the classic format, and of the 64-bit offset, 64-bit data and NetCDF-4 formats.
CLASSIC_MAGIC = b"CDF\x01"
OTHER_MAGICS = (b"CDF\x02", b"CDF\x05", b"\x89HDF")

# NumPy dtypes by classic-format type code.
_TYPES = {1: ">i1", 2: "S1", 3: ">i2", 4: ">i4", 5: ">f4", 6: ">f8"}
_MICROS_PER_TIME_UNIT = {"seconds": 1_000_000, "milliseconds": 1_000}


class Measurement(NamedTuple):
    """A decoded variable: its name, ``datetime64[us]`` times, and doubles (NaN if missing)."""

    variable: str
    times: np.ndarray
    values: np.ndarray


# Takes a file's bytes and candidate variable names in priority order. Returns None if the file
# contains none of them, and raises if it cannot be decoded.
Decoder = Callable[[bytes, Sequence[str]], Measurement | None]


def read_classic(payload: bytes, names: Sequence[str]) -> Measurement | None:
    """Decode a classic NetCDF file whose variables all share one fixed-length dimension."""
    variables = _HeaderReader(payload).variables()
    name = next((name for name in names if name in variables), None)
    if name is None:
        return None

    raw_values, attributes = variables[name]
    values = raw_values.astype(np.float64)
    values[np.isin(raw_values, attributes.get("_FillValue", ()))] = np.nan

    offsets, attributes = variables["time"]
    unit, _, epoch = attributes["units"].tobytes().decode().partition(" since ")
    frac_parts, int_parts = np.modf(offsets.astype(np.float64))
    scale = _MICROS_PER_TIME_UNIT[unit]
    micros = int_parts.astype(np.int64) * scale + np.rint(frac_parts * scale).astype(
        np.int64
    )
    return Measurement(name, np.datetime64(epoch, "us") + micros, values)


def read_with_xarray(payload: bytes, names: Sequence[str]) -> Measurement | None:
    """Decode a NetCDF file, including NetCDF-4. Requires xarray and h5netcdf on the executors."""
    import xarray

    dataset = xarray.load_dataset(io.BytesIO(payload))
    name = next((name for name in names if name in dataset), None)
    if name is None:
        return None
    times = dataset["time"].to_numpy().astype("datetime64[us]")
    return Measurement(name, times, dataset[name].to_numpy().astype(np.float64))


class _HeaderReader:
    """Sequential reader for a classic NetCDF header. Raises on reads past the end of the file."""

    def __init__(self, payload: bytes):
        if not payload.startswith(CLASSIC_MAGIC):
            detail = f"starts with {payload[:4]!r}" if payload else "has no bytes"
            raise ValueError(f"not a classic NetCDF file: it {detail}")
        self._payload, self._position = payload, 4

    def variables(self) -> dict[str, tuple[np.ndarray, dict[str, np.ndarray]]]:
        """Return the values and attributes of each variable. The values are views, not copies."""
        if self._integer():
            raise ValueError("records along an unlimited dimension are not supported")
        ((_, dim_length),) = [(self._name(), self._integer()) for _ in self._entries()]
        self._attributes()
        variables = {}
        for _ in self._entries():
            name = self._name()
            dim_ids = self._values(">i4")
            attributes = self._attributes()
            dtype = _TYPES[self._integer()]
            size = self._integer()
            offset = self._integer()
            if offset + size > len(self._payload):
                raise ValueError(f"the file ends within variable {name}")
            count = dim_length ** len(dim_ids)
            variables[name] = (
                np.frombuffer(self._payload, dtype, count, offset),
                attributes,
            )
        return variables

    def _attributes(self) -> dict[str, np.ndarray]:
        return {
            self._name(): self._values(_TYPES[self._integer()]) for _ in self._entries()
        }

    def _entries(self) -> range:
        self._integer()
        return range(self._integer())

    def _name(self) -> str:
        return self._values("S1").tobytes().decode(errors="replace")

    def _values(self, dtype: str) -> np.ndarray:
        count = self._integer()
        start = self._advance(count * np.dtype(dtype).itemsize)
        return np.frombuffer(self._payload, dtype, count, start)

    def _integer(self) -> int:
        return struct.unpack_from(">I", self._payload, self._advance(4))[0]

    def _advance(self, n_bytes: int) -> int:
        """Advance by ``n_bytes``, padded to a 4-byte boundary, and return the start offset."""
        start = self._position
        if start + n_bytes > len(self._payload):
            raise ValueError(
                f"the file ends within its header, after {len(self._payload)} bytes"
            )
        self._position += n_bytes + -n_bytes % 4
        return start
