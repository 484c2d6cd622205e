"""Helpers for comparing tables regardless of row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fluxloom.queries import expected
from fluxloom.sources.tables import ARCHIVE_SCHEMAS, table_path

# Linear flux values are so small that the default absolute tolerance would mask differences.
_LINEAR_FLUX_COLUMNS = ("flux", "fluence")


def run_reference_query(name: str, tables_dir: str) -> pa.Table:
    """Run the named reference query in DuckDB against the archive in ``tables_dir``."""
    with duckdb.connect() as connection:
        for table in ARCHIVE_SCHEMAS:
            path = Path(table_path(tables_dir, table))
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(expected.load_statement(name)))


def assert_same_rows(
    actual: DataFrame | pa.Table, reference: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, with a relative tolerance of 1e-9 for floats."""
    actual = _sort_table(actual)
    reference = _sort_table(reference)
    assert actual.schema.names == reference.schema.names
    assert actual.schema.types == reference.schema.types
    assert actual.num_rows == reference.num_rows
    for name in actual.schema.names:
        if pa.types.is_floating(actual[name].type):
            assert actual[name].is_null() == reference[name].is_null(), name
            atol = 1e-20 if name.endswith(_LINEAR_FLUX_COLUMNS) else 1e-9
            np.testing.assert_allclose(
                actual[name], reference[name], 1e-9, atol, err_msg=name
            )
        elif actual[name] != reference[name]:
            row_pairs = zip(actual.to_pylist(), reference.to_pylist())
            actual_row, reference_row = next(
                (a, b) for a, b in row_pairs if a[name] != b[name]
            )
            raise AssertionError(
                f"{name} differs: {actual_row} should be {reference_row}"
            )


def _sort_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
