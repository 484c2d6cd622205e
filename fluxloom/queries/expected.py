"""Expected query results, defined as DuckDB reference SQL over the archive tables.

The statements in ``sql/`` are deliberately simple, using dense grids, whole-series windows and
range joins, and are independent of the Spark implementation. The tests compare the two.

A file may read other files as tables by declaring them in a ``-- uses: a, b = c`` line. ``b = c``
loads ``c.sql`` under the alias ``b``, which also applies to the dependencies listed after it.
"""

import re
from importlib.resources import files

_SQL_FOLDER = files(__package__) / "sql"


def names() -> set[str]:
    """Return the names of all SQL statements, both queries and their shared dependencies."""
    return {path.name.removesuffix(".sql") for path in _SQL_FOLDER.iterdir()}


def load_statement(name: str) -> str:
    """Load the named statement with its dependencies as common table expressions."""
    ctes: dict[str, str] = {}
    body = _read(name, ctes)
    clauses = ",\n".join(f"{alias} AS (\n{sql})" for alias, sql in ctes.items())
    return f"WITH {clauses}\nSELECT * FROM (\n{body})" if ctes else body


def _read(name: str, ctes: dict[str, str]) -> str:
    sql = (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    for dependencies in re.findall(r"^-- uses: (.*)", sql, re.MULTILINE):
        for dependency in dependencies.split(", "):
            alias, _, source = dependency.partition(" = ")
            if alias not in ctes:
                ctes[alias] = _read(source or alias, ctes)
    return sql
