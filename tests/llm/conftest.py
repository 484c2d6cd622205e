"""Input table fixtures for the corpus queries."""

import pytest

from tests.builders import make_df
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    make_document_rows,
    generate_text,
)


@pytest.fixture(scope="session")
def odd_tables(spark, tmp_path_factory) -> str:
    """Write an edge-case corpus and return its directory.

    Includes lines on both sides of the ten-document dedup threshold and a low-quality host.
    """
    lines_at_threshold = ["Menu", " MENU\t", "menu\r"] * 3 + ["menu\nmenu"]
    texts = [
        f"{line}\n\n{generate_text(n, 25)}\nÉté\n"
        for n, line in enumerate(lines_at_threshold[:9])
    ]
    texts += [
        lines_at_threshold[9],
        "été",
        "a b c d e f g h " * 2 + generate_text(1, 10),
        "la " * 9,
        "la " * 8,
    ]
    low_quality_rows = [
        (200 + n, generate_text(n, 30) + " ###" * 4 * (n > 0), "junk")
        for n in range(40)
    ]
    clean_rows = [
        (300 + n, generate_text(300 + n, 30), f"host{n % 8}") for n in range(80)
    ]
    tables_dir = tmp_path_factory.mktemp("odd")
    rows = EDGE_CASE_ROWS + make_document_rows(texts) + low_quality_rows + clean_rows
    make_df(spark, DOCUMENTS_SCHEMA, rows).coalesce(3).write.parquet(
        f"{tables_dir}/documents.parquet"
    )
    return str(tables_dir)


@pytest.fixture(params=["small_tables", "odd_tables"])
def tables(request) -> str:
    """Parametrize a test over the shared tables and the edge-case tables."""
    return request.getfixturevalue(request.param)
