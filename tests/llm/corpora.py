"""Small synthetic corpora and the edge-case rows that every corpus operator must handle."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "keep",
    "size",
    "draw",
    "doc",
    "node",
    "host",
    "id",
    "stays",
    "a.b",
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices("aeioustnrlé", k=rng.randint(2, 7))) for _ in range(n_words)
    )
    return " ".join(words)


def replace_words(text: str, positions: Iterable[int], prefix: str = "x") -> str:
    """Replace the words at the given positions with placeholders."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"{prefix}{position}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", None),
    (3, " \t\r\n\x0b\x0c\n", "b"),
    (4, generate_text(4, 30_000), "a"),
    (5, generate_text(5, 90), "b"),
    (5, generate_text(5, 90), "b"),
    (6, generate_text(6, 40), None),
    (6, generate_text(66, 40), "É"),
    (None, generate_text(7, 50), "a"),
    (None, generate_text(8, 50), None),
    (-9, "Ünï cödé 😀 漢字 ▁x\x00y <s> <|endoftext|> İΣ é ́ it's ok", "b"),
    (10, "z" * 5000, "a"),
]


def documents(spark: SparkSession, rows: Sequence[Sequence]) -> DataFrame:
    """Create a documents DataFrame in a few partitions, with ``CONFLICTING_COLUMNS`` added."""
    extra_columns = [lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMNS]
    return (
        make_df(spark, DOCUMENTS_SCHEMA, rows).select("*", *extra_columns).coalesce(3)
    )


def make_document_rows(texts: Iterable[str | None], start_id: int = 100) -> list[tuple]:
    """Build one document row per text, with sequential IDs."""
    return [(doc_id, text, "a") for doc_id, text in enumerate(texts, start_id)]


def count_by_columns(df: DataFrame, *columns: str) -> Counter:
    """Count the rows for each distinct combination of values in ``columns``."""
    return Counter(tuple(row) for row in df.select(*columns).collect())


def assert_extra_columns_unchanged(df: DataFrame) -> None:
    """Assert that the conflicting columns added by ``documents`` are present and unchanged."""
    counts = count_by_columns(df, *(f"`{name}`" for name in CONFLICTING_COLUMNS))
    assert set(counts) == {tuple(f"own {name}" for name in CONFLICTING_COLUMNS)}


def run_sql(statement: str, df: DataFrame, table: str = "documents") -> pa.Table:
    """Run a SQL statement in DuckDB with ``df`` registered as ``table``."""
    with duckdb.connect() as connection:
        connection.register(table, df.toArrow())
        return pa.table(connection.sql(statement))
