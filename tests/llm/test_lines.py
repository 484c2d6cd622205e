"""Test that line dedup matches SQL and brute-force references regardless of range partitioning."""

import random
from collections import Counter, defaultdict

import pytest

from fluxloom.llm import expected, queries
from fluxloom.llm.lines import dedup_lines, build_keep_bitmaps
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_unchanged,
    documents,
    make_document_rows,
    run_sql,
    count_by_columns,
)


def brute_force_deduplicate_lines(rows, min_documents, keep_first):
    occurrences_by_line = defaultdict(list)
    for doc_id, text, _ in rows:
        for position, line in enumerate(text.split("\n")):
            occurrences_by_line[line.strip().lower()].append((doc_id, position))
    dropped = {
        occurrence
        for key, occurrences in occurrences_by_line.items()
        if key and len({doc_id for doc_id, _ in occurrences}) >= min_documents
        for occurrence in sorted(occurrences)[keep_first:]
    }

    def filter_lines(doc_id, text):
        return [
            line
            for i, line in enumerate(text.split("\n"))
            if (doc_id, i) not in dropped
        ]

    return Counter(
        (doc_id, "\n".join(filter_lines(doc_id, text))) for doc_id, text, _ in rows
    )


def test_query_matches_reference_sql(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    assert_same_rows(
        queries.line_dedup(spark, tables), run_sql(expected.LINE_DEDUP_SQL, docs)
    )


@pytest.mark.parametrize(
    "min_documents, keep_first", [(1, True), (2, True), (10, False)]
)
def test_deduplicates_across_batches_and_partitions(
    spark, configure, min_documents, keep_first
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.shuffle.partitions", 23)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    rng = random.Random(1)
    line_pool = ["", *(f"line {n}" for n in range(40))]
    rows = make_document_rows(
        "\n".join([*rng.choices(line_pool, k=4), " Everywhere "]) for _ in range(100)
    )
    result_df = dedup_lines(documents(spark, rows), min_documents, keep_first)
    assert count_by_columns(
        result_df, "doc_id", "text"
    ) == brute_force_deduplicate_lines(rows, min_documents, keep_first)


def test_duplicate_rows_across_partitions_count_as_one_document(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    docs = documents(spark, [(1, "x", None)] * 60 + [(2, "x", None)]).repartition(12)
    assert count_by_columns(dedup_lines(docs, min_documents=3), "n_dropped") == Counter(
        {(0,): 61}
    )


def test_keep_bitmaps_are_run_length_encoded(spark):
    docs = documents(spark, make_document_rows(["x\na\nb\nx\nx\nc", "x", "d"]))
    bitmaps = (
        build_keep_bitmaps(docs, min_documents=2).select("key.doc_id", "keep").collect()
    )
    assert dict(bitmaps) == {100: [(1, 2), (5, 1)], 101: []}


def test_edge_case_rows_are_unchanged(spark):
    result_df = dedup_lines(documents(spark, EDGE_CASE_ROWS), min_documents=2)
    assert count_by_columns(result_df, "doc_id", "text", "source") == Counter(
        EDGE_CASE_ROWS
    )
    assert_extra_columns_unchanged(result_df)


def test_rows_with_null_ids_are_distinguished_by_text(spark):
    docs = documents(spark, [(None, "x\na", None), (None, "b\nx", None)])
    assert count_by_columns(dedup_lines(docs, 2), "text", "n_dropped") == Counter(
        [("a", 1), ("b", 1)]
    )


def test_empty_input(spark):
    assert dedup_lines(documents(spark, [])).collect() == []
