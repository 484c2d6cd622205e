"""Test skip list offset lookups and fill-in-the-middle round trips."""

import hashlib
import re
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fluxloom.llm import expected, queries
from fluxloom.llm.infilling import (
    LINE_UNIT_PATTERN,
    WORD_UNIT_PATTERN,
    InfillingConfig,
    fill_in_middle,
    restore_text,
)
from fluxloom.llm.skip_list import SkipList, find_offsets
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_unchanged,
    documents,
    make_document_rows,
    run_sql,
    count_by_columns,
)

SENTINEL_LIKE_TEXTS = [
    "<P",
    "S><",
    "<<M <P <S >>",
    "a<P>b",
    "<S>",
    "<M>",
    "x",
    "a\n\nb \n ",
    "😀é",
]
ROWS = EDGE_CASE_ROWS + make_document_rows(SENTINEL_LIKE_TEXTS * 12)


def reference_infill(doc_id, text, unit):
    """Compute the expected form, sizes and output text by slicing a plain list of units."""
    digest = hashlib.sha256(
        f"1:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    hashes = [int(digest[start : start + 8], 16) for start in range(0, 32, 8)]
    units = re.findall(f"{unit}|(?s:.)", text) if unit else list(text)
    if not text or re.search("<[PSM]>", text) or hashes[2] % 100 >= 90:
        return "plain", len(units), None, None, text
    low, high = sorted(value % (len(units) + 1) for value in hashes[:2])
    prefix, middle, suffix = map("".join, (units[:low], units[low:high], units[high:]))
    sizes = len(units), len(prefix), len(middle)
    if hashes[3] % 100 < 20:
        return "spm", *sizes, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", *sizes, f"<P>{prefix}<S>{suffix}<M>{middle}"


@given(st.lists(st.integers(1, 300), max_size=400), st.integers(0, 99))
def test_skip_list_offsets_match_prefix_sums(lengths, seed):
    offsets = SkipList(np.array(lengths, np.int64), seed).offsets(
        np.arange(len(lengths) + 1)
    )
    assert offsets.tolist() == [0, *accumulate(lengths)]


@given(st.lists(st.integers(1, 300), max_size=60), st.integers(1, 20))
def test_chunked_skip_list_offsets_match_prefix_sums(lengths, units_per_list):
    offsets = find_offsets(
        np.array(lengths, np.int64), np.arange(len(lengths) + 1), units_per_list
    )
    assert offsets.tolist() == [0, *accumulate(lengths)]


def test_higher_skip_list_levels_span_full_text_with_fewer_nodes():
    skip_list = SkipList(np.full(100_000, 200, np.uint8))
    sizes = [len(level.units) for level in skip_list.lanes]
    assert sizes[-1] == 1 and all(
        4 * upper <= lower for lower, upper in zip(sizes, sizes[1:4])
    )
    assert {
        (level.units.sum(), level.code_points.sum()) for level in skip_list.lanes
    } == {(100_001, 20_000_000)}
    with pytest.raises(IndexError):
        skip_list.offsets(np.array([100_001]))


@pytest.mark.parametrize(
    "unit", [None, WORD_UNIT_PATTERN, LINE_UNIT_PATTERN, "[a-z]{2}"]
)
def test_edge_case_rows_match_reference_and_round_trip(spark, unit):
    infilled_df = fill_in_middle(documents(spark, ROWS), InfillingConfig(unit=unit))
    columns = (
        "doc_id",
        restore_text(),
        "form",
        "n_units",
        "prefix_chars",
        "middle_chars",
        "text",
    )
    expected_counts = Counter(
        (n, text or "", *reference_infill(n, text or "", unit)) for n, text, _ in ROWS
    )
    assert count_by_columns(infilled_df, *columns) == expected_counts
    assert {row[2] for row in expected_counts} == {"plain", "psm", "spm"}
    assert_extra_columns_unchanged(infilled_df)


def test_text_spanning_multiple_skip_lists_matches_reference(spark):
    text = "añb😀 " * 1_000_000
    infilled_df = fill_in_middle(documents(spark, [(3, text, "web")]))
    actual_counts = count_by_columns(
        infilled_df, "form", "n_units", "prefix_chars", "middle_chars"
    )
    assert list(actual_counts) == [reference_infill(3, text, None)[:4]]
    assert all(form != "plain" for form, *_ in actual_counts)


def test_custom_sentinels_and_rates(spark):
    config = InfillingConfig(
        100, 100, seed=7, sentinels=("<|pre|>", "<|suf|>", "<|mid|>")
    )
    infilled_df = fill_in_middle(
        documents(spark, make_document_rows(SENTINEL_LIKE_TEXTS)), config
    )
    assert count_by_columns(infilled_df, restore_text(config), "form") == Counter(
        (t, "spm") for t in SENTINEL_LIKE_TEXTS
    )


@pytest.mark.parametrize(
    "sentinels", [("<P>", "<P>", "<M>"), ("ab", "bc", "x"), ("", "a", "b")]
)
def test_rejects_ambiguous_sentinels(sentinels):
    with pytest.raises(ValueError, match="told apart"):
        InfillingConfig(sentinels=sentinels)


def test_query_matches_reference_sql(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    expected_table = run_sql(expected.INFILLED_TEXTS_SQL, docs)
    assert_same_rows(queries.infill_round_trip(spark, tables), expected_table)


def test_empty_input(spark):
    assert fill_in_middle(documents(spark, [])).collect() == []
