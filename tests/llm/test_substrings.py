"""Tests that merged BWTs match a suffix sort and removed spans match brute-force window counts."""

import hashlib
import random
import re
from collections import Counter
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fluxloom.llm import bwt, queries
from fluxloom.llm.substrings import (
    split_text,
    remove_repeated_substrings,
    find_repeated_passages,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_unchanged,
    documents,
    make_document_rows,
    generate_text,
    count_by_columns,
)

LOW_CARDINALITY_BYTES = st.lists(
    st.sampled_from(b"\0a\xff"), min_size=1, max_size=25
).map(bytes)


def brute_force_deduplicate_substrings(rows, width):
    """Yield ``doc_id``, the original bytes, the repeated spans and the remaining bytes for each row."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]
    counts = Counter(
        t[pos : pos + width] for _, t in texts for pos in range(len(t) - width + 1)
    )
    for doc_id, text in texts:
        spans = find_covered_spans(text, counts, width)
        bounds = [0, *(bound for span in spans for bound in span), len(text)]
        yield doc_id, text, spans, b"".join(
            text[a:b] for a, b in zip(bounds[::2], bounds[1::2])
        )


def reference_repeated_passages(rows, width):
    """Return the word spans covered by repeated n-grams in each row."""
    texts = [tuple((text or "").encode().split()) for _, text, *_ in rows]
    counts = Counter(
        t[pos : pos + width] for t in texts for pos in range(len(t) - width + 1)
    )
    return [find_covered_spans(words, counts, width) for words in texts]


def find_covered_spans(text, counts, width):
    covered = bytearray(len(text))
    for pos in range(len(text) - width + 1):
        if counts[text[pos : pos + width]] > 1:
            covered[pos : pos + width] = b"\1" * width
    return tuple(match.span() for match in re.finditer(b"\1+", covered))


def assert_equals_brute_force(deduped_df, rows, width):
    actual = Counter(
        (row.doc_id, tuple(row.spans), row.kept) for row in deduped_df.collect()
    )
    assert actual == Counter(
        (doc_id, spans, remaining)
        for doc_id, _, spans, remaining in brute_force_deduplicate_substrings(
            rows, width
        )
    )


def test_bwt_of_known_input():
    assert bwt.transform([b"banana"], np.array([1])).content.tobytes() == b"annb\0aa"


@settings(deadline=None)
@given(
    st.lists(
        st.lists(LOW_CARDINALITY_BYTES, min_size=1, max_size=3), min_size=1, max_size=4
    )
)
def test_merge_matches_global_suffix_sort(shards):
    strings = [string for shard in shards for string in shard]
    sharded_bwt = bwt.transform(strings, np.array([len(shard) for shard in shards]))
    merged = bwt.merge(sharded_bwt, 32)
    global_bwt = bwt.transform(strings, np.array([len(strings)]))
    assert (
        sharded_bwt.content[merged.interleave].tolist() == global_bwt.content.tolist()
    )

    suffixes = sorted(
        string[pos:] for string in strings for pos in range(len(string) + 1)
    )
    expected_lcp = [0, *(len(commonprefix(pair)) for pair in pairwise(suffixes))]
    assert merged.common.tolist() == expected_lcp
    for depth in (1, 2, 5):
        assert bwt.merge(sharded_bwt, depth).common.tolist() == [
            min(n, depth) for n in expected_lcp
        ]


def test_merge_preserves_order_within_shards_and_skips_resolved_blocks():
    passage = generate_text(1, 300)
    strings = [
        f"{generate_text(n, 100)} {passage} {generate_text(-n - 50, 100)}".encode()
        for n in range(2, 6)
    ]
    shards = bwt.transform(strings, np.array([1, 1, 2]))
    merged = bwt.merge(shards, 400)

    shard_ids = np.repeat([0, 1, 2], shards.n_rows)[merged.interleave]
    assert all(
        (np.diff(merged.interleave[shard_ids == shard]) == 1).all()
        for shard in range(3)
    )
    # Nearly half of the rows are still tied at the maximum depth, but later passes read only a few.
    assert np.mean(merged.common == 400) > 0.3
    assert len(merged.n_dealt) == 400 and max(merged.n_dealt[20:]) <= 2 * len(strings)


@settings(max_examples=1000, deadline=None)
@given(LOW_CARDINALITY_BYTES, st.integers(1, 12), st.integers(1, 12))
def test_chunks_cover_each_window_once_and_equal_windows_share_a_core(
    text, width, max_windows
):
    max_windows, starts, cores = min(max_windows, width), [], {}
    for start, end, core in split_text(text, width, max_windows):
        for window in range(start, end - width + 1):
            starts.append(window)
            assert cores.setdefault(text[window : window + width], core) == core
    assert starts == list(range(len(text) - width + 1))

    chunks_per_core = Counter(
        core for _, _, core in split_text(text, width, max_windows)
    )
    for window, count in Counter(text[pos : pos + width] for pos in starts).items():
        assert count == 1 or chunks_per_core[cores[window]] > 1


def test_periodic_text_splits_into_few_chunks():
    assert len(list(split_text(b"z" * 200_000, 400, 256))) < 800


@pytest.mark.parametrize(
    "width, max_core_bytes", [(1, 10**6), (7, 10**6), (40, 10**6), (40, 200)]
)
def test_spans_match_brute_force_including_skewed_cores(spark, width, max_core_bytes):
    rng = random.Random(1)
    passage = generate_text(1, 12)
    with_passage = [
        f"{generate_text(n, 9)}{passage[: rng.randint(30, 60)]}{generate_text(-n, 9)}"
        for n in range(2, 60)
    ]
    rows = make_document_rows(
        [*with_passage, "ab" * 60, "é" * 21, passage[:20], passage[20:]]
    )
    deduped_df = remove_repeated_substrings(
        documents(spark, rows), width, max_core_bytes
    )
    assert_equals_brute_force(deduped_df, rows, width)


def test_edge_case_rows_and_repeats_near_min_length(spark):
    ascii_text = generate_text(9, 300).replace("é", "q")
    boundary_texts = [
        f"{sep}{ascii_text[:399]}{sep}{ascii_text[500:900]}{sep}" for sep in "12"
    ]
    rows = EDGE_CASE_ROWS + make_document_rows(
        [*boundary_texts, generate_text(4, 30_000)[60_000:70_000]]
    )
    deduped_df = remove_repeated_substrings(documents(spark, rows))
    assert_equals_brute_force(deduped_df, rows, 400)
    assert_extra_columns_unchanged(deduped_df)


@pytest.mark.parametrize("width, max_core_bytes", [(2, 10**6), (51, 10**6), (51, 900)])
def test_word_level_passages_match_brute_force(spark, width, max_core_bytes):
    rng = random.Random(2)
    passage = generate_text(1, 70).split()
    separators = [" ", " \r\n"]
    with_passage = [
        f"{generate_text(n, 5)} {rng.choice(separators).join(passage[: rng.randint(48, 70)])} end{n}"
        for n in range(20, 50)
    ]
    rows = EDGE_CASE_ROWS + make_document_rows([*with_passage, "la " * 52, "li " * 51])
    actual = find_repeated_passages(
        documents(spark, rows), width, max_core_bytes
    ).collect()
    expected = {
        (row[0], spans)
        for row, spans in zip(rows, reference_repeated_passages(rows, width))
        if spans
    }
    assert Counter((row.key.doc_id, tuple(row.spans)) for row in actual) == Counter(
        expected
    )


def test_query_matches_brute_force(spark, small_tables):
    rows = spark.read.parquet(f"{small_tables}/documents.parquet").collect()
    n_words = [
        sum(b - a for a, b in spans) for spans in reference_repeated_passages(rows, 51)
    ]
    expected = Counter(
        (
            doc_id,
            len(text),
            len(text) - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
            n,
        )
        for (doc_id, text, spans, remaining), n in zip(
            brute_force_deduplicate_substrings(rows, 400), n_words
        )
    )
    assert (
        count_by_columns(queries.substring_dedup(spark, small_tables), "*") == expected
    )


def test_empty_input(spark):
    assert remove_repeated_substrings(documents(spark, [])).collect() == []
