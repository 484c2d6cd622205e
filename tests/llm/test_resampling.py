"""Tests that resampling matches a full-sort reference and favours documents similar to the target."""

import hashlib
import random
import re
import zlib
from collections import Counter
from math import floor, log

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, struct

from fluxloom.llm import queries
from fluxloom.llm.quickselect import kth_smallest
from fluxloom.llm.resampling import ResamplingConfig, sample_documents, rank_documents
from fluxloom.llm.words import Words, build_translation_table
from tests.builders import make_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_unchanged,
    documents,
    make_document_rows,
    generate_text,
    count_by_columns,
)

OUTPUT_COLUMNS = ("doc_id", "n_features", "weight", "score", "rank")


def brute_force_resample(rows, target_texts, percent=5):
    def tokenize(text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    def hash_ngrams(text):
        words = tokenize(text)
        ngrams = [
            words[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(words) - n + 1)
        ]
        return [zlib.crc32(b" ".join(ngram)) % 10_000 for ngram in ngrams]

    source_counts = Counter(bucket for row in rows for bucket in hash_ngrams(row[1]))
    target_counts = Counter(
        bucket for text in target_texts for bucket in hash_ngrams(text)
    )
    source_total = source_counts.total() + 10_000
    target_total = target_counts.total() + 10_000
    log_ratios = {
        b: floor(
            1000
            * log(
                (target_counts[b] + 1)
                * source_total
                / ((source_counts[b] + 1) * target_total)
            )
        )
        for b in source_counts
    }

    scored = []
    for doc_id, text, *_ in rows:
        digest = hashlib.sha256(
            f"42:{'' if doc_id is None else doc_id}".encode()
        ).hexdigest()
        weight = sum(log_ratios[bucket] for bucket in hash_ngrams(text))
        score = weight + floor(-1000 * log(-log((int(digest[:8], 16) + 0.5) / 2**32)))
        sort_key = len(tokenize(text)) < 20, -score, doc_id is None, doc_id or 0
        scored.append((sort_key, (doc_id, len(hash_ngrams(text)), weight, score)))
    sample_size = percent * sum(not sort_key[0] for sort_key, _ in scored) // 100
    ranked = enumerate(sorted(scored, key=lambda item: item[0]), 1)
    return Counter(
        (*row, rank if rank <= sample_size else None) for rank, (_, row) in ranked
    )


def target(spark, texts):
    return make_df(spark, "text string", zip(texts))


@given(
    st.lists(st.lists(st.binary(max_size=40), max_size=5).map(b"\t".join), max_size=5)
)
def test_vectorized_tokenization_and_hashing_match_reference(texts):
    words = Words(texts, build_translation_table(b"\t\n\x0b\x0c\r"))
    expected_words = [word for text in texts for word in text.split()]
    assert np.diff(words.firsts).tolist() == [len(text.split()) for text in texts]
    assert words.crcs().tolist() == [zlib.crc32(word) for word in expected_words]
    assert words.crcs(words.crcs()).tolist() == [
        zlib.crc32(word + b" " + word) for word in expected_words
    ]


@given(
    st.lists(st.text("aBé ,", max_size=40), min_size=1, max_size=3),
    *[st.integers(1, 4)] * 2,
)
def test_ngram_counts_are_independent_of_chunk_size(texts, max_ngram_size, n_bytes):
    config, texts = ResamplingConfig(max_run=max_ngram_size), [
        text.encode() for text in texts
    ]

    def count_buckets(n_bytes):
        return Counter(
            bucket
            for _, words, n_overlap in config.stretches(texts, n_bytes)
            for is_ngram_end, buckets in config.features(words, n_overlap)
            for bucket in buckets[is_ngram_end]
        )

    assert count_buckets(n_bytes) == count_buckets(1000)


def test_weight_covers_all_chunks_of_long_text(spark):
    long_text = " ".join(f"Made-up{n % 997:030}" for n in range(70_000))
    rows = make_document_rows(["a short one", long_text, "and one more"])
    ranked_df = rank_documents(
        documents(spark, rows).coalesce(1), target(spark, ["one more"])
    )
    assert count_by_columns(ranked_df, *OUTPUT_COLUMNS) == brute_force_resample(
        rows, ["one more"]
    )


@pytest.mark.parametrize(
    "n_pivots, k", [(1, 137), (4, 1), (4, 400), (4, 190), (63, 250)]
)
def test_quickselect_matches_full_sort(spark, n_pivots, k):
    rng = random.Random(1)
    keys = [(rng.randint(-9, 9), 2**62 + rng.randint(0, 9)) for _ in range(270)] + [
        (0, 0)
    ] * 130
    df = make_df(spark, "a long, b long", keys)
    actual = df.select(kth_smallest(df, struct("a", "b"), k, n_pivots)).first()[0]
    assert actual == sorted(keys)[k - 1]


@pytest.mark.parametrize("n_rows, k", [(0, 1), (3, 0), (3, 4)])
def test_quickselect_rejects_out_of_range_k(spark, n_rows, k):
    with pytest.raises(ValueError, match="number of rows"):
        kth_smallest(spark.range(n_rows), col("id"), k)


@pytest.mark.parametrize(
    "percent, texts",
    [(50, [generate_text(5, 90).upper(), None, ""]), (100, []), (1, ["a_b, C."])],
)
def test_edge_case_rows_and_ties_at_cutoff(spark, percent, texts):
    rows = (
        EDGE_CASE_ROWS
        + [(7, generate_text(9, 20), "a")] * 12
        + make_document_rows(["A_b{C}İ`9:@" * 4, generate_text(9, 19)])
    )
    ranked_df = rank_documents(
        documents(spark, rows), target(spark, texts), ResamplingConfig(percent)
    )
    assert count_by_columns(ranked_df, *OUTPUT_COLUMNS) == brute_force_resample(
        rows, texts, percent
    )


def test_sampled_documents_resemble_held_out_target_texts(spark):
    rng = random.Random(2)
    common_words = generate_text(1, 300).split()
    topic_words = generate_text(2, 300).split()
    on_topic = [
        " ".join(rng.choices(common_words + topic_words, k=60)) for _ in range(140)
    ]
    rows = make_document_rows(
        on_topic[:20] + [" ".join(rng.choices(common_words, k=60)) for _ in range(180)]
    )
    sampled_df = sample_documents(documents(spark, rows), target(spark, on_topic[20:]))
    assert count_by_columns(sampled_df, "rank") == Counter(zip(range(1, 11)))
    assert {row.text for row in sampled_df.collect()} <= set(on_topic)
    assert_extra_columns_unchanged(sampled_df)


def test_query_matches_brute_force(spark, medium_tables):
    rows = spark.read.parquet(f"{medium_tables}/documents.parquet").collect()
    texts = [
        row.text
        for row in spark.read.parquet(f"{medium_tables}/benchmark.parquet").collect()
    ]
    assert count_by_columns(
        queries.importance_sample(spark, medium_tables), "*"
    ) == brute_force_resample(rows, texts)


@pytest.mark.parametrize(
    "setting", [{"percent": -1}, {"percent": 101}, {"max_run": 0}, {"n_buckets": 0}]
)
def test_config_rejects_invalid_settings_on_construction(setting):
    with pytest.raises(ValueError, match=next(iter(setting))):
        ResamplingConfig(**setting)


def test_empty_input(spark):
    assert sample_documents(documents(spark, []), target(spark, [])).collect() == []
