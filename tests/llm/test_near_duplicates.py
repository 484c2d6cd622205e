"""Sketches see order, banded alignment is exact, and classes equal those from all pairs."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fluxloom.llm import near_links, queries
from fluxloom.llm.banded import within_edit_distance
from fluxloom.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from fluxloom.llm.order_minhash import Similarity, hash_words
from fluxloom.llm.word_bags import (
    Fingerprints,
    compute_fingerprint,
    count_shared_words,
    select_prefix_tokens,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_unchanged,
    documents,
    replace_words,
    make_document_rows,
    generate_text,
    count_by_columns,
)


def edit_distance(a, b):
    above = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b):
            row.append(min(above[j + 1] + 1, row[j] + 1, above[j] + (x != y)))
        above = row
    return above[-1]


def brute_force_clusters(rows):
    words = {doc_id: text.lower().split() for doc_id, text, *_ in rows}
    counts = {doc_id: Counter(each) for doc_id, each in words.items()}
    classes = {doc_id: doc_id for doc_id in words}
    for a, b in combinations(words, 2):
        longer = max(len(words[a]), len(words[b]))
        # Each word of the longer text that the other lacks costs an edit.
        if (
            classes[a] == classes[b]
            or 5 * (longer - (counts[a] & counts[b]).total()) > longer
        ):
            continue
        if 5 * edit_distance(words[a], words[b]) <= longer:
            low, high = sorted((classes[a], classes[b]))
            classes = {
                doc_id: low if old == high else old for doc_id, old in classes.items()
            }
    return classes


def signature_similarity(a, b):
    sketch = Similarity(kmers_per_signature=3, n_signatures=400).sketch
    return (sketch(hash_words(a)) == sketch(hash_words(b))).mean()


@settings(max_examples=300, deadline=None)
@given(*[st.lists(st.integers(0, 3), max_size=30)] * 2)
def test_the_band_decides_exactly(a, b):
    distance = edit_distance(a, b)
    a = np.array(a)
    b = np.array(b)
    assert within_edit_distance(a, b, distance) and not within_edit_distance(
        a, b, distance - 1
    )


def test_the_band_widens_for_a_long_shift():
    a, b = np.arange(1000), np.arange(90, 1090)
    assert within_edit_distance(a, b, 180) and not within_edit_distance(a, b, 179)


def test_signatures_notice_order_and_repetition():
    parts = [generate_text(n, 100) for n in range(6)]
    text = " ".join(parts)
    assert signature_similarity(text, replace_words(text, [100, 300, 500])) > 0.75
    assert signature_similarity(text, " ".join(reversed(parts))) < 0.1
    assert signature_similarity(text, " ".join(parts * 3)) < 0.1


@pytest.mark.parametrize("block_words", [1 << 16, 700, 100])
def test_classes_equal_those_from_all_pairs(spark, block_words):
    rng = random.Random(1)
    base = generate_text(1, 100)
    passage = generate_text(2, 60)
    crowd = [
        replace_words(base, rng.sample(range(100), rng.randint(0, 9)), f"c{n}")
        for n in range(60)
    ]
    long = generate_text(3, 400).split()
    chain = [" ".join(long[start : start + 100]) for start in range(0, 300, 8)]
    quoting = [
        f"{passage} {generate_text(n, rng.randint(5, 90))}" for n in range(10, 70)
    ]
    twins = [replace_words(text, [3]) for text in quoting[:10]]
    reordered = [" ".join(base.split()[50:] + base.split()[:50])]
    rows = make_document_rows(
        rng.sample(texts := crowd + chain + quoting + twins + reordered, len(texts))
    )

    found = find_near_duplicates(documents(spark, rows), block_words=block_words)
    assert dict(found.select("doc_id", "class_id").collect()) == brute_force_clusters(
        rows
    )


def test_scattered_edits_are_judged_by_alignment_alone(spark):
    # Four edits in 60 words leave a similarity of 0.93, but under half of the k-mers in common.
    texts = [generate_text(n, 60) for n in range(5)]
    rows = make_document_rows(
        texts + [replace_words(text, [10, 22, 34, 46]) for text in texts]
    )
    assert count_by_columns(
        drop_near_duplicates(documents(spark, rows)), "doc_id"
    ) == Counter(zip(range(100, 105)))


@pytest.mark.parametrize("block_words", [1 << 16, 700, 100])
def test_copies_on_the_limit_are_found_among_texts_that_quote_a_passage(
    spark, block_words
):
    quoting = [
        f"{generate_text(1, 100)} {generate_text(n, 100)}" for n in range(10, 30)
    ]
    # Forty edits in 200 words, each of which breaks two word pairs, and then one edit more.
    on_limit = [
        replace_words(text, range(110, 190, 2), f"a{n}x")
        for n, text in enumerate(quoting[:6])
    ]
    beyond = [
        replace_words(text, range(110, 192, 2), f"b{n}x")
        for n, text in enumerate(quoting[6:9])
    ]
    rows = make_document_rows(quoting + on_limit + beyond)

    found = find_near_duplicates(documents(spark, rows), block_words=block_words)
    copies = count_by_columns(found.where("NOT kept"), "doc_id", "class_id")
    assert copies == Counter(zip(range(120, 126), range(100, 106)))


def apply_random_edits(rng, words, n_edits, kinds):
    changed = [[word] for word in words]
    for position in rng.sample(range(len(words)), n_edits):
        new = rng.getrandbits(32)
        edits = {"replace": [new], "delete": [], "insert": [new, words[position]]}
        changed[position] = edits[rng.choice(kinds)]
    return np.array([word for part in changed for word in part], np.uint32)


@pytest.mark.parametrize("kinds", [["replace"], ["replace", "delete", "insert"]])
@pytest.mark.parametrize("n_edits", [15, 30, 39, 45, 60])
def test_nine_in_ten_pairs_are_proposed_at_every_similarity_down_to_the_limit(
    n_edits, kinds
):
    rng = random.Random(n_edits)
    sketch = Similarity().sketch
    texts = np.random.default_rng(n_edits).integers(
        1 << 32, size=(1000, 300), dtype=np.uint32
    )
    agree = [
        sketch(text) == sketch(apply_random_edits(rng, text, n_edits, kinds))
        for text in texts
    ]
    assert np.any(agree, axis=1).mean() >= 0.9


def test_a_lower_limit_gets_a_larger_sketch():
    sizes = [
        Similarity(min_similarity=limit).sketch_size for limit in (1, 0.9, 0.8, 0.7)
    ]
    assert sizes == sorted(set(sizes)) and sizes[0] == 1


@settings(max_examples=300, deadline=None)
@given(st.integers(0, 10**6), st.integers(1, 150), st.sampled_from([2, 30, 10**6]))
def test_neither_prints_nor_prefixes_rule_out_a_near_copy(seed, n_words, n_distinct):
    rng = random.Random(seed)
    similarity = Similarity()
    a = np.array(rng.choices(range(n_distinct), k=n_words), np.uint32)
    kinds = rng.sample(["replace", "delete", "insert"], rng.randint(1, 3))
    b = apply_random_edits(rng, a, n_words // (4 if kinds == ["insert"] else 5), kinds)
    assert count_shared_words(a, b) == (Counter(a) & Counter(b)).total()

    prints = Fingerprints(
        [compute_fingerprint(a), compute_fingerprint(b)],
        np.array([len(a), len(b)]),
        similarity,
    )
    assert all(len(prints.plausible(text, np.array([1 - text]))) for text in (0, 1))
    counts = np.array(rng.choices(range(3), k=16))
    assert set(select_prefix_tokens(a, counts, similarity)) & set(
        select_prefix_tokens(b, counts, similarity)
    )


@pytest.fixture
def rows_made(monkeypatch):
    """The number of rows that tiles and prefixes have been listed in."""
    totals = Counter()

    def counted(step):
        def run(*arguments):
            rows = step(*arguments)
            totals[step.__name__] += rows.count()
            return rows

        return run

    for name in ("deal_tiles", "list_prefixes"):
        monkeypatch.setattr(near_links, name, counted(getattr(near_links, name)))
    return totals


def test_a_stray_text_does_not_expand_a_large_group_into_words(spark, rows_made):
    base = generate_text(1, 200)
    texts = [replace_words(base, [n % 200], f"c{n}x") for n in range(2000)]
    docs = documents(
        spark, make_document_rows([*texts, replace_words(base, range(140, 200))])
    )
    found = find_near_duplicates(docs, block_words=20_000)
    assert count_by_columns(found, "class_id") == {(100,): 2000, (2100,): 1}
    assert rows_made["list_prefixes"] == 0 and 0 < rows_made["deal_tiles"] < 2 * len(
        texts
    )


def test_a_text_in_many_neighbourhoods_of_one_group_is_dealt_once(spark, rows_made):
    rng = random.Random(2)
    base = generate_text(1, 100)
    texts = [
        replace_words(base, rng.sample(range(100), rng.randint(4, 16)), f"c{n}x")
        for n in range(300)
    ]
    rows = make_document_rows(
        texts
        + [replace_words(base, range(n, n + 30), f"s{n}x") for n in range(0, 70, 2)]
    )
    found = find_near_duplicates(documents(spark, rows))
    assert dict(found.select("doc_id", "class_id").collect()) == brute_force_clusters(
        rows
    )
    assert 0 < rows_made["deal_tiles"] < 3 * len(rows)


def test_doubling_a_crowd_that_quotes_a_passage_about_doubles_the_rows(
    spark, rows_made
):
    passage, totals = generate_text(1, 140), []
    for n_texts in (400, 800):
        texts = [
            replace_words(f"{passage}{' _' * 60}", range(140, 200), f"t{n}x")
            for n in range(n_texts)
        ]
        # This copy is on the limit, and shares no k-mer with its original outside the passage.
        texts.append(replace_words(texts[0], [at for at in range(140, 200) if at % 3]))
        rows_made.clear()
        found = find_near_duplicates(
            documents(spark, make_document_rows(texts)), block_words=600
        )
        assert count_by_columns(found.where("NOT kept"), "doc_id", "class_id") == {
            (100 + n_texts, 100): 1
        }
        assert rows_made["list_prefixes"] > 0
        totals.append(rows_made.total())
    assert totals[1] < 2.3 * totals[0]


def test_the_query_equals_brute_force(spark, small_tables):
    rows = spark.read.parquet(f"{small_tables}/documents.parquet").collect()
    found = queries.near_duplicate_classes(spark, small_tables)
    assert dict(found.select("doc_id", "class_id").collect()) == brute_force_clusters(
        rows
    )


EDGE_CASE_DUPLICATES = [
    (20, replace_words(generate_text(4, 30_000), range(0, 30_000, 100)), None),
    (21, generate_text(7, 50).upper(), None),
    (22, "one two", None),
    (23, "two one", None),
]


def test_odd_rows_get_classes(spark):
    found = find_near_duplicates(
        documents(spark, EDGE_CASE_ROWS + EDGE_CASE_DUPLICATES)
    )
    copies = [(2, 1, 3), (3, 1, 3), (20, 4, 2), (5, 5, 2), (None, 21, 2)]
    assert count_by_columns(
        found.where("NOT kept"), "doc_id", "class_id", "class_size"
    ) == Counter(copies)
    assert found.count() == len(EDGE_CASE_ROWS + EDGE_CASE_DUPLICATES)


def test_one_row_of_each_class_stays(spark):
    kept = drop_near_duplicates(documents(spark, EDGE_CASE_ROWS + EDGE_CASE_DUPLICATES))
    assert count_by_columns(kept, "doc_id") == Counter(
        zip([1, 4, 5, 6, 6, None, -9, 10, 21, 22, 23])
    )
    assert_extra_columns_unchanged(kept)


def test_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
