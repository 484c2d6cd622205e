"""Test patience alignment and license detection."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from fluxloom.llm import license_matcher, queries
from fluxloom.llm.license_matcher import LicenseMatcher
from fluxloom.llm.license_templates import TEMPLATES, LicenseTemplate
from fluxloom.llm.licenses import scan_licenses
from fluxloom.llm.patience import align, longest_increasing_subsequence
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    generate_text,
    count_by_columns,
)

MATCHER = LicenseMatcher(TEMPLATES, 0.8)


def names(text):
    return [match[0] for match in MATCHER.find(text)]


def is_rising(values):
    return all(a < b for a, b in pairwise(values))


@given(st.lists(st.integers(0, 9), max_size=9))
def test_finds_longest_increasing_subsequence(values):
    indices = longest_increasing_subsequence(values)
    assert is_rising(indices) and is_rising([values[index] for index in indices])
    assert not any(map(is_rising, combinations(values, len(indices) + 1)))


@given(st.text("abcdef", max_size=20), st.text("abcdef", max_size=20))
def test_alignment_pairs_equal_words_in_order(left, right):
    pairs = align(left, right)
    assert all(left[i] == right[j] for i, j in pairs)
    assert all(map(is_rising, zip(*pairs)))
    assert len(align(left, left)) == len(left)


def test_repeated_words_become_anchors_within_gaps():
    assert align("1t2A3t4", "5t6A7t8") == [(1, 1), (3, 3), (5, 5)]


@pytest.mark.parametrize("template", TEMPLATES, ids=lambda template: template.license)
def test_identifies_and_locates_each_template(template):
    text = f"{generate_text(1, 40)} İ the license\n{template.text.upper()}\nof the {generate_text(2, 40)}"
    ((name, terms, coverage, start, end),) = MATCHER.find(text)
    assert (name, terms, coverage) == (template.license, template.terms, 1)
    assert text[start:end] == template.text.upper().strip("\n.")


def test_reworded_grant_matches_with_lower_coverage():
    grant = " ".join(
        next(t.text for t in TEMPLATES if "hereby granted, free" in t.text).split()
    )
    ((name, _, coverage, _, _),) = MATCHER.find(
        replace_words(grant, [3, 11, 20, 21, 30])
    )
    assert name == "MIT" and 0.85 < coverage < 0.95
    assert names(replace_words(grant, range(0, 45, 3))) == []
    assert names(" ".join(reversed(grant.split()))) == []


def test_detects_consecutive_notices_and_ignores_near_misses():
    assert names("All rights reserved. " * 3) == ["All-Rights-Reserved"] * 3
    assert names("Released under the MIT License.\n" * 3) == ["MIT"] * 3
    assert names("Released under the Foo License. Das ist mit dabei.") == []
    assert names("Licensed under the GNU General Public License, version 7.") == []


@pytest.mark.parametrize(
    ("notice", "name"),
    [
        ("Licensed under the terms and conditions of the MIT License", "MIT"),
        (
            "Released under the terms (see e.g. sec. 2 of the guide) of the ISC License",
            "ISC",
        ),
        (
            "Available under the terms of the licence known as CC BY-NC 4.0",
            "CC-BY-NC-4.0",
        ),
        ("All rights not granted here are expressly reserved", "All-Rights-Reserved"),
    ],
)
def test_detects_notice_with_inserted_phrase(notice, name):
    text = f"{generate_text(1, 40)} {notice} {generate_text(2, 40)}"
    ((actual_name, _, coverage, start, end),) = MATCHER.find(text)
    assert (actual_name, coverage, text[start:end]) == (name, 1, notice)
    assert names(f"{notice}. " * 3) == names(f"{notice} " * 3) == [name] * 3


@pytest.mark.parametrize("n_inserted", [1, 3, 4, 17, 5000])
def test_penalizes_inserted_words(n_inserted):
    licenses = names(f"Licensed under the {'banana ' * n_inserted} MIT License.")
    assert licenses == (["MIT"] if n_inserted <= 3 else [])


@pytest.mark.parametrize(
    ("notice", "name"),
    [
        ("// SPDX-License-Identifier: GPL-3.0-only", "GPL-3.0"),
        ("Licensed under the GNU GPL v3", "GPL-3.0"),
        ("released under the LGPLv3", "LGPL-3.0"),
        ("It is provided under the MIT Licence.", "MIT"),
        (
            "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 "
            "International License.",
            "CC-BY-NC-4.0",
        ),
    ],
)
def test_detects_common_short_notices(notice, name):
    assert names(notice) == [name]


def test_grant_matches_across_inserted_sentences():
    grant = next(t.text for t in TEMPLATES if "hereby granted, free" in t.text).split()
    text = " ".join(
        [*grant[:25], f"{generate_text(1, 4)}. {generate_text(2, 16)}.", *grant[25:]]
    )
    assert MATCHER.find(text) == [("MIT", "permissive", 1, 0, len(text))]


@pytest.mark.parametrize(
    "text",
    [
        "We respect all rights. The front seats are reserved.",
        "We respect all rights. Reserved seats are at the front.",
        "All rights are respected and the seats are reserved.",
        "All rights of passengers are respected and the front seats are reserved for the elderly.",
        "A license. Rooms are available under the care of the staff at MIT.",
        "Released under the supervision of MIT staff, each driver must hold a valid license.",
    ],
)
def test_scattered_keywords_do_not_match(text):
    assert names(text) == []


def brute_force_matches(words, templates):
    """Align every window with every template and return the best non-overlapping matches."""
    vocabulary = {word for t in templates for word in t.text.split()}
    candidates = []
    for index, template in enumerate(templates):
        template_words = template.text.split()
        anchors = [
            (i, j)
            for i, a in enumerate(words)
            for j, b in enumerate(template_words)
            if a == b
        ]
        for (i, j), (k, m) in combinations(anchors, 2):
            if i == k or j >= m or not set(template.required) <= set(words[i : k + 1]):
                continue
            inner_pairs = align(words[i + 1 : k], template_words[j + 1 : m])
            pairs = [(i, j), *((i + 1 + x, j + 1 + y) for x, y in inner_pairs), (k, m)]
            score = 24 * len(pairs)
            for (a, b), (c, d) in pairwise(pairs):
                penalties = [
                    1 if word in vocabulary else 8 for word in words[a + 1 : c]
                ]
                score -= sum(sorted(penalties, reverse=True)[d - b - 1 :])
            if 5 * score >= 4 * 24 * len(template_words):
                cost = 24 * (len(template_words) - len(pairs)) - score
                candidates.append(
                    (cost, index, i, j, k, m, len(pairs) / len(template_words))
                )
    selected = []
    for _, index, i, _, k, _, coverage in sorted(candidates):
        if all(k < first or last < i for first, last, *_ in selected):
            selected.append((i, k, templates[index].license, coverage))
    return [
        (name, "", coverage, 3 * i, 3 * k + 2)
        for i, k, name, coverage in sorted(selected)
    ]


def test_scan_matches_brute_force_alignment():
    templates = [
        LicenseTemplate("short", "", "aa bb cc"),
        LicenseTemplate("named", "", "aa bb dd ee ff", ("ee",)),
        LicenseTemplate("long", "", "gg aa hh ii aa jj bb kk ll aa mm"),
    ]
    matcher = LicenseMatcher(templates, 0.8)
    rng = random.Random(1)
    match_counts = Counter()
    noise = "aa bb cc ee gg mm xx yy zz".split()
    for _ in range(300):
        words = [
            word
            for template in rng.choices(templates, k=4)
            for word in template.text.split()
        ]
        for _ in range(rng.randint(0, 8)):
            position = rng.randrange(len(words))
            words[position : position + rng.randint(0, 1)] = rng.choices(
                noise, k=rng.randint(0, 4)
            )
        expected_matches = brute_force_matches(words, templates)
        assert matcher.find(" ".join(words)) == expected_matches
        match_counts.update(
            (name, coverage == 1) for name, _, coverage, _, _ in expected_matches
        )
    assert len(match_counts) == 5 and match_counts.total() < 4 * 300


def test_alignment_scales_linearly_without_sentence_boundaries(monkeypatch):
    n_aligned = []

    def align_spy(left, right):
        n_aligned[-1] += len(left)
        return align(left, right)

    monkeypatch.setattr(license_matcher, "align", align_spy)
    lines = f"available under the {generate_text(1, 47)}\n" * 9
    lines += f"available under the {generate_text(2, 5)} MIT License\n"
    for n_repeats in (110, 440):
        n_aligned.append(0)
        assert names(
            f"MIT license. {lines * n_repeats} Released under the ISC License"
        ) == ["ISC"]
    assert n_aligned[1] <= 4 * n_aligned[0] and n_aligned[1] < 200_000


def test_reports_most_restrictive_license_and_null_for_edge_case_rows(spark):
    notices = "Released under the MIT License.\nLicensed under CC BY-NC 4.0."
    rows = [*EDGE_CASE_ROWS, (20, f"{generate_text(1, 30_000)}\n{notices}", None)]
    scanned_df = scan_licenses(documents(spark, rows))
    actual_counts = count_by_columns(
        scanned_df, "doc_id", "license", "coverage", "n_matches"
    )
    unmatched_rows = [(doc_id, None, 0, 0) for doc_id, _, _ in EDGE_CASE_ROWS]
    assert actual_counts == Counter([*unmatched_rows, (20, "CC-BY-NC-4.0", 1, 2)])
    assert scan_licenses(documents(spark, [])).collect() == []


def test_query_flags_exactly_the_documents_with_notices(spark, medium_tables):
    docs = spark.read.parquet(f"{medium_tables}/documents.parquet")
    expected_df = docs.where(
        "text RLIKE '(?i)(licensed|released) under|rights reserved'"
    )
    result_df = queries.license_scan(spark, medium_tables).where("license IS NOT NULL")
    assert count_by_columns(result_df, "doc_id") == count_by_columns(
        expected_df, "doc_id"
    )
