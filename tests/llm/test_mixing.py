"""Test that source mixes meet their targets, match sort-based sampling and nest across budgets."""

from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from fluxloom.llm import mixing, queries
from fluxloom.llm.mixing import round_robin_weights, weights_by_source, plan_mix
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_unchanged,
    documents,
    count_by_columns,
)


def reference_target_sizes(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }
    capped_targets = {}
    while True:
        uncapped = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        remaining = sum(sizes.values()) - sum(capped_targets.values())
        targets = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if targets[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped_targets | targets
        capped_targets |= newly_capped


def test_each_source_approximates_its_capped_target(spark, tables):
    rows_by_source = defaultdict(list)
    for row in queries.source_mix(spark, tables).collect():
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row["size"] for row in rows)
        for source, rows in rows_by_source.items()
    }
    for source, target in reference_target_sizes(sizes).items():
        rows = rows_by_source[source]
        assert all(row.target == pytest.approx(target) for row in rows)
        assert all(row.source_size == sizes[source] for row in rows)
        assert all(row.taken in {n * row["size"] for n in range(4)} for row in rows)
        assert abs(sum(row.taken for row in rows) - target) <= max(
            row["size"] for row in rows
        )


def test_histogram_refinement_matches_sorting_and_samples_are_nested(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "_BITS_PER_PASS", 3)
    rows = [(n, "w " * (1 + n % 7), "ab"[n % 2]) for n in range(600)]
    mix = plan_mix(
        documents(spark, rows), weights_by_source({"a": 1}), budgets=(0.1, 0.3, 0.9)
    )
    sorted_rows = mix.sizes.where("key.source = 'a'").orderBy("draw").collect()
    cumulative_words = [0, *accumulate(row["size"] for row in sorted_rows * 3)]

    previous_copies = Counter()
    for budget in mix.budgets:
        ledger = mix.ledger(budget).collect()
        target = round(max(row.target for row in ledger))
        cutoff = min(
            range(len(cumulative_words)),
            key=lambda n: abs(cumulative_words[n] - target),
        )
        copies = +Counter({row.doc_id: row.copies for row in ledger})
        assert copies == Counter(row.doc_id for row in (sorted_rows * 3)[:cutoff])
        assert previous_copies < copies
        previous_copies = copies


def test_selected_rows_match_ledger_regardless_of_partitioning(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    selected_df = plan_mix(docs, round_robin_weights([5, 2, 1])).select(docs)
    expected_counts = Counter()
    for row in (
        plan_mix(docs.repartition(5), round_robin_weights([5, 2, 1])).ledger().collect()
    ):
        expected_counts[row.doc_id, row.source] += row.copies
    assert count_by_columns(selected_df, "doc_id", "source") == +expected_counts
    assert selected_df.columns == docs.columns
    assert_extra_columns_unchanged(selected_df)


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, "", "a")]])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    docs = documents(spark, rows)
    mix = plan_mix(docs, round_robin_weights([1]))
    assert mix.select(docs).collect() == []
    assert count_by_columns(mix.ledger(), "target", "taken") == Counter(
        [(0, 0)] * len(rows)
    )


def test_rejects_negative_weight(spark):
    with pytest.raises(ValueError, match="weight"):
        plan_mix(documents(spark, [(1, "w", None)]), weights_by_source({None: -1}))
