"""Tests that quality metrics match the reference SQL and hosts are blocked by smoothed failure rate."""

from collections import Counter, defaultdict
from statistics import fmean, variance

import pytest

from fluxloom.llm import expected, queries
from fluxloom.llm.quality import (
    METRIC_COLUMNS,
    QualityRules,
    evaluate_quality,
    filter_documents,
    url_domain,
)
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_unchanged,
    documents,
    generate_text,
    run_sql,
    count_by_columns,
)


def reference_quality_metrics(text):
    words = text.encode().split()
    lines = [line for line in text.encode().split(b"\n") if line.split()]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        start + n
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(8)
    }
    n_chars, n_symbols = len(b"".join(words).decode()), sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        n_chars,
        n_symbols,
        len(lines),
        len(lines) - len(set(lines)),
        len(repeated),
    )


def reference_quality_checks(rows, min_prior_docs, max_prior_docs):
    """Return each row's ID, host, metrics and verdicts, and each host's maximum smoothed failure rate."""
    metrics = [reference_quality_metrics(text or "") for _, text, _ in rows]
    failures = [
        (
            words < 20,
            10 * repeated > 3 * words,
            10 * symbols > words,
            10 * dup_lines > 3 * lines,
        )
        for words, _, symbols, lines, dup_lines, repeated in metrics
    ]
    failures_by_host, max_rates, blocked_hosts = (
        defaultdict(list),
        defaultdict(float),
        set(),
    )
    for (_, _, host), failed in zip(rows, failures):
        failures_by_host[host].append(failed)
    failures_by_host.pop(None, None)
    for rule in range(4):
        rates = {
            host: fmean(failed[rule] for failed in flags)
            for host, flags in failures_by_host.items()
        }
        prior_mean = fmean(rates.values())
        sampling_noise = fmean(1 / len(flags) for flags in failures_by_host.values())
        overdispersion = prior_mean and (
            variance(rates.values()) / prior_mean / (1 - prior_mean) - sampling_noise
        )
        prior_weight = (
            max(
                min_prior_docs,
                min((1 - sampling_noise) / overdispersion - 1, max_prior_docs),
            )
            if overdispersion > 0
            else max_prior_docs
        )
        for host, rate in rates.items():
            smoothed_rate = fmean(
                [rate, prior_mean], [len(failures_by_host[host]), prior_weight]
            )
            max_rates[host] = max(max_rates[host], smoothed_rate)
            blocked_hosts |= {host} if min(rate, smoothed_rate) > 0.5 else set()
    verdicts = Counter(
        (
            doc_id,
            host,
            *doc_metrics,
            any(failed[:2]),
            not any(failed[:2]) and host not in blocked_hosts,
        )
        for (doc_id, _, host), doc_metrics, failed in zip(rows, metrics, failures)
    )
    return verdicts, max_rates


@pytest.mark.parametrize("lightest, heaviest", [(10, 1000), (200, 300)])
def test_metrics_priors_and_verdicts_match_brute_force(
    spark, tables, lightest, heaviest
):
    docs = spark.read.parquet(f"{tables}/documents.parquet").select(
        "doc_id", "text", "source"
    )
    quality_df = evaluate_quality(
        docs, rules=QualityRules(min_prior_docs=lightest, max_prior_docs=heaviest)
    )
    verdicts, rates = reference_quality_checks(docs.collect(), lightest, heaviest)
    assert (
        count_by_columns(
            quality_df, "doc_id", "host", *METRIC_COLUMNS, "base_failed", "kept"
        )
        == verdicts
    )
    host_rates_df = quality_df.where("host IS NOT NULL").select("host", "host_rate")
    assert dict(host_rates_df.collect()) == pytest.approx(rates)


def test_keeps_row_when_its_duplicate_is_on_blocked_host(spark, odd_tables):
    rows = spark.read.parquet(f"{odd_tables}/documents.parquet").collect()
    duplicates = [
        (999, generate_text(999, 30), host) for host in ("junk", "host1", None)
    ]
    filtered_df = filter_documents(documents(spark, rows + duplicates)).where(
        "doc_id = 999"
    )
    assert count_by_columns(filtered_df, "source") == Counter([("host1",), (None,)])


def test_query_matches_reference_sql(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    assert_same_rows(
        queries.host_quality(spark, tables),
        run_sql(expected.QUALITY_VERDICTS_SQL, docs),
    )


def test_blocks_host_only_with_sufficient_sample_size(spark):
    counts_by_host = {"spam": (75, 100), "unlucky": (3, 4), None: (75, 100)}
    counts_by_host |= {f"fine{n}": (n % 3, 20) for n in range(20)}
    rows = [
        (n, "too short" if n < n_failed else generate_text(n, 25), host)
        for host, (n_failed, n_docs) in counts_by_host.items()
        for n in range(n_docs)
    ]
    results = (
        evaluate_quality(documents(spark, rows)).where("NOT base_failed").collect()
    )
    assert {row.host for row in results if not row.kept} == {"spam"}
    rates = {row.host: row.host_rate for row in results}
    assert rates["fine0"] < rates["unlucky"] < 0.5 < rates["spam"] < 0.75
    assert rates[None] is None


def test_document_exactly_at_threshold_passes(spark):
    def make_text_with_repeat(n_words):
        return f"{generate_text(1, 9)} {generate_text(2, n_words - 18)} {generate_text(1, 9)}"

    texts = [
        generate_text(0, 19),
        generate_text(0, 20),
        make_text_with_repeat(59),
        make_text_with_repeat(60),
    ]
    quality_df = evaluate_quality(
        documents(spark, [(n, text, None) for n, text in enumerate(texts)])
    )
    assert dict(quality_df.select("doc_id", "kept").collect()) == {
        0: False,
        1: True,
        2: False,
        3: True,
    }


def test_filter_leaves_passing_edge_case_rows_unchanged(spark):
    rows = [(doc_id, text, None) for doc_id, text, _ in EDGE_CASE_ROWS]
    filtered_df = filter_documents(documents(spark, rows))
    expected_rows = Counter(
        row[:2] for row in rows if len((row[1] or "").split()) >= 20
    )
    assert count_by_columns(filtered_df, "doc_id", "text") == expected_rows
    assert_extra_columns_unchanged(filtered_df)


def test_empty_input(spark):
    assert filter_documents(documents(spark, [])).collect() == []


def test_extracts_domain_from_url(spark):
    urls = ["https://WWW.Example.com:8080/a", "http://m.example.org./", "no url", None]
    actual = make_df(spark, "url string", zip(urls)).select(url_domain("url")).collect()
    assert [domain for (domain,) in actual] == [
        "example.com",
        "example.org",
        None,
        None,
    ]
