"""Rule-based document quality filtering and host-level blocking.

If most of a host's pages are low quality, the rest probably are too, but a handful of bad pages is
weak evidence. Each rule's failure rate is therefore shrunk towards the mean host rate, using a beta
prior fitted across all hosts (empirical Bayes), before it is compared with the threshold.

Everything is implemented as Spark SQL expressions. Text metrics are computed in one pass with no
shuffle, and host totals are partially aggregated before the shuffle, so large hosts cause no skew.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    avg,
    bool_or,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count_if,
    expr,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    try_parse_url,
    var_samp,
    when,
    xxhash64,
)

from fluxloom.llm.corpus import (
    WORD_PATTERN,
    pack_and_join,
    document_key,
    let,
    unpack_rows,
    text_or_empty,
)
from fluxloom.operators.joins import lookup_join
from fluxloom.workspace import materialize_as_table, materialize_narrow

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

_SYMBOL_PATTERN = "[#*$%&|<>]"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the four rules, and the failure rate above which a host is blocked.

    The base rules, ``short`` and ``repetitive``, reject a document regardless of its host. Symbols
    and duplicate lines are normal in code and verse, so those two rules only affect host blocking.

    The fitted prior's effective sample size is clamped between ``min_prior_docs`` and
    ``max_prior_docs``. Without the lower bound, a few outlier hosts could weaken the prior enough
    for one bad page to block a host. Without the upper bound, hosts that differ only by sampling
    noise would produce a prior too strong for any evidence to override.
    """

    min_words: int = 20
    window_words: int = 8
    max_repeat_percent: int = 30
    max_symbols_per_100_words: int = 10
    max_dup_line_percent: int = 30
    max_host_rate: float = 0.5
    min_prior_docs: float = 10.0
    max_prior_docs: float = 1000.0

    def failures(self) -> dict[str, Column]:
        """Map each rule name to its failure condition over ``METRIC_COLUMNS``."""

        def exceeds_percent(count_col: str, percent: int, total_col: str) -> Column:
            return 100 * col(count_col) > percent * col(total_col)

        return {
            "short": col("n_words") < self.min_words,
            "repetitive": exceeds_percent(
                "n_repeat_words", self.max_repeat_percent, "n_words"
            ),
            "symbols": exceeds_percent(
                "n_symbols", self.max_symbols_per_100_words, "n_words"
            ),
            "dup_lines": exceeds_percent(
                "n_dup_lines", self.max_dup_line_percent, "n_lines"
            ),
        }


def url_domain(url: str | Column) -> Column:
    """Return a URL's lowercased host without a ``www.`` or ``m.`` prefix; null if it has none."""
    return regexp_replace(
        lower(try_parse_url(url, lit("HOST"))), r"^(www\d*|m)\.|\.$", ""
    )


def evaluate_quality(
    docs: DataFrame, host: str | Column = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, ``host``, ``METRIC_COLUMNS`` and the quality flags for each row.

    ``base_failed`` is true if the row fails a base rule, and ``host_rate`` is its host's highest
    shrunk failure rate. A row is ``kept`` unless ``base_failed`` or ``host_blocked`` is true.
    ``key`` is the join key back to the input row.

    A null or empty text has no words and fails the ``short`` rule. Long texts are never truncated.
    A null host is treated as unknown: it is never blocked and is excluded from the prior. A value
    exactly at a threshold passes. Duplicate rows are each counted and get the same result. Null ids
    pass through, other columns are ignored, and empty input produces empty output.
    """
    metrics = materialize_as_table(
        docs.select(
            document_key().alias("key"),
            _host_name(host),
            compute_text_metrics(text_or_empty(), rules.window_words).alias("measures"),
        ).select("key", "host", inline(array("measures")))
    )
    host_status = (
        compute_host_failure_rates(metrics, rules)
        .groupBy("host")
        .agg(
            F.max("shrunk_rate").alias("host_rate"),
            bool_or("blocks").alias("host_blocked"),
        )
    )
    failures = rules.failures()
    base_failed = failures["short"] | failures["repetitive"]
    host_blocked = coalesce("host_blocked", lit(False))
    return lookup_join(metrics, host_status, ["host"]).select(
        "key.doc_id",
        "host",
        *METRIC_COLUMNS,
        base_failed.alias("base_failed"),
        "host_rate",
        host_blocked.alias("host_blocked"),
        (~base_failed & ~host_blocked).alias("kept"),
        "key",
    )


def filter_documents(
    docs: DataFrame, host: str | Column = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` keeps, with all their columns."""
    evaluated = evaluate_quality(docs, host, rules)
    rejected_keys = (
        evaluated.where("NOT kept")
        .select(struct("key", "host").alias("key"))
        .distinct()
    )
    join_key = struct(document_key().alias("key"), _host_name(host))
    return unpack_rows(pack_and_join(docs, join_key, rejected_keys, "left_anti"))


def compute_host_failure_rates(
    metrics: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return counts, raw and shrunk rates, and a ``blocks`` flag per ``host`` and ``rule``.

    Both rates must exceed the threshold, so a high prior alone never blocks a host.
    """
    failures = rules.failures()
    counts = materialize_narrow(
        metrics.where("host IS NOT NULL")
        .groupBy("host")
        .agg(
            F.count("*").alias("n_docs"),
            *(count_if(failed).alias(rule) for rule, failed in failures.items()),
        )
        .unpivot(["host", "n_docs"], list(failures), "rule", "n_failed")
        .withColumn("rate", expr("n_failed / n_docs"))
    )
    # Broadcast the priors, which have only one row per rule.
    return (
        counts.join(broadcast(_fit_beta_priors(counts, rules)), "rule")
        .withColumn("shrunk_rate", expr("(n_failed + alpha) / (n_docs + alpha + beta)"))
        .withColumn("blocks", least("rate", "shrunk_rate") > rules.max_host_rate)
    )


def compute_text_metrics(text: Column, window_words: int) -> Column:
    """Return a struct with the ``METRIC_COLUMNS`` fields for a text.

    ``word_chars`` counts code points in words, ``n_lines`` counts lines with at least one word, and
    ``n_dup_lines`` counts those that duplicate an earlier line. ``n_repeat_words`` counts the words
    covered by n-grams of length ``window_words`` that occur more than once.
    """

    def build_metrics(words: Column, lines: Column) -> Column:
        values = (
            size(words),
            length(concat_ws("", words)),
            regexp_count(text, lit(_SYMBOL_PATTERN)),
            size(lines),
            size(lines) - size(array_distinct(lines)),
            _count_repeated_words(words, window_words),
        )
        return struct(
            *(
                value.cast("long").alias(name)
                for name, value in zip(METRIC_COLUMNS, values)
            )
        )

    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    all_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        all_words,
        lambda words: let(all_lines, lambda lines: build_metrics(words, lines)),
    )


def _host_name(host: str | Column) -> Column:
    return (col(host) if isinstance(host, str) else host).cast("string").alias("host")


def _fit_beta_priors(counts: DataFrame, rules: QualityRules) -> DataFrame:
    """Estimate each rule's ``alpha`` and ``beta`` from the host rates by the method of moments.

    A rate over n documents has variance m(1 - m)(1/n + (1 - 1/n) / (alpha + beta + 1)), where the
    first term is sampling noise. Hosts are weighted equally so that the largest does not dominate.
    """
    min_strength = rules.min_prior_docs
    max_strength = rules.max_prior_docs
    mean = avg("rate")
    sampling_noise = avg(1 / col("n_docs"))
    overdispersion = try_divide(
        try_divide(var_samp("rate"), mean * (1 - mean)) - sampling_noise,
        1 - sampling_noise,
    )
    fitted_strength = when(
        overdispersion > 0, try_divide(lit(1), overdispersion) - 1
    ).otherwise(max_strength)
    prior_strength = greatest(
        lit(min_strength), least(fitted_strength, lit(max_strength))
    )
    return counts.groupBy("rule").agg(
        (mean * prior_strength).alias("alpha"),
        ((1 - mean) * prior_strength).alias("beta"),
    )


def _count_repeated_words(words: Column, ngram_size: int) -> Column:
    """Count the words covered by repeated n-grams.

    A hash check short-circuits the common case of no repeats. Otherwise the n-grams themselves are
    compared.
    """
    starts = sequence(lit(1), size(words) - ngram_size + 1)
    hashes = transform(
        starts, lambda start: xxhash64(F.slice(words, start, ngram_size))
    )

    def build_ngram(start: Column) -> Column:
        ngram_text = concat_ws(" ", F.slice(words, start, ngram_size))
        return struct(ngram_text.alias("words"), start.alias("start"))

    def find_repeated_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            neighbours = (get(ngrams, index + step)["words"] for step in (-1, 1))
            return ngram["words"].isin(*neighbours)

        return sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(repeated_starts: Column) -> Column:
        word_counts = transform(
            repeated_starts,
            lambda start, index: least(
                get(repeated_starts, index + 1) - start, lit(ngram_size)
            ),
        )
        return aggregate(word_counts, lit(0), lambda acc, count: acc + count)

    return (
        when(size(words) <= ngram_size, 0)
        .when(size(array_distinct(hashes)) > size(words) - ngram_size, 0)
        .otherwise(
            let(
                let(sort_array(transform(starts, build_ngram)), find_repeated_starts),
                count_covered_words,
            )
        )
    )
