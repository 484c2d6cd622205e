"""Select documents similar to a target corpus by importance resampling (Xie et al., 2023).

Both corpora are modeled as bags of hashed word n-grams. A document's weight is its log likelihood
under the target minus its log likelihood under the source corpus, computed by summing per-bucket
log ratios (``gains``). After adding Gumbel noise, the top ``k`` scores form a sample without
replacement, weighted by likelihood ratio. Quickselect finds the cutoff score, so only the sampled
rows are sorted.

Texts are scanned twice and never shuffled. Only one number per bucket is collected or broadcast.
Log ratios and noise are fixed-point integers (thousandths), so results do not depend on summation
order.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, monotonically_increasing_id

from fluxloom.llm.corpus import (
    DOCUMENT_KEY_TYPE,
    pack_and_join,
    document_key,
    seeded_hashes,
    select_text_bytes,
    unpack_rows,
)
from fluxloom.llm.quickselect import kth_smallest
from fluxloom.llm.tasks import slice_batches
from fluxloom.llm.words import Words, build_translation_table
from fluxloom.operators.ordering import with_row_index
from fluxloom.workspace import materialize_as_table

_FIXED_POINT_SCALE = 1000
# Hashing words uses about 20x the input size in memory, so longer texts are processed in chunks.
_CHUNK_BYTES = 1 << 20
# A word is a sequence of ASCII letters, digits and non-ASCII characters.
_SPACING_TABLE = build_translation_table(
    bytes(n for n in range(128) if not chr(n).isalnum()), lower_case=True
)


@dataclass(frozen=True)
class ResamplingConfig:
    """Feature extraction and sampling settings for importance resampling.

    Attributes:
        percent: Percentage of eligible documents to sample. The sample size is rounded down.
        min_words: Minimum word count to be eligible. Shorter documents are scored but never
            sampled, because their near-zero weights would favor them regardless of content.
        max_run: Maximum n-gram length. Features are lowercased word n-grams joined by spaces.
        n_buckets: Number of hash buckets. A feature's bucket is its CRC-32 modulo this value.
        seed: Random seed for sampling.
    """

    percent: float = 5
    min_words: int = 20
    max_run: int = 3
    n_buckets: int = 10_000
    seed: int = 42

    def __post_init__(self) -> None:
        if not 0 <= self.percent <= 100:
            raise ValueError("percent must lie between 0 and 100")
        if min(self.max_run, self.n_buckets) < 1:
            raise ValueError("max_run and n_buckets must be at least 1")

    def stretches(
        self, texts: list[bytes], chunk_bytes: int
    ) -> Iterator[tuple[slice, Words, int]]:
        """Tokenize ``texts`` in chunks, splitting the last text about every ``chunk_bytes``.

        Yields the slice of ``texts`` that each chunk belongs to, its words, and the number of
        leading words that overlap the previous chunk. The overlap preserves n-grams that cross a
        chunk boundary.
        """
        if len(texts[-1]) <= chunk_bytes:
            yield slice(None), Words(texts, _SPACING_TABLE), 0
            return
        yield slice(-1), Words(texts[:-1], _SPACING_TABLE), 0
        normalized = texts[-1].translate(_SPACING_TABLE)
        start = 0
        overlap = []
        while start < len(normalized):
            next_space = normalized.find(b" ", start + chunk_bytes)
            end = len(normalized) if next_space < 0 else next_space
            chunk = b" ".join([*overlap, normalized[start:end]])
            yield slice(-1, None), Words([chunk], _SPACING_TABLE), len(overlap)
            tail = chunk.rsplit(None, self.max_run - 1)
            start = end
            overlap = tail[1:] if len(tail) == self.max_run else tail

    def features(
        self, words: Words, n_overlap: int = 0
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield a mask and hash buckets for each n-gram length, with one entry per word.

        The mask marks words that end a complete n-gram, excluding the first ``n_overlap`` words.
        """
        position = np.arange(len(words.starts)) - words.firsts[:-1].repeat(
            np.diff(words.firsts)
        )
        crcs = None
        for n_preceding in range(self.max_run):
            crcs = words.crcs(np.roll(crcs, 1) if n_preceding else None)
            yield position >= max(n_preceding, n_overlap), crcs % self.n_buckets


def rank_documents(
    docs: DataFrame,
    target: DataFrame,
    resampling: ResamplingConfig = ResamplingConfig(),
) -> DataFrame:
    """Score every document against ``target`` and rank the sampled ones.

    Returns ``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank`` for each
    row, plus ``key`` for joining back to ``docs``. Ranks start at 1 and are null for unsampled
    rows. ``target`` only needs a ``text`` column.

    Null or empty texts have no features and a weight of 0. Texts are never truncated. Ties are
    broken by ascending id, nulls last. Duplicate rows are counted separately, get the same score
    and take consecutive ranks until the sample is full. Other columns are ignored. An empty target
    is treated as a uniform distribution over buckets. Empty ``docs`` produce an empty result.
    """
    gains = compute_log_ratios(
        count_features(docs, resampling), count_features(target, resampling)
    )
    scored = materialize_as_table(
        score_documents(docs, gains, resampling).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    sort_key = expr(
        "struct(-score AS loss, isnull(doc_id) AS no_id, zeroifnull(doc_id) AS id, "
        "key.text_hash, row)"
    )
    is_eligible = col("n_words") >= resampling.min_words
    eligible = scored.where(is_eligible)
    n_sampled = floor(eligible.count() * Fraction(str(resampling.percent)) / 100)
    is_sampled = is_eligible & (
        sort_key <= kth_smallest(eligible, sort_key, n_sampled) if n_sampled else False
    )

    sampled = with_row_index(
        scored.where(is_sampled).withColumn("order", sort_key), ["order"], "place"
    )
    return (
        sampled.withColumn("rank", col("place") + 1)
        .unionByName(scored.where(~is_sampled), allowMissingColumns=True)
        .select("doc_id", "n_words", "n_features", "weight", "score", "rank", "key")
    )


def sample_documents(
    docs: DataFrame,
    target: DataFrame,
    resampling: ResamplingConfig = ResamplingConfig(),
) -> DataFrame:
    """Return the rows sampled by ``rank_documents``, with all input columns plus ``rank``.

    Sampled rows with the same id and text all take their columns from one representative row.
    """
    sampled = (
        rank_documents(docs, target, resampling)
        .where("rank IS NOT NULL")
        .select("key", "rank")
    )
    matched = pack_and_join(
        docs, document_key(), sampled.select("key").distinct(), "left_semi"
    )
    deduped = materialize_as_table(matched.dropDuplicates(["key"]))
    return unpack_rows(sampled.join(deduped.hint("merge"), "key"), rank=col("rank"))


def count_features(
    docs: DataFrame, resampling: ResamplingConfig = ResamplingConfig()
) -> np.ndarray:
    """Count features per hash bucket across all texts. Each task shuffles one histogram."""
    totals = (
        select_text_bytes(docs)
        .mapInArrow(partial(_count, resampling=resampling), "bucket long, n long")
        .groupBy("bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros(resampling.n_buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return counts


def compute_log_ratios(
    corpus_counts: np.ndarray, target_counts: np.ndarray
) -> np.ndarray:
    """Compute each bucket's target-to-corpus log probability ratio with add-one smoothing.

    Results are rounded down to fixed-point integers.
    """
    corpus_total, target_total = (
        float(n.sum() + len(n)) for n in (corpus_counts, target_counts)
    )
    ratios = (
        (target_counts + 1.0) * corpus_total / ((corpus_counts + 1.0) * target_total)
    )
    return np.array(
        [floor(_FIXED_POINT_SCALE * log(ratio)) for ratio in ratios.tolist()]
    )


def score_documents(
    docs: DataFrame,
    gains: np.ndarray,
    resampling: ResamplingConfig = ResamplingConfig(),
) -> DataFrame:
    """Score documents using the log ratios in ``gains``, which may come from another corpus.

    Returns the same columns as ``rank_documents``, except ``rank``.
    """
    broadcast_gains = docs.sparkSession.sparkContext.broadcast(gains)
    weighted = select_text_bytes(docs, document_key().alias("key")).mapInArrow(
        partial(_compute_weights, gains=broadcast_gains, resampling=resampling),
        f"key {DOCUMENT_KEY_TYPE}, n_words long, n_features long, weight long",
    )
    (doc_hash,) = seeded_hashes(resampling.seed, 1)
    gumbel_noise = F.floor(
        -_FIXED_POINT_SCALE * F.log(-F.log((doc_hash + 0.5) / 2**32))
    )
    return weighted.select("key.doc_id", "*").withColumn(
        "score", col("weight") + gumbel_noise
    )


def _count(
    batches: Iterator[pa.RecordBatch], resampling: ResamplingConfig
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(resampling.n_buckets, np.int64)
    for batch in slice_batches(batches, "text", _CHUNK_BYTES):
        for _, words, n_overlap in resampling.stretches(
            batch["text"].to_pylist(), _CHUNK_BYTES
        ):
            for is_ngram_end, buckets in resampling.features(words, n_overlap):
                counts += np.bincount(buckets[is_ngram_end], minlength=len(counts))
    yield pa.record_batch({"bucket": np.flatnonzero(counts), "n": counts[counts > 0]})


def _compute_weights(
    batches: Iterator[pa.RecordBatch], gains: Broadcast, resampling: ResamplingConfig
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", _CHUNK_BYTES):
        texts = batch["text"].to_pylist()
        n_words, n_features, weight = np.zeros((3, len(texts)), np.int64)
        for row_slice, words, n_overlap in resampling.stretches(texts, _CHUNK_BYTES):
            n_words[row_slice] += np.diff(words.firsts) - n_overlap
            for is_ngram_end, buckets in resampling.features(words, n_overlap):
                n_features[row_slice] += words.per_text(is_ngram_end)
                weight[row_slice] += words.per_text(
                    gains.value.take(buckets) * is_ngram_end
                )
        yield pa.record_batch(
            {
                "key": batch["key"],
                "n_words": n_words,
                "n_features": n_features,
                "weight": weight,
            }
        )
