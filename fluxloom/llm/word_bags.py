"""Exact bounds on word overlap, used to prune candidate pairs without comparing their words.

A text's *bag* is the set of its words, each labelled with its occurrence index. An edit reduces
the overlap of two bags by at most one word, so near-duplicates share most of their bags. Neither
filter produces false negatives.

- A *fingerprint* is a bitmap in which each word of the bag flips one bit (Sandes, Teodoro and Melo,
  2020). The Hamming distance between two fingerprints is at most the size of the symmetric
  difference of their bags.
- A *prefix* is the ``max_edits + 1`` rarest words of a bag (Chaudhuri, Ganti and Kaushik, 2006).
  The prefixes of near-duplicates share at least one word under any global word ordering.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fluxloom.llm.order_minhash import Similarity, label_occurrences
from fluxloom.llm.tasks import slice_batches

# Enough to distinguish 70% word overlap from 80%.
_BITS_PER_WORD = 4
# Number of hash buckets for word counts. Only these counters are broadcast (8 MB).
_N_COUNTERS = 1 << 20


def unpack_words(packed: pa.Array) -> list[np.ndarray]:
    """Unpack each text's binary value into an array of word hashes."""
    return [np.frombuffer(words, np.uint32) for words in packed.to_pylist()]


def count_shared_words(a: np.ndarray, b: np.ndarray) -> int:
    """Return the size of the intersection of two texts' bags of words."""
    labelled = np.sort(np.concatenate([label_occurrences(a), label_occurrences(b)]))
    return np.count_nonzero(labelled[1:] == labelled[:-1])


def compute_fingerprint(words: np.ndarray) -> bytes:
    """Return a text's fingerprint. Its size is a power of two, so it can be XOR-folded smaller."""
    n_bits = _fingerprint_bits(len(words))
    bit_indices = (label_occurrences(words) & (n_bits - 1)).astype(np.intp)
    return np.packbits(
        np.bincount(bit_indices, minlength=n_bits).astype(np.uint8) & 1
    ).tobytes()


class Fingerprints:
    """Bitmap fingerprints and word counts for a batch of texts."""

    def __init__(
        self, fingerprints: Sequence[bytes], n_words: np.ndarray, similarity: Similarity
    ):
        self._prints = [np.frombuffer(bitmap, np.uint64) for bitmap in fingerprints]
        self._n_words = n_words
        self._n_needed = similarity.min_shared_words(n_words)
        self._folded: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def plausible(self, query: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidate indices that pass the length and bitmap filters for ``query``."""
        n_words = self._n_words
        min_overlap = self._n_needed
        candidates = candidates[
            (n_words[candidates] >= min_overlap[query])
            & (min_overlap[candidates] <= n_words[query])
        ]
        if not len(candidates):
            return candidates
        row_indices, matrix = self._fold(
            _fingerprint_bits(int(min_overlap[query])) // 64
        )
        diff_bits = (
            matrix.take(row_indices[candidates], axis=0) ^ matrix[row_indices[query]]
        )
        pair_min_overlap = np.maximum(min_overlap[candidates], min_overlap[query])
        max_distance = n_words[candidates] + n_words[query] - 2 * pair_min_overlap
        return candidates[
            np.bitwise_count(diff_bits).sum(axis=1, dtype=np.int64) <= max_distance
        ]

    def _fold(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """XOR-fold fingerprints to ``size`` uint64 values, skipping those that are too short.

        Return each text's row index and the matrix of folded fingerprints.
        """
        if size not in self._folded:
            is_foldable = [len(bitmap) >= size for bitmap in self._prints]
            reshaped = (
                bitmap.reshape(-1, size)
                for bitmap in self._prints
                if len(bitmap) >= size
            )
            matrix = np.array(
                [np.bitwise_xor.reduce(segments) for segments in reshaped]
            )
            self._folded[size] = np.cumsum(is_foldable) - 1, matrix
        return self._folded[size]


def list_prefixes(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return one row per ``word`` in each ``node``'s prefix, computed from its packed ``words``.

    Word frequencies come from ``texts`` itself, so words in a passage they all share rank last.
    """
    totals = (
        texts.select("words")
        .mapInArrow(_count_words, "counter long, n long")
        .groupBy("counter")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.bincount(totals["counter"], totals["n"], _N_COUNTERS)
    broadcast_counts = texts.sparkSession.sparkContext.broadcast(counts)
    extract = partial(_extract_prefixes, counts=broadcast_counts, similarity=similarity)
    return texts.select("node", "words").mapInArrow(extract, "node long, word long")


def select_prefix_tokens(
    words: np.ndarray, counts: np.ndarray, similarity: Similarity
) -> np.ndarray:
    """Return a text's prefix tokens. ``counts`` is indexed by hash modulo ``len(counts)``."""
    bag = label_occurrences(words)
    frequency_order = np.lexsort((bag, counts[bag % len(counts)]))
    return bag[frequency_order[: similarity.max_edits(len(words)) + 1]]


def _fingerprint_bits(n_words: int) -> int:
    return 1 << (max(_BITS_PER_WORD * n_words, 64) - 1).bit_length()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_N_COUNTERS, np.int64)
    for batch in slice_batches(batches, "words"):
        bags = np.concatenate(
            [label_occurrences(words) for words in unpack_words(batch["words"])]
        )
        np.add.at(counts, bags % _N_COUNTERS, 1)
    yield pa.record_batch({"counter": np.flatnonzero(counts), "n": counts[counts > 0]})


def _extract_prefixes(
    batches: Iterator[pa.RecordBatch], counts: Broadcast, similarity: Similarity
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "words"):
        prefixes = [
            select_prefix_tokens(words, counts.value, similarity)
            for words in unpack_words(batch["words"])
        ]
        yield pa.record_batch(
            {
                "node": np.repeat(batch["node"], [len(prefix) for prefix in prefixes]),
                "word": np.concatenate(prefixes).view(np.int64),
            }
        )
