"""Word-level Order MinHash (Marçais, DeBlasio, Pandey and Kingsford, 2019).

Standard MinHash treats a text as a set. Order MinHash labels each k-mer with its occurrence number
and builds each signature from several minimum-hash k-mers, taken in text order. Texts that contain
the same k-mers with different frequencies or in a different order thus rarely share a signature.
"""

from dataclasses import dataclass
from functools import cached_property
from math import ceil, log1p

import numpy as np
from xxhash import xxh32_intdigest

_ROUNDING_TOLERANCE = 1e-9
_HASHES_PER_CHUNK = 1 << 20
# An odd multiplier with well-mixed bits: 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Similarity:
    """Similarity threshold and sketch parameters for near-duplicate detection.

    Edit similarity is ``1 - edit distance / longer length``, measured in words. Two texts are
    near-duplicates if it is at least ``min_similarity``. The other fields only configure the sketch
    used to generate candidate pairs.

    The sketch can produce false negatives. Unless ``n_signatures`` is set, it is sized so that a
    pair exactly at the threshold becomes a candidate with probability ``recall``, assuming randomly
    placed edits. More similar pairs are almost always found. Evenly spaced edits can affect every
    k-mer, in which case the pair is always missed.
    """

    kmer_words: int = 5
    min_similarity: float = 0.8
    kmers_per_signature: int = 2
    n_signatures: int | None = None
    recall: float = 0.96

    def __post_init__(self) -> None:
        if not (0 < self.min_similarity <= 1 and 0 < self.recall < 1):
            raise ValueError("min_similarity and recall must lie between 0 and 1")

    @cached_property
    def sketch_size(self) -> int:
        """The number of signatures per sketch."""
        kmer_intact_prob = self.min_similarity**self.kmer_words
        collision_prob = (
            kmer_intact_prob / (2 - kmer_intact_prob)
        ) ** self.kmers_per_signature
        n_needed = (
            ceil(log1p(-self.recall) / log1p(-collision_prob))
            if collision_prob < 1
            else 1
        )
        return self.n_signatures or n_needed

    def sketch(self, words: np.ndarray) -> np.ndarray:
        """Compute the signatures of a text, using a different permutation for each."""
        kmers = hash_labelled_kmers(words, self.kmer_words)
        chunk_size = max(_HASHES_PER_CHUNK // len(kmers), 1)
        positions = np.empty(
            (min(self.kmers_per_signature, len(kmers)), self.sketch_size), np.intp
        )
        for start in range(0, self.sketch_size, chunk_size):
            multipliers = self._multipliers[start : start + chunk_size, None]
            permuted = multipliers.astype(np.uint32) * kmers.astype(np.uint32)
            for min_positions in positions[:, start : start + chunk_size]:
                min_positions[:] = permuted.argmin(axis=1)
                permuted[np.arange(len(permuted)), min_positions] = 0xFFFFFFFF
        signatures = self._multipliers
        for selected_kmers in kmers[np.sort(positions, axis=0)]:
            signatures = (signatures ^ selected_kmers) * _HASH_MULTIPLIER
        return signatures.view(np.int64)

    def max_edits(self, n_words: np.ndarray | int) -> np.ndarray:
        """Return the maximum edit distance allowed, given the length of the longer text."""
        return np.floor(
            (1 - self.min_similarity) * n_words + _ROUNDING_TOLERANCE
        ).astype(np.int64)

    def min_shared_words(self, n_words: np.ndarray | int) -> np.ndarray:
        """Return the minimum overlap in labelled words, given the length of the longer text."""
        return n_words - self.max_edits(n_words)

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return (
            _mix_hashes(
                np.arange(1, self.sketch_size + 1, dtype=np.uint64) * _HASH_MULTIPLIER
            )
            | 1
        )


def hash_words(text: str) -> np.ndarray:
    """Return a 32-bit hash of each lowercased word."""
    words = text.lower().encode().split()
    return np.fromiter(map(xxh32_intdigest, words), np.uint32, len(words))


def hash_labelled_kmers(words: np.ndarray, k: int) -> np.ndarray:
    """Hash the occurrence-labelled k-mers in text order. A text under ``k`` words is one k-mer."""
    n_kmers = max(len(words) - k + 1, 1)
    hashes = np.ones(n_kmers, np.uint64)
    for offset in range(min(k, len(words))):
        hashes = (hashes + words[offset : offset + n_kmers]) * _HASH_MULTIPLIER
    return label_occurrences(hashes)


def label_occurrences(hashes: np.ndarray) -> np.ndarray:
    """Hash each value together with its number of previous occurrences."""
    hashes = hashes.astype(np.uint64)
    sorted_hashes = np.sort(hashes)
    if (is_repeat := sorted_hashes[1:] == sorted_hashes[:-1]).any():
        indices = np.arange(len(hashes), dtype=np.uint64)
        n_previous = indices - np.maximum.accumulate(
            indices * np.append(True, ~is_repeat)
        )
        hashes[np.argsort(hashes, kind="stable")] += n_previous << 32
    return _mix_hashes(hashes)


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ hashes >> 32) * _HASH_MULTIPLIER
    return hashes ^ hashes >> 29
