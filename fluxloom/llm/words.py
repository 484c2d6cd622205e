"""Vectorized word splitting and hashing that avoids creating a Python object per word."""

import zlib
from collections.abc import Sequence

import numpy as np

from fluxloom.llm.tasks import sizes_to_offsets

_SPACE = ord(" ")
# Words longer than this are rare and are hashed individually.
_MAX_BULK_BYTES = 32
# Lookup table for updating the CRC-32 register one byte at a time.
_CRC_TABLE = ~np.array(
    [zlib.crc32(bytes([byte]), 0xFFFFFFFF) for byte in range(256)], np.uint32
)


class Words:
    """Word boundaries in concatenated texts, after ``table`` maps every separator to a space.

    Word ``i`` starts at ``starts[i]`` in ``content``, has ``lengths[i]`` bytes and follows a space.
    Text ``j`` starts at ``text_starts[j]``, and its first word has index ``firsts[j]``.
    """

    def __init__(self, texts: Sequence[bytes], table: bytes):
        self.content = np.frombuffer(
            b" ".join([b"", *texts, b""]).translate(table), np.uint8
        )
        boundaries = np.flatnonzero(np.diff(self.content == _SPACE)) + 1
        self.starts = boundaries[::2]
        self.lengths = boundaries[1::2] - boundaries[::2]
        self.text_starts = sizes_to_offsets([len(text) + 1 for text in texts]) + 1
        self.firsts = self.starts.searchsorted(self.text_starts)

        clipped_lengths = np.minimum(self.lengths, _MAX_BULK_BYTES + 1).astype(np.uint8)
        self._by_length = clipped_lengths.argsort(kind="stable")
        self._n_up_to = np.cumsum(
            np.bincount(clipped_lengths, minlength=_MAX_BULK_BYTES + 1)
        )

    def crcs(self, prefix_crcs: np.ndarray | None = None) -> np.ndarray:
        """Return each word's CRC-32, or extend each of ``prefix_crcs`` with a space and its word.

        Words are sorted by length, so each step processes the next byte of all unfinished words.
        """
        starts = self.starts[self._by_length]
        n_short = self._n_up_to[_MAX_BULK_BYTES]
        registers = np.full(len(starts), 0xFFFFFFFF, np.uint32)
        if prefix_crcs is not None:
            registers = _step(~prefix_crcs[self._by_length], np.uint8(_SPACE))
        for position, n_done in enumerate(self._n_up_to[self._n_up_to < n_short]):
            active = slice(n_done, n_short)
            next_bytes = self.content[position:].take(starts[active])
            registers[active] = _step(registers[active], next_bytes)

        crcs = np.empty_like(registers)
        crcs[self._by_length] = ~registers
        for word_index in self._by_length[n_short:]:
            word_bytes = self.content[self.starts[word_index] :][
                : self.lengths[word_index]
            ]
            crcs[word_index] = zlib.crc32(word_bytes, int(crcs[word_index]))
        return crcs

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word ``values`` within each text."""
        return np.diff(sizes_to_offsets(values)[self.firsts])


def build_translation_table(separators: bytes, lower_case: bool = False) -> bytes:
    """Build a table for ``Words`` that maps separators to spaces and optionally lowercases A-Z."""
    table = bytes.maketrans(separators, b" " * len(separators))
    return table.lower() if lower_case else table


def _step(registers: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
    return _CRC_TABLE.take(registers.astype(np.uint8) ^ next_bytes) ^ (registers >> 8)
