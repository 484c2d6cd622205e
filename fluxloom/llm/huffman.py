"""Length-limited canonical Huffman codes with vectorized encoding and decoding."""

from typing import NamedTuple

import numpy as np

from fluxloom.llm.tasks import sizes_to_offsets

# The decoder reads byte-aligned 32-bit windows, and a code may start up to seven bits into one.
MAX_CODE_BITS = 24


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits``, with 0 for unused symbols.

    Uses package-merge (Larmore and Hirschberg, 1990). Among equal counts, lower symbols get the
    longer codes. If only one symbol is used, it gets one bit.
    """
    symbols = np.flatnonzero(counts)
    symbols = symbols[np.argsort(counts[symbols], kind="stable")]
    if not 1 <= max_bits <= MAX_CODE_BITS or len(symbols) > 1 << max_bits:
        raise ValueError(
            f"{len(symbols)} symbols cannot be coded in at most {max_bits} bits"
        )
    weights = counts[symbols].astype(np.int64)

    # Each level merges the symbols with the previous level's packages, in ascending weight order.
    is_symbol, packages = [], weights[:0]
    for _ in range(max_bits):
        items = np.concatenate([weights, packages])
        order = np.argsort(items, kind="stable")
        is_symbol.append(order < len(weights))
        packages = items[order][: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(symbols) - 2, len(symbols))
    for level in reversed(is_symbol):
        n_symbols = int(level[:n_selected].sum())
        lengths[symbols[:n_symbols]] += 1
        n_selected = 2 * (n_selected - n_symbols)
    return lengths


class EncodedSequences(NamedTuple):
    """Bit-packed sequences, each byte-aligned and split into blocks.

    A checkpoint is a block's bit offset from the start of its sequence.
    """

    content: np.ndarray
    n_bytes: np.ndarray
    checkpoints: np.ndarray
    n_blocks: np.ndarray


class HuffmanCode:
    """A canonical Huffman code with the given lengths, ordered by length and then by symbol."""

    def __init__(self, lengths: np.ndarray, block_size: int):
        self.lengths = lengths
        self.block_size = block_size
        self._width = int(lengths.max(initial=1))
        symbols = np.flatnonzero(lengths)
        symbols = symbols[np.argsort(lengths[symbols], kind="stable")]
        # An n-bit code fills the 2 ** (width - n) lookup table entries that have it as a prefix.
        n_entries = 1 << (self._width - lengths[symbols].astype(np.int64))
        self._table = np.repeat(
            (symbols << 8 | lengths[symbols]).astype(np.uint32), n_entries
        )
        self._codes = np.zeros(len(lengths), np.uint64)
        self._codes[symbols] = sizes_to_offsets(n_entries)[:-1].astype(np.uint64) << (
            64 - self._width
        )

    def encode(self, symbols: np.ndarray, sizes: np.ndarray) -> EncodedSequences:
        """Encode concatenated sequences of the given ``sizes``. Sequences must be non-empty."""
        widths = self.lengths[symbols].astype(np.int64)
        if not widths.all():
            raise ValueError("a symbol has no code")
        offsets = sizes_to_offsets(sizes)
        n_bits = np.add.reduceat(widths, offsets[:-1])
        widths[offsets[1:] - 1] += -n_bits % 8
        positions = np.cumsum(widths) - widths

        # A code may spill into the next 32-bit word, but at least one code starts in every word.
        aligned = self._codes[symbols] >> (positions & 31).astype(np.uint64)
        packed = np.bitwise_or.reduceat(
            aligned, np.flatnonzero(np.diff(positions >> 5, prepend=-1))
        )
        words = np.zeros(len(packed) + 1, np.uint32)
        words[:-1] = packed >> 32
        words[1:] |= packed.astype(np.uint32)

        n_bytes = -(-n_bits // 8)
        seq_ids, block_starts, _ = self._blocks(sizes)
        checkpoints = (
            positions[offsets[seq_ids] + block_starts] - positions[offsets[seq_ids]]
        )
        content = words.astype(">u4").view(np.uint8)[: n_bytes.sum()]
        return EncodedSequences(content, n_bytes, checkpoints, np.bincount(seq_ids))

    def decode(
        self,
        content: bytes,
        n_bytes: np.ndarray,
        checkpoints: np.ndarray,
        sizes: np.ndarray,
    ) -> np.ndarray:
        """Decode concatenated sequences into a flat array of symbols.

        Blocks are independent, so each step decodes one symbol from every block with a single
        vectorized table lookup.
        """
        seq_ids, _, block_sizes = self._blocks(sizes)
        largest_first = np.argsort(-block_sizes, kind="stable")
        positions = (8 * sizes_to_offsets(n_bytes)[seq_ids] + checkpoints)[
            largest_first
        ]
        n_active = np.searchsorted(
            -block_sizes[largest_first], -np.arange(block_sizes.max())
        )
        windows = np.ndarray(len(content), ">u4", content + bytes(3), strides=1).astype(
            np.uint32
        )

        entries = np.empty((len(n_active), len(block_sizes)), np.uint32)
        for step, count in enumerate(n_active):
            cursors = positions[:count]
            lookahead = windows[cursors >> 3] << (cursors & 7).astype(np.uint32)
            entries[step, :count] = decoded = self._table[
                lookahead >> (32 - self._width)
            ]
            cursors += decoded & 0xFF
        by_block = entries.T[np.argsort(largest_first)]
        return by_block[np.arange(len(n_active)) < block_sizes[:, None]] >> 8

    def _blocks(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each block's sequence index, start offset in that sequence, and symbol count."""
        sizes = sizes.astype(np.int64)
        n_blocks = -(-sizes // self.block_size)
        seq_ids = np.repeat(np.arange(len(sizes)), n_blocks)
        block_starts = (
            np.arange(len(seq_ids)) - sizes_to_offsets(n_blocks)[seq_ids]
        ) * self.block_size
        return (
            seq_ids,
            block_starts,
            np.minimum(sizes[seq_ids] - block_starts, self.block_size),
        )
