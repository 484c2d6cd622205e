"""Burrows-Wheeler transforms (BWT) of string shards, merged by interleave refinement.

A shard's rows are the sorted suffixes of its strings, and its BWT holds the symbol preceding each
suffix. Every string ends with a unique terminator that sorts before all symbols, so matches never
cross a string boundary.

The merge follows Holt and McMillan (2014). It reads only the BWTs and never compares suffixes.
The *interleave* records which shard supplies each position of the merged order, preserving the row
order within each shard. If it is sorted by the first ``h`` symbols, a stable bucket sort by the
preceding symbol sorts it by the first ``h + 1``. Positions that are still tied form a *block*, and
the pass in which a block boundary appears gives the longest common prefix (LCP) at that position
(Egidi and Manzini, 2017).

A block can split only if the block containing its rows' successors split in the previous pass.
After the first few passes this holds for few blocks. The rest are inactive and are skipped until a
split propagates to them, so the rows of a long repeat are not re-sorted on every pass.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from fluxloom.llm.tasks import sizes_to_offsets

_TERMINATOR = 0
# Pruning inactive blocks has its own cost. It starts once a pass adds boundaries at less than this
# fraction of the positions, and then runs only every few passes.
_SPARSE_SPLIT_RATIO = 0.05
_PASSES_PER_PRUNE = 4


class ShardTransforms(NamedTuple):
    """The concatenated BWTs of consecutive shards.

    ``first_rows`` holds the shard-local row of each string's full-length suffix. That row's symbol
    is treated as a terminator, regardless of its value in ``content``.
    """

    content: np.ndarray
    n_rows: np.ndarray
    first_rows: np.ndarray
    n_strings: np.ndarray


class MergedShards(NamedTuple):
    """The merged suffix order of several shards, with rows numbered globally.

    ``interleave`` holds the row at each merged position, which also identifies its shard.
    ``common`` holds each position's LCP length with the previous one, capped at the merge depth.
    ``successor`` maps a row to that of the next shorter suffix, and ``first_rows`` maps a string to
    its row. ``n_dealt`` holds the number of positions processed in each pass.
    """

    interleave: np.ndarray
    common: np.ndarray
    successor: np.ndarray
    first_rows: np.ndarray
    n_dealt: list[int]


def transform(
    strings: Sequence[bytes], n_strings: np.ndarray, symbol_bytes: int = 1
) -> ShardTransforms:
    """Split ``strings`` into shards of sizes ``n_strings`` and compute the BWT of each."""
    content = np.frombuffer(
        bytes(symbol_bytes).join([*strings, b""]), f"<u{symbol_bytes}"
    )
    offsets = sizes_to_offsets([len(string) // symbol_bytes + 1 for string in strings])
    shard_offsets = offsets[sizes_to_offsets(n_strings)]
    n_rows = np.diff(shard_offsets)

    ranks = _rank_suffixes(
        _encode_symbols(content, offsets[1:] - 1), _row_shard_ids(n_rows)
    )
    transformed = np.empty_like(content)
    transformed[ranks] = np.roll(content, 1)
    first_rows = ranks[offsets[:-1]] - np.repeat(shard_offsets[:-1], n_strings)
    return ShardTransforms(transformed, n_rows, first_rows, n_strings)


def merge(shards: ShardTransforms, depth: int) -> MergedShards:
    """Merge the rows of all shards, ordered by their first ``depth`` symbols."""
    first_rows = shards.first_rows + np.repeat(
        sizes_to_offsets(shards.n_rows)[:-1], shards.n_strings
    )
    preceding = _encode_symbols(shards.content, first_rows)
    # LF mapping: in a shard, the n-th row preceded by a symbol maps to the n-th row starting with it.
    order = _argsort_buckets(preceding)
    successor = order.take(_argsort_buckets(_row_shard_ids(shards.n_rows).take(order)))
    predecessor = np.empty_like(successor)
    predecessor[successor] = np.arange(len(successor))

    # The bucket sort of the concatenated shards above serves as the first pass.
    rows = predecessor.take(order)
    leading = preceding.take(order)
    is_tied = ~_run_start_mask(leading) & (leading != _TERMINATOR)
    lcp = is_tied.astype(np.int32)
    n_tied = [len(rows), np.count_nonzero(is_tied)]
    while len(n_tied) <= depth:
        order = _argsort_buckets(preceding.take(rows))
        blocks = np.cumsum(~is_tied, dtype=np.int32)
        # Rows that start with a terminator stay at the front, in string order.
        rows[len(first_rows) :] = predecessor.take(rows.take(order[len(first_rows) :]))
        is_tied &= ~_run_start_mask(blocks.take(order))
        lcp += is_tied
        n_tied.append(np.count_nonzero(is_tied))
        if n_tied[-2] - n_tied[-1] <= min(
            n_tied[-3] - n_tied[-2], _SPARSE_SPLIT_RATIO * len(rows)
        ):
            break

    lcp[is_tied] = depth
    merged = MergedShards(
        rows, lcp, successor, first_rows, [len(rows)] * (len(n_tied) - 1)
    )
    _refine_active_blocks(merged, preceding, predecessor, depth)
    return merged


def _refine_active_blocks(
    merged: MergedShards, preceding: np.ndarray, predecessor: np.ndarray, depth: int
) -> None:
    """Run the remaining merge passes in place, sorting only the blocks that split recently."""
    # A block's id is its first position.
    rows = merged.interleave.copy()
    positions = np.arange(len(preceding), dtype=np.int32)
    blocks = np.maximum.accumulate(positions * (merged.common < depth))
    row_to_block = positions.copy()
    for step, prefix_len in enumerate(range(len(merged.n_dealt), depth)):
        merged.n_dealt.append(len(rows))
        row_to_block[rows] = blocks
        order = _argsort_buckets(preceding.take(rows))
        rows = predecessor.take(rows.take(order))
        # A block's rows stay contiguous, and it splits where their source blocks differ.
        target_blocks = row_to_block.take(rows)
        is_block_start = _run_start_mask(target_blocks)
        is_split = _run_start_mask(blocks.take(order)) > is_block_start
        if step % _PASSES_PER_PRUNE == 0:
            if not len(active := _marked_run_positions(is_split, is_block_start)):
                return
            rows = rows[active]
            target_blocks = target_blocks[active]
            positions = positions[: len(active)]
            is_block_start = is_block_start[active]
            is_split = is_split[active]

        shifts = target_blocks - np.maximum.accumulate(positions * is_block_start)
        blocks = shifts + np.maximum.accumulate(positions * (is_block_start | is_split))
        merged.interleave[np.add(shifts, positions, dtype=np.intp)] = rows
        merged.common[blocks.compress(is_split)] = prefix_len


def find_repeated_windows(
    shards: ShardTransforms, lengths: np.ndarray, has_duplicates: np.ndarray, width: int
) -> np.ndarray:
    """Return a mask, by string and offset, of the ``width``-symbol windows that occur more than once.

    These are the rows in LCP intervals of the merged order with an LCP of at least ``width``. A
    string flagged in ``has_duplicates`` represents several copies, so all its windows are repeats.
    """
    merged = merge(shards, width)
    matches_previous = merged.common >= width
    in_interval = np.empty(len(matches_previous), bool)
    in_interval[merged.interleave] = matches_previous | np.append(
        matches_previous[1:], False
    )

    n_windows = lengths - width + 1
    rows = np.empty((n_windows.max(), len(lengths)), np.intp)
    rows[0] = merged.first_rows
    for offset in range(1, len(rows)):
        rows[offset] = merged.successor[rows[offset - 1]]
    is_window = np.arange(len(rows)) < n_windows[:, None]
    return is_window & (in_interval[rows.T] | has_duplicates[:, None])


def _argsort_buckets(bucket_ids: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort by bucket. NumPy uses radix sort for up to 16 bits."""
    return bucket_ids.argsort(kind="stable")


def _marked_run_positions(
    is_marked: np.ndarray, is_run_start: np.ndarray
) -> np.ndarray:
    """Return all positions in runs that contain at least one marked element."""
    run_ids = is_run_start.cumsum()
    is_marked_run = np.zeros(run_ids[-1] + 1, bool)
    is_marked_run[run_ids.take(is_marked.nonzero()[0])] = True
    return is_marked_run.take(run_ids).nonzero()[0]


def _rank_suffixes(symbols: np.ndarray, shard_ids: np.ndarray) -> np.ndarray:
    """Compute the inverse suffix array by prefix doubling. Not used when merging."""
    n_rows = len(symbols)
    base = int(symbols.max()) + 1
    positions = suffixes = np.arange(n_rows)
    ends = np.flatnonzero(symbols == _TERMINATOR)
    n_remaining = np.repeat(ends, np.diff(ends, prepend=-1)) - positions

    # The initial keys hold as many symbols as fit beside the index bits that ``_stable_sort`` adds.
    n_spare_bits = 63 - n_rows.bit_length() - int(shard_ids[-1]).bit_length()
    prefix_len = max(n_spare_bits // base.bit_length(), 1)
    keys = shard_ids.astype(np.int64)
    padded = np.pad(symbols, (0, prefix_len))
    for offset in range(prefix_len):
        keys *= base
        keys += padded[offset : offset + n_rows] * (n_remaining > offset)

    ranks = np.empty(n_rows, np.intp)
    is_terminated = n_remaining < prefix_len
    while len(positions):
        order, keys = _stable_sort(keys)
        suffixes = suffixes.take(order)
        is_block_start = _run_start_mask(keys) | is_terminated.take(suffixes)
        ranks[suffixes] = blocks = np.maximum.accumulate(positions * is_block_start)
        tied = np.flatnonzero(~is_block_start | np.append(~is_block_start[1:], False))
        positions = positions.take(tied)
        suffixes = suffixes.take(tied)
        keys = blocks.take(tied) * n_rows + ranks.take(suffixes + prefix_len)
        prefix_len *= 2
    return ranks


def _stable_sort(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable sort indices and sorted keys, packing both together for speed if they fit."""
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        order = np.argsort(keys, kind="stable")
        return order, keys[order]
    packed = keys << index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    return packed & ((1 << index_bits) - 1), packed >> index_bits


def _run_start_mask(keys: np.ndarray) -> np.ndarray:
    is_run_start = np.empty(len(keys), bool)
    is_run_start[0] = True
    np.not_equal(keys[1:], keys[:-1], out=is_run_start[1:])
    return is_run_start


def _encode_symbols(
    content: np.ndarray, terminator_positions: np.ndarray
) -> np.ndarray:
    """Encode symbols as dense ranks starting at 1, using the smallest dtype that fits."""
    if content.itemsize == 1:
        codes = np.cumsum(np.bincount(content) > 0).take(content)
    else:
        codes = np.unique(content, return_inverse=True)[1] + 1
    codes[terminator_positions] = _TERMINATOR
    return codes.astype(np.min_scalar_type(codes.max()))


def _row_shard_ids(n_rows: np.ndarray) -> np.ndarray:
    return np.repeat(
        np.arange(len(n_rows), dtype=np.min_scalar_type(len(n_rows))), n_rows
    )
