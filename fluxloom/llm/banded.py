"""Bit-parallel banded edit distance, with each column of the band packed into one integer."""

from collections.abc import Iterator
from itertools import repeat

import numpy as np

# Initial band margin, in diagonals per side. Most near-duplicates align within it.
_NARROW_MARGIN = 14
_CELLS_PER_CHUNK = 1 << 22


def within_edit_distance(a: np.ndarray, b: np.ndarray, max_distance: int) -> bool:
    """Return whether the Levenshtein distance between ``a`` and ``b`` is at most ``max_distance``.

    Symbols are non-negative integers. A narrow band gives an upper bound on the distance. If that
    bound is too high, the band widens until it covers every alignment that could qualify.
    """
    longer, shorter = (a, b) if len(a) >= len(b) else (b, a)
    max_margin = (max_distance - (len(longer) - len(shorter))) // 2
    if max_margin < 0:
        return False
    for _ in ("start", "end"):
        prefix_len = np.append(longer[: len(shorter)] == shorter, False).argmin()
        longer = longer[prefix_len:][::-1]
        shorter = shorter[prefix_len:][::-1]

    margin = min(_NARROW_MARGIN, max_margin)
    while banded_distance(longer, shorter, margin, max_distance) > max_distance:
        if margin == max_margin:
            return False
        margin = min(16 * margin, max_margin)
    return True


def banded_distance(
    longer: np.ndarray, shorter: np.ndarray, margin: int, max_distance: int
) -> int:
    """Return an alignment cost no higher than the optimum within ``margin`` diagonals.

    Exits early with ``max_distance + 1`` once the cost exceeds the threshold. Uses Myers'
    bit-vector recurrence on a diagonal band of the DP matrix (Hyyrö, 2003): ``vp`` and ``vn``
    mark the cells of a column with vertical deltas of +1 and -1, and the cost is tracked along the
    diagonal of the final cell.
    """
    cost = len(longer) - len(shorter)
    target_bit = 1 << (cost + margin)
    band_mask = (2 << (cost + 2 * margin)) - 1
    vp, vn = band_mask >> margin << margin, 0
    for match_mask in _band_match_masks(longer, shorter, margin):
        d0 = ((((match_mask & vp) + vp) ^ vp) | match_mask | vn) & band_mask
        if not d0 & target_bit:
            cost += 1
            if cost > max_distance:
                break
        hp, hn = vn | band_mask ^ (d0 | vp), d0 & vp
        d0 >>= 1
        vp, vn = hn | band_mask ^ (d0 | hp), d0 & hp
    return cost


def _band_match_masks(
    longer: np.ndarray, shorter: np.ndarray, margin: int
) -> Iterator[int]:
    """Yield a bitmask of the matching band positions for each symbol of ``shorter``."""
    width = len(longer) - len(shorter) + 2 * margin + 1
    padded = np.full(len(longer) + 2 * margin + 1, -1)
    padded[margin : margin + len(longer)] = longer
    bands = np.ndarray(
        (len(shorter), width), padded.dtype, padded, strides=padded.strides * 2
    )
    chunk_size = max(_CELLS_PER_CHUNK // width, 1)
    for start in range(0, len(shorter), chunk_size):
        is_equal = (
            bands[start : start + chunk_size]
            == shorter[start : start + chunk_size, None]
        )
        packed = np.packbits(is_equal, axis=1, bitorder="little")
        columns = np.frombuffer(packed.tobytes(), f"V{packed.shape[1]}").tolist()
        yield from map(int.from_bytes, columns, repeat("little"))
