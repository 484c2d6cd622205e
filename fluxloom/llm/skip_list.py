"""An indexable skip list (Pugh, 1990) that maps text unit ranks to code point offsets.

The bottom level has one node per text unit. Each higher level links a random 1/8 of the nodes in
the level below, and each link stores two widths: the number of units and of code points it skips.
A search advances along a level as long as the units skipped do not exceed the target rank, then
descends one level. The offset is the total number of code points skipped.

Levels are stored as arrays, and searches are vectorized.
"""

from typing import NamedTuple

import numpy as np

_PROMOTION_PROBABILITY = 1 / 8
# Building a skip list uses about 15 bytes of memory per unit.
_UNITS_PER_LIST = 1 << 21


class SkipListLevel(NamedTuple):
    """One level, storing each node's forward link widths and its index in the level below."""

    units: np.ndarray
    code_points: np.ndarray
    down: np.ndarray | None


class SkipList:
    """A skip list over unit lengths in code points. The seed affects structure, not results."""

    def __init__(self, lengths: np.ndarray, seed: int = 0):
        # A zero-length sentinel node marks the end of the text and terminates every search.
        code_points = np.append(lengths, lengths.dtype.type(0))
        self.lanes = [
            SkipListLevel(np.ones(len(code_points), np.uint8), code_points, None)
        ]
        rng = np.random.default_rng(seed)
        while len((lower_level := self.lanes[-1]).units) > 1:
            gaps = rng.geometric(
                _PROMOTION_PROBABILITY,
                int(len(lower_level.units) * _PROMOTION_PROBABILITY * 1.25),
            )
            promoted = np.append(0, np.cumsum(gaps))
            promoted = promoted[promoted < len(lower_level.units)]
            widths = (
                np.add.reduceat(values, promoted, dtype=np.int64)
                for values in lower_level[:2]
            )
            self.lanes.append(SkipListLevel(*widths, promoted))

    def __len__(self) -> int:
        return len(self.lanes[0].units) - 1

    def offsets(self, ranks: np.ndarray) -> np.ndarray:
        """Return the code point offset of each rank, which must be in ``[0, len(self)]``."""
        if ((ranks < 0) | (ranks > len(self))).any():
            raise IndexError(f"ranks must lie between 0 and {len(self)}")
        node, units, code_points = np.zeros((3, len(ranks)), np.int64)
        for level in reversed(self.lanes):
            active = np.flatnonzero(units + level.units[node] <= ranks)
            while len(active):
                units[active] += level.units[node[active]]
                code_points[active] += level.code_points[node[active]]
                node[active] += 1
                active = active[
                    units[active] + level.units[node[active]] <= ranks[active]
                ]
            if level.down is not None:
                node = level.down[node]
        return code_points


def find_offsets(
    lengths: np.ndarray, ranks: np.ndarray, units_per_list: int = _UNITS_PER_LIST
) -> np.ndarray:
    """Compute ``SkipList.offsets`` for any number of units by summing over size-bounded chunks."""
    offsets = np.zeros(len(ranks), np.int64)
    for start in range(0, len(lengths), units_per_list):
        skip_list = SkipList(lengths[start : start + units_per_list])
        offsets += skip_list.offsets((ranks - start).clip(0, len(skip_list)))
    return offsets
