"""Compact windows (Feng and Deng, 2021; Peng, Wang and Deng, 2023).

The Cartesian tree of a text has the minimum-hash token at its root, with the tokens to its left and
right forming the subtrees. Every passage that contains a node and lies within that node's subtree
has the node's hash as its min-hash. The window ``(left, centre, right)`` therefore represents all
those passages, and a text of ``n`` tokens has only about ``2n / span`` windows of ``span`` tokens.

Subtree bounds are found by searching for the nearest smaller hash on each side. The running time is
independent of the text's content, whereas top-down construction is quadratic on repetitive text.
"""

from typing import NamedTuple

import numpy as np

from careloom.models.arrays import Ragged

_PLACE_BITS = 32
_REACH_BITS = 16
MAX_SPAN = 2**_REACH_BITS


class Windows(NamedTuple):
    """Token positions within a text; ``left`` and ``right`` are both inclusive."""

    left: np.ndarray
    centre: np.ndarray
    right: np.ndarray

    def packed(self) -> np.ndarray:
        """Pack each window into one integer that sorts by centre, stored in the high 32 bits."""
        extents = (self.centre - self.left) << _REACH_BITS | (self.right - self.centre)
        return self.centre << _PLACE_BITS | extents

    @classmethod
    def unpacked(cls, packed: np.ndarray) -> "Windows":
        """Decode windows encoded by `packed`."""
        centre = packed >> _PLACE_BITS
        return cls(
            centre - (packed >> _REACH_BITS) % MAX_SPAN,
            centre,
            centre + packed % MAX_SPAN,
        )


def compact_windows(hashes: Ragged, span: int) -> tuple[np.ndarray, Windows]:
    """Return the text index and window of each node whose subtree has at least ``span`` tokens.

    Tokens are ranked by the high 32 bits of their hash, with ties broken by leftmost position.
    Windows are clipped to cover passages of exactly ``span`` tokens, so each such passage belongs
    to exactly one window.
    """
    num_levels = span.bit_length()
    padding = 2**num_levels
    positions = np.arange(1, len(hashes.items) + 1, dtype=np.uint64)
    ranks = np.pad(hashes.items >> _PLACE_BITS << _PLACE_BITS | positions, padding)
    # Sparse table: min_ranks[k][i] is the minimum rank among the 2**k tokens starting at i.
    min_ranks = [ranks]
    for level in range(num_levels - 1):
        min_ranks.append(
            np.minimum(min_ranks[-1][: -(2**level)], min_ranks[-1][2**level :])
        )

    # A qualifying subtree extends at least half the span to one side of its root.
    half_level = max(num_levels - 2, 0)
    minima = min_ranks[half_level][
        padding - 2**half_level + 1 : padding + len(positions)
    ]
    unpadded = ranks[padding:-padding]
    centre = np.flatnonzero(
        (minima[: len(unpadded)] == unpadded)
        | (minima[2**half_level - 1 :] == unpadded)
    )
    rank, left, right = unpadded[centre], centre + padding, centre + padding
    for level in reversed(range(num_levels)):
        left -= (min_ranks[level][left - 2**level] > rank) << level
        right += (min_ranks[level][right + 1] > rank) << level

    text_idx = np.searchsorted(hashes.offsets, centre, "right") - 1
    text_start = hashes.offsets[text_idx]
    left = np.maximum.reduce([left - padding, centre - span + 1, text_start])
    right = np.minimum.reduce(
        [right - padding, centre + span - 1, hashes.offsets[text_idx + 1] - 1]
    )
    valid = right - left + 1 >= span
    return text_idx[valid], Windows(
        *((pos - text_start)[valid] for pos in (left, centre, right))
    )
