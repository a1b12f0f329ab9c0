"""Signature trees over a bounded number of sets, with dual-tree traversal inside a single task.

Each leaf encodes one set as a bitmap, with a bit for every token that occurs in at least two of the task's sets.
Each internal node stores the bitwise OR of its children's bitmaps and their minimum and maximum set sizes. The
intersection of two nodes' bitmaps is an upper bound on the overlap of any pair of sets below them, and the bound
is exact for leaves.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np

_FAN_OUT = 4
_WORDS_PER_BATCH = 1 << 20


class _Level(NamedTuple):
    bitmaps: np.ndarray
    least: np.ndarray
    most: np.ndarray


def meets_jaccard_threshold(overlap, left_size, right_size, threshold: Fraction):
    """Check whether Jaccard similarity meets `threshold`, using integer arithmetic. Accepts arrays or columns."""
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= (left_size + right_size) * threshold.numerator
    )


def find_similar_pairs(
    tokens: np.ndarray, sizes: np.ndarray, first_tree_size: int, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Find similar pairs between the first `first_tree_size` sets and the rest, or self-join if none remain.

    `tokens` is the concatenation of all sets. Adjacent sets become siblings, so the input should be sorted by size.
    """
    leaves = _Level(_build_bitmaps(tokens, sizes), sizes, sizes)
    right_offset = first_tree_size % len(sizes)
    levels = [
        (
            _Level(*(field[:first_tree_size] for field in leaves)),
            _Level(*(field[right_offset:] for field in leaves)),
        )
    ]
    while any(len(side.least) > 1 for side in levels[-1]):
        levels.append(tuple(map(_build_parent_level, levels[-1])))

    left = right = np.zeros(1, np.int64)
    left_child, right_child = np.divmod(np.arange(_FAN_OUT**2), _FAN_OUT)
    for left_level, right_level in reversed(levels):
        left = (left[:, None] * _FAN_OUT + left_child).ravel()
        right = (right[:, None] * _FAN_OUT + right_child).ravel()
        is_valid = (
            (left < len(left_level.least))
            & (right < len(right_level.least))
            & (left <= right + right_offset)
        )
        left, right = left[is_valid], right[is_valid]
        max_overlap = np.minimum(
            _shared_bits(left_level, right_level, left, right),
            np.minimum(left_level.most[left], right_level.most[right]),
        )
        is_candidate = meets_jaccard_threshold(
            max_overlap, left_level.least[left], right_level.least[right], threshold
        )
        left = left[is_candidate]
        right = right[is_candidate]
    is_distinct = left != right + right_offset
    return left[is_distinct], right[is_distinct] + right_offset


def _build_bitmaps(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    _, token_ids, counts = np.unique(tokens, return_inverse=True, return_counts=True)
    is_shared = counts > 1
    token_mask = is_shared[token_ids]
    bits = (np.cumsum(is_shared) - 1)[token_ids[token_mask]]
    set_indices = np.repeat(np.arange(len(sizes)), sizes)[token_mask]
    bitmaps = np.zeros((len(sizes), is_shared.sum() // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitmaps,
        (set_indices, bits // 64),
        np.uint64(1) << (bits % 64).astype(np.uint64),
    )
    return bitmaps


def _build_parent_level(level: _Level) -> _Level:
    starts = np.arange(0, len(level.least), _FAN_OUT)
    return _Level(
        np.bitwise_or.reduceat(level.bitmaps, starts),
        np.minimum.reduceat(level.least, starts),
        np.maximum.reduceat(level.most, starts),
    )


def _shared_bits(
    one: _Level, other: _Level, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    counts = np.empty(len(left), np.int64)
    batch_size = _WORDS_PER_BATCH // one.bitmaps.shape[1] + 1
    for start in range(0, len(left), batch_size):
        batch = slice(start, start + batch_size)
        counts[batch] = np.bitwise_count(
            one.bitmaps[left[batch]] & other.bitmaps[right[batch]]
        ).sum(axis=1)
    return counts
