"""Compact windows: represent a text's passages that share a min-hash as one interval (Peng, Wang and Deng, 2023).

In the Cartesian tree of a text's hashes, each node is the minimum of the range that its subtree spans. Every passage
that lies in that range and contains the node has the node's hash as its min-hash. A text of n hashes has only about
2n/w nodes whose range fits a passage of w hashes, and they cover all such passages exactly once.
"""

from typing import NamedTuple

import numpy as np

from tabledoc.llm.ragged import distinct, concat_ranges
from tabledoc.llm.words import HASH_MULTIPLIER, mix64

# Break ties by position times this odd constant, so that a run of equal hashes produces a balanced tree.
_TIE_BREAKER = np.uint32(0x9E3779B1)
_TIE_INVERSE = np.uint32(pow(int(_TIE_BREAKER), -1, 1 << 32))


class Windows(NamedTuple):
    """Compact windows stored as parallel arrays.

    Passages that start between ``first`` and ``last`` (inclusive) share the signature ``key`` and have their
    minimum hash at position ``anchor``.
    """

    key: np.ndarray
    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray


def compact_windows(
    tokens: np.ndarray, offsets: np.ndarray, width: int, hash_index: int
) -> Windows:
    """Return the compact windows, sorted by position, for passages of ``width`` tokens in a ragged array of texts.

    ``hash_index`` selects the hash function. The Cartesian trees of all texts are built together, top-down, one
    level at a time and only as deep as needed.
    """
    hashes = mix64(tokens + np.uint64((hash_index + 1) * int(HASH_MULTIPLIER) % 2**64))
    priorities = np.append(hashes, np.uint64(0)).astype("<u8", copy=False)
    priorities.view("<u4")[:-2:2] = (
        concat_ranges(0, np.diff(offsets)).astype(np.uint32) * _TIE_BREAKER
    )
    text_start = offsets[:-1]
    start = offsets[:-1]
    end = offsets[1:]
    levels = [np.empty((3, 0), np.int64)]
    while (fits_passage := end - start >= width).any():
        text_start = text_start[fits_passage]
        start = start[fits_passage]
        end = end[fits_passage]
        min_priorities = np.minimum.reduceat(
            priorities[: end[-1] + 1], _interleave(start, end)
        )[::2]
        node = text_start + min_priorities.astype(np.uint32) * _TIE_INVERSE
        levels.append(
            np.array(
                [
                    np.maximum(start, node - width + 1),
                    np.minimum(node, end - width),
                    node,
                ]
            )
        )
        text_start = np.repeat(text_start, 2)
        start = _interleave(start, node + 1)
        end = _interleave(node, end)
    windows = np.concatenate(levels, axis=1)
    first, last, anchor = windows[:, np.argsort(windows[0], kind="stable")]
    return Windows(hashes[anchor], first, last, anchor)


def join_intervals(windows_by_hash: list[Windows]) -> Windows:
    """Intersect the windows of several hash functions, so that the passages in each result share all min-hashes."""
    first = distinct(np.concatenate([windows.first for windows in windows_by_hash]))
    overlap_indices = [
        np.searchsorted(windows.first, first, "right") - 1
        for windows in windows_by_hash
    ]
    key = np.sum(
        [
            windows.key[indices]
            for windows, indices in zip(windows_by_hash, overlap_indices)
        ],
        axis=0,
    )
    last = np.min(
        [
            windows.last[indices]
            for windows, indices in zip(windows_by_hash, overlap_indices)
        ],
        axis=0,
    )
    return Windows(key, first, last, windows_by_hash[0].anchor[overlap_indices[0]])


def _interleave(even: np.ndarray, odd: np.ndarray) -> np.ndarray:
    return np.column_stack([even, odd]).ravel()
