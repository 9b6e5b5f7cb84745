"""Shingle sets for all passages in a chunk of texts, used in a set similarity join with prefix filtering.

If two sets are similar, their rarest shared shingle appears in a short prefix of each when sorted by ascending
frequency (Xiao et al., 2008).
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view

from tabledoc.llm.ragged import merge_intervals, offsets_of, row_indices, concat_ranges
from tabledoc.llm.words import mix64

_BATCH_SIZE = 8_192


class Prefixes(NamedTuple):
    """Prefix index entries, where ``key`` may be the rarest shingle a passage of text ``row`` shares with a match.

    ``size`` is the minimum number of distinct shingles in those passages, and ``room`` is the maximum in a match.
    Texts with the same ``fingerprint`` for a key match the same passages on that key, with the same shared shingles.
    """

    row: np.ndarray
    key: np.ndarray
    size: np.ndarray
    room: np.ndarray
    fingerprint: np.ndarray


class PassageSets:
    """Token sets for every sliding window of ``width`` tokens in a ragged array of texts, indexed by start position."""

    def __init__(
        self, tokens: np.ndarray, offsets: np.ndarray, width: int, min_percent: int
    ):
        self.tokens = tokens
        self.offsets = offsets
        self.width = width
        self.percent = min_percent
        self.row = row_indices(offsets)
        positions = np.arange(len(tokens))
        # Each text's distinct tokens get a contiguous range of codes, disjoint from those of other texts.
        self._code, self._coded = pd.factorize(
            tokens + mix64(self.row.astype(np.uint64))
        )
        order = np.argsort(self._code, kind="stable")
        self._previous = np.full(len(tokens), -1)
        duplicates = np.flatnonzero(np.diff(self._code[order]) == 0)
        self._previous[order[duplicates + 1]] = order[duplicates]
        self._counts_from = np.maximum(self._previous, positions - width) + 1
        self._whole = positions + width <= offsets[1:][self.row]
        self.sizes = self._totals(np.ones_like(positions))

    def mostly(self, token_mask: np.ndarray) -> np.ndarray:
        """Return the starts of passages that could meet the threshold using only tokens selected by ``token_mask``."""
        max_overlap = self._totals(token_mask.astype(np.int64))
        return np.flatnonzero(
            self._whole
            & (max_overlap > 0)
            & (100 * max_overlap >= self.percent * self.sizes)
        )

    def prefixes(
        self,
        starts: np.ndarray,
        frequencies: np.ndarray,
        bounds: np.ndarray | None = None,
    ) -> Prefixes:
        """Build prefix index entries for the passages at ``starts``.

        ``frequencies`` gives each token's corpus frequency, or 0 if it cannot occur in a match.

        ``bounds`` optionally gives two positions per passage. Only matches that share a token at or after the first
        position, and a token at or before the second, are then considered.
        """
        is_shared = frequencies > 0
        positions = np.flatnonzero(is_shared & (self._previous < 0))
        positions = positions[
            np.lexsort(
                (self.tokens[positions], frequencies[positions], self.row[positions])
            )
        ]
        token_ranks = np.full(len(self._coded), len(positions), np.int32)
        token_ranks[self._code[positions]] = np.arange(len(positions))
        token_ranks = token_ranks[self._code]
        max_overlap = self._totals(is_shared.astype(np.int64))
        distinct_starts, fingerprints = self._different(starts, is_shared)
        starts = distinct_starts if bounds is None else starts

        min_size = np.full(len(positions), self.width)
        max_size = np.zeros(len(positions), np.int64)
        key_fingerprints = np.zeros(len(positions), np.uint64)
        for i in range(0, len(starts), _BATCH_SIZE):
            batch = starts[i : i + _BATCH_SIZE]
            ranks = self._passages(token_ranks, batch)
            is_first = self._passages(self._previous, batch) < batch[:, None]
            sorted_ranks = np.sort(np.where(is_first, ranks, len(positions)))
            prefix_lengths = (
                max_overlap[batch]
                + 1
                - np.maximum(-(-self.percent * self.sizes[batch] // 100), 1)
            )
            if bounds is not None:
                (low, high), window = bounds[:, i : i + _BATCH_SIZE, None] - batch[
                    :, None
                ], np.arange(self.width)
                for in_bounds in (window >= low, window <= high):
                    max_rank = np.where(
                        in_bounds & (ranks < len(positions)), ranks, -1
                    ).max(1, keepdims=True)
                    prefix_lengths = np.minimum(
                        prefix_lengths, (sorted_ranks <= max_rank).sum(1)
                    )
            passage_idx = row_indices(offsets_of(prefix_lengths))
            prefix_idx = concat_ranges(0, prefix_lengths)
            entry = sorted_ranks[passage_idx, prefix_idx]
            start = batch[passage_idx]
            max_size_sum = (
                (max_overlap[start] - prefix_idx)
                * (100 + self.percent)
                // max(self.percent, 1)
            )
            np.minimum.at(min_size, entry, self.sizes[start])
            np.maximum.at(max_size, entry, max_size_sum - self.sizes[start])
            np.add.at(key_fingerprints, entry, fingerprints[start])
        fields = (
            self.row[positions],
            self.tokens[positions].view(np.int64),
            min_size,
            max_size,
            key_fingerprints.view(np.int64),
        )
        return Prefixes(*(field[max_size > 0] for field in fields))

    def matches(
        self, starts: np.ndarray, other: "PassageSets"
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compare the passages at ``starts`` with all passages in the corresponding row of ``other``.

        Returns merged, half-open position intervals spanning the first to the last shared token of each match.
        """
        code_map = pd.Index(self._coded).get_indexer(other._coded)[other._code]
        in_other = np.zeros(len(self._coded), bool)
        in_other[code_map[code_map >= 0]] = True
        starts = np.intersect1d(
            starts, self.mostly(in_other[self._code]), assume_unique=True
        )
        other_starts, _ = other._different(other.mostly(code_map >= 0), code_map >= 0)
        splits = np.searchsorted(starts, self.offsets)
        other_splits = np.searchsorted(other_starts, other.offsets)
        first_code = offsets_of(self._previous < 0)[self.offsets]
        # Column 0 is reserved for tokens that occur only in the other text.
        cols = self._code + 1 - first_code[self.row]
        other_cols = np.maximum(code_map + 1 - first_code[other.row], 0)

        intervals = [np.empty((2, 0), np.int64)]
        window = np.arange(self.width)
        for row in np.flatnonzero(np.diff(splits) * np.diff(other_splits)).tolist():
            left = starts[splits[row] : splits[row + 1]]
            right = other_starts[other_splits[row] : other_splits[row + 1]]
            left_cols = cols[left[:, None] + window]
            n_cols = first_code[row + 1] - first_code[row] + 1
            right_matrix = _incidence_matrix(
                other_cols[right[:, None] + window], n_cols
            )
            size_sum = self.sizes[left, None] + other.sizes[right]
            i, j = np.nonzero(
                (100 + self.percent)
                * (_incidence_matrix(left_cols, n_cols) @ right_matrix.T)
                >= self.percent * size_sum
            )
            if len(i):
                is_shared = right_matrix[j[:, None], left_cols[i]] > 0
                match_starts = is_shared.argmax(1)
                match_ends = self.width - is_shared[:, ::-1].argmax(1)
                intervals.append(
                    merge_intervals(left[i] + match_starts, left[i] + match_ends)
                )
        return tuple(np.concatenate(intervals, axis=1))

    def _totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over the distinct tokens of each passage."""
        deltas = np.zeros(len(values) + 1, values.dtype)
        np.add.at(deltas, self._counts_from, values)
        deltas[1:] -= values
        return deltas[:-1].cumsum()

    def _different(
        self, starts: np.ndarray, is_shared: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate each text's passages by a fingerprint of their set size and shared tokens.

        Returns the deduplicated start positions and the fingerprints of all passages.
        """
        fingerprints = mix64(
            self._totals(self.tokens * is_shared) + self.sizes.astype(np.uint64)
        )
        return (
            starts[
                ~pd.Index(
                    fingerprints[starts] + self.row[starts].astype(np.uint64)
                ).duplicated()
            ],
            fingerprints,
        )

    def _passages(self, values: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return sliding_window_view(values, self.width)[starts]


def _incidence_matrix(col_indices: np.ndarray, n_cols: int) -> np.ndarray:
    """Build a binary matrix with ones at each row's ``col_indices``."""
    matrix = np.zeros((len(col_indices), n_cols), np.float32)
    matrix[np.arange(len(col_indices))[:, None], col_indices] = 1
    return matrix
