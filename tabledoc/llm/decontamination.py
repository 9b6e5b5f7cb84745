"""Find benchmark items in documents, allowing for some words to be inserted, dropped or changed.

The CGK embedding (Chakraborty, Goldenberg and Koucky, 2016) walks along a sequence, writing down the current word
and then staying or advancing by a coin that depends on the step and the word. Two walks that an edit puts out of
step tend to meet again, so a small edit distance becomes a small Hamming distance. A few sampled steps of a walk
make an LSH key, and walks are repeated until the target recall is reached. Every candidate is then verified by its
exact edit distance.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabledoc.llm.frames import (
    CHUNK_BYTES,
    map_chunks,
    estimate_num_parts,
    row_key,
    filter_by_row_identity,
    select_texts,
    sanitized_text,
)
from tabledoc.llm.ragged import (
    distinct,
    merge_intervals,
    concat_ranges,
    row_sums,
    run_offsets,
)
from tabledoc.llm.words import HASH_MULTIPLIER, Words, split_terms
from tabledoc.sources.scratch import materialize

SAMPLED_STEPS = 3
# Longer items are split into parts for the search: at least one part has no more than the average number of edits.
MAX_WINDOW_WIDTH = 64
# Part lengths are bucketed by powers of this factor, so items with similar part lengths share a window width.
_WIDTH_FACTOR = 1.25
_NUM_TRIALS = 400
_WALK_BATCH_SIZE = 1 << 15
_UNSPACED_CHARACTER = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Bopomofo}\p{Yi}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]\pM*"


@dataclass(frozen=True)
class LeakSearch:
    """Configuration for benchmark leak detection.

    A passage leaks an item if their edit distance is at most ``max_edit_share`` times the item's word count. Words
    are case-insensitive alphanumeric runs; in scripts without spaces, each character is a word. Items with fewer
    than ``min_item_words`` words must match exactly. Items with fewer than that many alphanumeric runs and fewer
    than ``min_item_bytes`` alphanumeric bytes are too short to indicate a leak and are ignored.

    Exact matches are always found, and matches at the edit limit are found with ``target_recall``. Each task holds
    about ``block_bytes`` of benchmark text; a larger benchmark requires one corpus scan per block.
    """

    max_edit_share: float = 0.15
    min_item_words: int = 5
    target_recall: float = 0.95
    block_bytes: int = 8 << 20
    seed: int = 0
    min_item_bytes: int = 20

    def __post_init__(self) -> None:
        if not (
            0 <= self.max_edit_share <= 0.3
            and 0 < self.target_recall < 1
            and self.min_item_words >= 3
        ):
            raise ValueError(
                "needs an edit share of at most 0.3, a recall below 1 and items of at least 3 words"
            )


@dataclass(frozen=True)
class Walks:
    """Independent CGK walks over windows of ``width`` words, with one row per step and one column per walk.

    ``coins`` are the hash multipliers that decide whether a walk advances on a word. ``taps`` are the LSH key
    multipliers, which are zero except at the sampled steps.
    """

    width: int
    coins: np.ndarray
    taps: np.ndarray

    @classmethod
    def random(cls, width: int, num_walks: int, rng: np.random.Generator) -> "Walks":
        # A walk takes two steps per word on average. Sample from disjoint segments, excluding the end of the walk.
        segment_length = max(7 * width // (4 * SAMPLED_STEPS), 1)
        taps = np.zeros((segment_length * SAMPLED_STEPS, num_walks), np.uint64)
        for start in range(0, len(taps), segment_length):
            taps[
                start + rng.integers(segment_length, size=num_walks),
                np.arange(num_walks),
            ] = _random_odd_integers(rng, num_walks)
        return cls(width, _random_odd_integers(rng, taps.shape), taps)

    @classmethod
    def for_recall(
        cls, width: int, num_edits: int, recall: float, rng: np.random.Generator
    ) -> "Walks":
        """Return the fewest walks that reach ``recall`` on random windows and their copies with ``num_edits`` edits."""
        originals = _random_odd_integers(rng, (_NUM_TRIALS, width))
        edited_copies = np.array(
            [_apply_random_edits(window, num_edits, rng) for window in originals]
        )
        starts = np.arange(_NUM_TRIALS) * width
        num_walks = 32
        while True:
            walks = cls.random(width, num_walks, rng)
            keys_match = walks.keys(originals.ravel(), starts) == walks.keys(
                edited_copies.ravel(), starts
            )
            num_required = (
                np.searchsorted(
                    np.logical_or.accumulate(keys_match, axis=1).mean(0), recall
                )
                + 1
            )
            if num_required <= num_walks:
                return cls(
                    width,
                    walks.coins[:, :num_required].copy(),
                    walks.taps[:, :num_required].copy(),
                )
            num_walks *= 2

    def keys(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Compute the LSH key for each window and walk. Walks are clamped to the window's last word."""
        num_walks = self.coins.shape[1]
        keys = np.zeros((len(starts), num_walks), np.uint64)
        word_offsets = np.minimum(np.arange(len(self.coins)), self.width - 1)
        for batch_start in range(
            0, len(starts), batch_size := max(_WALK_BATCH_SIZE // num_walks, 1)
        ):
            windows = words.take(
                starts[batch_start : batch_start + batch_size, None] + word_offsets,
                mode="clip",
            )
            positions = np.tile(
                np.arange(len(windows)) * len(word_offsets), (num_walks, 1)
            )
            for coins, taps in zip(self.coins, self.taps):
                word = windows.take(positions)
                sampled = np.flatnonzero(taps)
                keys[batch_start : batch_start + batch_size, sampled] += (
                    word[sampled] * taps[sampled, None]
                ).T
                positions += (word * coins[:, None]).view(np.int64) < 0
        return keys


class _WindowLshTable:
    """LSH table for benchmark windows of a single width, identified by their start offsets."""

    def __init__(
        self, walks: Walks, edits: int, words: np.ndarray, starts: np.ndarray
    ) -> None:
        keys = walks.keys(words, starts)
        order = np.argsort(keys, axis=None)
        self.walks, self.edits = walks, edits
        self.starts = starts[order // keys.shape[1]]
        self.offsets = run_offsets(keys.flat[order])
        self.keys = pd.Index(keys.flat[order[self.offsets[:-1]]])

    def collisions(
        self, words: np.ndarray, bigram_prefix_counts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of start offsets for windows of ``words`` and of the benchmark that share an LSH key.

        An edit breaks at most two bigrams, so a window with too few benchmark bigrams cannot match and is pruned
        before its keys are computed.
        """
        width = self.walks.width
        counts_at_end = np.pad(
            bigram_prefix_counts, (0, width + self.edits), mode="edge"
        )[width + self.edits :]
        candidate_starts = np.flatnonzero(
            (counts_at_end - bigram_prefix_counts)[: len(words)]
            >= width - 1 - 2 * self.edits
        )
        for batch_start in range(0, len(candidate_starts), _WALK_BATCH_SIZE):
            starts = candidate_starts[batch_start : batch_start + _WALK_BATCH_SIZE]
            keys = self.walks.keys(words, starts)
            buckets = self.keys.get_indexer(keys.ravel())
            hits = np.flatnonzero(buckets >= 0)
            begin = self.offsets[buckets[hits]]
            end = self.offsets[buckets[hits] + 1]
            yield np.repeat(starts[hits // keys.shape[1]], end - begin), self.starts[
                concat_ranges(begin, end - begin)
            ]


class BenchmarkIndex:
    """One block of benchmark items, ready to be looked for in texts."""

    def __init__(self, items: pa.Array, config: LeakSearch) -> None:
        terms = _split(items)
        alnum_runs = split_terms(items)
        self.words = terms.hashes()
        self.offsets = terms.offsets
        self.max_edits = np.floor(terms.counts * config.max_edit_share + 1e-9).astype(
            int
        )
        self.max_edits[terms.counts < config.min_item_words] = 0
        self.pairs = pd.Index(distinct(_hash_bigrams(self.words)))
        starts_by_width = defaultdict(list)
        edits_by_width = defaultdict(int)
        item_bytes = row_sums(alnum_runs.ends - alnum_runs.starts, alnum_runs.offsets)
        is_long_enough = (alnum_runs.counts >= config.min_item_words) | (
            item_bytes >= max(config.min_item_bytes, 1)
        )
        for item_idx in np.flatnonzero(is_long_enough):
            length = self.offsets[item_idx + 1] - self.offsets[item_idx]
            num_parts = math.ceil(length / MAX_WINDOW_WIDTH)
            width = min(
                math.ceil(
                    _WIDTH_FACTOR
                    ** math.floor(math.log(length // num_parts, _WIDTH_FACTOR))
                ),
                length,
            )
            starts_by_width[width].extend(
                self.offsets[item_idx] + length // num_parts * np.arange(num_parts)
            )
            edits_by_width[width] = max(
                edits_by_width[width], self.max_edits[item_idx] // num_parts
            )
        rng = np.random.default_rng(config.seed)
        self.tables = []
        for width in sorted(starts_by_width):
            walks = Walks.for_recall(
                width, edits_by_width[width], config.target_recall, rng
            )
            self.tables.append(
                _WindowLshTable(
                    walks,
                    edits_by_width[width],
                    self.words,
                    np.array(starts_by_width[width]),
                )
            )

    def leaks(self, texts: pa.Array) -> np.ndarray:
        """Return one row per matching text and item: their indices, and the best match's edit distance and span."""
        terms = _split(texts)
        words = terms.hashes()
        leaks = []
        for (text_idx, item_idx), starts in self._candidates(
            words, terms.offsets
        ).items():
            text_words = words[terms.offsets[text_idx] : terms.offsets[text_idx + 1]]
            item_words, max_edits = (
                self.words[self.offsets[item_idx] : self.offsets[item_idx + 1]],
                self.max_edits[item_idx],
            )
            # Shifted windows can still collide, so a candidate position is only accurate to within one window.
            padding = min(len(item_words), MAX_WINDOW_WIDTH) + max_edits
            regions = merge_intervals(
                np.maximum(starts - padding, 0), starts + len(item_words) + padding
            )
            matches = [
                _find_closest_match(item_words, text_words, start, end, max_edits)
                for start, end in zip(*regions)
            ]
            if best_match := min(filter(None, matches), default=None):
                leaks.append((text_idx, item_idx, *best_match))
        return np.array(leaks, np.int64).reshape(-1, 5)

    def _candidates(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> dict[tuple[int, int], np.ndarray]:
        """Map each colliding (text, item) pair to the word offsets in the text where the item may start."""
        bigram_prefix_counts = np.r_[
            0, np.cumsum(self.pairs.get_indexer(_hash_bigrams(words)) >= 0)
        ]
        batches = [pd.DataFrame(columns=["text", "item", "start"], dtype=int)]
        for table in self.tables:
            for text_positions, item_positions in table.collisions(
                words, bigram_prefix_counts
            ):
                text_idx = np.searchsorted(offsets, text_positions, "right") - 1
                item_idx = np.searchsorted(self.offsets, item_positions, "right") - 1
                start = (text_positions - offsets[text_idx]) - (
                    item_positions - self.offsets[item_idx]
                )
                batches.append(
                    pd.DataFrame(
                        {"text": text_idx, "item": item_idx, "start": start}
                    ).drop_duplicates()
                )
        candidates = pd.concat(batches)
        starts = candidates["start"].to_numpy()
        return {
            pair: starts[indices]
            for pair, indices in candidates.groupby(["text", "item"]).indices.items()
        }


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, config: LeakSearch = LeakSearch()
) -> DataFrame:
    """Return one row for each document and each ``benchmark`` item (``item_id``, ``text``) that it contains.

    The columns are ``doc_id``, ``row_key``, ``item_id``, and the ``edits``, ``first_word`` and exclusive
    ``end_word`` of the closest passage, with ties broken by earliest position. Documents are never split or
    shuffled. Null and empty texts on either side never match, and null IDs are preserved. Duplicate documents
    produce duplicate rows, while benchmark items are deduplicated.
    """
    items = benchmark.select(F.col("item_id").cast("long"), sanitized_text()).distinct()
    texts = select_texts(documents, row_key())
    num_blocks = estimate_num_parts(items, config.block_bytes)
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
    block_leaks = [
        materialize(
            _search_benchmark_block(texts, items.where(block_id == block), config)
        )
        for block in range(num_blocks)
    ]
    return reduce(DataFrame.union, block_leaks)


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, config: LeakSearch = LeakSearch()
) -> DataFrame:
    """Drop the documents flagged by ``find_leaks``, preserving all columns."""
    return filter_by_row_identity(
        documents, find_leaks(documents, benchmark, config), "left_anti"
    )


def _search_benchmark_block(
    texts: DataFrame, items: DataFrame, config: LeakSearch
) -> DataFrame:
    item_ids, item_texts = (column.combine_chunks() for column in items.toArrow())
    index = BenchmarkIndex(item_texts, config)

    def search_chunk(chunk: pa.RecordBatch) -> dict:
        text_idx, item_idx, edits, first_word, end_word = index.leaks(
            chunk["text"]
        ).T.copy()
        id_columns = {
            name: chunk[name].take(text_idx) for name in ("doc_id", "row_key")
        }
        match_columns = {"edits": edits, "first_word": first_word, "end_word": end_word}
        return {**id_columns, "item_id": item_ids.take(item_idx), **match_columns}

    schema = "doc_id long, row_key long, item_id long, edits int, first_word long, end_word long"
    return map_chunks(texts, search_chunk, schema, 4 * CHUNK_BYTES)


def _split(texts: pa.Array) -> Words:
    """Tokenize with ``split_terms``, splitting unspaced scripts by character so a clause isn't a single token."""
    return split_terms(pc.replace_substring_regex(texts, _UNSPACED_CHARACTER, r" \0 "))


def _find_closest_match(
    item: np.ndarray, words: np.ndarray, start: int, end: int, max_edits: int
) -> tuple | None:
    """Return (edits, start, end) for the item's closest match in a region, or None if it exceeds ``max_edits``."""
    region = words[start:end]
    region_vocabulary = set(region.tolist())
    if sum(word not in region_vocabulary for word in item.tolist()) > max_edits:
        return None
    distances = _edit_distances_by_end(item, region)
    edits, end = distances.min(), distances.argmin()
    if edits > max_edits:
        return None
    return (
        edits,
        start + end - _edit_distances_by_end(item[::-1], region[:end][::-1]).argmin(),
        start + end,
    )


def _edit_distances_by_end(item: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return the minimum edit distance between the item and any passage ending at each position in ``words``."""
    positions = np.arange(len(words) + 1)
    distances = np.zeros_like(positions)
    for mismatches in item[:, None] != words:
        without_insertion = distances + 1
        np.minimum(
            without_insertion[1:],
            distances[:-1] + mismatches,
            out=without_insertion[1:],
        )
        distances = np.minimum.accumulate(without_insertion - positions) + positions
    return distances


def _hash_bigrams(words: np.ndarray) -> np.ndarray:
    return words[:-1] * HASH_MULTIPLIER + words[1:]


def _random_odd_integers(
    rng: np.random.Generator, shape: int | tuple[int, ...]
) -> np.ndarray:
    return rng.integers(2**64, size=shape, dtype=np.uint64) | np.uint64(1)


def _apply_random_edits(
    window: np.ndarray, edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Return a copy of the window with random substitutions, insertions and deletions, keeping the same width."""
    words = window.tolist()
    new_words = _random_odd_integers(rng, 2 * edits).tolist()
    for position in sorted(rng.choice(len(window), edits, replace=False), reverse=True):
        words[position : position + 1] = (
            [],
            [new_words.pop()],
            [new_words[-1], words[position]],
        )[rng.integers(3)]
    return np.array([*words, *new_words][: len(window)], np.uint64)
