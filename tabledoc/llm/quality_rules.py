"""Rule-based quality filters for documents that are too short, repetitive, or atypical of their language.

A document's character-class and common-word histograms are compared with its language's profile using the
Jensen-Shannon distance, which ranges from 0 for identical distributions to 1 for disjoint ones.
"""

import unicodedata
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabledoc.llm.frames import (
    count_words,
    count_documents_by_language,
    map_chunks,
    quantile_by,
    select_texts,
)
from tabledoc.llm.ragged import (
    as_lists,
    distinct,
    row_indices,
    concat_ranges,
    duplicate_mask,
    row_sums,
)
from tabledoc.llm.words import (
    HASH_MULTIPLIER,
    Words,
    code_points,
    hash_slices,
    shingles,
    split_terms,
    split_words,
    to_utf8_bytes,
)
from tabledoc.session import run_concurrently

CHARACTER_CLASSES = (
    "lower",
    "upper",
    "caseless",
    "digit",
    "space",
    "stop",
    "punctuation",
    "symbol",
    "other",
)
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5

# Maps a Unicode general category, or its first letter, to a character class.
_CLASS_OF_CATEGORY = {
    "Ll": "lower",
    "Lu": "upper",
    "L": "caseless",
    "M": "caseless",
    "N": "digit",
    "P": "punctuation",
    "S": "symbol",
}
# Higher code points are mostly ideographs, so they all share this code point's class.
_FIRST_RARE_IDEOGRAPH = 0x20000
# Approximate number of characters per independent observation, since digits and uppercase letters occur in runs.
_CHARACTERS_PER_DRAW = 16
_IS_SYMBOL_BYTE = np.array([chr(byte) in SYMBOLS for byte in range(256)])


@dataclass(frozen=True)
class LanguageProfile:
    """Expected distributions over ``CHARACTER_CLASSES`` and over ``common_words`` plus a final bin for other words."""

    class_shares: np.ndarray
    common_words: tuple[str, ...]
    word_shares: np.ndarray


@dataclass(frozen=True)
class QualityLimits:
    """Thresholds a document must meet. A histogram with fewer observations than its ``min_histogram_*`` is skipped."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_class_distance: float = 0.12
    max_word_distance: float = 0.28
    min_histogram_chars: int = 100
    min_histogram_words: int = 30


def fit_profiles(
    documents: DataFrame, num_common_words: int = 30
) -> dict[str, LanguageProfile]:
    """Fit a profile for each ``lang`` with at least one word, using all its documents.

    Class shares are medians across documents, so low-quality outliers don't skew the profile.
    """
    languages = count_documents_by_language(documents)
    class_shares, word_counts = run_concurrently(
        documents.sparkSession,
        lambda: _median_class_shares(documents),
        lambda: _top_words(documents, num_common_words),
    )
    profiles = {}
    for language in filter(word_counts.__contains__, languages):
        counts = word_counts[language]
        total = counts.pop(None)
        shares = np.array([*counts.values(), total - sum(counts.values())]) / total
        profiles[language] = LanguageProfile(
            class_shares[language], tuple(counts), shares
        )
    return profiles


def check_quality(
    documents: DataFrame,
    profiles: Mapping[str, LanguageProfile],
    limits: QualityLimits = QualityLimits(),
) -> DataFrame:
    """Compute quality metrics for each row and check them against ``limits``, without a shuffle.

    The result has ``doc_id``, ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_dup_lines``
    (non-blank lines that duplicate an earlier one), ``n_repeat_words`` (words in five-word windows that occur more
    than once), ``base_failed`` (too short or repetitive), ``kept``, ``class_distance`` and ``word_distance``. The
    distance limits are widened by the expected sampling noise, which is larger for short texts.

    Null or empty texts have no words and fail; long texts are not truncated. A document whose ``lang`` is null or
    has no profile is compared with the nearest profile. A distance is null, and its check is skipped, if the text is
    below that histogram's minimum size or there are no profiles. Null ids and duplicate rows are preserved.
    """
    class_table = _class_table()

    def check_chunk(chunk: pa.RecordBatch) -> dict:
        metrics = _compute_text_metrics(chunk["text"])
        is_repetitive = (
            100 * metrics["n_repeat_words"]
            > limits.max_repeat_percent * metrics["n_words"]
        )
        base_failed = (metrics["n_words"] < limits.min_words) | is_repetitive
        distances, exceeds_limit = _compare_to_profiles(
            chunk, class_table, profiles, limits
        )
        flags = {"base_failed": base_failed, "kept": ~(base_failed | exceeds_limit)}
        class_distance, word_distance = (
            pa.array(values, from_pandas=True) for values in distances
        )
        distance_columns = {
            "class_distance": class_distance,
            "word_distance": word_distance,
        }
        return {"doc_id": chunk["doc_id"], **metrics, **flags, **distance_columns}

    schema = (
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean, class_distance double, word_distance double"
    )
    return map_chunks(
        select_texts(documents, F.col("lang").cast("string")), check_chunk, schema
    )


def jensen_shannon_distance(counts: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Return the base-2 Jensen-Shannon distance between each row of ``counts`` and the distribution ``shares``."""

    def entropy(distribution: np.ndarray) -> np.ndarray:
        return -(
            distribution * np.log2(np.where(distribution > 0, distribution, 1))
        ).sum(-1)

    observed = counts / np.maximum(counts.sum(1, keepdims=True), 1)
    return np.sqrt(
        np.maximum(
            entropy((observed + shares) / 2)
            - (entropy(observed) + entropy(shares)) / 2,
            0,
        )
    )


def _compare_to_profiles(
    chunk: pa.RecordBatch,
    class_table: np.ndarray,
    profiles: Mapping[str, LanguageProfile],
    limits: QualityLimits,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the class and word distances of each text, and whether either exceeds its limit."""
    distances = np.full((2, len(chunk)), np.nan)
    exceeds_limit = np.zeros(len(chunk), bool)
    best_distance = np.full(len(chunk), np.inf)
    min_sample_sizes = np.array(
        [[limits.min_histogram_chars], [limits.min_histogram_words]]
    )
    max_distances = np.array([[limits.max_class_distance], [limits.max_word_distance]])
    languages = chunk["lang"].to_pandas()
    missing_profile = ~languages.isin(list(profiles))
    for language, profile in profiles.items():
        rows = np.flatnonzero((languages == language) | missing_profile)
        if not len(rows):
            continue
        texts = chunk["text"].take(rows)
        histograms = _class_counts(texts, class_table), _common_word_counts(
            texts, profile.common_words
        )
        raw_distances = np.array(
            list(
                map(
                    jensen_shannon_distance,
                    histograms,
                    (profile.class_shares, profile.word_shares),
                )
            )
        )
        sample_sizes = np.array([histogram.sum(1) for histogram in histograms])
        effective_sizes = np.maximum(sample_sizes / [[_CHARACTERS_PER_DRAW], [1]], 1)
        # Expected divergence of a sample of this effective size drawn from the profile itself.
        sampling_noise = np.array(
            [[histogram.shape[1] - 1] for histogram in histograms]
        ) / (8 * np.log(2) * effective_sizes)
        masked_distances = np.where(
            sample_sizes >= min_sample_sizes, raw_distances, np.nan
        )

        is_closer = raw_distances.sum(0) < best_distance[rows]
        best_distance[rows[is_closer]] = raw_distances.sum(0)[is_closer]
        distances[:, rows[is_closer]] = masked_distances[:, is_closer]
        exceeds_limit[rows[is_closer]] = (
            masked_distances**2 > max_distances**2 + sampling_noise
        ).any(0)[is_closer]
    return distances, exceeds_limit


def _compute_text_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    words, (data, offsets) = split_words(texts), to_utf8_bytes(texts)
    whitespace_counts = np.diff(offsets) - row_sums(
        words.ends - words.starts, words.offsets
    )
    return {
        "n_words": words.counts,
        "word_chars": pc.utf8_length(texts).to_numpy() - whitespace_counts,
        "n_symbols": row_sums(_IS_SYMBOL_BYTE.take(data), offsets),
        "n_dup_lines": _count_duplicate_lines(words, offsets),
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_duplicate_lines(words: Words, offsets: np.ndarray) -> np.ndarray:
    newlines = np.flatnonzero(words.data == ord("\n"))
    boundaries = distinct(np.concatenate([offsets, newlines, newlines + 1]))
    has_word = np.diff(np.searchsorted(words.starts, boundaries)) > 0
    starts = boundaries[:-1][has_word]
    ends = boundaries[1:][has_word]
    line_offsets = np.searchsorted(starts, offsets)
    line_hashes = _salt_hashes_by_text(
        hash_slices(words.data, starts, ends), line_offsets
    )
    return row_sums(pd.Index(line_hashes).duplicated(), line_offsets)


def _count_repeated_words(words: Words) -> np.ndarray:
    window_hashes, offsets = shingles(words.hashes(), words.offsets, REPEAT_WINDOW)
    repeat_starts = concat_ranges(words.offsets[:-1], np.diff(offsets))[
        duplicate_mask(_salt_hashes_by_text(window_hashes, offsets))
    ]
    is_repeated = np.zeros(len(words.starts), bool)
    is_repeated[repeat_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return row_sums(is_repeated, words.offsets)


def _salt_hashes_by_text(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Salt each hash with its row index, so duplicates match only within the same text."""
    return hashes + row_indices(offsets).astype(np.uint64) * HASH_MULTIPLIER


def _class_table() -> np.ndarray:
    """Build a lookup table from code point to index in ``CHARACTER_CLASSES``."""

    def classify(character: str) -> str:
        if character.isspace():
            return "space"
        if character in SYMBOLS:
            return "symbol"
        if character in ".,":
            return "stop"
        category = unicodedata.category(character)
        return _CLASS_OF_CATEGORY.get(category) or _CLASS_OF_CATEGORY.get(
            category[0], "other"
        )

    characters = map(chr, range(_FIRST_RARE_IDEOGRAPH + 1))
    return np.array(
        [CHARACTER_CLASSES.index(classify(character)) for character in characters],
        np.uint8,
    )


def _histograms(bins: np.ndarray, offsets: np.ndarray, num_bins: int) -> np.ndarray:
    return np.bincount(
        row_indices(offsets) * num_bins + bins, minlength=(len(offsets) - 1) * num_bins
    ).reshape(-1, num_bins)


def _class_counts(texts: pa.Array, class_table: np.ndarray) -> np.ndarray:
    characters, offsets = code_points(texts)
    return _histograms(
        class_table.take(characters, mode="clip"), offsets, len(CHARACTER_CLASSES)
    )


def _common_word_counts(texts: pa.Array, common_words: tuple[str, ...]) -> np.ndarray:
    terms = split_terms(texts)
    bins = pc.index_in(
        terms.spellings(), pa.array(common_words, pa.binary())
    ).fill_null(len(common_words))
    return _histograms(bins.to_numpy(), terms.offsets, len(common_words) + 1)


def _median_class_shares(documents: DataFrame) -> dict[str, np.ndarray]:
    class_table = _class_table()

    def compute_shares(chunk: pa.RecordBatch) -> dict:
        counts = _class_counts(chunk["text"], class_table)
        offsets = np.arange(len(chunk) + 1) * len(CHARACTER_CLASSES)
        return {
            "lang": chunk["lang"],
            "shares": as_lists(
                (counts / counts.sum(1, keepdims=True)).ravel(), offsets
            ),
        }

    texts = select_texts(documents, F.col("lang").cast("string")).where(
        "lang IS NOT NULL AND text != ''"
    )
    class_shares = map_chunks(
        texts, compute_shares, "lang string, shares array<double>"
    ).select("lang", F.posexplode("shares"))
    medians: dict[str, np.ndarray] = {}
    for language, class_index, median in quantile_by(
        class_shares, ["lang", "pos"], F.col("col"), 0.5
    ).collect():
        # Add an epsilon to every class so the shares can be normalized even if all medians are zero.
        medians.setdefault(language, np.zeros(len(CHARACTER_CLASSES)))[class_index] = (
            median + 1e-9
        )
    return {language: shares / shares.sum() for language, shares in medians.items()}


def _top_words(documents: DataFrame, top_k: int) -> dict[str, dict[str | None, int]]:
    """Return the counts of each language's ``top_k`` most frequent words, with its total word count under None."""
    counts = count_words(documents, split_terms)
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    )
    top_counts = counts.withColumn("place", rank).where(F.col("place") <= top_k)
    totals = counts.groupBy("lang").agg(
        F.sum("count").alias("count"), F.lit(0).alias("place")
    )
    counts_by_language: dict[str, dict[str | None, int]] = {}
    for row in sorted(
        top_counts.unionByName(totals, allowMissingColumns=True).collect(),
        key=lambda row: row.place,
    ):
        counts_by_language.setdefault(row.lang, {})[row.word and row.word.decode()] = (
            row["count"]
        )
    return counts_by_language
