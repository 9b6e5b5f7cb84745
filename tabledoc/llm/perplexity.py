"""Score quality by perplexity under an interpolated modified Kneser-Ney model (Chen and Goodman, 1999).

The model is byte-level, with all digits normalized to zero, so it needs no tokenizer and works for any script.
A few bytes of context are too short to detect a repeated word, so the separator between two identical words is
encoded as a special symbol, whose frequency the model learns.

The model is a distributed Spark table of n-gram counts. For scoring, documents are hash-partitioned into blocks;
each block's distinct n-grams are joined to the table, and the matching counts are cogrouped with that block. This
limits join skew: even the most frequent n-gram appears in the join only once per block.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabledoc.llm.frames import (
    arrow_schema,
    iter_chunks,
    limit_arrow_batch_size,
    estimate_num_parts,
    quantile_by,
    release_shuffles,
    row_identity,
    row_key,
    sanitized_text,
    working_tables,
)
from tabledoc.llm.ragged import distinct, offsets_of, row_sums
from tabledoc.llm.words import Words, hash_slices, split_words, to_utf8_bytes
from tabledoc.operators.copies import deduplicate_by_id
from tabledoc.operators.joins import lookup_join
from tabledoc.operators.sizing import repartition_if_small
from tabledoc.sources.scratch import materialize

# Target amount of text that one task scores at a time.
BLOCK_BYTES = 16 << 20
MOST_BROADCAST_IDS = 2_000_000

# Sentinel bytes that never occur in UTF-8: repeated-word separator, start of text and end of text.
AGAIN, START, END = 0xFD, 0xFE, 0xFF
_SYMBOL_OF_BYTE = np.frombuffer(
    bytes(range(256)).translate(bytes.maketrans(b"123456789", b"0" * 9)), np.uint8
)
# Discounts for counts of 1, 2 and 3+, used when there is too little training data to estimate them.
_FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]


@dataclass(frozen=True)
class NgramModel:
    """An n-gram language model whose ``counts`` table has one row per n-gram of any length up to ``order``.

    ``gram`` holds the n-gram's bytes after a leading 1 bit, and ``discounted`` is its count minus the discount.
    ``total`` and ``freed`` are the summed counts and discounts of the n-grams that have it as their context.
    """

    order: int
    counts: DataFrame


@dataclass(frozen=True)
class PerplexityLimit:
    """Per-language perplexity threshold: ``tolerance`` times the perplexity at the language's ``quantile``.

    A tolerance of 1 drops a fixed fraction of every language; the default rejects only outliers, leaving a clean
    corpus intact. A text's total surprisal may exceed the threshold by ``spare_bits``. The default margin covers
    clean texts of one or two words, mainly their abrupt ending; a much larger one would admit short low-quality texts.
    """

    quantile: float = 0.5
    tolerance: float = 2.0
    spare_bits: float = 26.0


def select_trusted_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the documents whose ``quality`` in ``labels`` is 1."""
    ids = labels.where(F.col("quality").cast("int") == 1).select("doc_id")
    return documents.join(
        F.broadcast(ids) if ids.count() <= MOST_BROADCAST_IDS else ids,
        "doc_id",
        "left_semi",
    )


def train_ngram_model(trusted_documents: DataFrame, order: int = 5) -> NgramModel:
    """Train a model on the n-gram counts of all trusted texts. Empty input gives a uniform distribution over bytes."""
    if not 2 <= order <= 7:
        raise ValueError(
            "the order must be from 2 to 7, so that an n-gram fits in one number"
        )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            chunk_counts = [
                pd.Series(_extract_ngrams(chunk["text"], order)[0]).value_counts(
                    sort=False
                )
                for chunk in iter_chunks(batch)
            ]
            batch_counts = pd.concat(chunk_counts).groupby(level=0, sort=False).sum()
            yield pa.record_batch(
                {
                    "gram": batch_counts.index.to_numpy(),
                    "count": batch_counts.to_numpy(),
                }
            )

    limit_arrow_batch_size(trusted_documents.sparkSession)
    partial_counts = repartition_if_small(
        trusted_documents.select(sanitized_text())
    ).mapInArrow(count_ngrams, "gram long, count long")
    highest_order = materialize(
        partial_counts.groupBy("gram").agg(
            F.sum("count").alias("count"), F.lit(order).alias("length")
        )
    )
    # Lower-order n-grams use continuation counts (distinct preceding symbols) instead of occurrence counts.
    lengths = F.explode(F.sequence(F.lit(1), F.lit(order - 1))).alias("length")
    continuations = (
        highest_order.select("gram", lengths)
        .select(_ngram_suffix_column("length + 1"), "length")
        .distinct()
    )
    ngrams = materialize(
        highest_order.unionByName(
            continuations.groupBy(_ngram_suffix_column("length"), "length").count()
        )
    )

    discount = F.lit(_estimate_discounts(ngrams, order))[F.col("length") - 1][
        F.least("count", F.lit(3)).cast("int") - 1
    ]
    ngram_rows = ngrams.select("gram", (F.col("count") - discount).alias("discounted"))
    context_rows = ngrams.select(
        F.shiftright("gram", 8), F.col("count").cast("double"), discount
    )
    combined = ngram_rows.unionByName(
        context_rows.toDF("gram", "total", "freed"), allowMissingColumns=True
    ).fillna(0)
    aggregations = [
        F.sum(name).cast("float").alias(name)
        for name in ("discounted", "total", "freed")
    ]
    return NgramModel(order, materialize(combined.groupBy("gram").agg(*aggregations)))


def score_perplexity(
    documents: DataFrame, model: NgramModel, num_passes: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``row_key``, ``lang``, ``n_symbols`` and the per-symbol ``perplexity`` of each full text.

    The end-of-text marker counts as a symbol. Null or empty texts get a null perplexity; null ids and duplicate rows
    are preserved. Duplicates are scored only once, so they can't produce an oversized block. Blocks are scored in
    up to ``num_passes`` passes, each of which releases its shuffle files before the next.
    """
    spark = documents.sparkSession
    lang = F.col("lang").cast("string")
    texts = documents.select("doc_id", row_key(), lang, sanitized_text()).select(
        row_identity(), "lang", "text"
    )
    num_blocks = estimate_num_parts(texts, BLOCK_BYTES)
    partitioned = deduplicate_by_id(texts.drop("lang"), "key").withColumn(
        "block", F.pmod("key.row_key", F.lit(num_blocks)).cast("int")
    )
    with working_tables(spark) as store:
        pass_scores = []
        for pass_index in range(min(num_passes, num_blocks)):
            pass_scores.append(
                store(
                    _score_blocks(
                        partitioned.where(F.col("block") % num_passes == pass_index),
                        model,
                    )
                )
            )
            release_shuffles(spark)
        rows = store(
            texts.select("key", "lang", F.monotonically_increasing_id().alias("row"))
        )
        scores = lookup_join(
            rows, reduce(DataFrame.union, pass_scores), ["key"], spread_by="row"
        )
        return materialize(scores.select("key.*", "lang", "n_symbols", "perplexity"))


def apply_perplexity_thresholds(
    scores: DataFrame, limit: PerplexityLimit = PerplexityLimit()
) -> DataFrame:
    """Add each language's ``threshold``, computed from all its documents, and a ``kept`` flag for each document.

    A null language forms its own group. Documents with a null perplexity (no text) are rejected.
    """
    scores = scores.withColumn("language", F.struct("lang"))
    bits_per_symbol = F.log2("perplexity")
    quantiles = quantile_by(scores, ["language"], bits_per_symbol, limit.quantile)
    thresholds = materialize(
        quantiles.select(
            "language", (limit.tolerance * F.pow(2.0, "quantile")).alias("threshold")
        )
    )
    within_limit = (bits_per_symbol - F.log2("threshold")) * F.col(
        "n_symbols"
    ) <= limit.spare_bits
    joined = lookup_join(
        scores, thresholds, ["language"], spread_by="row_key", how="left"
    )
    return joined.withColumn("kept", within_limit.eqNullSafe(True)).drop("language")


def _score_blocks(texts: DataFrame, model: NgramModel) -> DataFrame:
    schema = (
        "key struct<doc_id: long, row_key: long>, n_symbols long, perplexity double"
    )
    order = model.order
    output_schema = arrow_schema(schema)

    def extract_lookup_keys(key: tuple, block: pa.Table) -> pa.Table:
        suffixes = np.concatenate(
            [pd.unique(ngrams) for ngrams, _ in _iter_block_ngrams(block, order)]
        )
        lookup_keys = []
        for length in range(order, 0, -1):
            suffixes = distinct(_ngram_suffix(suffixes, length))
            lookup_keys += suffixes, distinct(suffixes >> 8)
        ngrams = distinct(np.concatenate(lookup_keys))
        return pa.table(
            {"asking_block": pa.repeat(key[0], len(ngrams)), "gram": ngrams}
        )

    def score_block(block: pa.Table, found: pa.Table) -> pa.Table:
        counts = _NgramCounts(found)
        surprisals, symbol_counts = [], []
        for ngrams, offsets in _iter_block_ngrams(block, order):
            codes, unique_ngrams = pd.factorize(ngrams)
            surprisals.append(
                row_sums(
                    -np.log2(counts.probabilities(unique_ngrams, order))[codes], offsets
                )
            )
            symbol_counts.append(np.diff(offsets))
        n_symbols = np.concatenate(symbol_counts)
        perplexity = pa.array(
            np.exp2(np.concatenate(surprisals) / n_symbols), mask=n_symbols == 1
        )
        return pa.table(
            {"key": block["key"], "n_symbols": n_symbols, "perplexity": perplexity},
            output_schema,
        )

    blocks = texts.groupBy("block")
    matched_counts = blocks.applyInArrow(
        extract_lookup_keys, "asking_block int, gram long"
    ).join(model.counts, "gram")
    return blocks.cogroup(matched_counts.groupBy("asking_block")).applyInArrow(
        score_block, schema
    )


class _NgramCounts:
    """Lookup table of the model rows needed by one block. All counts default to zero for a missing n-gram."""

    def __init__(self, found: pa.Table) -> None:
        self.grams = pd.Index(found["gram"].to_numpy())
        self.discounted, self.total, self.freed = (
            np.r_[found[name], 0.0] for name in ("discounted", "total", "freed")
        )

    def probabilities(self, ngrams: np.ndarray, order: int) -> np.ndarray:
        """Return the probability of each n-gram's last symbol, interpolating up from the uniform distribution."""
        probability = np.full(len(ngrams), 1 / 256)
        for length in range(1, order + 1):
            suffixes = _ngram_suffix(ngrams, length)
            ngram_idx = self.grams.get_indexer(suffixes)
            context_idx = self.grams.get_indexer(suffixes >> 8)
            numerator = (
                self.discounted[ngram_idx] + self.freed[context_idx] * probability
            )
            total = self.total[context_idx]
            np.divide(numerator, total, out=probability, where=total > 0)
        return probability


def _iter_block_ngrams(
    block: pa.Table, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return (
        _extract_ngrams(chunk["text"], order)
        for batch in block.to_batches()
        for chunk in iter_chunks(batch)
    )


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each symbol of each text, as a ragged array."""
    data, offsets = to_utf8_bytes(texts)
    symbols = _SYMBOL_OF_BYTE.take(data)
    symbols[_repeated_word_starts(split_words(texts)) - 1] = AGAIN
    pad_positions = np.column_stack(
        [*[offsets[:-1]] * (order - 1), offsets[1:]]
    ).ravel()
    symbols = np.insert(
        symbols, pad_positions, np.tile([START] * (order - 1) + [END], len(texts))
    )
    eight_byte_windows = np.ndarray(
        len(symbols), ">i8", np.r_[np.zeros(7, np.uint8), symbols], strides=(1,)
    )
    return _ngram_suffix(eight_byte_windows, order)[symbols != START], offsets_of(
        np.diff(offsets) + 1
    )


def _repeated_word_starts(words: Words) -> np.ndarray:
    """Return the byte offset of each word that repeats the previous word in the same text."""
    is_candidate = (np.diff(words.ends - words.starts) == 0) & (
        np.diff(words.data[words.starts]) == 0
    )
    candidates = np.setdiff1d(np.flatnonzero(is_candidate) + 1, words.offsets)
    hashes, prev_hashes = (
        hash_slices(words.data, words.starts[idx], words.ends[idx])
        for idx in (candidates, candidates - 1)
    )
    return words.starts[candidates[hashes == prev_hashes]]


def _ngram_suffix(ngrams: np.ndarray, length: int) -> np.ndarray:
    return ngrams & (256**length - 1) | 256**length


def _ngram_suffix_column(length_expr: str) -> Column:
    """Compute ``_ngram_suffix`` on the ``gram`` column, with the length given as a SQL expression."""
    leading_bit = F.expr(f"shiftleft(1L, 8 * ({length_expr}))")
    return (F.col("gram") % leading_bit + leading_bit).alias("gram")


def _estimate_discounts(ngrams: DataFrame, order: int) -> list[list[float]]:
    """Estimate the three discounts for each length from the number of n-grams with counts of 1, 2, 3 and 4."""
    histogram = ngrams.where("count <= 4").groupBy("length", "count").count()
    counts_of_counts = {
        (length, count): num_ngrams for length, count, num_ngrams in histogram.collect()
    }
    discounts = []
    for length in range(1, order + 1):
        n = {count: counts_of_counts.get((length, count), 0) for count in (1, 2, 3, 4)}
        estimated = [
            c - (c + 1) * n[1] / (n[1] + 2 * n[2]) * n[c + 1] / n[c]
            for c in (1, 2, 3)
            if all(n.values())
        ]
        discounts.append(
            estimated if min(estimated, default=0) > 0 else _FALLBACK_DISCOUNTS
        )
    return discounts
