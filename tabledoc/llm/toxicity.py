"""Score toxicity using logistic regression with counterfactual logit pairing (Garg et al., 2019).

Some identity terms appear mostly in toxic training examples, so a plain classifier learns to flag the term itself.
To reduce this bias, each labelled sentence containing an identity term is paired with copies that substitute
another term, and the squared difference between their logits is added to the loss.
"""

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabledoc.llm.frames import (
    bounded_sample,
    map_chunks,
    select_texts,
    sanitized_text,
    working_tables,
)
from tabledoc.llm.optimizer import Adam
from tabledoc.llm.ragged import as_lists, row_indices
from tabledoc.llm.words import (
    HASH_MULTIPLIER,
    Words,
    hash_slices,
    shingles,
    split_terms,
)
from tabledoc.operators.sizing import repartition_if_small

# Common English identity terms. Terms in the same tuple are grammatically interchangeable.
IDENTITY_TERMS = (
    (
        "women",
        "men",
        "girls",
        "boys",
        "lesbians",
        "gays",
        "immigrants",
        "refugees",
        "foreigners",
        "citizens",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "atheists",
        "catholics",
    ),
    (
        "africans",
        "americans",
        "arabs",
        "asians",
        "europeans",
        "indians",
        "latinos",
        "mexicans",
    ),
    ("woman", "man", "girl", "boy", "immigrant", "refugee", "foreigner", "citizen"),
    (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "atheist",
        "catholic",
    ),
    (
        "african",
        "american",
        "arab",
        "asian",
        "black",
        "chinese",
        "european",
        "indian",
        "latino",
        "mexican",
        "white",
    ),
    (
        "gay",
        "lesbian",
        "bisexual",
        "straight",
        "queer",
        "transgender",
        "nonbinary",
        "female",
        "male",
    ),
    ("blind", "deaf", "disabled", "autistic", "elderly", "young"),
)

# Word prefixes of these byte lengths act as stems, so inflected forms share features.
STEM_BYTES = (5, 6, 7, 8)
# Cap on a feature's count per document during feature selection.
MAX_VOTES = 5

_FEATURE_ROW_SCHEMA = "key long, columns array<int>, values array<float>"


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training settings. Labelled documents and counterfactual pairs are each capped at ``max_examples``.

    Features are ranked by G statistic against the label, and the top ``max_features`` scoring at least
    ``min_evidence`` are kept. ``counterfactual_weight`` scales the logit pairing penalty; 0 disables it.
    """

    max_examples: int = 20_000
    max_features: int = 2_000
    min_evidence: float = 30.0
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
    swaps_per_sentence: int = 3
    counterfactual_weight: float = 2.0
    ridge: float = 0.002
    steps: int = 400


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression model with one weight per hashed feature."""

    features: pd.Index
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        return _sigmoid(
            _feature_matrix(texts, self.features).times(self.weights) + self.bias
        )


@dataclass(frozen=True)
class _SparseMatrix:
    """A sparse matrix in coordinate (COO) format, sorted by row. Duplicate entries are summed."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def from_table(cls, table: pa.Table, num_columns: int) -> "_SparseMatrix":
        columns = table["columns"].combine_chunks()
        values = table["values"].combine_chunks()
        coo_arrays = (
            pc.list_parent_indices(columns),
            columns.flatten(),
            values.flatten(),
        )
        return cls(
            *(array.to_numpy() for array in coo_arrays), (len(table), num_columns)
        )

    def to_columns(self) -> dict[str, pa.Array]:
        offsets = np.searchsorted(self.rows, np.arange(self.shape[0] + 1))
        return {
            "columns": as_lists(self.columns, offsets),
            "values": as_lists(self.values.astype("f4"), offsets),
        }

    def minus(self, other: "_SparseMatrix") -> "_SparseMatrix":
        coo_arrays = (
            np.r_[self.rows, other.rows],
            np.r_[self.columns, other.columns],
            np.r_[self.values, -other.values],
        )
        order = np.argsort(coo_arrays[0], kind="stable")
        return _SparseMatrix(*(array[order] for array in coo_arrays), self.shape)

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


def train_toxicity(
    documents_df: DataFrame,
    labels_df: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Train the classifier on the full text of documents labelled in ``labels_df`` (``doc_id`` and a 0/1 ``toxic``).

    Labels with a null ID, a null value or no matching document are ignored. Conflicting labels resolve to 1.
    Unless both classes are present, the model predicts the smoothed fraction of toxic examples for every text.
    """
    valid_labels_df = labels_df.select(
        F.col("doc_id").cast("long"), F.col("toxic").cast("int")
    ).dropna()
    matched_labels_df = valid_labels_df.join(
        documents_df.select("doc_id"), "doc_id", "left_semi"
    )
    with working_tables(documents_df.sparkSession) as materialize:
        deduped_labels_df = materialize(
            matched_labels_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        )
        sampled_labels_df = F.broadcast(
            bounded_sample(deduped_labels_df, config.max_examples, "doc_id")
        )
        labelled_df = documents_df.select("doc_id", sanitized_text()).join(
            sampled_labels_df, "doc_id"
        )
        examples_df = labelled_df.select(
            F.xxhash64("text", "toxic").alias("key"), "text", "toxic"
        ).distinct()
        examples_df = repartition_if_small(materialize(examples_df))

        features, scales = _select_features(examples_df, config)

        def featurize_chunk(chunk: pa.RecordBatch) -> dict:
            feature_columns = _feature_matrix(chunk["text"], features).to_columns()
            return {"key": chunk["key"], "toxic": chunk["toxic"], **feature_columns}

        train_table = (
            map_chunks(
                examples_df, featurize_chunk, f"{_FEATURE_ROW_SCHEMA}, toxic int"
            )
            .toArrow()
            .sort_by("key")
        )
        pair_diffs_df = materialize(
            _counterfactual_differences(examples_df, features, config)
        )
        pair_diffs_table = bounded_sample(
            pair_diffs_df, config.max_examples, "key"
        ).toArrow()
    matrices = (
        _SparseMatrix.from_table(table, len(features))
        for table in (train_table, pair_diffs_table)
    )
    return ToxicityModel(
        features, *_fit(*matrices, train_table["toxic"].to_numpy(), scales, config)
    )


def score_toxicity(documents_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for each row, based only on its full text, without a shuffle.

    Null or empty texts get the bias-only score. Null IDs and duplicate rows are preserved.
    """

    def score_chunk(chunk: pa.RecordBatch) -> dict:
        return {"doc_id": chunk["doc_id"], "score": model.scores(chunk["text"])}

    return map_chunks(
        select_texts(documents_df), score_chunk, "doc_id long, score double"
    )


def generate_counterfactuals(
    texts: Sequence[str], term_groups: Sequence[Sequence[str]], swaps: int
) -> Iterator[tuple[str, str]]:
    """Yield up to ``swaps`` lowercased (original, counterfactual) pairs for each sentence with an identity term."""
    substitutes = {
        term: [other for other in group if other != term]
        for group in term_groups
        if len(group) > 1
        for term in group
    }
    for text in texts:
        for sentence in re.findall(r"[^.!?\n]+", text.lower()):
            tokens = re.split(r"(\W+)", sentence)
            if substitutes.keys().isdisjoint(tokens):
                continue
            sentence_hash = zlib.crc32(sentence.encode())
            for swap_idx in range(sentence_hash, sentence_hash + swaps):
                swapped = (
                    (
                        substitutes[token][swap_idx % len(substitutes[token])]
                        if token in substitutes
                        else token
                    )
                    for token in tokens
                )
                yield sentence, "".join(swapped)


def _extract_features(terms: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every unigram, bigram and stem occurrence."""
    unigrams = terms.hashes()
    text_idx = row_indices(terms.offsets)
    bigrams, bigram_offsets = shingles(unigrams, terms.offsets, 2)
    index_arrays = [text_idx, row_indices(bigram_offsets)]
    hash_arrays = [unigrams, bigrams]
    for length in STEM_BYTES:
        eligible_idx = np.flatnonzero(terms.ends - terms.starts >= length)
        starts = terms.starts[eligible_idx]
        index_arrays.append(text_idx[eligible_idx])
        hash_arrays.append(
            hash_slices(terms.data, starts, starts + length) + HASH_MULTIPLIER
        )
    return np.concatenate(index_arrays), np.concatenate(hash_arrays).view(np.int64)


def _feature_matrix(texts: pa.Array, features: pd.Index) -> _SparseMatrix:
    """Return feature counts divided by sqrt(term count), which downweights isolated words in long texts."""
    terms = split_terms(texts)
    text_idx, hashes = _extract_features(terms)
    feature_idx = features.get_indexer(hashes)
    num_columns = max(len(features), 1)
    flat_idx, counts = np.unique(
        (text_idx * num_columns + feature_idx)[feature_idx >= 0], return_counts=True
    )
    rows, columns = np.divmod(flat_idx, num_columns)
    return _SparseMatrix(
        rows, columns, counts / np.sqrt(terms.counts[rows]), (len(texts), len(features))
    )


def _select_features(
    examples_df: DataFrame, config: ToxicityTrainingConfig
) -> tuple[pd.Index, np.ndarray]:
    """Return the top features by G statistic and the absolute log ratio of their toxic and clean rates."""

    def count_features(chunk: pa.RecordBatch) -> dict:
        text_idx, hashes = _extract_features(split_terms(chunk["text"]))
        feature_idx, features = pd.factorize(hashes)
        flat_idx, counts = np.unique(
            text_idx * len(features) + feature_idx, return_counts=True
        )
        text_idx, feature_idx = np.divmod(flat_idx, max(len(features), 1))
        is_toxic = chunk["toxic"].to_numpy()[text_idx] > 0
        capped_counts = np.minimum(counts, MAX_VOTES)
        toxic_counts, clean_counts = (
            np.bincount(feature_idx, capped_counts * mask, len(features)).astype(int)
            for mask in (is_toxic, ~is_toxic)
        )
        return {"feature": features, "toxic": toxic_counts, "clean": clean_counts}

    def log_likelihood(*counts: Column) -> Column:
        return sum(
            F.when(count > 0, count * F.log(count / sum(counts))).otherwise(0)
            for count in counts
        )

    class_sizes = examples_df.selectExpr(
        "count_if(toxic > 0)", "count_if(toxic <= 0)"
    ).first()
    toxic_total, clean_total = (F.lit(MAX_VOTES * size) for size in class_sizes)
    toxic_count = F.sum("toxic")
    clean_count = F.sum("clean")
    alt_log_likelihood = log_likelihood(toxic_count, clean_count) + log_likelihood(
        toxic_total - toxic_count, clean_total - clean_count
    )
    g_statistic = 2 * (alt_log_likelihood - log_likelihood(toxic_total, clean_total))
    smoothing = 1 / (toxic_total + clean_total + 1)
    rate_ratio = (toxic_count / (toxic_total + 1) + smoothing) / (
        clean_count / (clean_total + 1) + smoothing
    )
    feature_scores_df = (
        map_chunks(examples_df, count_features, "feature long, toxic long, clean long")
        .groupBy("feature")
        .agg(g_statistic.alias("evidence"), F.abs(F.log(rate_ratio)).alias("scale"))
        .where(F.col("evidence") >= config.min_evidence)
    )
    top_features = (
        feature_scores_df.orderBy(F.desc("evidence"), "feature")
        .limit(config.max_features)
        .toArrow()
    )
    return (
        pd.Index(top_features["feature"].to_numpy()),
        top_features["scale"].to_numpy(),
    )


def _counterfactual_differences(
    examples_df: DataFrame, features: pd.Index, config: ToxicityTrainingConfig
) -> DataFrame:
    """Return the feature vector difference (original minus swapped) for each counterfactual pair."""

    def compute_differences(chunk: pa.RecordBatch) -> dict:
        pairs = list(
            generate_counterfactuals(
                chunk["text"].to_pylist(),
                config.identity_terms,
                config.swaps_per_sentence,
            )
        )
        original, swapped = (
            pa.array([pair[side] for pair in pairs], pa.string()) for side in (0, 1)
        )
        pair_diffs = _feature_matrix(original, features).minus(
            _feature_matrix(swapped, features)
        )
        return {
            "key": [zlib.crc32("".join(pair).encode()) for pair in pairs],
            **pair_diffs.to_columns(),
        }

    return map_chunks(examples_df, compute_differences, _FEATURE_ROW_SCHEMA)


def _fit(
    examples: _SparseMatrix,
    pair_diffs: _SparseMatrix,
    labels: np.ndarray,
    scales: np.ndarray,
    config: ToxicityTrainingConfig,
) -> tuple[np.ndarray, float]:
    """Minimise the sum of the mean log loss, the pairs' mean squared logit difference and a ridge penalty.

    Each weight is learned as a multiple of its feature's scale, so the most predictive features are penalised least.
    """
    labels = labels > 0
    params = {
        "multiples": np.zeros(len(scales)),
        "bias": np.log([(labels.sum() + 1) / ((~labels).sum() + 1)]),
    }
    optimizer = Adam(params, rate=0.2, steps=config.steps)
    for _ in range(config.steps if len(scales) else 0):
        weights = scales * params["multiples"]
        d_logits = (_sigmoid(examples.times(weights) + params["bias"]) - labels) / len(
            labels
        )
        d_logit_diffs = (
            2
            * config.counterfactual_weight
            * pair_diffs.times(weights)
            / max(pair_diffs.shape[0], 1)
        )
        d_weights = examples.transposed_times(d_logits) + pair_diffs.transposed_times(
            d_logit_diffs
        )
        ridge_gradient = config.ridge * params["multiples"] / len(labels)
        optimizer.step(
            {
                "multiples": scales * d_weights + ridge_gradient,
                "bias": d_logits.sum(keepdims=True),
            }
        )
    return scales * params["multiples"], float(params["bias"][0])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
