"""Identify languages with one unigram model per language over a fixed vocabulary of byte-level subword pieces.

The forward algorithm sums a word's probability over all possible segmentations instead of selecting one. Training
uses expectation-maximisation (EM) over the same lattices and leaves the vocabulary unchanged.
"""

import base64
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabledoc.llm.frames import (
    CHUNK_BYTES,
    count_words,
    count_documents_by_language,
    map_chunks,
    row_key,
    select_texts,
    uniform_draw,
)
from tabledoc.llm.ragged import offsets_of, concat_ranges, row_sums
from tabledoc.llm.words import Words, split_words, to_utf8_bytes
from tabledoc.operators.sizing import repartition_if_small
from tabledoc.sources.scratch import materialize, temporary_folder

UNDETERMINED = "und"

# Longer runs without whitespace are scored as multiple words. Together with the two constants below, this keeps
# word probabilities from underflowing or overflowing a double without having to work in log space.
LONGEST_WORD_BYTES = 63
_LOG_SCALE_PER_BYTE = 9.0
_SMOOTHING_WEIGHT = 1e-3

# Maximum lattice size, measured as words * languages.
_LATTICE_CELLS = 1 << 16


@dataclass(frozen=True)
class Vocabulary:
    """A trie of byte pieces rooted at node 0. ``steps[n]`` encodes the edge to node n + 1 as 256 * parent + byte."""

    steps: pd.Index
    piece_at: np.ndarray
    piece_lengths: np.ndarray

    @classmethod
    def of(cls, pieces: Sequence[bytes]) -> "Vocabulary":
        piece_ids = {piece: piece_id for piece_id, piece in enumerate(pieces)}
        if any(bytes([byte]) not in piece_ids for byte in range(256)):
            raise ValueError(
                "a vocabulary must hold every single byte, so that it can spell any text"
            )
        prefixes = sorted(
            {piece[:length] for piece in pieces for length in range(len(piece) + 1)}
        )
        node_ids = {prefix: node_id for node_id, prefix in enumerate(prefixes)}
        transitions = pd.Index(
            [256 * node_ids[prefix[:-1]] + prefix[-1] for prefix in prefixes[1:]]
        )
        piece_at = np.array(
            [piece_ids.get(prefix, -1) for prefix in prefixes], np.int32
        )
        return cls(transitions, piece_at, np.array([len(piece) for piece in pieces]))


class Lattice:
    """A segmentation lattice for a batch of words, with an edge for every piece matching at every byte position.

    Each word is prefixed with a space. Probability matrices have one row per piece and one column per language.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.Array) -> None:
        data, offsets = to_utf8_bytes(pc.binary_join_element_wise(b"", words, b" "))
        self.lengths = np.diff(offsets)
        # There is one state per byte boundary, including the start and end of each word.
        self.first = offsets[:-1] + np.arange(len(words))
        self.last = self.first + self.lengths
        self.edges: list[tuple[np.ndarray, int, np.ndarray]] = []
        for start in range(self.lengths.max(initial=0)):
            word_ids = np.flatnonzero(self.lengths > start)
            node_ids = np.zeros(len(word_ids), np.int64)
            length = 0
            while len(word_ids):
                node_ids = (
                    vocabulary.steps.get_indexer(
                        256 * node_ids + data[offsets[word_ids] + start + length]
                    )
                    + 1
                )
                length += 1
                piece_ids = vocabulary.piece_at[node_ids]
                matched = np.flatnonzero((piece_ids >= 0) & (node_ids > 0))
                self.edges.append(
                    (self.first[word_ids[matched]] + start, length, piece_ids[matched])
                )
                active = np.flatnonzero(
                    (node_ids > 0) & (self.lengths[word_ids] > start + length)
                )
                word_ids = word_ids[active]
                node_ids = node_ids[active]

    def log_likelihoods(self, probabilities: np.ndarray) -> np.ndarray:
        """Return the log-likelihood of each word under each language, marginalised over all segmentations."""
        return (
            np.log(self._forward(probabilities)[self.last])
            - _LOG_SCALE_PER_BYTE * self.lengths[:, None]
        )

    def expected_counts(
        self, probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return expected piece counts under one language's probabilities, weighted by ``word_counts``."""
        forward = self._forward(probabilities[:, None])[:, 0]
        backward = np.zeros_like(forward)
        counts = np.zeros_like(probabilities)
        backward[self.last] = word_counts / forward[self.last]
        for states, length, piece_ids in reversed(self.edges):
            outgoing = (
                self._scaled(probabilities, piece_ids, length)
                * backward[states + length]
            )
            backward[states] += outgoing
            np.add.at(counts, piece_ids, forward[states] * outgoing)
        return counts

    def _forward(self, probabilities: np.ndarray) -> np.ndarray:
        forward = np.zeros(
            (self.lengths.sum() + len(self.lengths), probabilities.shape[1])
        )
        forward[self.first] = 1
        for states, length, piece_ids in self.edges:
            incoming = forward.take(states, axis=0) * self._scaled(
                probabilities, piece_ids, length
            )
            forward[states + length] = forward.take(states + length, axis=0) + incoming
        return forward

    @staticmethod
    def _scaled(
        probabilities: np.ndarray, piece_ids: np.ndarray, length: int
    ) -> np.ndarray:
        return probabilities.take(piece_ids, axis=0) * np.exp(
            _LOG_SCALE_PER_BYTE * length
        )


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models. ``probabilities`` has one row per piece and one column per language."""

    vocabulary: Vocabulary
    languages: tuple[str, ...]
    log_priors: np.ndarray
    probabilities: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return log-likelihoods of shape (texts, languages), scoring each distinct word in the batch once."""
        words = _extract_scoring_words(texts)
        encoded = words.spellings().dictionary_encode()
        word_scores = np.empty((len(self.languages), len(encoded.dictionary)))
        batch_size = _LATTICE_CELLS // len(self.languages)
        for start in range(0, len(encoded.dictionary), batch_size):
            lattice = Lattice(
                self.vocabulary, encoded.dictionary.slice(start, batch_size)
            )
            word_scores[:, start : start + batch_size] = lattice.log_likelihoods(
                self.probabilities
            ).T
        return np.column_stack(
            [
                row_sums(scores[encoded.indices.to_numpy()], words.offsets)
                for scores in word_scores
            ]
        )


def load_vocabulary(path: str) -> Vocabulary:
    """Load a local tiktoken rank file, in which each line starts with a Base64-encoded piece."""
    return Vocabulary.of(
        [
            base64.b64decode(line.split(b" ")[0])
            for line in Path(path).read_bytes().splitlines()
        ]
    )


def train_language_model(
    documents: DataFrame,
    vocabulary: Vocabulary,
    documents_per_language: int = 5_000,
    iterations: int = 4,
) -> LanguageModel:
    """Fit piece probabilities from the ``text`` and ``lang`` columns, ignoring rows without a language.

    Languages with more than ``documents_per_language`` documents are downsampled by hash to roughly that many.
    Word counts are computed once, and each EM iteration then runs one Spark job over the distinct words.
    """
    doc_counts = count_documents_by_language(documents)
    vocab_size = len(vocabulary.piece_lengths)
    log_priors = np.log(
        np.array(list(doc_counts.values())) / max(sum(doc_counts.values()), 1)
    )
    model = LanguageModel(
        vocabulary,
        tuple(doc_counts),
        log_priors,
        np.full((vocab_size, len(doc_counts)), 1 / vocab_size),
    )
    if not doc_counts:
        return model
    n_docs = F.map_from_arrays(
        F.lit(list(doc_counts)), F.lit(list(doc_counts.values()))
    )[F.col("lang").cast("string")]
    sample = documents.where(uniform_draw(row_key()) * n_docs < documents_per_language)
    with temporary_folder(documents.sparkSession, "language-words") as temp_dir:
        word_counts = repartition_if_small(
            materialize(count_words(sample, _extract_scoring_words), temp_dir)
        )
        for _ in range(iterations):
            piece_counts = _expected_counts(word_counts, model)
            smoothed = (
                piece_counts / np.maximum(piece_counts.sum(0), 1)
                + _SMOOTHING_WEIGHT / vocab_size
            )
            model = replace(model, probabilities=smoothed / smoothed.sum(0))
    return model


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and its posterior probability ``score``, using only each row's full text.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model has no
    languages. Ties are broken alphabetically by language. Null IDs and duplicate rows are preserved.
    """
    labels = np.array([*model.languages, UNDETERMINED], object)

    def predict_chunk(chunk: pa.RecordBatch) -> dict:
        label_ids = np.full(len(chunk), -1)
        scores = np.zeros(len(chunk))
        rows_with_letters = np.flatnonzero(
            pc.match_substring_regex(chunk["text"], r"\pL")
        )
        if model.languages:
            log_joint = (
                model.log_likelihoods(chunk["text"].take(rows_with_letters))
                + model.log_priors
            )
            label_ids[rows_with_letters] = log_joint.argmax(1)
            scores[rows_with_letters] = 1 / np.exp(
                log_joint - log_joint.max(1, keepdims=True)
            ).sum(1)
        return {
            "doc_id": chunk["doc_id"],
            "lang_pred": labels[label_ids],
            "score": scores,
        }

    # Larger chunks reuse more word scores, but need memory for one score per distinct word and language.
    chunk_bytes = min(4 * CHUNK_BYTES, 256 * CHUNK_BYTES // len(labels))
    return map_chunks(
        select_texts(documents),
        predict_chunk,
        "doc_id long, lang_pred string, score double",
        chunk_bytes,
    )


def _extract_scoring_words(texts: pa.Array) -> Words:
    words = split_words(pc.utf8_lower(texts))
    part_counts = (words.ends - words.starts - 1) // LONGEST_WORD_BYTES + 1
    starts = np.repeat(words.starts, part_counts) + LONGEST_WORD_BYTES * concat_ranges(
        0, part_counts
    )
    ends = np.minimum(starts + LONGEST_WORD_BYTES, np.repeat(words.ends, part_counts))
    return Words(words.data, starts, ends, offsets_of(part_counts)[words.offsets])


def _expected_counts(word_counts: DataFrame, model: LanguageModel) -> np.ndarray:
    """Run the E-step. The result has the shape of ``model.probabilities``, regardless of the number of words."""

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["lang"].unique().to_pylist():
                lang_rows = batch.filter(pc.equal(batch["lang"], language))
                lang_id = model.languages.index(language)
                lattice = Lattice(model.vocabulary, lang_rows["word"])
                counts = lattice.expected_counts(
                    model.probabilities[:, lang_id].copy(),
                    lang_rows["count"].to_numpy(),
                )
                pieces = np.flatnonzero(counts)
                yield pa.record_batch(
                    {
                        "piece": pieces,
                        "column": np.full(len(pieces), lang_id),
                        "used": counts[pieces],
                    }
                )

    partials = word_counts.mapInArrow(
        compute_partial_counts, "piece long, column long, used double"
    )
    pieces, lang_ids, totals = (
        col.to_numpy()
        for col in partials.groupBy("piece", "column").sum("used").toArrow()
    )
    piece_counts = np.zeros_like(model.probabilities)
    piece_counts[pieces, lang_ids] = totals
    return piece_counts
