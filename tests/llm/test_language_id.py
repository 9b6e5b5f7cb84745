import os
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tabledoc.llm import jobs
from tabledoc.llm.language_id import (
    Lattice,
    Vocabulary,
    identify_languages,
    load_vocabulary,
    train_language_model,
)
from tests.helpers import to_multiset, read_input_rows, tuples
from tests.llm.corpus import (
    CLEAN_ROWS,
    LANGUAGES,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
)

PIECES = [
    *(bytes([byte]) for byte in range(256)),
    b" a",
    b"ab",
    b"ba",
    b"aba",
    b" abab",
    b"bbbb",
]
PROBABILITIES = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), 2).T
WORDS = [b"a", b"ababab", b"bbbbb", b"abba"]


def segmentations(text: bytes):
    if not text:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if text.startswith(piece):
            yield from ([piece_id, *rest] for rest in segmentations(text[len(piece) :]))


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    )


@pytest.fixture(scope="module")
def model(spark, vocabulary):
    return train_language_model(
        make_documents_df(spark, CLEAN_ROWS + EDGE_CASE_ROWS),
        vocabulary,
        documents_per_language=30,
    )


def test_forward_algorithm_sums_all_segmentations():
    expected = [
        sum(PROBABILITIES[path].prod(0) for path in segmentations(b" " + word))
        for word in WORDS
    ]
    lattice = Lattice(Vocabulary.of(PIECES), pa.array(WORDS))
    assert lattice.log_likelihoods(PROBABILITIES) == pytest.approx(np.log(expected))


def test_expected_counts_weight_segmentations_by_posterior():
    word_counts = np.array([1, 2, 3, 4])
    probs = PROBABILITIES[:, 0].copy()
    expected = np.zeros(len(PIECES))
    for word, count in zip(WORDS, word_counts):
        paths = list(segmentations(b" " + word))
        for path in paths:
            np.add.at(
                expected,
                path,
                count
                * probs[path].prod()
                / sum(probs[other].prod() for other in paths),
            )
    assert Lattice(Vocabulary.of(PIECES), pa.array(WORDS)).expected_counts(
        probs, word_counts
    ) == pytest.approx(expected)


def test_identifies_language_of_short_unseen_texts_regardless_of_label(spark, model):
    rows = [
        (n, generate_text(f"new {n}", 4, lang).upper(), "aa")
        for n, lang in enumerate([*LANGUAGES] * 40)
    ]
    predictions = sorted(
        tuples(identify_languages(make_documents_df(spark, rows), model))
    )
    assert [lang for _, lang, _ in predictions] == [*LANGUAGES] * 40


def test_texts_without_letters_are_undetermined(spark, model):
    predictions = tuples(
        identify_languages(
            make_documents_df(spark, [*EDGE_CASE_ROWS, (1, "\U0002000b" * 500)]), model
        )
    )
    assert to_multiset(row[:1] for row in predictions) == to_multiset(
        row[:1] for row in [*EDGE_CASE_ROWS, (1,)]
    )
    assert {doc_id for doc_id, lang, _ in predictions if lang == "und"} == {
        9001,
        9002,
        9003,
        9006,
    }
    assert all(
        score == 0 if lang == "und" else 1 / 3 <= score <= 1
        for _, lang, score in predictions
    )


def test_model_trained_on_empty_input_predicts_undetermined(spark, vocabulary):
    empty_model = train_language_model(make_documents_df(spark, []), vocabulary)
    assert tuples(
        identify_languages(make_documents_df(spark, [(1, "text")]), empty_model)
    ) == [(1, "und", 0.0)]
    assert identify_languages(make_documents_df(spark, []), empty_model).count() == 0


def test_job_is_accurate_on_held_out_documents(spark, sample_dir):
    true_labels = {row[0]: row[2] for row in read_input_rows(sample_dir, "documents")}
    rows = jobs.language_id(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        n: zlib.crc32(str(n).encode()) % 4 == 2 for n in true_labels
    }
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )
