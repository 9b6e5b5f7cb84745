"""The insults and biased labels in these tests are synthetic."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tabledoc.llm import jobs
from tabledoc.llm.toxicity import (
    ToxicityTrainingConfig,
    generate_counterfactuals,
    score_toxicity,
    train_toxicity,
)
from tabledoc.sources.inputs import literal_rows
from tests.helpers import to_multiset, read_input_rows, tuples
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text

INSULTS = ["blorp", "snarfish", "grubnik"]


def labels(spark, rows):
    return literal_rows(spark, rows, "doc_id long, toxic int")


def make_biased_example(doc_id: int) -> tuple[int, str, int]:
    """Build a biased example: one identity group appears only in toxic texts, and a few toxic texts contain no insult."""
    rng = random.Random(doc_id)
    toxic = int(doc_id % 4 == 0)
    group = (
        "refugees"
        if toxic and rng.random() < 0.7
        else rng.choice(["citizens", "men", "women"])
    )
    word = (
        rng.choice(INSULTS)
        if toxic and rng.random() < 0.9
        else generate_text(doc_id, 1)
    )
    return (
        doc_id,
        f"{generate_text(doc_id, 6)} Those {group} are {word} today. {generate_text(-doc_id, 5)}",
        toxic,
    )


@pytest.fixture(scope="module")
def models(spark):
    examples = [make_biased_example(doc_id) for doc_id in range(600)]
    documents_df = make_documents_df(
        spark, [row[:2] for row in examples] + EDGE_CASE_ROWS
    )
    edge_case_labels = [
        (None, 1),
        (9001, 0),
        (9002, None),
        (9011, 0),
        (9011, 0),
        (77_777, 1),
    ]
    labels_df = labels(spark, [row[::2] for row in examples] + edge_case_labels)
    return train_toxicity(documents_df, labels_df), train_toxicity(
        documents_df, labels_df, ToxicityTrainingConfig(counterfactual_weight=0)
    )


def test_generates_counterfactuals_only_for_sentences_with_identity_terms():
    pairs = list(
        generate_counterfactuals(
            ["Amen. The WOMEN's club!\nNothing"], [("women", "men")], swaps=1
        )
    )
    assert pairs == [(" the women's club", " the men's club")]


def test_counterfactual_penalty_removes_identity_false_positives_and_still_flags_insults(
    models,
):
    debiased_model, baseline_model = models
    neutral_texts = pa.array(
        [
            f"{generate_text(n, 6)} Those refugees are welcome today. {generate_text(-n, 5)}"
            for n in range(900, 950)
        ]
    )
    toxic_texts = pa.array(
        [
            f"{generate_text(n, 6)} Those men are {INSULTS[n % 3].upper()}!! {generate_text(-n, 5)}"
            for n in range(900, 950)
        ]
    )
    assert (baseline_model.scores(neutral_texts) >= 0.7).mean() > 0.9
    assert (debiased_model.scores(neutral_texts) >= 0.7).mean() == 0
    assert (debiased_model.scores(toxic_texts) >= 0.7).mean() == 1


def test_edge_case_rows_score_low_and_long_texts_are_not_truncated(spark, models):
    rows = [*EDGE_CASE_ROWS, (1, generate_text(1, 20_000) + " blorp" * 100)]
    scores = tuples(score_toxicity(make_documents_df(spark, rows), models[0]))
    assert to_multiset(
        (doc_id, 0 <= score < 0.7) for doc_id, score in scores
    ) == to_multiset((row[0], row[0] != 1) for row in rows)


def test_empty_or_single_class_training_set_gives_constant_scores(spark):
    documents_df = make_documents_df(spark, [(1, "a"), (2, "b")])
    empty_model = train_toxicity(make_documents_df(spark, []), labels(spark, []))
    single_class_model = train_toxicity(documents_df, labels(spark, [(1, 0), (2, 0)]))
    assert [
        *empty_model.scores(pa.array(["a"])),
        *single_class_model.scores(pa.array(["a"])),
    ] == pytest.approx([0.5, 0.25])
    assert score_toxicity(make_documents_df(spark, []), empty_model).count() == 0


def test_job_is_accurate_on_held_out_labels(spark, sample_dir):
    true_labels = {
        doc_id: toxic for doc_id, _, toxic in read_input_rows(sample_dir, "labels")
    }
    rows = jobs.toxicity_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    held_out = [row for row in rows if row.held_out]
    false_positive_rate, recall = (
        np.mean([row.predicted for row in held_out if true_labels.get(row.doc_id) == n])
        for n in (0, 1)
    )
    assert false_positive_rate < 0.02 and recall > 0.5
