import math
from collections import Counter

import numpy as np
import pytest

from tabledoc.llm import jobs
from tabledoc.llm.quality_rules import (
    check_quality,
    fit_profiles,
    jensen_shannon_distance,
)
from tests.helpers import to_multiset, read_input_rows, tuples
from tests.llm.corpus import (
    CLEAN_ROWS,
    LOW_QUALITY_ROWS,
    LANGUAGES,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    words_of,
)

BASE = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_quality_metrics(doc_id, text, *_):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(5)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


@pytest.fixture(scope="module")
def profiles(spark):
    return fit_profiles(
        make_documents_df(spark, CLEAN_ROWS + LOW_QUALITY_ROWS + EDGE_CASE_ROWS)
    )


def test_jensen_shannon_distance_for_equal_disjoint_and_overlapping_distributions():
    distances = jensen_shannon_distance(
        np.array([[3, 3, 0], [0, 0, 5], [4, 0, 0]]), np.array([0.5, 0.5, 0])
    )
    assert distances == pytest.approx([0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))])


def test_quality_metrics_match_reference(spark, profiles):
    threshold_text = "a b c d e " * 2 + " ".join(map(str, range(40)))
    rows = [
        *EDGE_CASE_ROWS,
        *LOW_QUALITY_ROWS,
        *enumerate(
            [
                threshold_text,
                threshold_text[:-3],
                "x\n\n \nx\nx \n \nx\r\nx",
                "x",
                "a " * 6,
            ]
        ),
    ]
    assert to_multiset(
        check_quality(make_documents_df(spark, rows), profiles).select(BASE)
    ) == to_multiset(reference_quality_metrics(*row) for row in rows)


def test_job_computes_metrics_for_every_document(spark, sample_dir):
    result_df = jobs.quality_rules(spark, sample_dir)
    assert to_multiset(result_df.select(BASE)) == to_multiset(
        reference_quality_metrics(*row)
        for row in read_input_rows(sample_dir, "documents")
    )
    assert result_df.filter("kept AND base_failed").isEmpty()


def test_profiles_contain_common_words(profiles):
    assert list(profiles) == list(LANGUAGES)
    assert set(profiles["cc"].common_words[:6]) == set(LANGUAGES["cc"][0])


def test_rejects_low_quality_and_wrong_language_texts_and_keeps_prose(spark, profiles):
    mislabelled = (600, generate_text(1, 400, "bb"), "aa")
    unlabelled = (601, generate_text(2, 400, "cc"), None)
    result_df = check_quality(
        make_documents_df(
            spark, [*CLEAN_ROWS, *LOW_QUALITY_ROWS, mislabelled, unlabelled]
        ),
        profiles,
    )
    rejected_df = result_df.filter("NOT kept").select("doc_id", "base_failed")
    assert to_multiset(rejected_df) == to_multiset(
        (n, False) for n in (500, 501, 502, 503, 600)
    )


def test_skips_histogram_checks_for_short_texts(spark, profiles):
    result_df = check_quality(
        make_documents_df(spark, [(1, " ".join("#$%&*<>|12AB"))]), profiles
    )
    assert tuples(result_df.select("kept", "class_distance", "word_distance")) == [
        (True, None, None)
    ]


def test_only_base_rules_apply_without_profiles(spark):
    assert fit_profiles(make_documents_df(spark, [])) == {}
    assert check_quality(make_documents_df(spark, []), {}).count() == 0
    assert check_quality(make_documents_df(spark, LOW_QUALITY_ROWS), {}).filter(
        "kept"
    ).count() == len(LOW_QUALITY_ROWS)


def test_invalid_utf8_byte_counts_as_one_character(spark, profiles):
    # The text intentionally contains invalid UTF-8.
    malformed_df = spark.sql(
        "SELECT 1 AS doc_id, string(x'61ff2062') AS text, 'aa' AS lang"
    )
    assert tuples(
        check_quality(malformed_df, profiles).select("n_words", "word_chars")
    ) == [(2, 3)]
