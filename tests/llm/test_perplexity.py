import math
import re
from collections import Counter, defaultdict
from functools import cache

import pytest

from tabledoc.llm import jobs, perplexity
from tabledoc.llm.perplexity import (
    PerplexityLimit,
    apply_perplexity_thresholds,
    score_perplexity,
    train_ngram_model,
)
from tests.helpers import (
    LARGE_DATA_CONF,
    to_multiset,
    read_input_rows,
    session_settings,
    tuples,
)
from tests.llm.corpus import (
    CLEAN_ROWS,
    LOW_QUALITY_ROWS,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    words_of,
)


def extract_ngrams(text, order):
    marked = re.sub(
        rb"(?<!\S)(\S+)(\s*)\s(?=\1(?!\S))", b"\\1\\2\xfd", (text or "").encode()
    )
    padded = b"\xfe" * (order - 1) + re.sub(b"[0-9]", b"0", marked) + b"\xff"
    return [padded[start : start + order] for start in range(len(padded) - order + 1)]


def reference_kneser_ney(texts, order):
    """Return an n-gram probability function using the standard modified Kneser-Ney recursion over in-memory counts."""
    counts = {
        order: Counter(ngram for text in texts for ngram in extract_ngrams(text, order))
    }
    discounts = {}
    counts_by_context = defaultdict(list)
    for length in range(order, 0, -1):
        counts[length - 1] = Counter(ngram[1:] for ngram in counts[length])
        n = Counter(counts[length].values())
        can_estimate = all(n[c] for c in (1, 2, 3, 4))
        estimates = (
            [
                c - (c + 1) * n[1] / (n[1] + 2 * n[2]) * n[c + 1] / n[c]
                for c in (1, 2, 3)
            ]
            if can_estimate
            else [0]
        )
        discounts[length] = [0, *(estimates if min(estimates) > 0 else [0.5, 1, 1.5])]
        for ngram, count in counts[length].items():
            counts_by_context[ngram[:-1]].append(count)

    @cache
    def probability(ngram):
        lower_prob = probability(ngram[1:]) if ngram[1:] else 1 / 256
        context_counts = counts_by_context[ngram[:-1]]
        discount = discounts[len(ngram)]
        ngram_count = counts[len(ngram)][ngram]
        backoff_mass = sum(discount[min(count, 3)] for count in context_counts)
        return (
            (ngram_count - discount[min(ngram_count, 3)] + backoff_mass * lower_prob)
            / sum(context_counts)
            if context_counts
            else lower_prob
        )

    return probability


@pytest.mark.parametrize(
    ("order", "settings"), [(5, LARGE_DATA_CONF), (2, {}), (7, {})]
)
def test_perplexity_matches_reference_regardless_of_block_size(
    spark, monkeypatch, order, settings
):
    train_rows = CLEAN_ROWS[:60] + EDGE_CASE_ROWS[:7]
    rows = CLEAN_ROWS[50:70] + LOW_QUALITY_ROWS + EDGE_CASE_ROWS
    probability = reference_kneser_ney([row[1] for row in train_rows], order)
    assert sum(
        probability(b"of the"[1 - order :] + bytes([byte])) for byte in range(256)
    ) == pytest.approx(1)

    if settings:
        monkeypatch.setattr(perplexity, "BLOCK_BYTES", 40_000)
    with session_settings(spark, settings):
        scores = score_perplexity(
            make_documents_df(spark, rows),
            train_ngram_model(make_documents_df(spark, train_rows), order),
        ).collect()

    assert to_multiset((row.doc_id,) for row in scores) == to_multiset(
        row[:1] for row in rows
    )
    actual = {(row.doc_id, row.n_symbols): row.perplexity for row in scores}
    for doc_id, text, *_ in rows:
        ngrams = extract_ngrams(text, order)
        expected = math.exp(
            -sum(math.log(probability(ngram)) for ngram in ngrams) / len(ngrams)
        )
        assert actual[doc_id, len(ngrams)] == (
            pytest.approx(expected, rel=1e-5) if text else None
        )


def test_deduplicates_rows_before_scoring_to_avoid_block_skew(spark, monkeypatch):
    rows = (
        CLEAN_ROWS[:20]
        + [
            (None, None, "aa"),
            (7000, generate_text(7, 50), "aa"),
            (7000, generate_text(7, 50), "bb"),
        ]
        * 500
    )
    model = train_ngram_model(make_documents_df(spark, CLEAN_ROWS[:20]))
    score_blocks = perplexity._score_blocks
    row_counts = []

    def score_blocks_spy(texts, model):
        row_counts.append(texts.count())
        return score_blocks(texts, model)

    monkeypatch.setattr(perplexity, "_score_blocks", score_blocks_spy)
    with session_settings(spark, LARGE_DATA_CONF):
        scores_df = score_perplexity(make_documents_df(spark, rows), model)

    assert sum(row_counts) == 22
    assert to_multiset(scores_df.select("doc_id", "lang")) == to_multiset(
        (doc_id, lang) for doc_id, _, lang in rows
    )
    assert (
        scores_df.filter("doc_id = 7000 AND perplexity > 1")
        .select("perplexity")
        .distinct()
        .count()
        == 1
    )


def test_rejects_low_quality_and_empty_texts_and_keeps_unseen_prose(spark):
    model = train_ngram_model(make_documents_df(spark, CLEAN_ROWS[:50]))
    documents_df = make_documents_df(
        spark, CLEAN_ROWS + LOW_QUALITY_ROWS + EDGE_CASE_ROWS[:2] + EDGE_CASE_ROWS[-3:]
    )
    result_df = apply_perplexity_thresholds(score_perplexity(documents_df, model))
    assert {row.doc_id for row in result_df.collect() if not row.kept} == {
        500,
        501,
        502,
        503,
        9001,
        9002,
    }


def test_rejects_short_low_quality_texts_and_keeps_short_unseen_prose(spark):
    # The low-quality texts are synthetic.
    low_quality_rows = [
        (600, "xq7 #zz@ kj%% vvq"),
        (601, "$$$ WIN!!! >>> 4u"),
        (602, " | ".join(words_of(generate_text(602, 6)))),
    ]
    prose_rows = [(700 + n, generate_text(700 + n, 1 + n % 10)) for n in range(40)]
    model = train_ngram_model(make_documents_df(spark, CLEAN_ROWS))
    result_df = apply_perplexity_thresholds(
        score_perplexity(
            make_documents_df(spark, CLEAN_ROWS + low_quality_rows + prose_rows), model
        )
    )
    assert {row.doc_id for row in result_df.collect() if not row.kept} == {
        600,
        601,
        602,
    }


def test_rejects_heavy_word_repetition_and_allows_one_doubled_word(spark):
    repetitive_rows = [
        (
            600 + n,
            " ".join(word for word in words_of(generate_text(n, 40)) for _ in range(n)),
        )
        for n in (5, 20, 200)
    ]
    valid_rows = [
        (700, f"{generate_text(700, 30)} the the {generate_text(701, 30)}"),
        (701, "so"),
        (702, "so"),
    ]
    model = train_ngram_model(make_documents_df(spark, CLEAN_ROWS))
    results = apply_perplexity_thresholds(
        score_perplexity(
            make_documents_df(spark, CLEAN_ROWS + repetitive_rows + valid_rows), model
        )
    ).collect()
    assert {row.doc_id for row in results if not row.kept} == {605, 620, 800}
    assert len({row.perplexity for row in results if row.doc_id in (701, 702)}) == 1


@pytest.mark.parametrize(
    "settings", [{}, LARGE_DATA_CONF], ids=["broadcast", "shuffled"]
)
def test_quantile_threshold_is_computed_per_language(spark, settings):
    scores_df = spark.range(200).selectExpr(
        "id AS row_key",
        "if(id < 100, 'aa', NULL) AS lang",
        "1 AS n_symbols",
        "pow(2, (id + 1) / 8) AS perplexity",
    )
    with session_settings(spark, settings):
        filtered_df = apply_perplexity_thresholds(
            scores_df, PerplexityLimit(quantile=0.25, tolerance=1, spare_bits=1e-6)
        ).filter("kept")
        assert {row.row_key for row in filtered_df.collect()} == {
            *range(25),
            *range(100, 125),
        }


def test_empty_training_set_gives_uniform_byte_distribution(spark):
    model = train_ngram_model(make_documents_df(spark, []))
    result_df = apply_perplexity_thresholds(
        score_perplexity(make_documents_df(spark, [(1, "text")]), model)
    )
    assert tuples(result_df.select("perplexity", "kept")) == [
        (pytest.approx(256), True)
    ]
    assert (
        apply_perplexity_thresholds(
            score_perplexity(make_documents_df(spark, []), model)
        ).count()
        == 0
    )


def test_job_agrees_with_quality_labels(spark, sample_dir):
    kept_by_id = dict(
        tuples(jobs.perplexity_scores(spark, sample_dir).select("doc_id", "kept"))
    )
    labels = read_input_rows(sample_dir, "labels")
    low_quality_kept, high_quality_kept = (
        [kept_by_id[doc_id] for doc_id, quality, _ in labels if quality == n]
        for n in (0, 1)
    )
    assert all(high_quality_kept) and sum(low_quality_kept) < 0.4 * len(
        low_quality_kept
    )
