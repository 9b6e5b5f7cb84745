"""All addresses, card numbers and phone numbers in these tests are synthetic."""

import hashlib
import random
import re
import tracemalloc
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from tabledoc.llm import jobs
from tabledoc.llm.personal_data import (
    KINDS,
    bootstrap_tagger,
    find_personal_data,
    find_pattern_spans,
    redact_personal_data,
)
from tabledoc.llm.ragged import offsets_of
from tabledoc.llm.tagger import (
    EMBEDDING,
    HIDDEN,
    WINDOW_MARGIN,
    WINDOW_MIDDLE,
    Tagger,
    viterbi,
)
from tests.helpers import to_multiset, read_input_rows
from tests.llm.corpus import (
    CLEAN_ROWS,
    LOW_QUALITY_ROWS,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def reference_spans(text):
    def is_valid(kind, value):
        digits = re.findall("[0-9]", value)
        luhn = sum(
            sum(map(int, str(int(digit) * (1 + pos % 2))))
            for pos, digit in enumerate(reversed(digits))
        )
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        if kind == "card":
            return 14 <= len(digits) <= 19 and luhn % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    matches = [
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    spans = [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def path_score(scores, transitions, tags):
    return scores[np.arange(len(tags)), tags].sum() + sum(
        transitions[tag_pair] for tag_pair in pairwise([0, *tags, 0])
    )


@pytest.fixture(scope="module")
def tagger(spark):
    return bootstrap_tagger(
        make_documents_df(
            spark,
            [
                *CLEAN_ROWS,
                *EDGE_CASE_ROWS,
                (200, "Write to ann@example.org or 10.0.0.1."),
            ],
        )
    )


def test_pattern_spans_match_reference_on_random_text():
    fragments = [
        *"a@..+- ()0",
        "25",
        "256",
        "1.2.3",
        "x@y.z",
        "4111 1111",
        "11111111",
        "+1 555",
        "010 0199",
        "é",
        "٣",
    ]
    rng, seen_kinds = random.Random(0), set()
    for text in (
        "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(20_000)
    ):
        assert find_pattern_spans(text) == reference_spans(text)
        seen_kinds |= {span.kind for span in find_pattern_spans(text)}
    assert seen_kinds == set(KINDS)


def test_pattern_matching_takes_linear_time_on_long_character_runs():
    text = "a" * 500_000 + "@ " + "1" * 500_000 + " " + "0" * 9_000 + ".1.1.1"
    assert find_pattern_spans(text) == [("ip", 1_000_003, 1_009_009)]


def test_viterbi_finds_highest_scoring_path():
    rng = np.random.default_rng(0)
    offsets = offsets_of([3, 1, 6, 4, 6])
    scores = rng.normal(size=(offsets[-1], 3))
    transitions = rng.normal(size=(3, 3))
    decoded_tags = viterbi(scores, offsets, transitions)
    for start, end in pairwise(offsets):
        paths = product(range(3), repeat=end - start)
        best_path = max(
            paths, key=lambda tags: path_score(scores[start:end], transitions, tags)
        )
        assert tuple(decoded_tags[start:end]) == best_path


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = {
        "embedding": (130, EMBEDDING),
        "lstm": (2, 4 * HIDDEN, EMBEDDING + HIDDEN + 1),
        "output": (2, 3, HIDDEN),
        "transitions": (3, 3),
    }
    weights = {name: rng.normal(0.1, 0.4, shape) for name, shape in shapes.items()}
    symbols = rng.integers(130, size=(5, 2))
    tags = rng.integers(3, size=(5, 2))

    def loss(overrides):
        network = Tagger(("x",), **(weights | overrides))
        total = 0
        for scores, true_tags in zip(
            np.moveaxis(network.emissions(symbols), 2, 0), tags.T
        ):
            path_scores = [
                path_score(scores, network.transitions, path)
                for path in product(range(3), repeat=5)
            ]
            total += np.logaddexp.reduce(path_scores) - path_score(
                scores, network.transitions, true_tags
            )
        return total

    for name, gradient in Tagger(("x",), **weights).gradients(symbols, tags).items():
        step = rng.normal(0, 1e-6, shapes[name])
        loss_delta = loss({name: weights[name] + step}) - loss(
            {name: weights[name] - step}
        )
        assert loss_delta == pytest.approx(2 * (gradient * step).sum(), rel=1e-4)


def test_tagger_detects_alternate_pii_formats_and_ignores_similar_non_pii(
    spark, tagger
):
    pii_variants = {
        "jane.doe [at] example [dot] org": "email",
        "bob(at)example.com": "email",
        "(212) 555-0147": "phone",
        "415-555-0199": "phone",
        "192[.]0[.]2[.]44": "ip",
        "4111.1111.1111.1111": "card",
    }
    non_pii = ["2024-03-15", "v2.10.3", "$1,299.00", "1234567890"]
    non_pii += ["999.300.1.1", "4111 1111 1111 1112", "+1 555", "a@b"]
    texts = [
        f"{generate_text(n, 30)} {value} {generate_text(-n, 20)}"
        for n, value in enumerate([*pii_variants, *non_pii])
    ]
    rows = find_personal_data(
        make_documents_df(spark, enumerate(texts)), tagger
    ).collect()
    assert {
        texts[row.doc_id][start:end]: kind
        for row in rows
        for kind, start, end in row.spans
    } == pii_variants
    assert not any(row.base_spans for row in rows)


def test_spans_are_not_split_at_window_boundaries(tagger):
    value = "name [at] example [dot] com"
    filler = generate_text(0, 200)
    starts = [1, *range(WINDOW_MIDDLE - 30, WINDOW_MIDDLE + 3), 2 * WINDOW_MIDDLE - 10]
    spans = tagger.tag(
        pa.array([f"{filler[: start - 1]} {value} {filler}" for start in starts])
    )
    assert spans == [[("email", start, start + len(value))] for start in starts]


@pytest.mark.parametrize("count", [0, 1, 50])
def test_inference_emissions_match_training_emissions(tagger, count):
    symbols = np.random.default_rng(0).integers(
        130, size=(WINDOW_MIDDLE + 2 * WINDOW_MARGIN, count), dtype=np.uint8
    )
    expected = tagger.emissions(symbols)[WINDOW_MARGIN:-WINDOW_MARGIN]
    assert np.array_equal(list(tagger._middle_emissions(symbols)), expected)


def test_inference_peak_memory_is_below_bidirectional_hidden_state_size(tagger):
    texts = pa.array([generate_text(0, 200)[:WINDOW_MIDDLE]] * 500)
    tracemalloc.start()
    tagger.tag(texts)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < len(texts) * WINDOW_MIDDLE * 2 * HIDDEN * tagger.lstm.itemsize


def test_preserves_null_ids_duplicate_rows_and_empty_texts(spark, tagger):
    text = "Please call (212) 555-0147 today"
    result_df = find_personal_data(
        make_documents_df(
            spark, [(None, text), (1, text), (1, text), (2, ""), (3, None)]
        ),
        tagger,
    )
    spans = [(row.doc_id, list(map(tuple, row.spans))) for row in result_df.collect()]
    phone_spans = [("phone", 12, 26)]
    assert to_multiset(spans) == to_multiset(
        [(None, phone_spans), (1, phone_spans), (1, phone_spans), (2, []), (3, [])]
    )


def test_redaction_replaces_only_pii(spark, tagger):
    unchanged_rows = [*CLEAN_ROWS, *LOW_QUALITY_ROWS[:3], *EDGE_CASE_ROWS]
    long_text = generate_text(1, 30_000)
    pii_rows = [
        (1, "🌵 a@10.0.0.1, +49 30 5550 1234; or (212) 555-0147 then"),
        (None, f"{long_text} 4111-1111-1111-1111"),
    ]
    expected_rows = [
        (1, "🌵 [EMAIL], [PHONE]; or [PHONE] then"),
        (None, f"{long_text} [CARD]"),
    ]
    redacted_df = redact_personal_data(
        make_documents_df(spark, unchanged_rows + pii_rows), tagger
    )
    assert to_multiset(redacted_df.drop("n_chars")) == to_multiset(
        make_documents_df(spark, unchanged_rows + expected_rows).drop("n_chars")
    )


def test_handles_empty_input_and_null_text(spark, tagger):
    assert find_personal_data(make_documents_df(spark, []), tagger).count() == 0
    assert find_personal_data(
        make_documents_df(spark, [(1, None)]), tagger
    ).collect() == [(1, [], [])]


def test_job_counts_and_hashes_pattern_spans(spark, sample_dir):
    texts = {row[0]: row[1] for row in read_input_rows(sample_dir, "documents")}
    rows = jobs.personal_data(spark, sample_dir).collect()
    assert (
        len(rows) == len(texts) and sum(row.n_tagged for row in rows) <= len(rows) / 200
    )
    for row in rows:
        spans = reference_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert [row[f"n_{kind}"] for kind in KINDS] == [
            sum(span[0] == kind for span in spans) for kind in KINDS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in serialized_spans
        ] == serialized_spans
