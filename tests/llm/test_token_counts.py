import os
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from tabledoc.llm import jobs
from tabledoc.llm.token_counts import count_tokens, load_encoding
from tests.helpers import to_multiset, read_input_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df

TOKENIZER_PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ENCODING = load_encoding(TOKENIZER_PATH)
LIBRARY = Tokenizer.from_file(TOKENIZER_PATH)


def reference_token_counts(texts) -> list[int]:
    return [
        len(encoded.ids)
        for encoded in LIBRARY.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def expected_rows(rows) -> list[tuple]:
    counts = reference_token_counts([row[1] for row in rows])
    return [
        (row[0], len((row[1] or "").encode()), count)
        for row, count in zip(rows, counts)
    ]


@settings(max_examples=150, deadline=None, database=None)
@given(strategies.lists(strategies.text(), min_size=1))
def test_counts_match_reference_on_arbitrary_text(texts):
    assert ENCODING.count(
        pa.array(texts, pa.string())
    ).tolist() == reference_token_counts(texts)


def test_counts_match_reference_on_runs_contractions_special_tokens_and_new_unicode_letters():
    fragments = [
        *"aaa==.0 \n\t'\x1c\x85\u0558\u088f",
        "'ll",
        "'S",
        "  ",
        "the",
        "<|endoftext|>",
        "<|endoftext",
        "🌵",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3_000)]
    texts += [
        unit * n_repeats
        for unit in ("a", "ab", "-", " ", "0")
        for n_repeats in range(70)
    ]
    assert ENCODING.count(pa.array(texts)).tolist() == reference_token_counts(texts)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "none"])
def test_counts_tokens_in_every_row_without_truncation(spark, rows):
    assert to_multiset(
        count_tokens(make_documents_df(spark, rows), ENCODING)
    ) == to_multiset(expected_rows(rows))


def test_job_flags_documents_over_token_limit(spark, sample_dir):
    expected = [
        (*row, row[2] > 1024)
        for row in expected_rows(read_input_rows(sample_dir, "documents"))
    ]
    assert to_multiset(jobs.token_counts(spark, sample_dir)) == to_multiset(expected)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_encoding(TOKENIZER_PATH.replace("byte_bpe_50k", "word_bpe_49k"))
