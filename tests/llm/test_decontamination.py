import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tabledoc.llm import jobs
from tabledoc.llm.decontamination import (
    BenchmarkIndex,
    LeakSearch,
    decontaminate,
    find_leaks,
)
from tabledoc.sources.inputs import literal_rows
from tests.helpers import to_multiset, read_input_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    apply_random_edits,
    make_documents_df,
    generate_text,
)


def benchmark(spark, items):
    return literal_rows(spark, items, "item_id long, text string")


def tokenize(text):
    return re.findall(r"[^\W_]+", text.lower())


def min_edit_distance(item_tokens, text_tokens):
    """Return the minimum edit distance from the item to any span of the text, using full dynamic programming."""
    row = [0] * (len(text_tokens) + 1)
    for item_token in item_tokens:
        prev_row, row = row, [row[0] + 1]
        for i, text_token in enumerate(text_tokens):
            row.append(
                min(
                    prev_row[i] + (text_token != item_token),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def test_fuzzy_matching_meets_target_recall_with_exact_edit_distances():
    lengths = [5, 6, 9, 14, 20, 27, 40, 59, 64, 65, 150]
    items = [generate_text(f"item {length}", length) for length in lengths]
    injections = [
        (n % len(items), [0, 0.15, 0.15, 0.15, 0.3][n % 5]) for n in range(440)
    ]
    texts = [
        f"{generate_text(n, n % 4 * 10)} {apply_random_edits(items[item_idx], int(edit_rate * lengths[item_idx]), n)} {generate_text(-n, n % 3 * 10)}"
        for n, (item_idx, edit_rate) in enumerate(injections)
    ]
    distances = {
        (n, item_idx): min_edit_distance(tokenize(items[item_idx]), tokenize(texts[n]))
        for n, (item_idx, _) in enumerate(injections)
    }
    expected = {
        pair: edits
        for pair, edits in distances.items()
        if edits <= 0.15 * lengths[pair[1]]
    }

    index = BenchmarkIndex(pa.array(items), LeakSearch())
    detected = {
        (n, item_idx): edits for n, item_idx, edits, *_ in index.leaks(pa.array(texts))
    }

    assert detected.items() <= expected.items() and len(expected) < len(distances)
    assert all(pair in detected for pair, edits in expected.items() if edits == 0)
    assert (
        np.mean([pair in detected for pair, edits in expected.items() if edits]) >= 0.95
    )


def test_ignores_shuffled_words_and_items_split_across_adjacent_texts():
    words = generate_text("item", 40).split()
    texts = [
        " ".join(part)
        for part in (words[:20], words[20:], random.Random(0).sample(words, 40))
    ]
    assert (
        len(
            BenchmarkIndex(pa.array([" ".join(words)]), LeakSearch()).leaks(
                pa.array(texts)
            )
        )
        == 0
    )


# These questions are synthetic test data.
@pytest.mark.parametrize(
    "item",
    [
        "哪一条河流经过这座古老的城市？",
        "この町でいちばん高い山はどれですか。",
        "แม่น้ำสายใดไหลผ่านเมืองนี้",
    ],
)
def test_detects_embedded_items_in_scripts_without_spaces(item):
    texts = [f"请问{item}请回答", f"请问{item[:8]}某{item[9:]}", item[:7], item[::-1]]
    leaks = BenchmarkIndex(pa.array([item, item[:5]]), LeakSearch()).leaks(
        pa.array(texts)
    )
    assert leaks[:, :4].tolist() == [[0, 0, 0, 2], [1, 0, 1, 2]]


def test_items_with_few_long_words_require_exact_match():
    index = BenchmarkIndex(
        pa.array(["Define oxidative phosphorylation", "abcdefgh" * 4, "it is so"]),
        LeakSearch(),
    )
    texts = [
        "Now DEFINE: oxidative phosphorylation.",
        "Define oxidative stress",
        f"it is so {'abcdefgh' * 4}",
    ]
    assert sorted(index.leaks(pa.array(texts)).tolist()) == [
        [0, 0, 0, 1, 4],
        [2, 1, 0, 3, 4],
    ]
    assert len(index.leaks(pa.array([""]))) == 0


@pytest.mark.parametrize("block_bytes", [400, 1 << 20])
def test_locates_leaks_ignoring_case_and_punctuation(spark, block_bytes):
    first = generate_text("first", 20)
    second = generate_text("second", 30, "cc")
    benchmark_df = benchmark(
        spark, [(1, first), (1, first), (None, second), (3, None), (4, ""), (5, "one")]
    )
    contaminated_rows = [
        (1, f"{generate_text(1, 25_000)} {first}"),
        (None, f"«{second.upper().replace(' ', '” — “')}» {first} {first}"),
    ]
    documents_df = make_documents_df(spark, EDGE_CASE_ROWS + contaminated_rows)
    search = LeakSearch(block_bytes=block_bytes)
    expected = [(1, 1, 0, 25_000, 25_020), (None, None, 0, 0, 30), (None, 1, 0, 30, 50)]
    assert to_multiset(
        find_leaks(documents_df, benchmark_df, search).drop("row_key")
    ) == to_multiset(expected)
    assert to_multiset(
        decontaminate(documents_df, benchmark_df, search)
    ) == to_multiset(make_documents_df(spark, EDGE_CASE_ROWS))


def test_decontaminate_handles_empty_inputs(spark):
    assert decontaminate(
        make_documents_df(spark, EDGE_CASE_ROWS), benchmark(spark, [])
    ).count() == len(EDGE_CASE_ROWS)
    assert (
        decontaminate(
            make_documents_df(spark, []), benchmark(spark, [(1, generate_text(1, 20))])
        ).count()
        == 0
    )
    assert (
        decontaminate(
            make_documents_df(spark, [(1, None)]),
            benchmark(spark, [(1, generate_text(1, 20))]),
        ).count()
        == 1
    )


def test_benchmark_leaks_job_detects_all_exact_matches(spark, sample_dir):
    items = read_input_rows(sample_dir, "benchmark")
    texts = {row[0]: row[1] for row in read_input_rows(sample_dir, "documents")}
    rows = jobs.benchmark_leaks(spark, sample_dir).collect()
    detected = {
        (row.doc_id, int(leak.split(":")[0]))
        for row in rows
        if row.contaminated
        for leak in row.leaks.split(",")
    }
    exact_matches = {
        (doc_id, item_id)
        for doc_id, text in texts.items()
        for item_id, item in items
        if item in text
    }
    assert len(rows) == len(texts) and exact_matches and exact_matches <= detected
    for doc_id, item_id in detected - exact_matches:
        item = tokenize(dict(items)[item_id])
        assert min_edit_distance(item, tokenize(texts[doc_id])) <= 0.15 * len(item)
