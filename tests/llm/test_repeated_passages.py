import random

import numpy as np
import pytest

from tabledoc.llm import jobs, repeated_passages
from tabledoc.llm.compact_windows import compact_windows, join_intervals
from tabledoc.llm.ragged import offsets_of
from tabledoc.llm.repeated_passages import (
    PassageSearch,
    find_repeated_passages,
    remove_repeated_passages,
)
from tests.helpers import (
    LARGE_DATA_CONF,
    to_multiset,
    read_input_rows,
    session_settings,
    tuples,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    apply_random_edits,
    make_documents_df,
    split_lowercase_words,
    generate_text,
    words_of,
)


def expand_window_keys(windows) -> dict:
    return {
        start: key
        for key, first, last, _ in zip(*windows)
        for start in range(first, last + 1)
    }


def reference_exact_duplicates(rows) -> dict[int, set]:
    """Map each doc_id to the word positions of its 50-word passages that also occur in a document with a lower ID."""
    seen, duplicate_positions = set(), {}
    for doc_id, text, *_ in sorted(rows):
        words = split_lowercase_words(text)
        passages = [
            hash(tuple(words[start : start + 50])) for start in range(len(words) - 49)
        ]
        duplicate_positions[doc_id] = {
            start + n
            for start, passage in enumerate(passages)
            if passage in seen
            for n in range(50)
        }
        seen.update(passages)
    return duplicate_positions


def reference_near_duplicates(rows) -> dict[int, set]:
    """Map each doc_id to the word positions to remove, comparing every passage with all passages of lower-ID documents."""
    seen, duplicate_positions = set(), {}
    for doc_id, text in sorted(rows):
        words, duplicate_positions[doc_id] = split_lowercase_words(text), set()
        shingles = [
            hash(tuple(words[start : start + 5])) for start in range(len(words) - 4)
        ]
        passages = [
            frozenset(shingles[start : start + 46]) for start in range(len(words) - 49)
        ]
        for start, passage in enumerate(passages):
            for other in seen:
                if 9 * len(passage & other) >= 4 * (len(passage) + len(other)):
                    shared_positions = [
                        pos
                        for pos in range(start, start + 46)
                        if shingles[pos] in other
                    ]
                    duplicate_positions[doc_id].update(
                        range(shared_positions[0], shared_positions[-1] + 5)
                    )
        seen.update(passages)
    return duplicate_positions


def generate_variants(template_id: int, count: int) -> list[str]:
    """Generate variants of a synthetic 60-word template, each with two words replaced."""
    words = words_of(generate_text(f"template {template_id}", 60))
    rng = random.Random(template_id)
    edit_positions = [rng.sample(range(60), 2) for _ in range(count)]
    return [
        " ".join(
            f"v{n}" if pos in edit_positions[n] else word
            for pos, word in enumerate(words)
        )
        for n in range(count)
    ]


def get_removed_positions(row) -> set:
    return {pos for start, end in row.spans for pos in range(start, end)}


@pytest.mark.parametrize("different_tokens", [1, 6, 2**40])
def test_compact_windows_cover_each_passage_once_with_its_minhash(different_tokens):
    offsets = offsets_of([0, 19, 20, 21, 3_000, 0, 500])
    width = 20
    tokens = (
        np.random.default_rng(0)
        .integers(different_tokens, size=offsets[-1])
        .astype(np.uint64)
    )
    starts = [
        start
        for first, end in zip(offsets, offsets[1:])
        for start in range(first, end - width + 1)
    ]
    windows_by_hash, minhashes = [], []
    for hash_index in range(3):
        hashes = compact_windows(tokens, offsets, 1, hash_index).key
        windows_by_hash.append(
            windows := compact_windows(tokens, offsets, width, hash_index)
        )
        minhashes.append([hashes[start : start + width].min() for start in starts])
        assert expand_window_keys(windows) == dict(zip(starts, minhashes[-1]))
        assert (
            (windows.last - windows.first + 1).sum()
            == len(starts)
            > 7 * len(windows.key)
        )
    assert expand_window_keys(join_intervals(windows_by_hash)) == dict(
        zip(starts, np.sum(minhashes, axis=0))
    )


def test_removes_exact_and_near_duplicates_from_all_but_earliest_document(
    spark, monkeypatch
):
    common_passage = words_of(generate_text("common", 60))
    long_passage = words_of(generate_text("long passage", 700))
    with_substitution = [*long_passage[:30], "new", *long_passage[31:70]]
    with_insertion = [*long_passage[300:330], "new", *long_passage[330:370]]
    reworded = [
        f"x{n}" if n % 10 == 5 else word for n, word in enumerate(common_passage)
    ]
    passages = {
        1: long_passage,
        2: long_passage,
        3: with_substitution,
        4: with_insertion,
        5: long_passage[500:540],
        6: reworded,
    }
    passages |= dict.fromkeys(range(10, 310), common_passage)
    rows = [
        (
            n,
            f"{generate_text(n, 100 + n)} a{n} {' '.join(words)} z{n} {generate_text(-n, 30)}",
        )
        for n, words in passages.items()
    ]

    monkeypatch.setattr(repeated_passages, "SHARD_TEXT_BYTES", 50_000)
    with session_settings(spark, LARGE_DATA_CONF):
        actual = {
            row.doc_id: row
            for row in remove_repeated_passages(
                make_documents_df(spark, rows[::-1])
            ).collect()
        }

    for n, text in rows:
        if n in (1, 5, 6, 10):
            assert (actual[n].text, actual[n].spans, actual[n].source_ids) == (
                text,
                [],
                [],
            )
        else:
            assert (
                actual[n].text
                == f"{generate_text(n, 100 + n)} a{n} z{n} {generate_text(-n, 30)}"
            )
            assert actual[n].spans == [(101 + n, 101 + n + len(passages[n]))]
            assert (
                actual[n].source_ids[0] == (1 if n < 10 else 10)
                and actual[n].source_ids[-1] < n
            )
    assert sum(len(row.source_ids) for row in actual.values()) < 3 * len(rows)


def test_earlier_partial_match_does_not_mask_exact_duplicates(spark):
    passages = [words_of(generate_text(f"passage {n}", 50)) for n in range(30)]
    partial_matches = [
        (n, " ".join(words[:40]) + " other " + generate_text(n, 30))
        for n, words in enumerate(passages)
    ]
    duplicates = [
        (base_id + n, " ".join(words))
        for base_id in (100, 200)
        for n, words in enumerate(passages)
    ]
    matches_df = find_repeated_passages(
        make_documents_df(spark, partial_matches + duplicates), PassageSearch(bands=1)
    ).drop("row_key")
    assert sorted(tuples(matches_df)) == [(200 + n, 0, 50, 100 + n) for n in range(30)]


@pytest.mark.parametrize(
    "settings", [{}, LARGE_DATA_CONF], ids=["broadcast", "shuffled"]
)
def test_near_duplicate_removal_matches_brute_force_with_many_earlier_variants(
    spark, settings
):
    rows, expected = [], {}
    for template_id in range(20):
        texts = generate_variants(template_id, 12)
        variant_rows = list(
            enumerate(
                [*texts, apply_random_edits(texts[-1], 1, template_id)],
                100 * template_id,
            )
        )
        rows, expected = rows + variant_rows, expected | reference_near_duplicates(
            variant_rows
        )
    with session_settings(spark, settings):
        actual = {
            row.doc_id: get_removed_positions(row)
            for row in remove_repeated_passages(
                make_documents_df(spark, rows)
            ).collect()
        }
    assert all(expected[100 * template_id + 12] for template_id in range(20))
    assert [doc_id for doc_id in expected if actual[doc_id] != expected[doc_id]] == []


def test_similar_passages_in_earliest_document_do_not_mask_exact_match(spark):
    rows = []
    for n in range(30):
        texts = generate_variants(n, 8)
        rows += [
            (n, " ".join(f"{text} {generate_text(text, 60)}" for text in texts)),
            (100 + n, texts[-1]),
        ]
    cleaned_texts = dict(
        tuples(
            remove_repeated_passages(make_documents_df(spark, rows)).select(
                "doc_id", "text"
            )
        )
    )
    assert [
        n for n, text in rows if cleaned_texts[n] != (text if n < 100 else "")
    ] == []


def search_and_count_pairs(spark, monkeypatch, rows) -> tuple[dict[int, set], int]:
    """Return the word positions removed from each document and the number of candidate span pairs compared."""
    verify = repeated_passages._verify_stretches
    pair_counts = []

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return verify(pairs, *args)

    monkeypatch.setattr(repeated_passages, "_verify_stretches", verify_spy)
    monkeypatch.setattr(repeated_passages, "SHARD_TEXT_BYTES", 50_000)
    removed_positions = {
        row.doc_id: get_removed_positions(row)
        for row in remove_repeated_passages(make_documents_df(spark, rows)).collect()
    }
    return removed_positions, sum(pair_counts)


def test_avoids_all_pairs_comparison_for_repeated_word_runs(spark, monkeypatch):
    # Synthetic texts with long runs of repeated words.
    rows = [
        (n, f"a{n % 17} " * 30 + "the " * (50 + n % 23) + f"z{n % 19} " * 30)
        for n in range(300)
    ]
    removed_positions, pair_count = search_and_count_pairs(spark, monkeypatch, rows)
    assert removed_positions == reference_near_duplicates(rows)
    assert pair_count < 10 * len(rows)


def test_avoids_all_pairs_comparison_for_large_near_duplicate_cluster(
    spark, monkeypatch
):
    # Each row is a copy of a synthetic template with one word replaced.
    words = words_of(generate_text("template", 52))
    rows = [
        (
            n,
            " ".join(
                f"v{n}" if pos == 12 + 7 * (n % 5) else w for pos, w in enumerate(words)
            ),
        )
        for n in range(400)
    ]
    removed_positions, pair_count = search_and_count_pairs(spark, monkeypatch, rows)
    assert removed_positions == reference_near_duplicates(rows)
    assert pair_count < 10 * len(rows)


def test_multi_round_candidate_search_matches_brute_force(spark, monkeypatch):
    rows = list(enumerate(generate_variants(0, 120)))
    monkeypatch.setattr(repeated_passages, "WAVE_GROWTH", 3)
    assert search_and_count_pairs(spark, monkeypatch, rows)[
        0
    ] == reference_near_duplicates(rows)


def test_edge_case_rows_are_unchanged_unless_they_duplicate_a_lower_id_document(spark):
    duplicates = [
        (9013, EDGE_CASE_ROWS[7][1].upper()),
        (9012, EDGE_CASE_ROWS[10][1]),
        (9014, "echo " * 300),
    ]
    documents_df = make_documents_df(
        spark, [*EDGE_CASE_ROWS, *duplicates, (None, EDGE_CASE_ROWS[10][1])]
    )
    cleaned_df = remove_repeated_passages(documents_df).select("doc_id", "text")
    expected = (
        [(row[0], row[1] or "") for row in EDGE_CASE_ROWS]
        + [(n, "") for n, _ in duplicates]
        + [(None, EDGE_CASE_ROWS[10][1])]
    )
    assert to_multiset(cleaned_df) == to_multiset(expected)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).count() == 0


def test_job_removes_all_exact_duplicates_and_preserves_unrelated_text(
    spark, sample_dir
):
    documents = read_input_rows(sample_dir, "documents")
    texts = {row[0]: row[1] for row in documents}
    duplicate_positions = reference_exact_duplicates(documents)
    rows = jobs.repeated_passages(spark, sample_dir).collect()
    assert len(rows) == len(texts) and any(duplicate_positions.values())
    for row in rows:
        removed_positions, words = get_removed_positions(row), split_lowercase_words(
            texts[row.doc_id]
        )
        assert duplicate_positions[
            row.doc_id
        ] <= removed_positions and row.n_removed_words == len(removed_positions)
        assert split_lowercase_words(row.text) == [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        source_text = " ".join(
            word
            for source_id in row.source_ids
            for word in split_lowercase_words(texts[source_id])
        )
        for start, end in row.spans:
            assert (
                np.mean(
                    [
                        " ".join(words[n : n + 5]) in source_text
                        for n in range(start, end - 4)
                    ]
                )
                >= 0.8
            )
