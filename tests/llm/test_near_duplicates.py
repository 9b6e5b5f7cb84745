import random
from itertools import combinations

import numpy as np
import pytest

from tabledoc.llm import jobs, near_duplicates
from tabledoc.llm.components import connected_components
from tabledoc.llm.near_duplicates import (
    UNIVERSE,
    CirculantMinHash,
    drop_near_duplicates,
    group_near_duplicates,
)
from tabledoc.sources.inputs import literal_rows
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
)


def reference_connected_components(nodes, edges) -> dict:
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parent[high] = low
    return {node: find(node) for node in nodes}


def reference_duplicate_groups(rows, threshold_percent) -> list[tuple]:
    shingles = {}
    for doc_id, text, *_ in rows:
        words = split_lowercase_words(text)
        shingles[doc_id] = (
            {hash(tuple(words[n : n + 5])) for n in range(max(len(words) - 4, 1))}
            if words
            else set()
        )
    candidate_pairs = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a] and 0.7 < len(shingles[b]) / len(shingles[a]) < 1.4
    ]
    overlap_sizes = {(a, b): len(shingles[a] & shingles[b]) for a, b in candidate_pairs}
    edges = [
        (a, b)
        for (a, b), n in overlap_sizes.items()
        if n and 100 * n >= threshold_percent * len(shingles[a] | shingles[b])
    ]
    roots = reference_connected_components(shingles, edges)
    return [
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    ]


def test_minhash_signature_uses_circulant_shifts_and_estimates_jaccard_similarity():
    minhash = CirculantMinHash()
    rng = np.random.default_rng(0)
    initial_perm = rng.permutation(UNIVERSE)
    circulant_perm = rng.permutation(UNIVERSE)
    shingles = rng.integers(2**62, size=5_000)
    expected = [
        circulant_perm[initial_perm[shingles % UNIVERSE] - shift].min()
        for shift in range(192, 0, -1)
    ]
    assert minhash.signature(shingles).tolist() == expected
    matches = [
        minhash.signature(chunk[:75]) == minhash.signature(chunk[25:])
        for chunk in shingles.reshape(-1, 100)
    ]
    assert np.mean(matches) == pytest.approx(0.5, abs=0.02)


def test_groups_match_brute_force_for_many_documents_near_threshold(spark, monkeypatch):
    original = generate_text("crowd", 150)
    edit_chain = [generate_text("chain", 200)]
    texts = [apply_random_edits(original, 1 + n % 5, n) for n in range(200)]
    texts += (
        [apply_random_edits(text, 1, "again") for text in texts[::3]]
        + texts[:20]
        + [text.upper() for text in texts[:5]]
    )
    for step in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], 2, step))
    rows = list(zip(random.Random(0).sample(range(-500, 500), 400), texts + edit_chain))
    expected = reference_duplicate_groups(rows, 85)
    assert 50 < len({root for _, _, root, _ in expected}) < 200

    monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", 25)
    with session_settings(spark, LARGE_DATA_CONF):
        assert to_multiset(
            group_near_duplicates(
                make_documents_df(spark, rows), CirculantMinHash(85)
            ).drop("row_key")
        ) == to_multiset(expected)


def test_deduplication_keeps_one_complete_row_per_group(spark):
    words = [f"w{n}" for n in range(24)]
    dissimilar_rows = [
        (1, " ".join(words)),
        (3, " ".join(words[5:])),
        (4, "É"),
        (5, "é"),
    ]
    expected = [
        *EDGE_CASE_ROWS[:4],
        *EDGE_CASE_ROWS[5:10],
        *EDGE_CASE_ROWS[11:],
        *dissimilar_rows,
    ]
    threshold_duplicate = (2, "\n".join(words[:20]))
    null_id_duplicate = (None, EDGE_CASE_ROWS[7][1])
    documents_df = make_documents_df(
        spark,
        [
            *expected,
            EDGE_CASE_ROWS[4],
            EDGE_CASE_ROWS[10],
            threshold_duplicate,
            null_id_duplicate,
        ],
    )
    assert to_multiset(drop_near_duplicates(documents_df)) == to_multiset(
        make_documents_df(spark, expected)
    )


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(make_documents_df(spark, [])).count() == 0


def test_job_matches_brute_force(spark, sample_dir):
    expected = reference_duplicate_groups(read_input_rows(sample_dir, "documents"), 85)
    assert to_multiset(jobs.near_duplicates(spark, sample_dir)) == to_multiset(expected)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = (
        [(n, n + 1) for n in range(40)] + [(999, n) for n in range(100, 400)] + [(7, 7)]
    )
    edges += [(rng.randrange(400, 900), rng.randrange(400, 900)) for _ in range(300)]
    expected = {
        node: root
        for node, root in reference_connected_components(range(1_000), edges).items()
        if node != root
    }
    components_df = connected_components(literal_rows(spark, edges, "a long, b long"))
    assert sorted(tuples(components_df)) == sorted(expected.items())
