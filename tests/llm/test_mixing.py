from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest

from tabledoc.llm import jobs
from tabledoc.llm.mixing import MixConfig, mix_sources, plan_mix
from tests.helpers import (
    LARGE_DATA_CONF,
    to_multiset,
    read_input_rows,
    session_settings,
    tuples,
)
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, words_of


def reference_targets(rows) -> tuple[Counter, dict]:
    sizes = Counter()
    for _, text, _, source, *_ in rows:
        sizes[source] += len(words_of(text))
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((3, 1, 2))
        )
    )
    targets = {}
    while weights:
        budget_per_weight = (
            Fraction(3, 2) * sizes.total() - sum(targets.values())
        ) / sum(weights.values())
        capped = [
            source
            for source in weights
            if budget_per_weight * weights[source] > 2 * sizes[source]
        ]
        targets |= {
            source: min(budget_per_weight * weights.pop(source), 2 * sizes[source])
            for source in capped or [*weights]
        }
    return sizes, {source: float(target) for source, target in targets.items()}


@pytest.mark.parametrize(
    "settings", [{}, LARGE_DATA_CONF], ids=["broadcast", "shuffled"]
)
def test_caps_targets_and_redistributes_excess_by_weight(spark, settings):
    sizes, targets = reference_targets(EDGE_CASE_ROWS)
    with session_settings(spark, settings):
        plan = plan_mix(make_documents_df(spark, EDGE_CASE_ROWS)).collect()
    assert to_multiset((row.doc_id, row.size) for row in plan) == to_multiset(
        (row[0], len(words_of(row[1]))) for row in EDGE_CASE_ROWS
    )
    assert {row.source: row.source_size for row in plan} == sizes
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    assert all(
        row.copies in (int(row.rate), int(row.rate) + 1) and row.copies <= 2
        for row in plan
    )


def test_mix_contains_planned_copies_and_preserves_columns(spark):
    documents_df = make_documents_df(spark, EDGE_CASE_ROWS)
    mixed_df = mix_sources(documents_df.repartition(5))
    planned_copies = [
        (row.doc_id, n + 1)
        for row in plan_mix(documents_df).collect()
        for n in range(row.copies)
    ]
    assert mixed_df.columns == [*documents_df.columns, "copy_no"]
    assert to_multiset(mixed_df.select("doc_id", "copy_no")) == to_multiset(
        planned_copies
    )
    assert set(to_multiset(mixed_df.drop("copy_no"))) <= set(to_multiset(documents_df))


def test_fractional_sampling_is_unbiased_and_depends_on_seed(spark):
    documents_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "'a b' AS text", "nullif(string(id % 3), '0') AS source"
    )
    first_plan_df, second_plan_df = (
        plan_mix(documents_df, MixConfig({None: 1, "1": 4}, budget=0.5, seed=seed))
        for seed in (1, 2)
    )
    copies = dict(tuples(first_plan_df.groupBy("source").sum("copies")))
    assert copies == pytest.approx({None: 3_000, "1": 12_000, "2": 0}, abs=150)
    assert to_multiset(first_plan_df) != to_multiset(second_plan_df)


def test_job_meets_source_targets_within_tolerance(spark, sample_dir):
    _, targets = reference_targets(read_input_rows(sample_dir, "documents"))
    rows = jobs.source_mix(spark, sample_dir).collect()
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert source_rows[0].target == pytest.approx(target)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= 2 * sum(row.size**2 for row in source_rows) ** 0.5
        )


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert (
        plan_mix(make_documents_df(spark, [])).count()
        == mix_sources(make_documents_df(spark, [(1, None)])).count()
        == 0
    )
    with pytest.raises(ValueError):
        MixConfig((1, -1))
