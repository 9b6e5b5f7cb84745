"""Tests for the physical plan properties that jobs rely on at scale."""

import re

import pytest

from tabledoc.cli import discover_jobs
from tabledoc.jobs import scalars
from tests.helpers import LARGE_DATA_CONF, get_physical_plan, session_settings

JOBS = discover_jobs()
SCALAR_JOBS = [name for name, job in JOBS.items() if job.__module__ == scalars.__name__]
ROW_XML_JOBS = [
    "xml_publish_auto",
    "xml_publish_raw",
    "xml_publish_path",
    "xml_publish_unwrapped",
]
GENERATORS = [
    "gen_entities",
    "gen_timestamped",
    "gen_sparse_buckets",
    "gen_random_wide",
    "gen_json_payloads",
]
NUMBERING_JOBS = [
    "row_number_global",
    "sort_case_insensitive",
    "order_by_export",
    "xml_publish_report",
]
ROW_DOCUMENT_JOBS = [
    "json_value",
    "json_filter",
    "json_to_xml_products",
    "xml_exist",
    "xml_name_value_pairs",
]
GROUPED_DOCUMENT_JOBS = [
    "event_props_summary",
    "json_open_nested",
    "latest_user_state",
    "spec_name_profile",
]


@pytest.fixture
def plan(spark, awkward_dir):
    with session_settings(spark, LARGE_DATA_CONF):
        yield lambda name: get_physical_plan(JOBS[name](spark, awkward_dir))


@pytest.mark.parametrize("name", [*SCALAR_JOBS, *ROW_XML_JOBS, *GENERATORS])
def test_row_level_jobs_avoid_python_udfs_and_shuffles(plan, name):
    assert not re.search("Exchange|Python|MapInArrow", plan(name))


@pytest.mark.parametrize("name", [*ROW_DOCUMENT_JOBS, *GROUPED_DOCUMENT_JOBS])
def test_documents_are_parsed_once(plan, name):
    assert plan(name).count("ArrowEvalPython") == 1
    assert ("Exchange" in plan(name)) == (name in GROUPED_DOCUMENT_JOBS)


@pytest.mark.parametrize("name", NUMBERING_JOBS)
def test_row_numbering_avoids_windows_and_extra_shuffles(plan, name):
    assert not re.search(r"Window|\bExchange", plan(name))


@pytest.mark.parametrize("name", ["join_top_n_per_parent", "xml_publish_nested"])
def test_window_group_limit_is_applied_before_shuffle(plan, name):
    assert re.search(r"WindowGroupLimit .* 3, Partial", plan(name))


@pytest.mark.parametrize(
    "name", ["join_cross_bounded", "agg_count_product", "above_department_average"]
)
def test_jobs_avoid_cartesian_and_nested_loop_joins(plan, name):
    assert not re.search("CartesianProduct|NestedLoopJoin", plan(name))


def test_key_gap_report_scans_input_once(spark, awkward_dir):
    gaps_df = JOBS["key_gap_report"](spark, awkward_dir)
    gaps_df.collect()
    assert (
        get_physical_plan(gaps_df).partition("== Initial Plan ==")[0].count("FileScan")
        == 1
    )


def test_top_k_avoids_global_sort_and_uses_predicate_pushdown_and_column_pruning(plan):
    top_k_plan = plan("top_k")
    assert "TakeOrderedAndProject" in top_k_plan and "Exchange" not in top_k_plan
    assert "GreaterThan(column1,5000)" in top_k_plan and "column10" not in top_k_plan
