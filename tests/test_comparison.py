"""Tests for how column definitions are shuffled when comparing two databases."""

import re

import pytest
from pyspark.sql import functions as F

from tabledoc.plans import comparison
from tabledoc.sources.inputs import literal_rows
from tabledoc.sources.scratch import materialize
from tests.helpers import (
    LARGE_DATA_CONF,
    to_multiset,
    get_physical_plan,
    session_settings,
)

SMALL_TABLES = [
    (f"t{table}", table, f"c{column}", "int")
    for table in range(100)
    for column in range(3)
]


def make_catalog_df(spark, columns):
    df = literal_rows(
        spark,
        columns,
        "table_name string, object_id bigint, column_name string, type_name string",
    )
    other_attributes = [name for name in comparison.ATTRIBUTES if name != "type_name"]
    return df.withColumns(
        {"schema_name": F.lit("s"), **dict.fromkeys(other_attributes, F.lit(1))}
    )


def test_small_tables_are_matched_with_single_shuffle_by_table(spark, monkeypatch):
    plans = []
    catalog_df = make_catalog_df(spark, SMALL_TABLES)
    monkeypatch.setattr(
        comparison,
        "materialize",
        lambda df: plans.append(get_physical_plan(df)) or materialize(df),
    )
    assert comparison.column_differences(catalog_df, catalog_df).isEmpty()
    (shuffle,) = re.findall(r"Exchange hashpartitioning\(.*", "\n".join(plans))
    assert "table_name" in shuffle and "column_name" not in shuffle


@pytest.mark.parametrize("name", ["wide", None])
def test_wide_table_is_partitioned_by_column(spark, name):
    catalog_df = make_catalog_df(
        spark,
        SMALL_TABLES + [(name, 500, f"c{column}", "int") for column in range(300)],
    )
    with session_settings(spark, LARGE_DATA_CONF):
        matched_df = comparison.match_columns(
            catalog_df, catalog_df, comparison.ATTRIBUTES, by_table=True
        )
        rows = matched_df.select("table_name", F.spark_partition_id()).collect()
    assert (
        len(rows) == 600
        and len({partition_id for table, partition_id in rows if table == name}) > 4
    )


def test_diff_handles_null_names_duplicates_and_name_collisions(spark):
    shared = [*SMALL_TABLES, *[("Busy", 200, "same", "int")] * 100]
    source = [
        *shared,
        ("busy", 200, "new", "int"),
        ("T1", -1, "C0", "text"),
        ("t2", 2, None, None),
    ]
    target = [*shared, *[("gone", 300, "c", "int")] * 2, (None, 301, "c", "int")]
    assert to_multiset(
        comparison.column_differences(
            make_catalog_df(spark, source), make_catalog_df(spark, target)
        )
    ) == to_multiset(
        [
            ("s", "busy", "new", "added", None, "int", None, False),
            ("s", "t1", "c0", "changed", "type_name", "text", "int", False),
            ("s", "t2", None, "added", None, None, None, False),
            ("s", "gone", "c", "dropped", None, None, "int", True),
        ]
    )
