from dataclasses import replace
from decimal import Decimal

import pytest

from tabledoc.jobs import schemas
from tabledoc.plans.comparison import CompareOptions
from tabledoc.plans.data_loss import build_data_loss_rules
from tabledoc.plans.migration import SchemaChange, migrate
from tabledoc.sources.inputs import literal_rows
from tabledoc.tables.spec import ColumnSpec, TableSpec
from tabledoc.tables.stored import StoredTable
from tests.awkward_tables import WIDE_RECORDS
from tests.helpers import to_multiset, tuples

ROWS = [
    (1, "12", Decimal("1.25")),
    (2, "012", Decimal("999.99")),
    (3, None, Decimal("1.25")),
]


@pytest.fixture
def table(spark, database):
    df = literal_rows(spark, ROWS, "id int, code string, price decimal(5,2)")
    return database.table_from("items", TableSpec.like(df, key=("id",)), df)


def migrate_to(table, target_spec, **options):
    return migrate(table, SchemaChange("test", table.spec, target_spec), **options)


@pytest.mark.parametrize(
    ("old", "new", "losses"),
    [
        ("int", "bigint", []),
        ("int", "decimal(10,0)", []),
        ("int", "decimal(9,0)", ["overflow"]),
        ("decimal(5,2)", "decimal(6,3)", []),
        ("decimal(5,2)", "decimal(5,3)", ["overflow"]),
        ("decimal(5,2)", "decimal(4,1)", ["overflow", "round"]),
        ("decimal(5,2)", "int", ["round"]),
        ("string", "int", ["convert"]),
    ],
)
def test_builds_only_applicable_data_loss_rules(spark, old, new, losses):
    rules = build_data_loss_rules(
        *(TableSpec((ColumnSpec("x", data_type),)) for data_type in (old, new))
    )
    assert [rule.name for rule in rules] == losses


@pytest.mark.parametrize(
    ("change", "reason"),
    [
        (lambda spec: spec.alter("code", data_type="int"), "convert:code (1 rows)"),
        (lambda spec: spec.alter("code", max_length=2), "cut:code (1 rows)"),
        (
            lambda spec: spec.alter("price", data_type="decimal(4,1)"),
            "overflow:price (1 rows), round:price (2 rows)",
        ),
        (lambda spec: spec.drop("code"), "drop:code (2 rows)"),
        (lambda spec: spec.alter("code", required=True), "missing: code (1 rows)"),
        (
            lambda spec: replace(spec.alter("price", required=True), key=("price",)),
            "key_repeated:price (2 rows)",
        ),
    ],
)
def test_unsafe_migration_is_rejected_and_leaves_table_unchanged(
    table, database, change, reason
):
    original_spec = table.spec
    result = migrate_to(table, change(original_spec))
    assert not result.applied and reason in result.reason
    assert database.open("items").spec == original_spec and to_multiset(
        database.open("items").read()
    ) == to_multiset(ROWS)


def test_allow_data_loss_applies_lossy_migration(table):
    target_spec = table.spec.alter("code", max_length=2).alter(
        "price", data_type="decimal(4,1)"
    )
    assert migrate_to(table, target_spec, allow_data_loss=True).applied
    assert sorted(tuples(table.read())) == [
        (1, "12", Decimal("1.3")),
        (2, "01", None),
        (3, None, Decimal("1.3")),
    ]


def test_backfill_prefers_column_default_over_type_default(table):
    result = migrate_to(
        table,
        table.spec.alter("code", required=True, default="'n/a'"),
        fill_required=True,
    )
    assert result.filled == {"code": 1}
    assert tuples(table.read().filter("id = 3").select("code")) == [("n/a",)]


def test_new_columns_support_map_type_and_current_timestamp_default(table):
    timestamp_column = ColumnSpec(
        "seen_at", "timestamp", required=True, default="current_timestamp()"
    )
    assert migrate_to(
        table, table.spec.add(timestamp_column, ColumnSpec("tags", "map<string,int>"))
    ).applied
    assert table.read().select("seen_at").dropna().distinct().count() == 1


def test_metadata_only_migration_does_not_rewrite_data(table):
    original_parts = table.parts
    assert migrate_to(
        table, table.spec.alter("code", max_length=3).alter("price", required=True)
    ).applied
    assert table.parts == original_parts and table.spec["code"].max_length == 3


def test_schema_change_is_identified_by_content_not_name(table):
    first_change = SchemaChange(
        "test", table.spec, table.spec.add(ColumnSpec("a", "int"))
    )
    assert [migrate(table, first_change).reason for _ in range(2)] == [
        "applied",
        "applied earlier",
    ]
    assert migrate_to(table, table.spec.add(ColumnSpec("b", "int"))).reason == "applied"
    assert table.read().columns[-2:] == ["a", "b"]


def test_corrupt_rewrite_fails_verification_before_commit(table, monkeypatch):
    write_part = StoredTable.write_part
    monkeypatch.setattr(
        StoredTable,
        "write_part",
        lambda self, rows, spec: write_part(self, rows.fillna(""), spec),
    )
    result = migrate_to(table, table.spec.alter("id", data_type="bigint"))
    assert not result.applied and "verification failed" in result.reason
    assert to_multiset(table.read()) == to_multiset(ROWS)


def test_migration_log_records_each_result_and_reason(spark, awkward_dir, database):
    schemas.migrate_table(spark, awkward_dir, database.path)
    log = {
        row.change_name: (row.applied, row.reason)
        for row in database.open("migration_log").read().collect()
    }
    assert {
        name: (applied, reason.partition(":")[0])
        for name, (applied, reason) in log.items()
    } == {
        "widen numbers": (True, "applied"),
        "shorten remarks": (False, "data loss"),
        "add column12": (False, "drift"),
    }


def test_migrate_fill_required_logs_rejection_and_backfill_counts(
    spark, awkward_dir, database
):
    schemas.migrate_fill_required(spark, awkward_dir, database.path)
    null_counts = {
        f"column{n}": sum(row[n] is None for row in WIDE_RECORDS) for n in range(1, 6)
    }
    fill_counts = {
        row.applied: row.filled
        for row in database.open("migration_log").read().collect()
    }
    assert fill_counts == {
        False: {},
        True: {**null_counts, "revision": len(WIDE_RECORDS)},
    }


def test_schema_diff_can_ignore_column_order_collation_and_excluded_tables(
    spark, awkward_dir
):
    options = CompareOptions(
        True, True, excluded_tables=(("CORE", "A View"), ("odd]name.", "gone"))
    )
    diff_df = schemas.schema_diff(spark, awkward_dir, options=options)
    assert sorted(
        tuples(diff_df.select("column_name", "change_kind", "differences"))
    ) == [
        ("code", "changed", "max_length"),
        ("id", "changed", "is_nullable"),
        ("new", "added", None),
        ("note", "changed", "max_length"),
        ("old", "dropped", None),
        ("price", "changed", "num_scale"),
    ]
