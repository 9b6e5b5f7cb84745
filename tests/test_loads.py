from datetime import UTC, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tabledoc.jobs import feeds
from tabledoc.jobs import loads as load_jobs
from tabledoc.operators import generate
from tabledoc.sources import text_files
from tabledoc.sources.inputs import literal_rows, read_table
from tabledoc.tables import loads
from tabledoc.tables.constraints import ConstraintViolation
from tabledoc.tables.spec import ColumnSpec, Identity, TableSpec
from tabledoc.tables.stored import BatchId
from tabledoc.tables.upserts import UpsertTable
from tests.awkward_tables import NOON
from tests.helpers import (
    to_multiset,
    read_input_rows,
    session_settings,
    tuples,
    write_table,
)


def expected_accepted_rows(data_dir):
    rows = read_input_rows(data_dir, "text_entries")
    return [
        row
        for row in rows
        if row[1] is not None and len(row[1]) <= 50 and row[2] is not None
    ]


def test_long_text_seed_assigns_sequential_ids_and_single_timestamp(
    spark, data_dir, database
):
    entries = sorted(
        expected_accepted_rows(data_dir),
        key=lambda row: (row[0] is not None, row[0] or 0, row[1:]),
    )
    start_time = datetime.now(UTC).replace(tzinfo=None, microsecond=0)
    stored = sorted(tuples(load_jobs.long_text_seed(spark, data_dir, database.path)))
    assert [row[:4] for row in stored] == [
        (n, label, text, len(text)) for n, (_, label, text) in enumerate(entries, 1)
    ]
    timestamps = {row[4] for row in stored}
    assert len(timestamps) <= 1 and all(
        ts >= start_time and not ts.microsecond for ts in timestamps
    )
    rejected = to_multiset(
        database.open("long_texts_rejected").read().drop("reject_reason")
    )
    assert rejected + to_multiset(entries) == to_multiset(
        read_input_rows(data_dir, "text_entries")
    )


def test_identity_keys_respect_start_and_step_across_loads(
    spark, awkward_dir, database
):
    input_count = len(
        read_input_rows(awkward_dir, "products_json")
        + read_input_rows(awkward_dir, "products_xml")
    )
    for load_no in (1, 2):
        stored_df = load_jobs.identity_append(
            spark, awkward_dir, database.path, first=100, step=-5, load_no=load_no
        )
        assert to_multiset(stored_df.select("product_key")) == to_multiset(
            (100 - 5 * n,) for n in range(load_no * input_count)
        )


def test_identity_resumes_after_explicit_key_and_rejected_load_consumes_no_keys(
    spark, database
):
    columns = (
        ColumnSpec("id", "bigint", required=True),
        ColumnSpec("name", "string", required=True),
    )
    table = database.table("named", TableSpec(columns, ("id",), Identity("id")))
    loads.append_with_identity(table, literal_rows(spark, ["a"], "name string"))
    table.append(literal_rows(spark, [(50, "b")], table.spec.schema))
    with pytest.raises(ConstraintViolation):
        loads.append_with_identity(table, literal_rows(spark, [(None,)], "name string"))
    loads.append_with_identity(table, literal_rows(spark, ["c"], "name string"))
    assert sorted(tuples(table.read())) == [(1, "a"), (50, "b"), (51, "c")]


def test_incomplete_table_is_reloaded_once(spark, database):
    employees_df = generate.employees(spark, 20)
    incomplete_df = employees_df.limit(19).selectExpr("*", "0 AS load_run")
    table = database.table_from("staff", load_jobs.LOADED_EMPLOYEES, incomplete_df)
    assert [
        load_jobs.repair_employee_table(table, employees_df, run_no)
        for run_no in (1, 2)
    ] == [True, False]
    assert to_multiset(table.read()) == to_multiset(employees_df.selectExpr("*", "1"))


def test_employee_refresh_skips_table_with_enough_rows(spark, tmp_path):
    employees = [(n, "Kept", "", "", Decimal("1.00")) for n in range(500)]
    write_table(tmp_path, "employees", employees)
    write_table(tmp_path, "timed_rows", [])
    assert to_multiset(
        load_jobs.employee_table_refresh(spark, tmp_path)
    ) == to_multiset(row + row[1:] for row in employees)


@pytest.mark.parametrize("broadcast_limit", ["-1", "200b", "10m"])
def test_merge_rewrites_only_files_with_changed_keys(spark, database, broadcast_limit):
    df = spark.range(400, numPartitions=4).selectExpr("id", "1 AS version")
    table = database.table_from("versions", TableSpec.like(df, key=("id",)), df)
    for changes in ([(5, 2), (6, 0), (400, 1)], [(5, 3), (5, 3), (105, 2)]):
        files_before = set(table.read().inputFiles())
        with session_settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
        ):
            loads.merge_latest(
                table,
                literal_rows(spark, changes, table.spec.schema),
                [F.desc("version")],
            )
        assert len(files_before & set(table.read().inputFiles())) >= 2
    assert to_multiset(table.read()) == to_multiset(
        (dict.fromkeys(range(401), 1) | {5: 3, 105: 2}).items()
    )


def test_scattered_upserts_write_only_changes_until_compaction_threshold(
    spark, database
):
    df = spark.range(30_000, numPartitions=4).selectExpr("id", "0 AS version")
    initial_parts = database.table_from(
        "versions", TableSpec.like(df, key=("id",)), df
    ).parts
    table, expected = UpsertTable(
        database, "versions", [F.desc("version")]
    ), dict.fromkeys(range(30_000), 0)
    for batch_no, (version, step) in enumerate(
        [(2, 151), (1, 151), (-1, 2), (3, 9_000)]
    ):
        changes_df = spark.range(0, 30_100, step).selectExpr(
            "id", f"{version} AS version"
        )
        table.upsert(changes_df, batch=BatchId("feed", batch_no))
        expected |= {
            key: max(version, expected.get(key, version))
            for key in range(0, 30_100, step)
        }
        assert dict(tuples(table.read())) == expected and table.read().count() == len(
            expected
        )
        assert table.changes.read().count() == [200, 400, 15_450, 4][batch_no]
        assert (table.folded.parts == initial_parts) == (batch_no < 3)


def test_inserted_and_quarantined_rows_reconcile_with_feed(spark, data_dir, database):
    stored_df = (
        feeds.employee_feed_load(spark, data_dir, database.path)
        .select("feed_id")
        .dropna()
    )
    quarantined_df = (
        database.open("inserted_employees_rejected")
        .read()
        .dropna(subset="reject_reason")
        .select("feed_id")
    )
    assert to_multiset(stored_df) + to_multiset(quarantined_df) == to_multiset(
        {row[:1] for row in read_input_rows(data_dir, "employee_feed")}
    )


@pytest.mark.parametrize("feed_format", ["csv", "json"])
def test_feed_load_supports_text_formats(spark, awkward_dir, tmp_path, feed_format):
    write = {"csv": text_files.write_csv, "json": text_files.write_json_lines}[
        feed_format
    ]
    write(read_table(spark, awkward_dir, "employee_feed"), f"{tmp_path}/feed")
    loaded_df = feeds.employee_feed_load(
        spark, awkward_dir, feed_dir=f"{tmp_path}/feed", feed_format=feed_format
    )
    assert to_multiset(loaded_df) == to_multiset(
        feeds.employee_feed_load(spark, awkward_dir)
    )


@pytest.mark.parametrize("feed_format", ["csv", "json"])
def test_malformed_lines_are_quarantined_once_and_valid_rows_load(
    spark, awkward_dir, tmp_path, database, feed_format
):
    malformed_lines = {
        "csv": ["1,2", "x,,,,,,,"],
        "json": ['{"feed_id": "x"}', '{"feed'],
    }[feed_format]
    feed_df = read_table(spark, awkward_dir, "employee_feed")
    feed_dir = tmp_path / "feed"
    {"csv": text_files.write_csv, "json": text_files.write_json_lines}[feed_format](
        feed_df, str(feed_dir)
    )
    # This file is corrupted on purpose.
    (feed_dir / "broken").write_text(
        "\n".join(
            [",".join(feed_df.columns)] * (feed_format == "csv") + malformed_lines
        )
    )
    for _ in range(2):
        loaded_df = feeds.employee_feed_load(
            spark, awkward_dir, database.path, str(feed_dir), feed_format
        )
    assert to_multiset(loaded_df) == to_multiset(
        feeds.employee_feed_load(spark, awkward_dir)
    )
    assert sorted(
        line for line, _ in tuples(database.open("inserted_employees_malformed").read())
    ) == sorted(malformed_lines)


def test_upsert_quarantines_invalid_rows_with_first_violation(
    spark, awkward_dir, database
):
    feeds.employee_feed_upsert(spark, awkward_dir, database.path)
    assert dict(
        tuples(
            database.open("current_employees_rejected")
            .read()
            .select("feed_id", "reject_reason")
        )
    ) == {
        **dict.fromkeys(range(4, 11), "number:salary_text"),
        11: "not_null:salary_text",
        26: "max_length:full_name",
        27: "not_null:employee_id",
        28: "not_null:employee_id",
    }


def test_only_valid_batches_are_committed_to_history(spark, awkward_dir, database):
    feeds.batch_commit_log(spark, awkward_dir, database.path)
    history_df = database.open("feed_history").read().select("batch_id", "feed_id")
    assert sorted(tuples(history_df)) == [(2, 20), (2, 21), (4, 24), (5, 25)]


def test_valid_feed_loads_once_and_rerun_is_rejected_for_existing_key(
    spark, tmp_path, database
):
    write_table(tmp_path, "employees", [(1, "Old", "", "", Decimal(1))])
    write_table(tmp_path, "employee_feed", [(9, 1, NOON, 2, "New", "", "", "2")])
    for is_rejected in (False, True):
        report = tuples(feeds.constraint_check(spark, tmp_path, database.path))
        assert [row[:4] for row in report if row[2]] == [
            ("key_stored", "employee_id", 1, 9)
        ] * is_rejected
        assert {row[4] for row in report} == {is_rejected}
        assert to_multiset(
            database.open("employees").read().select("full_name")
        ) == to_multiset([("Old",), ("New",)])
