from datetime import datetime
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tabledoc.sources.inputs import literal_rows
from tabledoc.tables.constraints import ConstraintViolation
from tabledoc.tables.spec import ColumnSpec, Identity, TableSpec
from tabledoc.tables.staging import temporary_table
from tabledoc.tables.stored import COMPACTION_THRESHOLD, BatchId, Database
from tabledoc.tables.versions import (
    ConcurrentWriteError,
    get_current_export_path,
    new_export,
    find_unreferenced_folders,
)
from tests.helpers import to_multiset, tuples

PEOPLE = TableSpec(
    (
        ColumnSpec("id", "int", required=True),
        ColumnSpec("na.me [`x`]", "string", required=True, max_length=3),
        ColumnSpec("team", "string", default="'none'"),
    ),
    key=("id",),
)


def people(spark, *rows):
    return literal_rows(spark, rows, "id string, `na.me [``x``]` string")


def test_table_spec_and_rows_persist_across_sessions(spark, database):
    database.table("people", PEOPLE).append(people(spark, ("1", "Ann")))
    reopened = Database(spark.newSession(), database.path).table(
        "people", PEOPLE.drop("team")
    )
    assert reopened.spec == PEOPLE
    assert tuples(reopened.read()) == [(1, "Ann", "none")]


def test_rejected_append_reports_all_violations_and_leaves_table_unchanged(
    spark, database
):
    table = database.table("people", PEOPLE)
    table.append(people(spark, ("1", "Ann")))
    with pytest.raises(ConstraintViolation) as exc_info:
        table.append(
            people(
                spark,
                ("1", "Bob"),
                ("2", None),
                ("02", "Long"),
                ("two", "Cy"),
                (None, "Di"),
            )
        )
    assert exc_info.value.counts == {
        "not_null:id": 1,
        "type:id": 1,
        "not_null:na.me [`x`]": 1,
        "max_length:na.me [`x`]": 1,
        "key_repeated:id": 2,
        "key_stored:id": 1,
    }
    assert database.open("people").read().count() == 1
    assert find_unreferenced_folders(spark, table.path) == []


def test_unchecked_append_still_fails_on_invalid_cast(spark, database):
    with pytest.raises(PySparkException, match="a value of id is no int"):
        database.table("people", PEOPLE).append(
            people(spark, ("one", "Ann")), check=False
        )
    assert database.open("people").is_empty()


def test_key_comparison_uses_column_collation(spark, database):
    spec = TableSpec(
        (ColumnSpec("code", "string", required=True, collation="UNICODE_CI"),),
        key=("code",),
    )
    table = database.table("codes", spec)
    table.append(literal_rows(spark, [("abc",)], "code string"))
    assert table.read().filter("code = 'ABC'").count() == 1
    with pytest.raises(ConstraintViolation, match="key_stored"):
        table.append(literal_rows(spark, [("ABC",)], "code string"))


def test_values_are_rounded_to_column_precision(spark, database):
    spec = TableSpec(
        (
            ColumnSpec("at", "timestamp_ntz", second_digits=0),
            ColumnSpec("price", "decimal(5,2)"),
        )
    )
    table = database.table("rounded", spec)
    table.append(
        literal_rows(
            spark, [("2024-01-01T00:00:00.5", "123.445")], "at string, price string"
        )
    )
    assert tuples(table.read()) == [(datetime(2024, 1, 1, 0, 0, 1), Decimal("123.45"))]


def test_append_is_idempotent_per_batch_id(spark, database):
    table = database.table("numbers", TableSpec.like(spark.range(1)))
    for writer, batch_number in [("a", 0), ("a", 0), ("b", 0), ("a", 1), ("a", 0)]:
        table.append(spark.range(1), batch=BatchId(writer, batch_number))
    assert database.open("numbers").read().count() == 3


def test_compaction_preserves_rows_and_committed_batch_ids(spark, database):
    table = database.table("small parts", TableSpec.like(spark.range(1)))
    for batch_number in range(3):
        table.append(spark.range(2), batch=BatchId("stream", batch_number))
    table.compact()
    database.create_views()
    assert len(table.read().inputFiles()) == 1 and table.has_taken(BatchId("stream", 2))
    assert tuples(spark.sql("SELECT count(*), sum(id) FROM `small parts`")) == [(6, 3)]


def test_auto_compaction_limits_part_count_without_rewriting_large_parts(
    spark, database
):
    table = database.table_from(
        "log", TableSpec.like(spark.range(1)), spark.range(100_000)
    )
    (large_part,) = table.parts
    for batch_number in range(2 * COMPACTION_THRESHOLD + 2):
        table.append(
            spark.range(1, numPartitions=1), batch=BatchId("stream", batch_number)
        )
        assert large_part in table.parts and len(table.parts) <= COMPACTION_THRESHOLD
    assert table.read().count() == 100_000 + 2 * COMPACTION_THRESHOLD + 2


def test_stale_writer_raises_concurrent_write_error(spark, database):
    first_writer = database.table("people", PEOPLE)
    second_writer = database.table("people", PEOPLE)
    first_writer.append(people(spark, ("1", "Ann")))
    with pytest.raises(ConcurrentWriteError):
        second_writer.append(people(spark, ("1", "Bob")))
    assert tuples(database.open("people").read()) == [(1, "Ann", "none")]


def test_overwriting_table_from_itself_preserves_reader_snapshots(spark, database):
    snapshot_df = database.save("numbers", spark.range(3))
    table = database.open("numbers")
    table.replace(table.read().withColumn("id", F.col("id") + 10))
    assert to_multiset(snapshot_df) == to_multiset([(0,), (1,), (2,)]) and to_multiset(
        table.read()
    ) == to_multiset([(10,), (11,), (12,)])
    assert len(find_unreferenced_folders(spark, table.path)) == 1


def test_open_resolves_latest_version(database):
    table = database.table("people", PEOPLE)
    for version in range(2, 20):
        table.truncate()
        assert database.open("people").version == version


def test_tables_with_special_names_can_be_saved_and_dropped(spark, database):
    names = ["..", "_hidden", "a/b:c", "test[table]", "zöne 50%"]
    for name in names:
        assert database.save(name, spark.range(2)).count() == 2
    database.open("a/b:c").drop()
    assert sorted(database.table_names()) == [name for name in names if name != "a/b:c"]
    with pytest.raises(FileNotFoundError):
        database.open("a/b:c").read()
    assert database.table("a/b:c", PEOPLE).is_empty()


@pytest.mark.parametrize(
    "declare",
    [
        lambda: PEOPLE.add(ColumnSpec("ID", "int")),
        lambda: PEOPLE.alter("id", required=False),
        lambda: TableSpec(PEOPLE.columns, identity=Identity("team")),
        lambda: Identity("id", step=0),
    ],
)
def test_invalid_table_spec_is_rejected(declare):
    with pytest.raises(ValueError):
        declare()


def test_interrupted_export_does_not_replace_current_export(spark, database):
    path = database.path_of("export")
    with new_export(spark, path) as committed_path:
        spark.range(1).write.parquet(committed_path)
    with pytest.raises(InterruptedError), new_export(spark, path) as uncommitted_path:
        spark.range(1).write.parquet(uncommitted_path)
        raise InterruptedError
    assert get_current_export_path(spark, path) == committed_path
    assert find_unreferenced_folders(spark, path) == [uncommitted_path]


@pytest.mark.parametrize("shared", [False, True])
def test_temporary_table_is_dropped_on_failure(spark, shared):
    with pytest.raises(InterruptedError), temporary_table(
        spark.range(2), shared=shared
    ) as temp_table:
        temp_table.append(spark.range(3))
        assert spark.table(temp_table.view_name).count() == 5
        assert spark.newSession().catalog.tableExists(temp_table.view_name) == shared
        paths = [Path(urlparse(uri).path) for uri in temp_table.rows.inputFiles()]
        raise InterruptedError
    assert not spark.catalog.tableExists(temp_table.view_name)
    assert paths and not any(path.exists() for path in paths)
