from datetime import datetime
from decimal import Decimal
from functools import partial

import pytest

from tabledoc.jobs import schemas
from tabledoc.plans.comparison import CompareOptions
from tabledoc.plans.deployment import (
    CATALOG,
    CATALOG_COLUMNS,
    ROWS,
    ROWS_SPEC,
    DeployedTable,
    DeploymentError,
    DeploySettings,
    deploy,
)
from tabledoc.session import run_concurrently
from tabledoc.sources.inputs import literal_rows
from tabledoc.tables.constraints import ConstraintViolation
from tabledoc.tables.stored import Database
from tests.helpers import (
    LARGE_DATA_CONF,
    to_multiset,
    read_input_rows,
    session_settings,
    stopping_after,
    tuples,
)

SCHEMA = "Odd].name"


def column(
    name,
    type_name="int",
    length=0,
    digits=(0, 0),
    nullable=True,
    collation=None,
    key_no=None,
    seed=None,
):
    return name, type_name, length, *digits, nullable, collation, key_no, seed, seed


TARGET = {
    "Widened": [column("Id")],
    "Narrowed": [column("Note", "nvarchar", 50)],
    "Obsolete": [column("Id")],
    "Unused": [column("Id")],
    "Same": [column("Id")],
}
TARGET_ROWS = {
    "Widened": [["1"]],
    "Narrowed": [["abcdef"]],
    "Obsolete": [["1"]],
    "Same": [["7"]],
}
SOURCE = {
    "widened": [column("note", "xml", -1), column("id", "bigint")],
    "narrowed": [column("note", "nvarchar", 3)],
    "same": [column("id")],
    "fresh": [
        column("id", key_no=1),
        column("b", "bit"),
        column("t", "datetime2"),
        column("n", "decimal", 0, (5, 2)),
    ],
}


def make_catalog_df(spark, tables):
    rows = [
        (SCHEMA, table, object_id, name, column_no, *attributes)
        for object_id, (table, columns) in enumerate(tables.items())
        for column_no, (name, *attributes) in enumerate(columns, 1)
    ]
    types = "string string bigint string int string int int int boolean string int bigint bigint".split()
    return literal_rows(
        spark, rows, ", ".join(map(" ".join, zip(CATALOG_COLUMNS, types)))
    )


def create_target_database(
    spark, path, tables=TARGET, table_rows=TARGET_ROWS
) -> Database:
    database = Database(spark, path)
    database.save(CATALOG, make_catalog_df(spark, tables))
    rows = [
        (SCHEMA.lower(), name.lower(), list(tables).index(name), row)
        for name in table_rows
        for row in table_rows[name]
    ]
    database.table_from(ROWS, ROWS_SPEC, literal_rows(spark, rows, ROWS_SPEC.schema))
    return database


def outcomes(spark, target, source=SOURCE, **settings) -> dict:
    log_df = deploy(make_catalog_df(spark, source), target, DeploySettings(**settings))
    return dict(tuples(log_df.select("table_name", "outcome")))


def read_target_rows(target) -> list:
    return sorted(tuples(target.open(ROWS).read().select("table_name", "row_values")))


BLOCKED = {"narrowed": "blocked", "obsolete": "blocked"}
SAFE_DEPLOY_OUTCOMES = {
    **BLOCKED,
    "widened": "rebuilt",
    "unused": "dropped",
    "fresh": "created",
}
SAFE_DEPLOY_CONTENTS = [
    ("narrowed", ["abcdef"]),
    ("obsolete", ["1"]),
    ("same", ["7"]),
    ("widened", [None, "1"]),
]


def test_blocks_data_loss_unless_allowed(spark, tmp_path):
    target = create_target_database(spark, tmp_path)
    assert outcomes(spark, target) == SAFE_DEPLOY_OUTCOMES
    assert read_target_rows(target) == SAFE_DEPLOY_CONTENTS

    assert outcomes(spark, target, drop_tables_not_in_source=False) == {
        "narrowed": "blocked",
        "obsolete": "kept",
    }
    assert outcomes(spark, target, block_on_data_loss=False) == {
        "narrowed": "rebuilt",
        "obsolete": "dropped",
    }
    assert read_target_rows(target) == [
        ("narrowed", ["abc"]),
        ("same", ["7"]),
        ("widened", [None, "1"]),
    ]
    assert outcomes(spark, target) == {}

    new_table = DeployedTable(target, SCHEMA, "Fresh")
    row = (1, True, datetime(2024, 1, 2, 3), Decimal("1.50"))
    new_table.append(literal_rows(spark, [row], new_table.spec.schema))
    assert tuples(new_table.read()) == [row] and read_target_rows(target)[0] == (
        "fresh",
        ["1", "1", "2024-01-02T03:00:00", "1.50"],
    )
    with pytest.raises(ConstraintViolation, match="key_stored"):
        new_table.append(new_table.read())
    with pytest.raises(LookupError):
        DeployedTable(target, SCHEMA, "Obsolete")


def test_checks_rows_for_drift_and_key_violations_and_reports_dropped_keys(
    spark, tmp_path
):
    code_column = partial(column, "code", "varchar", 9, collation="general_CI_AS")
    cases = {
        "drifted": ([column("id")], [column("id", "bigint")], [["1"], ["2", None]]),
        "unkeyed": (
            [column("id", nullable=False, key_no=1, seed=1)],
            [column("id")],
            [["1"]],
        ),
        "keyed": ([code_column()], [code_column(key_no=1)], [["a"], ["A"], ["b"]]),
        "required": (
            [column("id")],
            [column("id"), column("n", nullable=False)],
            [["1"]],
        ),
    }
    tables, source, table_rows = (
        {name: case[n] for name, case in cases.items()} for n in range(3)
    )
    target = create_target_database(spark, tmp_path, tables, table_rows)
    rows_before = read_target_rows(target)
    with session_settings(spark, LARGE_DATA_CONF):
        log_df = deploy(make_catalog_df(spark, source), target, DeploySettings())
    assert sorted(
        tuples(log_df.select("table_name", "outcome", "reason", "key_changes"))
    ) == [
        ("drifted", "blocked", "drift: 1 rows don't have the catalog's columns", None),
        ("keyed", "blocked", "the new key repeats: 2 rows", "primary_key added"),
        ("required", "blocked", "required values are missing: 1 rows", None),
        ("unkeyed", "rebuilt", None, "identity dropped, primary_key dropped"),
    ]
    assert read_target_rows(target) == rows_before

    lenient_outcomes = outcomes(
        spark, target, source, block_on_drift=False, fill_required=True
    )
    assert lenient_outcomes == {
        "drifted": "rebuilt",
        "keyed": "blocked",
        "required": "rebuilt",
    }
    assert ("drifted", ["2"]) in read_target_rows(target) and (
        "required",
        ["1", "0"],
    ) in read_target_rows(target)


def test_converts_values_and_blocks_lossy_conversions_by_default(spark, tmp_path):
    price_type = ("decimal", 0, (4, 2))
    guid = "0a1b2c3d-0000-1111-2222-333344445555"
    lossless = [
        (("int",), "7.00", "7"),
        (price_type, "-0.5", "-0.50"),
        (("bit",), "1", "1"),
    ]
    lossless += [
        (("uniqueidentifier",), guid, guid),
        (("xml",), "plain", "plain"),
        (("float",), "1e3", "1e3"),
    ]
    lossless += [
        (("date",), "2024-02-29T00:00:00", "2024-02-29"),
        (("nvarchar", 2), "🌵é", "🌵é"),
        (("int",), None, None),
    ]
    lossy = [
        (("int",), "2147483648", None),
        (("int",), "1.5", "2"),
        (("bigint",), "one", None),
        (("bit",), "2", None),
    ]
    lossy += [
        (price_type, "99.995", None),
        (price_type, "1.005", "1.01"),
        (("datetime",), "2019", None),
        (("xml",), "<a", None),
    ]
    lossy += [
        (("datetime2",), "2024-12-31T23:59:59.5", "2025-01-01T00:00:00"),
        (("nvarchar", 1), "🌵é", "🌵"),
    ]
    cases = {f"t{n:02}": case for n, case in enumerate(lossless + lossy)}
    source = {
        name: [column("x", *definition)] for name, (definition, _, _) in cases.items()
    }
    table_rows = {name: [[value]] for name, (_, value, _) in cases.items()}
    target = create_target_database(
        spark, tmp_path, dict.fromkeys(cases, [column("x", "varchar", -1)]), table_rows
    )

    assert outcomes(spark, target, source) == {
        name: "rebuilt" if cases[name] in lossless else "blocked" for name in cases
    }
    assert set(outcomes(spark, target, source, block_on_data_loss=False).values()) == {
        "rebuilt"
    }
    assert read_target_rows(target) == [
        (name, [converted]) for name, (_, _, converted) in cases.items()
    ]


def test_deployment_resumes_after_interruption_at_any_step(spark, tmp_path):
    step_limits = {tmp_path / str(steps): steps for steps in range(1, 5)}
    targets = [create_target_database(spark, path) for path in step_limits]

    def deploy_until_interrupted(target):
        with pytest.raises(InterruptedError):
            outcomes(spark, target)

    with stopping_after(step_limits):
        run_concurrently(
            spark, *(partial(deploy_until_interrupted, target) for target in targets)
        )
    assert [target.open(CATALOG).version for target in targets] == [1, 1, 1, 2]
    with pytest.raises(DeploymentError, match="stopped"):
        DeployedTable(targets[2], SCHEMA, "Widened")
    resumed_outcomes = run_concurrently(
        spark, *(partial(outcomes, spark, target) for target in targets)
    )
    assert resumed_outcomes == [*[SAFE_DEPLOY_OUTCOMES] * 3, BLOCKED]
    assert all(read_target_rows(target) == SAFE_DEPLOY_CONTENTS for target in targets)


def test_resuming_with_different_source_is_blocked_as_drift(spark, tmp_path):
    target = create_target_database(spark, tmp_path)
    other_source = {**SOURCE, "later": [column("id")]}
    with pytest.raises(InterruptedError), stopping_after(1):
        outcomes(spark, target)
    with pytest.raises(DeploymentError, match="drift"):
        outcomes(spark, target, other_source)
    assert outcomes(spark, target, other_source, block_on_drift=False) == {
        **SAFE_DEPLOY_OUTCOMES,
        "later": "created",
    }


def test_settings_round_trip_and_reject_unknown_keys(spark, tmp_path):
    settings = DeploySettings(
        CompareOptions(excluded_tables=(("a", "b"),)), fill_required=True
    )
    settings.save(spark, str(tmp_path / "saved.json"))
    assert DeploySettings.load(spark, str(tmp_path / "saved.json")) == settings
    (tmp_path / "typo.json").write_text('{"block_on_dataloss": false}')
    with pytest.raises(TypeError, match="block_on_dataloss"):
        DeploySettings.load(spark, str(tmp_path / "typo.json"))


def test_full_catalog_deployment_follows_plan_and_preserves_rows(
    spark, data_dir, database
):
    log_df = schemas.schema_deploy_all(spark, data_dir, database.path)
    plan_df = schemas.schema_change_plan(spark, data_dir)
    assert to_multiset(
        log_df.filter("added + dropped + changed > 0").select(plan_df.columns[:-1])
    ) == to_multiset(plan_df.drop("blocked"))
    applied_outcomes = {
        ("create", "created"),
        ("alter", "rebuilt"),
        ("drop", "dropped"),
    }
    blocked_df = log_df.filter("outcome = 'blocked'")
    assert (
        set(tuples(log_df.subtract(blocked_df).select("plan_action", "outcome")))
        <= applied_outcomes
    )

    input_rows = read_input_rows(data_dir, "target_rows")
    assert database.open(ROWS).read().count() == len(input_rows)
    nonempty_table_outcomes = {
        outcome
        for (outcome,) in tuples(log_df.filter("stored_rows > 0").select("outcome"))
    }
    assert nonempty_table_outcomes == ({"rebuilt", "blocked"} if input_rows else set())
    assert to_multiset(
        schemas.schema_deploy_all(spark, data_dir, database.path)
    ) == to_multiset(blocked_df)
