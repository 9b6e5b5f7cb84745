"""Test jobs on small inputs against hand-computed results. All people and products are fictional."""

import json
from datetime import datetime
from decimal import Decimal

from tabledoc.jobs import (
    catalog,
    events,
    json_products,
    json_users,
    ordering,
    reports,
    schemas,
)
from tabledoc.plans.keys import KeyOptions
from tabledoc.tables.spec import ColumnSpec, Identity, TableSpec
from tabledoc.tables.stored import Database
from tests.awkward_tables import NOON
from tests.helpers import (
    LARGE_DATA_CONF,
    to_multiset,
    session_settings,
    tuples,
    write_table,
)


def export(users, timestamp=None) -> str:
    return json.dumps({"users": users, "metadata": {"timestamp": timestamp}})


def catalog_object(object_id, object_type="U", modified=NOON):
    return object_id, f"o{object_id}", object_type, None, 1, 0, NOON, modified


def test_sorts_objects_by_type_nulls_first_then_modified_desc(spark, tmp_path):
    old_ts = datetime(2020, 1, 1)
    expected = [
        (None, NOON, 8),
        (None, old_ts, 2),
        ("F", old_ts, 9),
        ("U", NOON, 3),
        ("U", NOON, 7),
        ("U", old_ts, 1),
    ]
    for batch in (expected[::-2], expected[-2::-2]):
        write_table(
            tmp_path,
            "catalog_objects",
            [catalog_object(key, object_type, ts) for object_type, ts, key in batch],
        )
    with session_settings(spark, LARGE_DATA_CONF):
        assert [
            row[:3] for row in tuples(ordering.order_by(spark, tmp_path))
        ] == expected


def test_latest_user_state_prefers_latest_export_then_highest_id_then_last_entry(
    spark, tmp_path
):
    latest = 1, export(
        [{"id": 7, "name": "a"}, {"id": "7", "name": "last", "active": True}],
        "2025-02-01T00:00:00Z",
    )
    older = 2, export(
        [{"id": 7, "name": "old"}, {"id": 8, "name": "tied"}, {"name": "no id"}],
        "2025-01-01T00:00:00.9",
    )
    tied = (
        3,
        export([{"id": 8, "name": "higher", "email": "b@x"}], "2025-01-01T00:00:00"),
    )
    write_table(
        tmp_path,
        "user_documents",
        [latest, older, latest, tied, (4, export([{"id": 8}], "soon")), (5, "{")],
    )
    expected = [("7", "last", None, "true", 1, 3), ("8", "higher", "b@x", None, 3, 3)]
    assert to_multiset(json_users.latest_user_state(spark, tmp_path)) == to_multiset(
        expected
    )


def test_role_counts_deduplicate_employees_and_exports(spark, tmp_path):
    employees = [
        (1, "A@x", "Sales"),
        (2, "a@x ", "Sales"),
        (3, "b@x", "Sales"),
        (4, "a@x", "sales"),
        (5, "c@x", "Idle"),
    ]
    write_table(
        tmp_path,
        "employees",
        [
            (key, "", email, department, Decimal(0))
            for key, email, department in employees
        ],
    )
    ann = {"email": " a@X", "active": True, "roles": ["admin", "admin", 5]}
    bob = {"email": "b@x", "active": "true"}
    first_export = (
        1,
        export(
            [
                ann,
                bob | {"roles": ["admin", "Admin"]},
                {"email": "c@x", "active": 1, "roles": ["admin"]},
            ]
        ),
    )
    second_export = (2, export([bob | {"roles": ["admin"]}, ann | {"roles": "x"}]))
    write_table(tmp_path, "user_documents", [first_export, first_export, second_export])
    expected = [
        ("Sales", "admin", 3, 2),
        ("Sales", "Admin", 1, 1),
        ("sales", "admin", 1, 1),
    ]
    assert to_multiset(
        json_users.role_counts_by_department(spark, tmp_path)
    ) == to_multiset(expected)


def test_json_open_array_preserves_element_values(spark, tmp_path):
    write_table(
        tmp_path,
        "user_documents",
        [(1, '{"users": [3.10, "x", null, false, [ 1 ], {"id": 2}]}'), (2, "[1]")],
    )
    assert [
        row[1:] for row in sorted(tuples(json_users.json_open_array(spark, tmp_path)))
    ] == [
        (0, "number", None, "3.10"),
        (1, "string", None, "x"),
        (2, "null", None, None),
        (3, "boolean", None, "false"),
        (4, "array", None, "[1]"),
        (5, "object", "2", '{"id":2}'),
    ]


def test_unpivots_specs_and_explodes_arrays_one_level(spark, tmp_path):
    specs = ['{"a": 1.50, "b": [" x", [2], null], "a": 0, "c": []}', '[{"k": 1}]', "1"]
    documents = [f'{{"specs": {text}}}' for text in specs]
    write_table(
        tmp_path, "products_json", [(n, None, text) for n, text in enumerate(documents)]
    )
    assert to_multiset(
        json_products.json_name_value_pairs(spark, tmp_path).drop("product_name")
    ) == to_multiset(
        [
            (0, 0, "a", None, "number", "1.50", None),
            (0, 1, "b", 0, "string", " x", None),
            (0, 1, "b", 1, "array", None, "[2]"),
            (0, 1, "b", 2, "null", None, None),
            (0, 2, "c", None, "array", None, "[]"),
            (1, 0, None, None, "object", None, '{"k":1}'),
        ]
    )


def test_brand_summary_deduplicates_listings_and_averages_rounded_prices(
    spark, tmp_path
):
    documents = [
        '{"brand": "A", "price": 1.005, "inStock": true}',
        '{"brand": "A", "price": "2", "inStock": "true"}',
        '{"brand": "A", "price": 2, "inStock": "True"}',
        '{"brand": "A", "price": 1e2}',
        '{"brand": "a", "price": 99999999.995}',
        '{"brand": ["A"], "price": -3}',
        '[{"brand": "A"}]',
    ]
    write_table(
        tmp_path,
        "products_json",
        [(1, "", text) for text in [*documents, documents[0]]],
    )
    assert to_multiset(
        json_products.brand_price_summary(spark, tmp_path)
    ) == to_multiset(
        [
            ("A", 4, 2, Decimal("1.01"), Decimal("2.00"), Decimal("1.670000")),
            ("a", 1, 0, None, None, None),
            (None, 1, 0, Decimal("-3.00"), Decimal("-3.00"), Decimal("-3.000000")),
        ]
    )


def test_only_scalars_with_valid_names_become_xml_elements(spark, tmp_path):
    documents = [
        '{"brand": "B&O", "specs": {"z": 1.50, "a b": 1, "e": "", "z": 2, "n": null, "l": [1], "t": "<\\r>"}}',
        '{"brand": {}, "specs": {}}',
        '{"brand": "no specs", "specs": [1]}',
    ]
    write_table(
        tmp_path,
        "products_json",
        [(key, "", text) for key, text in zip((1, None, 3), documents)],
    )
    first_xml = "<product><brand>B&amp;O</brand><specs><z>1.50</z><e></e><t>&lt;&#x0D;&gt;</t></specs></product>"
    expected = [(1, first_xml, 3), (None, "<product><specs></specs></product>", 0)]
    assert to_multiset(
        json_products.json_to_xml_products(spark, tmp_path)
    ) == to_multiset(expected)


def test_event_summary_filters_on_integer_property_above_fifty(spark, tmp_path):
    included = [
        ("view", 2.0, '{"k": 51}'),
        ("view", None, '{"k": "54"}'),
        (None, None, '{"k": 60, "k": 1}'),
    ]
    excluded = [
        ("view", 9.0, props)
        for props in (
            '{"k": 50}',
            '{"k": 60.0}',
            '{"k": 2147483648}',
            '{"K": 60}',
            None,
        )
    ]
    write_table(
        tmp_path, "events", [(1, NOON, 1, *event) for event in included + excluded]
    )
    expected = [("view", 2, 52, 2.0, 2.0), (None, 1, 60, None, None)]
    assert to_multiset(events.event_props_summary(spark, tmp_path)) == to_multiset(
        expected
    )


def test_counts_text_entries_by_line_count(spark, tmp_path, database):
    write_table(
        tmp_path,
        "text_entries",
        [(1, "", text) for text in (None, "", "a", "a\r\nb", "a\rb\n")],
    )
    reports.stage_temp_table(spark, tmp_path, database.path)
    assert to_multiset(database.open("line_counts").read()) == to_multiset(
        [(None, 1), (0, 1), (1, 1), (2, 1), (3, 1)]
    )


def test_pagination_fills_pages_and_preserves_child_rows(spark, tmp_path):
    write_table(tmp_path, "catalog_objects", map(catalog_object, (1, 2, 3)))
    column_keys = [(1, 9), (1, 2), (1, 4), (1, 1), (1, 7), (2, 5), (404, 1)]
    write_table(
        tmp_path,
        "catalog_columns",
        [(*key, "c", "int", 0, 0, 0, True, None) for key in column_keys],
    )
    pages_df = catalog.join_nest_pages(spark, tmp_path, 2).select(
        "object_id", "page_no", "column_list.column_no"
    )
    assert sorted(tuples(pages_df)) == [
        (1, 1, [1, 2]),
        (1, 2, [4, 7]),
        (1, 3, [9]),
        (2, 1, [5]),
        (3, 1, []),
    ]


def test_schema_key_diff_compares_stored_databases(spark, tmp_path):
    columns = (
        ColumnSpec("A", "int", required=True),
        ColumnSpec("b", "int", required=True),
    )
    source = Database(spark, tmp_path / "source")
    target = Database(spark, tmp_path / "target")
    source.table("Orders", TableSpec(columns, ("b", "A"), Identity("A", first=100)))
    target.table("orders", TableSpec(columns, ("A", "b"), Identity("A")))
    database_paths = {"source_database": source.path, "target_database": target.path}
    key_diff = (
        "",
        "orders",
        "primary_key",
        "",
        "changed",
        ["b", "a"],
        ["a", "b"],
        None,
        None,
        None,
        None,
    )
    identity_diff = ("", "orders", "identity", "a", "changed", None, None, 100, 1, 1, 1)
    assert to_multiset(
        schemas.schema_key_diff(spark, tmp_path, **database_paths)
    ) == to_multiset([key_diff, identity_diff])
    ignore_seed_options = KeyOptions(ignore_identity_seed=True)
    assert tuples(
        schemas.schema_key_diff(
            spark, tmp_path, options=ignore_seed_options, **database_paths
        )
    ) == [key_diff]
