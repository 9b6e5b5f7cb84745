from collections import Counter
from datetime import UTC, datetime

import pytest

from tabledoc.functions import json_fields
from tabledoc.jobs import json_products, json_users, loads
from tabledoc.operators.documents import shred_json, unnest
from tabledoc.sources.inputs import literal_rows
from tests import brute_force as slow
from tests.awkward_tables import JSON_DOCUMENTS
from tests.helpers import to_multiset, read_input_rows, tuples


def shred(spark, documents, **fields):
    df = literal_rows(spark, [(text,) for text in documents], "`the.doc` string")
    return shred_json(df, "the.doc", fields).drop("the.doc")


def load_products(data_dir):
    return [
        (*row, slow.load_json(row[2]))
        for row in read_input_rows(data_dir, "products_json")
    ]


def test_field_extractors_across_value_types(spark):
    documents = [
        '{"a": 7.50}',
        '{"a": "{}"}',
        '{"a": {"x": 1, "x": 2}}',
        '{"a": [1E2, true]}',
        '{"a": null}',
        "{}",
    ]
    extractors = (
        json_fields.scalar,
        json_fields.string,
        json_fields.fragment,
        json_fields.kind,
        json_fields.size,
    )
    assert tuples(
        shred(
            spark,
            documents,
            **{extractor.__name__: extractor("$.a") for extractor in extractors},
        )
    ) == [
        ("7.50", None, None, "number", None),
        ("{}", "{}", None, "string", None),
        (None, None, '{"x":1}', "object", 1),
        (None, None, "[1E2,true]", "array", 2),
        (None, None, None, "null", None),
        (None, None, None, None, None),
    ]


def test_paths_support_indexes_and_quoted_keys(spark):
    documents = [
        '{"a.b": [{"c": 1}, {"c": 2}], "": 3}',
        '{"a.b": [{"c": 1}]}',
        '{"a.b": {"1": {"c": 2}}}',
    ]
    fields = {
        "second": json_fields.scalar('$."a.b"[1].c'),
        "unnamed": json_fields.scalar('$.""'),
    }
    assert tuples(shred(spark, documents, **fields)) == [
        ("2", "3"),
        (None, None),
        (None, None),
    ]


@pytest.mark.parametrize("path", ["", "a", "$a", "$.", "$..a", "$[-1]", "$[*]", '$."a'])
def test_invalid_path_is_rejected_at_declaration(path):
    with pytest.raises(ValueError, match="not a JSON path"):
        json_fields.scalar(path)


def test_members_keep_document_order_and_first_value_per_key(spark):
    fields = {"found": json_fields.members("$", {"text": json_fields.scalar("$")})}
    members_df = unnest(
        shred(spark, ['{"z": 1, "a": 2, "z": 3}', "[1]"], **fields),
        "found",
        "place",
        first=1,
    )
    assert tuples(members_df) == [(1, "z", "1"), (2, "a", "2")]


def test_unpaired_surrogate_is_replaced(spark):
    (row,) = tuples(
        shred(spark, ['{"a": "x\\' + 'ud800"}'], a=json_fields.scalar("$.a"))
    )
    assert row == ("x\N{REPLACEMENT CHARACTER}",)


def test_invalid_utf8_returns_null(spark):
    raw_df = literal_rows(
        spark, [(b'"a"',), (b'"\xff"',), (None,), (b'"b"',)], "raw binary"
    )
    shredded_df = shred_json(
        raw_df.selectExpr("string(raw) AS doc"),
        "doc",
        {"text": json_fields.scalar("$")},
    )
    assert tuples(shredded_df.select("text")) == [("a",), (None,), (None,), ("b",)]


def test_deeply_nested_and_very_long_documents(spark):
    nested_array = "[" * 30_000 + "]" * 30_000
    digits = "9" * 10_000
    documents = [f'{{"a": {nested_array}}}', f'{{"a": {digits}}}', "[" * 1_000_000]
    fields = {
        "nested": json_fields.fragment("$.a"),
        "number": json_fields.scalar("$.a"),
    }
    assert tuples(shred(spark, documents, **fields)) == [
        (nested_array, None),
        (None, digits),
        (None, None),
    ]


def test_validity_and_values_are_independent_of_nesting_depth(spark):
    # Some of these are intentionally malformed.
    fragments = [
        "[1,]",
        "[,1]",
        "[1 2]",
        "[1}",
        '{"a"}',
        '{"a":}',
        "{1:2}",
        '{"a":1,}',
        " [ { } , [ ] ] ",
    ]
    fragments += filter(None, JSON_DOCUMENTS)
    fields = {
        "brand": json_fields.scalar("$.brand"),
        "inner": json_fields.fragment("$.inner"),
    }
    documents = [
        f'{{"x": {"[" * n}{"]" * n}, "inner": {text}, "brand": "b"}}'
        for n in (1, 12_000)
        for text in fragments
    ]
    rows = tuples(shred(spark, documents, **fields))
    assert rows[: len(fragments)] == rows[len(fragments) :] and {
        brand for brand, _ in rows
    } == {"b", None}


def test_array_elements(spark, data_dir):
    expected = []
    for document_id, text in set(read_input_rows(data_dir, "user_documents")):
        users = slow.at(slow.load_json(text), "users")
        for position, user in enumerate(users if isinstance(users, list) else []):
            value = slow.get_json_fragment(user) or slow.scalar(user)
            expected.append(
                (
                    document_id,
                    position,
                    next(slow.json_paths(user))[1],
                    slow.scalar(user, "id"),
                    value,
                )
            )
    assert to_multiset(json_users.json_open_array(spark, data_dir)) == to_multiset(
        expected
    )


def test_name_value_pairs(spark, data_dir):
    expected = []
    for key, name, _, document in load_products(data_dir):
        specs = slow.get_json_container(document, "specs") or []
        for position, (spec_name, spec_value) in enumerate(
            specs.items() if isinstance(specs, dict) else [(None, v) for v in specs]
        ):
            for element_index, value in (
                enumerate(spec_value)
                if isinstance(spec_value, list) and spec_value
                else [(None, spec_value)]
            ):
                value_fields = (
                    next(slow.json_paths(value))[1],
                    slow.scalar(value),
                    slow.get_json_fragment(value),
                )
                expected.append(
                    (key, name, position, spec_name, element_index, *value_fields)
                )
    assert to_multiset(
        json_products.json_name_value_pairs(spark, data_dir)
    ) == to_multiset(expected)


def test_fragments(spark, data_dir):
    expected = [
        (
            key,
            slow.get_json_fragment(document, "specs", "box"),
            slow.get_json_fragment(document, "specs", "ports"),
        )
        for key, _, _, document in load_products(data_dir)
    ]
    assert to_multiset(json_products.json_query(spark, data_dir)) == to_multiset(
        expected
    )


def test_product_catalog(spark, data_dir, database):
    def build_catalog_row(key, name, text, document):
        specs = slow.get_json_container(document, "specs")
        listing_fields = slow.scalar(document, "brand"), slow.price(
            slow.scalar(document, "price")
        )
        spec_fields = slow.get_json_fragment(document, "specs"), (
            None if specs is None else len(specs)
        )
        return (
            key,
            name,
            *listing_fields,
            slow.scalar(document, "inStock"),
            *spec_fields,
            text,
        )

    catalog_df = json_products.json_product_catalog(spark, data_dir, database.path)
    assert to_multiset(catalog_df) == to_multiset(
        build_catalog_row(*product) for product in load_products(data_dir)
    )
    assert to_multiset(
        database.open("json_products_with_memory").read()
    ) == to_multiset(json_products.json_filter(spark, data_dir))


def test_user_directory(spark, data_dir, database):
    expected = []
    for document_id, text in set(read_input_rows(data_dir, "user_documents")):
        users = slow.at(slow.load_json(text), "users")
        for position, user in enumerate(users if isinstance(users, list) else []):
            scalars = [
                slow.scalar(user, key) for key in ("id", "name", "email", "active")
            ]
            expected.append(
                (document_id, position, *scalars, slow.get_json_fragment(user, "roles"))
            )

    assert to_multiset(
        json_users.json_user_directory(spark, data_dir, database.path)
    ) == to_multiset(expected)
    assert to_multiset(database.open("user_roles").read()) == to_multiset(
        json_users.json_open_nested(spark, data_dir)
    )
    assert to_multiset(database.open("active_users").read()) == to_multiset(
        json_users.json_active_users(spark, data_dir)
    )
    metadata_df = json_users.json_metadata_times(spark, data_dir).drop(
        "exported_at", "user_count"
    )
    assert to_multiset(database.open("export_metadata").read()) == to_multiset(
        metadata_df
    )


def test_path_inventory(spark, data_dir):
    occurrences, row_counts = Counter(), Counter()
    for table in ("products_json", "user_documents"):
        for *_, text in read_input_rows(data_dir, table):
            if (document := slow.load_json(text)) is not slow.MISSING:
                paths = [(table, *path) for path in slow.json_paths(document)]
                occurrences.update(paths)
                row_counts.update(set(paths))
    expected = [(*path, count, row_counts[path]) for path, count in occurrences.items()]
    assert to_multiset(
        json_products.json_path_inventory(spark, data_dir)
    ) == to_multiset(expected)


def test_defaults_apply_only_to_missing_keys(spark, data_dir):
    def get_or_default(document, key, default):
        return slow.scalar(document, key) if key in document else default

    expected = [
        (
            key,
            get_or_default(document, "brand", "unbranded"),
            get_or_default(document, "inStock", "false"),
        )
        for key, _, _, document in load_products(data_dir)
        if isinstance(document, dict)
    ]
    start_time = datetime.now(UTC).replace(tzinfo=None, microsecond=0)
    rows = tuples(loads.column_defaults(spark, data_dir))
    assert to_multiset(row[:3] for row in rows) == to_multiset(expected)
    timestamps = {row[3] for row in rows}
    assert len(timestamps) <= 1
    assert all(
        start_time <= ts <= datetime.now(UTC).replace(tzinfo=None)
        and not ts.microsecond
        for ts in timestamps
    )
