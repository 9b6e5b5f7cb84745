import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tabledoc.functions import xml_fields
from tabledoc.jobs import streams, xml_products
from tabledoc.operators.documents import shred_xml
from tabledoc.sources.inputs import literal_rows, read_table
from tests import brute_force as slow
from tests.helpers import to_multiset, read_input_rows, tuples


def load_products(data_dir):
    return [
        (*row, slow.load_xml(row[2]))
        for row in read_input_rows(data_dir, "products_xml")
    ]


def brand(document):
    return slow.value(document, "/product/brand", 100)


def specs(document):
    return [
        (spec.localName, slow.all_text(spec))
        for spec in slow.matches(document, "/product/specs/*")
    ]


def shred(spark, documents, **fields):
    return shred_xml(
        literal_rows(spark, [(text,) for text in documents], "doc string"),
        "doc",
        fields,
    ).drop("doc")


def test_values_match_jvm_xpath_on_well_formed_documents(spark, sample_dir):
    paths = {
        "brand": "/product/brand",
        "box": "/product/specs/box",
        "unit": "/product/specs/*/@unit",
    }
    fields = {name: xml_fields.value(path) for name, path in paths.items()}
    shredded_df = shred_xml(
        read_table(spark, sample_dir, "products_xml"), "xml_data", fields
    )
    valid_rows = tuples(shredded_df.filter("xml_error IS NULL"))
    valid_df = literal_rows(spark, [row[2:3] for row in valid_rows], "doc string")
    xpath_columns = [
        F.when(F.xpath_boolean("doc", p), F.xpath_string("doc", p))
        for p in map(F.lit, paths.values())
    ]
    assert to_multiset(valid_df.select(*xpath_columns)) == to_multiset(
        row[3:6] for row in valid_rows
    )


def test_rejected_documents_report_error_reason(spark):
    # Synthetic documents: an entity expansion bomb, an unknown XML version and a missing end tag.
    entity_bomb = '<!DOCTYPE a [<!ENTITY b "ha"><!ENTITY c "&b;&b;&b;">]><a>&c;</a>'
    documents = [entity_bomb, '<?xml version="2.0"?><a/>', "<a><b></a>", "<a/>", None]
    assert tuples(shred(spark, documents, found=xml_fields.exists("/a"))) == [
        (False, "a DOCTYPE is not allowed"),
        (False, "unknown XML version"),
        (False, "mismatched tag: line 1, column 8"),
        (True, None),
        (False, None),
    ]


def test_malformed_document_does_not_affect_other_rows(spark):
    # Synthetic documents, most of them intentionally malformed.
    rng = random.Random(4)
    tags = ["<a>", "</a>", "<a/>", "<a>x</a>", '<a b="', "<a xmlns:v='u'>", "<v:a/>"]
    fragments = [*tags, "&#32;", "&", " ", "\n", "<!--", "-->"]
    documents = [
        "".join(rng.choices(fragments, k=rng.randrange(5))) for _ in range(5_000)
    ]
    expected = [
        (slow.value(document, "/a"), bool(document))
        for document in map(slow.load_xml, documents)
    ]
    assert (
        tuples(
            shred(spark, documents, a=xml_fields.value("/a")).selectExpr(
                "a", "xml_error IS NULL"
            )
        )
        == expected
    )


def test_parses_deeply_nested_documents(spark):
    nested_xml = "<a>x" * 20_000 + "</a>" * 20_000
    assert tuples(shred(spark, [nested_xml], text=xml_fields.value("/a/a"))) == [
        ("x" * 19_999, None)
    ]


@pytest.mark.parametrize(
    "path", ["", "/", "//a", "/a/", "/a[1]", "/@a/b", "/v:a", "/a/.."]
)
def test_invalid_path_is_rejected_at_field_definition(path):
    with pytest.raises(ValueError, match="not an XML path"):
        xml_fields.value(path)


def test_extracts_typed_values(spark, data_dir):
    def get_revision(document):
        roots = [
            root
            for root in slow.matches(document, "/product")
            if root.hasAttribute("rev")
        ]
        return roots[0].getAttribute("rev") if roots else None

    expected = [
        (key, brand(doc), slow.xml_price(doc), get_revision(doc))
        for key, _, _, doc in load_products(data_dir)
    ]
    assert to_multiset(xml_products.xml_value(spark, data_dir)) == to_multiset(expected)


def test_selects_products_with_ram_spec(spark, data_dir):
    tags = ("ram", "storage", "processor")
    expected = [
        (
            key,
            name,
            brand(doc),
            *(slow.value(doc, f"/product/specs/{tag}", 50) for tag in tags),
        )
        for key, name, _, doc in load_products(data_dir)
        if slow.matches(doc, "/product/specs/ram")
    ]
    assert to_multiset(xml_products.xml_exist(spark, data_dir)) == to_multiset(expected)


def test_explodes_repeated_nodes(spark, data_dir):
    expected = [
        (key, position, slow.all_text(port))
        for key, _, _, document in load_products(data_dir)
        for position, port in enumerate(
            slow.matches(document, "/product/specs/ports"), 1
        )
    ]
    assert to_multiset(xml_products.xml_nodes(spark, data_dir)) == to_multiset(expected)


def test_extracts_name_value_pairs(spark, data_dir):
    expected = [
        (key, name, brand(document), position, spec_name[:50], text[:100])
        for key, name, _, document in load_products(data_dir)
        for position, (spec_name, text) in enumerate(specs(document), 1)
    ]
    assert to_multiset(
        xml_products.xml_name_value_pairs(spark, data_dir)
    ) == to_multiset(expected)


def test_ingest_routes_every_row_to_table_or_quarantine(spark, data_dir, database):
    def get_status_and_root_tag(text, document):
        if document:
            return "accepted", document.documentElement.localName
        return "missing" if text is None else "rejected", None

    expected = [
        (key, name, text, *get_status_and_root_tag(text, document))
        for key, name, text, document in load_products(data_dir)
    ]
    assert to_multiset(
        xml_products.xml_ingest(spark, data_dir, database.path)
    ) == to_multiset(expected)
    quarantined_rows = tuples(database.open("xml_documents_rejected").read())
    assert to_multiset(row[:3] for row in quarantined_rows) == to_multiset(
        row[:3] for row in expected if row[3] == "rejected"
    )
    assert all(reason for *_, reason in quarantined_rows)


def test_product_catalog(spark, data_dir, database):
    valid_products = [
        (key, name, text, doc)
        for key, name, text, doc in load_products(data_dir)
        if doc or text is None
    ]
    expected = [
        (
            key,
            name,
            brand(doc),
            slow.xml_price(doc),
            slow.value(doc, "/product/inStock", 10),
            text,
        )
        for key, name, text, doc in valid_products
    ]
    assert to_multiset(
        xml_products.xml_product_catalog(spark, data_dir, database.path)
    ) == to_multiset(expected)
    assert database.open("xml_catalog_rejected").read().count() == len(
        load_products(data_dir)
    ) - len(valid_products)
    assert to_multiset(database.open("xml_products_with_memory").read()) == to_multiset(
        xml_products.xml_exist(spark, data_dir)
    )
    assert to_multiset(database.open("xml_specifications").read()) == to_multiset(
        xml_products.xml_name_value_pairs(spark, data_dir)
    )


def test_streaming_ingest(spark, data_dir, database):
    rows = load_products(data_dir)
    expected = [
        (key, name, brand(doc), slow.xml_price(doc), len(specs(doc)))
        for key, name, _, doc in rows
        if doc
    ]
    assert to_multiset(
        streams.stream_xml_ingest(spark, data_dir, database.path)
    ) == to_multiset(expected)
    quarantined_df = (
        database.open("arrived_products_rejected")
        .read()
        .filter("reject_reason IS NOT NULL")
    )
    assert to_multiset(quarantined_df.drop("reject_reason")) == to_multiset(
        row[:3] for row in rows if not row[3]
    )


def test_path_inventory(spark, data_dir):
    counts_by_path = defaultdict(list)
    for *_, document in load_products(data_dir):
        for path, count in Counter(
            slow.xml_paths(document) if document else []
        ).items():
            counts_by_path[path].append(count)
    expected = [
        (path, sum(counts), len(counts), max(counts))
        for path, counts in counts_by_path.items()
    ]
    assert to_multiset(xml_products.xml_path_inventory(spark, data_dir)) == to_multiset(
        expected
    )


def test_spec_name_profile(spark, data_dir):
    value_counts_by_spec = defaultdict(Counter)
    product_ids_by_spec = defaultdict(set)
    for key, _, _, document in load_products(data_dir):
        for name, text in specs(document):
            value_counts_by_spec[name][text] += 1
            product_ids_by_spec[name] |= {key} - {None}
    expected = [
        (
            name,
            counts.total(),
            len(product_ids_by_spec[name]),
            len(counts),
            max(map(len, counts)),
            min(counts, key=lambda v: (-counts[v], v)),
        )
        for name, counts in value_counts_by_spec.items()
    ]
    assert to_multiset(xml_products.spec_name_profile(spark, data_dir)) == to_multiset(
        expected
    )


def test_json_xml_price_reconciliation(spark, data_dir):
    prices_by_product = defaultdict(lambda: ([], []))
    for key, _, text in read_input_rows(data_dir, "products_json"):
        prices_by_product[key][0].append(
            slow.price(
                (slow.scalar(slow.load_json(text), "price") or "").strip(" \t\r\n")
            )
        )
    for key, _, _, document in load_products(data_dir):
        prices_by_product[key][1].append(slow.xml_price(document))

    def reconcile_prices(json_prices, xml_prices):
        min_prices = [
            min((price for price in prices if price is not None), default=None)
            for prices in (json_prices, xml_prices)
        ]
        status_conditions = {
            "json_only": not xml_prices,
            "xml_only": not json_prices,
            "unpriced": None in min_prices,
        }
        status = next(
            (name for name, condition in status_conditions.items() if condition),
            "same" if len({*min_prices}) == 1 else "different",
        )
        return len(json_prices), len(xml_prices), *min_prices, status

    expected = [
        (key, *reconcile_prices(*source_prices))
        for key, source_prices in prices_by_product.items()
        if key is not None
    ]
    assert to_multiset(xml_products.json_xml_reconcile(spark, data_dir)) == to_multiset(
        expected
    )
