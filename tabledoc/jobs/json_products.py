"""Jobs for product JSON documents. Invalid documents yield no values instead of failing the job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabledoc.functions.json_fields import (
    elements,
    fragment,
    kind,
    members,
    scalar,
    size,
)
from tabledoc.functions.numeric import decimal_average, parse_decimal
from tabledoc.functions.text import fill_template
from tabledoc.functions.xml_text import PORTABLE_NAME_PATTERN, Markup, escape, xml_text
from tabledoc.jobs import sql_parts
from tabledoc.jobs.sql_parts import json_at, json_scalar
from tabledoc.operators.documents import json_paths, shred_json, unnest
from tabledoc.operators.sizing import repartition_if_small
from tabledoc.sources.inputs import read_table
from tabledoc.tables.staging import temporary_table
from tabledoc.tables.stored import Database

LISTING_FIELDS = {
    "brand": scalar("$.brand"),
    "price": scalar("$.price"),
    "in_stock": scalar("$.inStock"),
}
HARDWARE_FIELDS = {
    "brand": scalar("$.brand"),
    "ram": scalar("$.specs.ram"),
    "storage_spec": scalar("$.specs.storage"),
    "processor": scalar("$.specs.processor"),
}

PARSED_PRODUCTS = (
    f"(SELECT *, {sql_parts.json_document('json_data')} AS document FROM products_json)"
)


def json_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each product's brand, price and stock flag from its document as strings."""
    return shred_json(
        _read_products(spark, data_dir), "json_data", LISTING_FIELDS
    ).select("product_id", *LISTING_FIELDS)


JSON_VALUE_SQL = f"""
SELECT product_id, {json_scalar("document", "brand")} AS brand, {json_scalar("document", "price")} AS price,
       {json_scalar("document", "inStock")} AS in_stock
FROM {PARSED_PRODUCTS}
"""


def json_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each product's box dimensions and port list as JSON strings."""
    shape = {"box": fragment("$.specs.box"), "ports": fragment("$.specs.ports")}
    return shred_json(_read_products(spark, data_dir), "json_data", shape).select(
        "product_id", *shape
    )


def json_shred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each document's nested shipping fields into columns, keeping the raw JSON."""
    shape = {
        "weight_kg": scalar("$.specs.weightKg"),
        "box_width": scalar("$.specs.box.w"),
        "box_height": scalar("$.specs.box.h"),
        "box_unit": scalar("$.specs.box.unit"),
    }
    return shred_json(_read_products(spark, data_dir), "json_data", shape)


JSON_SHRED_SQL = f"""
SELECT * EXCLUDE document, {json_scalar("document", "specs", "weightKg")} AS weight_kg,
       {json_scalar("document", "specs", "box", "w")} AS box_width,
       {json_scalar("document", "specs", "box", "h")} AS box_height,
       {json_scalar("document", "specs", "box", "unit")} AS box_unit
FROM {PARSED_PRODUCTS}
"""


def json_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that specify a RAM size, with their storage and processor."""
    # Prefilter to avoid parsing every document: the key must appear literally or contain an escape sequence.
    raw_json = F.col("json_data")
    candidates = _read_products(spark, data_dir).filter(
        raw_json.contains('"ram"') | raw_json.contains("\\")
    )
    return _filter_products_with_ram(
        shred_json(candidates, "json_data", HARDWARE_FIELDS)
    )


JSON_FILTER_SQL = f"""
SELECT product_id, product_name, {json_scalar("document", "brand")} AS brand,
       {json_scalar("document", "specs", "ram")} AS ram, {json_scalar("document", "specs", "storage")} AS storage_spec,
       {json_scalar("document", "specs", "processor")} AS processor
FROM {PARSED_PRODUCTS} WHERE ram IS NOT NULL
"""


def json_product_catalog(
    spark: SparkSession, data_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Save a product catalog with typed columns and raw JSON, plus a table of the products that specify RAM.

    Both come from one temporary table, so each document is parsed once. Returns the catalog.
    """
    catalog_fields = {
        **LISTING_FIELDS,
        "specifications": fragment("$.specs"),
        "spec_count": size("$.specs"),
    }
    with temporary_table(
        shred_json(
            _read_products(spark, data_dir),
            "json_data",
            {**catalog_fields, **HARDWARE_FIELDS},
        )
    ) as staged:
        products = staged.rows.withColumn("price", parse_decimal("price", 10, 2))
        outputs = {
            "json_catalog": products.selectExpr(
                "product_id", "product_name", *catalog_fields, "json_data AS raw_json"
            ),
            "json_products_with_memory": _filter_products_with_ram(staged.rows),
        }
        return Database(spark, database_dir).save_all(outputs)["json_catalog"]


def brand_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate product rows, then aggregate listing counts, stock and prices by brand."""
    listings = repartition_if_small(
        read_table(spark, data_dir, "products_json"), "json_data"
    ).distinct()
    return (
        shred_json(
            listings, "json_data", {**LISTING_FIELDS, "document_kind": kind("$")}
        )
        .filter("document_kind = 'object'")
        .withColumn("price", parse_decimal("price", 10, 2))
        .groupBy("brand")
        .agg(
            F.count("*").alias("listing_count"),
            F.expr("count_if(in_stock = 'true') AS in_stock_count"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            decimal_average("price", 2).alias("avg_price"),
        )
    )


BRAND_PRICE_SUMMARY_SQL = f"""
WITH listings AS (
    SELECT {json_scalar("document", "brand")} AS brand, {json_scalar("document", "inStock")} AS in_stock,
           {json_scalar("document", "price")} AS price_text, {sql_parts.parse_amount("price_text", 10)} AS price
    FROM (SELECT DISTINCT * FROM {PARSED_PRODUCTS}) WHERE json_type(document) = 'OBJECT'
)
SELECT brand, count(*) AS listing_count, count(*) FILTER (in_stock = 'true') AS in_stock_count,
       min(price) AS min_price, max(price) AS max_price, {sql_parts.decimal_average("price")} AS avg_price
FROM listings GROUP BY brand
"""


def json_to_xml_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each product's specs to XML, skipping and counting those whose key or value can't form an element."""
    shape = {
        "brand": scalar("$.brand"),
        "specs_kind": kind("$.specs"),
        "specs": members("$.specs", {"text": scalar("$")}),
    }
    valid_specs = F.filter(
        "specs",
        lambda spec: spec["text"].isNotNull()
        & spec["key"].rlike(rf"\A{PORTABLE_NAME_PATTERN}\z"),
    )
    products = shred_json(
        _read_products(spark, data_dir), "json_data", shape
    ).withColumn("usable", valid_specs)
    xml_elements = F.transform(
        "usable",
        lambda spec: fill_template(
            "<{key}>{text}</{key}>", key=spec["key"], text=escape(spec["text"])
        ),
    )
    document = xml_text(
        products,
        {"brand": "brand", "specs": Markup(F.array_join(xml_elements, ""))},
        "product",
    )
    return products.filter("specs_kind = 'object'").select(
        "product_id",
        document.alias("xml_text"),
        F.expr("size(specs) - size(usable) AS skipped_specs"),
    )


JSON_TO_XML_PRODUCTS_SQL = f"""
WITH products AS (
    SELECT product_id, {json_scalar("document", "brand")} AS brand, {json_at("document", "specs")} AS specs,
           json_keys(specs) AS keys, json_extract(specs, '$.*') AS members
    FROM {PARSED_PRODUCTS} WHERE json_type(specs) = 'OBJECT'
), listed AS (
    SELECT *, [{{'key': substr(keys[i], 2), 'text': {json_scalar("members[i]")}}}
               FOR i IN range(1, len(keys) + 1) IF list_position(keys, keys[i]) = i] AS firsts
    FROM products
), rendered AS (
    SELECT *, ['<' || spec.key || '>' || {sql_parts.escape_xml_content("spec.text")} || '</' || spec.key || '>'
               FOR spec IN firsts
               IF spec.text IS NOT NULL AND regexp_full_match(spec.key, '[A-Za-z_][A-Za-z0-9_.-]*')] AS elements
    FROM listed
)
SELECT product_id,
       concat('<product>', '<brand>' || {sql_parts.escape_xml_content("brand")} || '</brand>',
              '<specs>', array_to_string(elements, ''), '</specs></product>') AS xml_text,
       CAST(len(firsts) - len(elements) AS INT) AS skipped_specs
FROM rendered
"""


def json_name_value_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot specs with arbitrary keys into name, type and value rows, exploding arrays to one row per element.

    If ``specs`` is itself an array, the names are null. Objects and nested arrays are kept as JSON strings.
    """
    value_fields = {
        "value_type": kind("$"),
        "spec_value": scalar("$"),
        "value_json": fragment("$"),
    }
    spec_fields = {**value_fields, "items": elements("$", value_fields)}
    shape = {
        "named": members("$.specs", spec_fields),
        "listed": elements("$.specs", spec_fields),
    }
    unnamed_specs = F.expr(
        f"transform(listed, s -> struct(string(NULL) AS key, {', '.join(f's.{name}' for name in spec_fields)}))"
    )
    products = shred_json(_read_products(spark, data_dir), "json_data", shape)
    all_specs = F.concat("named", unnamed_specs).alias("specs")
    specs = unnest(
        products.select("product_id", "product_name", all_specs), "specs", "spec_pos"
    )
    exploded = specs.select(
        "*", F.posexplode_outer("items").alias("element_pos", "item")
    )
    return exploded.withColumn(
        "item", F.coalesce("item", F.struct(*value_fields))
    ).selectExpr(
        "product_id",
        "product_name",
        "spec_pos",
        "key AS spec_name",
        "element_pos",
        "item.*",
    )


def json_path_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the schema of the product and user documents: every JSON path, its value types and their frequency."""

    def profile_paths(table_name: str) -> DataFrame:
        paths = json_paths(
            repartition_if_small(read_table(spark, data_dir, table_name)), "json_data"
        )
        return paths.select(F.lit(table_name).alias("table_name"), "*")

    return profile_paths("products_json").union(profile_paths("user_documents"))


def _read_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "products_json"))


def _filter_products_with_ram(products: DataFrame) -> DataFrame:
    return products.filter("ram IS NOT NULL").select(
        "product_id", "product_name", *HARDWARE_FIELDS
    )
