"""Jobs that process products with unvalidated XML payloads. Malformed documents never fail a job."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabledoc.functions import json_fields
from tabledoc.functions.numeric import parse_decimal
from tabledoc.functions.text import truncate_text, trim_white_space
from tabledoc.functions.xml_fields import ERROR_FIELD, local_name, nodes, value
from tabledoc.operators.documents import shred_json, shred_xml, unnest, xml_paths
from tabledoc.operators.sizing import repartition_if_small
from tabledoc.sources.inputs import read_table
from tabledoc.tables import loads
from tabledoc.tables.constraints import REJECT_REASON_COLUMN
from tabledoc.tables.spec import TableSpec
from tabledoc.tables.staging import temporary_table
from tabledoc.tables.stored import Database

BRAND_FIELD = {"brand": value("/product/brand")}
PRICE_FIELD = {"price": value("/product/price")}
LISTING_FIELDS = {**BRAND_FIELD, **PRICE_FIELD, "in_stock": value("/product/inStock")}
HARDWARE_FIELDS = {
    **BRAND_FIELD,
    "ram": value("/product/specs/ram"),
    "storage_spec": value("/product/specs/storage"),
    "processor": value("/product/specs/processor"),
}
SPEC_FIELDS = {
    "specs": nodes(
        "/product/specs/*", {"spec_name": local_name("."), "spec_value": value(".")}
    )
}

# Maximum length of each catalog column; longer values are truncated.
MAX_LENGTHS = {
    "brand": 100,
    "in_stock": 10,
    "ram": 50,
    "storage_spec": 50,
    "processor": 50,
    "spec_name": 50,
    "spec_value": 100,
}


def catalog_columns(*names: str) -> list[Column]:
    """Cast extracted fields to their catalog types: parse the price as a decimal and truncate text to its max length."""

    def cast_column(name: str) -> Column:
        return (
            parse_decimal(trim_white_space(name), 10, 2)
            if name == "price"
            else truncate_text(name, MAX_LENGTHS[name])
        )

    return [cast_column(name).alias(name) for name in names]


def xml_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each product's brand, price and revision attribute as typed values; missing values are null."""
    products_df = shred_xml(
        _read_products(spark, data_dir),
        "xml_data",
        {**BRAND_FIELD, **PRICE_FIELD, "revision": value("/product/@rev")},
    )
    return products_df.select(
        "product_id", *catalog_columns("brand", "price"), "revision"
    )


def xml_exist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products that have a ``ram`` element, even an empty one, with their storage and processor."""
    # XML tag names can't contain escapes, so this prefilter safely skips parsing documents without the tag.
    candidates_df = _read_products(spark, data_dir).filter("contains(xml_data, '<ram')")
    return _filter_products_with_ram(
        shred_xml(candidates_df, "xml_data", HARDWARE_FIELDS)
    )


def xml_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the repeated ``ports`` element into one row per port, numbered in document order."""
    candidates_df = _read_products(spark, data_dir).filter(
        "contains(xml_data, '<ports')"
    )
    products_df = shred_xml(
        candidates_df,
        "xml_data",
        {"ports": nodes("/product/specs/ports", {"port": value(".")})},
    )
    return unnest(
        products_df.select("product_id", "ports"), "ports", "port_no", first=1
    )


def xml_name_value_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot specifications whose names aren't known in advance into one name-value row per element."""
    return _explode_specs(
        shred_xml(
            _read_products(spark, data_dir), "xml_data", {**BRAND_FIELD, **SPEC_FIELDS}
        )
    )


def xml_ingest(
    spark: SparkSession, data_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Load XML documents, quarantining malformed ones; return loaded and quarantined rows with their load status."""
    database = Database(spark, database_dir)
    parsed_df = shred_xml(
        _read_products(spark, data_dir), "xml_data", {"root_name": local_name("/*")}
    )
    validated_df = parsed_df.withColumnRenamed(ERROR_FIELD, REJECT_REASON_COLUMN)
    table = database.table(
        "xml_documents", TableSpec.like(validated_df.drop(REJECT_REASON_COLUMN))
    )
    quarantine_table = database.table(
        "xml_documents_rejected", TableSpec.like(validated_df.drop("root_name"))
    )
    loads.load_with_quarantine(table, quarantine_table, validated_df, replace=True)

    product_columns = ["product_id", "product_name", "xml_data"]
    status_expr = "if(xml_data IS NULL, 'missing', 'accepted')"
    loaded_df = table.read().selectExpr(
        *product_columns, f"{status_expr} AS load_status", "root_name"
    )
    return loaded_df.union(
        quarantine_table.read().selectExpr(*product_columns, "'rejected'", "NULL")
    )


def xml_product_catalog(
    spark: SparkSession, data_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Validate and stage XML products, then save the catalog, products-with-RAM, specification and quarantine tables.

    Each document is parsed once. Returns the catalog, in which a product without a document has null values.
    """
    parsed_df = shred_xml(
        _read_products(spark, data_dir),
        "xml_data",
        {**LISTING_FIELDS, **HARDWARE_FIELDS, **SPEC_FIELDS},
    )
    with temporary_table(
        parsed_df.withColumnRenamed(ERROR_FIELD, REJECT_REASON_COLUMN)
    ) as staging_table:
        products_df = loads.accepted(staging_table.rows)
        raw_xml = F.col("xml_data").alias("raw_xml")
        outputs = {
            "xml_catalog": products_df.select(
                "product_id", "product_name", *catalog_columns(*LISTING_FIELDS), raw_xml
            ),
            "xml_catalog_rejected": loads.rejected(staging_table.rows).select(
                "product_id", "product_name", raw_xml, REJECT_REASON_COLUMN
            ),
            "xml_products_with_memory": _filter_products_with_ram(products_df),
            "xml_specifications": _explode_specs(products_df),
        }
        return Database(spark, database_dir).save_all(outputs)["xml_catalog"]


def xml_path_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the document structure: list every element and attribute path with its frequency and repeat count."""
    return xml_paths(_read_products(spark, data_dir), "xml_data")


def spec_name_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile specifications by name to decide which to promote to table columns and how to size them.

    Pre-aggregating by value and by product avoids skew by distributing frequent names across tasks.
    """
    specs_df = unnest(
        shred_xml(_read_products(spark, data_dir), "xml_data", SPEC_FIELDS), "specs"
    )
    grouping_sets = [["spec_name", "spec_value"], ["spec_name", "product_id"]]
    counts_df = specs_df.groupingSets(
        grouping_sets, "spec_name", "spec_value", "product_id"
    ).count()
    value_filter = "FILTER (WHERE spec_value IS NOT NULL)"
    return counts_df.groupBy("spec_name").agg(
        F.expr(f"sum(count) {value_filter} AS occurrences"),
        F.count("product_id").alias("product_count"),
        F.count("spec_value").alias("distinct_values"),
        F.expr("max(length(spec_value)) AS max_length"),
        F.expr(
            f"(min(struct(-count, spec_value)) {value_filter}).spec_value AS top_value"
        ),
    )


def json_xml_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the JSON and XML product tables, flagging missing products and minimum price mismatches.

    Uses a union and a single aggregation because a join would fan out on IDs duplicated in both tables.
    """
    json_df, xml_df = (
        repartition_if_small(read_table(spark, data_dir, table)).filter(
            "product_id IS NOT NULL"
        )
        for table in ("products_json", "products_xml")
    )
    json_prices_df = shred_json(
        json_df, "json_data", {"price": json_fields.scalar("$.price")}
    )
    xml_prices_df = shred_xml(xml_df, "xml_data", PRICE_FIELD)
    return (
        json_prices_df.selectExpr("product_id", "price", "true AS is_json")
        .union(xml_prices_df.selectExpr("product_id", "price", "false"))
        .select("product_id", "is_json", *catalog_columns("price"))
        .groupBy("product_id")
        .agg(
            F.expr("count_if(is_json) AS json_rows"),
            F.expr("count_if(NOT is_json) AS xml_rows"),
            F.expr("min(price) FILTER (WHERE is_json) AS json_price"),
            F.expr("min(price) FILTER (WHERE NOT is_json) AS xml_price"),
        )
        .selectExpr(
            "*",
            """CASE WHEN xml_rows = 0 THEN 'json_only'
                    WHEN json_rows = 0 THEN 'xml_only'
                    WHEN json_price IS NULL OR xml_price IS NULL THEN 'unpriced'
                    WHEN json_price = xml_price THEN 'same'
                    ELSE 'different' END AS match_status""",
        )
    )


def _read_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "products_xml"))


def _filter_products_with_ram(products_df: DataFrame) -> DataFrame:
    return products_df.filter("ram IS NOT NULL").select(
        "product_id", "product_name", *catalog_columns(*HARDWARE_FIELDS)
    )


def _explode_specs(products_df: DataFrame) -> DataFrame:
    product_specs_df = products_df.select(
        "product_id", "product_name", *catalog_columns("brand"), "specs"
    )
    exploded_df = unnest(product_specs_df, "specs", "spec_pos", first=1)
    return exploded_df.select(
        "product_id",
        "product_name",
        "brand",
        "spec_pos",
        *catalog_columns("spec_name", "spec_value"),
    )
