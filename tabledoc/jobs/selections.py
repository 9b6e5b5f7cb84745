"""Scans, projections, filters and unions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabledoc.functions.text import text_kind
from tabledoc.operators.ranking import take_rows
from tabledoc.sources.inputs import limit_scan_files, read_table
from tabledoc.tables.stored import Database


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all rows of the ``timed_rows`` table."""
    return read_table(spark, data_dir, "timed_rows")


SCAN_TABLE_SQL = "SELECT * FROM timed_rows"


def project_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select employee columns with report aliases, repeating email as login and deriving the quarterly salary."""
    return read_table(spark, data_dir, "employees").selectExpr(
        "employee_id AS id",
        "full_name AS name",
        "email",
        "email AS login",
        "CAST(salary * 0.25 AS decimal(14,4)) AS quarterly_salary",
    )


PROJECT_ALIAS_SQL = """
SELECT employee_id AS id, full_name AS name, email, email AS login,
       CAST(salary * 0.25 AS DECIMAL(14,4)) AS quarterly_salary
FROM employees
"""


def project_null_blank_unicode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text value unchanged with its category (null, empty, blank, ASCII or Unicode) and lengths."""
    return read_table(spark, data_dir, "text_entries").select(
        "entry_id",
        "text_content",
        text_kind("text_content").alias("text_kind"),
        F.length("text_content").alias("code_points"),
        F.octet_length("text_content").alias("utf8_bytes"),
        F.lit(None).cast("string").alias("null_value"),
        F.lit("").alias("blank_value"),
    )


PROJECT_NULL_BLANK_UNICODE_SQL = r"""
SELECT entry_id, text_content,
       CASE WHEN text_content IS NULL THEN 'null'
            WHEN text_content = '' THEN 'empty'
            WHEN regexp_full_match(text_content, '[ \t\r\n]+') THEN 'blank'
            WHEN regexp_full_match(text_content, '[\x00-\x7F]+') THEN 'ascii'
            ELSE 'unicode' END AS text_kind,
       CAST(length(text_content) AS INT) AS code_points, CAST(strlen(text_content) AS INT) AS utf8_bytes,
       CAST(NULL AS VARCHAR) AS null_value, '' AS blank_value
FROM text_entries
"""


def filter_flagged_high_counts(records_df: DataFrame) -> DataFrame:
    """Return flagged wide records with a count above 5,000, excluding rows with a null flag or count."""
    return records_df.filter("column1 > 5000 AND column5 = true")


def filter_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flagged records with a high count. Both predicates are pushed down to the Parquet scan."""
    records_df = read_table(spark, data_dir, "wide_records")
    return filter_flagged_high_counts(records_df).select(
        "row_id", "column1", "column2", "column3"
    )


FILTER_COMPARE_SQL = "SELECT row_id, column1, column2, column3 FROM wide_records WHERE column1 > 5000 AND column5"


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed rows where both ``employee_id`` and ``changed_at`` are non-null."""
    changes_df = read_table(spark, data_dir, "employee_feed").select(
        "feed_id", "employee_id", "changed_at"
    )
    return changes_df.filter("employee_id IS NOT NULL AND changed_at IS NOT NULL")


FILTER_NOT_NULL_SQL = """
SELECT feed_id, employee_id, changed_at FROM employee_feed WHERE employee_id IS NOT NULL AND changed_at IS NOT NULL
"""


def filter_empty(
    spark: SparkSession, data_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Save an empty table with the object catalog's schema as a target for later loads."""
    empty_df = read_table(spark, data_dir, "catalog_objects").filter("1 = 0")
    return Database(spark, database_dir).save("catalog_objects_template", empty_df)


FILTER_EMPTY_SQL = "SELECT * FROM catalog_objects WHERE 1 = 0"


def limit_rows(spark: SparkSession, data_dir: str, num_rows: int = 500) -> DataFrame:
    """Return up to ``num_rows`` arbitrary rows of the employee table."""
    return take_rows(
        limit_scan_files(read_table(spark, data_dir, "employees"), num_rows), num_rows
    )


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the JSON and XML product tables by column position, keeping duplicates."""
    json_df = read_table(spark, data_dir, "products_json").selectExpr("'json'", "*")
    xml_df = read_table(spark, data_dir, "products_xml").selectExpr("'xml'", "*")
    return json_df.union(xml_df).toDF(
        "source_format", "product_id", "product_name", "document_text"
    )


UNION_ALL_SQL = """
SELECT 'json' AS source_format, product_id, product_name, json_data AS document_text FROM products_json
UNION ALL SELECT 'xml', * FROM products_xml
"""
