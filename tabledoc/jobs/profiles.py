"""Data profiling jobs: table and column inventories and approximate statistics."""

from pyspark.sql import DataFrame, SparkSession

from tabledoc.operators import profiling
from tabledoc.sources.inputs import read_table, table_path

INVENTORIED_TABLES = (
    "employees",
    "employee_feed",
    "wide_records",
    "timed_rows",
    "text_entries",
    "products_json",
    "products_xml",
    "user_documents",
    "catalog_schemas",
    "catalog_objects",
    "catalog_columns",
    "source_columns",
)

LONG_TEXT_COLUMNS = (
    ("wide_records", "column10"),
    ("text_entries", "text_content"),
    ("products_json", "json_data"),
    ("products_xml", "xml_data"),
    ("user_documents", "json_data"),
)


def table_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each table with its directory, exact column, row and file counts, size in bytes and last modified time."""
    return profiling.table_sizes(spark, _get_table_paths(data_dir))


def column_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every column of the stored tables with its data type, null count and maximum observed string length."""
    return profiling.column_profiles(
        profiling.open_tables(spark, _get_table_paths(data_dir))
    )


COLUMN_INVENTORY_SQL = " UNION ALL ".join(f"""
    SELECT table_name, column_name, CAST(ordinal_position AS INT) AS column_no,
           CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                ELSE lower(data_type) END AS data_type,
           measured[1] AS null_count, measured[1] > 0 AS has_nulls,
           CAST(CASE WHEN c.data_type = 'VARCHAR' THEN measured[2] END AS INT) AS max_length
    FROM information_schema.columns c
    JOIN (UNPIVOT (SELECT [count(*) - count(COLUMNS(*)), max(length(CAST(COLUMNS(*) AS VARCHAR)))] FROM {table})
          ON COLUMNS(*) INTO NAME measured_column VALUE measured) ON measured_column = column_name
    WHERE table_name = '{table}'
    """ for table in INVENTORIED_TABLES)


def approx_column_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each ``wide_records`` column to within 3%, to identify candidate keys."""
    return profiling.distinct_estimates(read_table(spark, data_dir, "wide_records"))


def approx_text_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentile lengths of long text columns, to help choose length limits."""
    columns = {
        f"{table}.{name}": read_table(spark, data_dir, table).select(name)
        for table, name in LONG_TEXT_COLUMNS
    }
    return profiling.length_quantiles(columns, percents=(50, 90, 99))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten most frequent lot codes, titles and remarks, to detect skew before grouping or nesting by them."""
    return profiling.frequent_values(
        read_table(spark, data_dir, "wide_records"), ["column2", "column7", "column10"]
    )


def _get_table_paths(data_dir: str) -> dict[str, str]:
    return {name: table_path(data_dir, name) for name in INVENTORIED_TABLES}
