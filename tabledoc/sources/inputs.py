"""Read the input tables of the built-in jobs and create small DataFrames from literal rows."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabledoc.sources.files import literal_path
from tabledoc.sources.text_files import read_csv, read_json_lines

_COLUMN_DEFINITION = (
    "column_no int, column_name string, type_name string, max_length int, num_precision int, num_scale int, "
    "is_nullable boolean, collation_name string"
)
_KEY_DEFINITION = (
    "column_no int, key_no int, identity_seed bigint, identity_step bigint"
)

SCHEMAS = {
    "employees": "employee_id bigint, full_name string, email string, department string, salary decimal(12,2)",
    "employee_feed": (
        "feed_id bigint, batch_id bigint, changed_at timestamp_ntz, employee_id bigint, full_name string, "
        "email string, department string, salary_text string"
    ),
    "wide_records": (
        "row_id bigint, column1 int, column2 string, column3 decimal(10,2), column4 timestamp_ntz, column5 boolean, "
        "column6 string, column7 string, column8 int, column9 decimal(18,4), column10 string"
    ),
    "timed_rows": "row_id bigint, row_name string, created_date timestamp_ntz",
    "text_entries": "entry_id bigint, entry_label string, text_content string",
    "products_json": "product_id bigint, product_name string, json_data string",
    "products_xml": "product_id bigint, product_name string, xml_data string",
    "user_documents": "document_id bigint, json_data string",
    "catalog_schemas": "schema_id bigint, schema_name string",
    "catalog_objects": (
        "object_id bigint, object_name string, object_type string, type_desc string, schema_id bigint, "
        "parent_object_id bigint, create_date timestamp_ntz, modify_date timestamp_ntz"
    ),
    "catalog_columns": f"object_id bigint, {_COLUMN_DEFINITION}",
    "source_columns": f"source_object_id bigint, schema_name string, table_name string, {_COLUMN_DEFINITION}",
    "catalog_keys": f"object_id bigint, {_KEY_DEFINITION}",
    "source_keys": f"source_object_id bigint, {_KEY_DEFINITION}",
    "target_rows": "row_id bigint, object_id bigint, row_values array<string>",
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table, which may be a single Parquet file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_files(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    file_format: str = "parquet",
    malformed: str | None = None,
) -> DataFrame:
    """Read ``parquet``, ``csv`` or ``json`` files with an explicit schema, avoiding a schema inference job.

    A malformed CSV or JSON record fails the job unless ``malformed`` names an extra corrupt record column.
    """
    match file_format:
        case "parquet":
            return spark.read.schema(schema).parquet(literal_path(path))
        case "csv":
            return read_csv(spark, path, schema, malformed)
        case "json":
            return read_json_lines(spark, path, schema, malformed)
    raise ValueError(f"unknown file format {file_format!r}")


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table using its schema from ``SCHEMAS``."""
    return read_files(spark, table_path(data_dir, table_name), SCHEMAS[table_name])


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    return [read_table(spark, data_dir, table_name) for table_name in table_names]


def limit_scan_files(scan_df: DataFrame, row_count: int) -> DataFrame:
    """Prune a file scan to the files containing its first ``row_count`` rows, ahead of a preview ``limit``.

    Without pruning, a limit inside a query would launch a task for every file in the table.
    """
    path_col = F.col("_metadata.file_path")
    return scan_df.where(
        path_col.isin(
            {file_path for (file_path,) in scan_df.select(path_col).take(row_count)}
        )
    )


def literal_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, so Spark knows its size and reads it without a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
