"""Synthetic tables for tests. ``size`` defaults to the row count of the corresponding source table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tabledoc.operators import generate, lookalike
from tabledoc.operators.generate import DEFAULT_AS_OF, DEFAULT_SEED
from tabledoc.operators.lookalike import ColumnGroup
from tabledoc.sources.inputs import read_table
from tabledoc.tables.stored import Database

# Amounts depend on counts, and prices depend on the flag.
RECORD_GROUPS = (
    ColumnGroup("column1", ("column9",)),
    ColumnGroup("column5", ("column3",)),
    ColumnGroup("column2"),
)


def number_series(
    spark: SparkSession, data_dir: str, size: int | None = None
) -> DataFrame:
    """Generate sequential IDs starting at 1, by default one per row of ``wide_records``."""
    return generate.series(
        spark, _resolve_row_count(spark, data_dir, "wide_records", size)
    )


NUMBER_SERIES_SQL = "SELECT row_number() OVER () AS id FROM wide_records"


def gen_entities(
    spark: SparkSession, data_dir: str, size: int | None = None
) -> DataFrame:
    """Generate a synthetic employee table with no personal data."""
    return generate.employees(
        spark, _resolve_row_count(spark, data_dir, "employees", size)
    )


GENERATED_EMPLOYEE_COLUMNS = """
i AS employee_id, 'Employee ' || i AS full_name, 'employee' || i || '@example.test' AS email,
['Engineering', 'Sales', 'Finance', 'Operations', 'Support'][i % 5 + 1] AS department,
CAST(50000 + i % 75 * 1000 AS DECIMAL(12,2)) AS salary
"""
GEN_ENTITIES_SQL = f"SELECT {GENERATED_EMPLOYEE_COLUMNS} FROM (SELECT row_number() OVER () AS i FROM employees)"


def gen_timestamped(
    spark: SparkSession, data_dir: str, size: int | None = None
) -> DataFrame:
    """Generate named rows whose timestamps advance one second per row and wrap around every 24 hours."""
    return generate.timed_rows(
        spark, _resolve_row_count(spark, data_dir, "timed_rows", size)
    )


GEN_TIMESTAMPED_SQL = """
SELECT i AS row_id, 'Dummy ' || i AS row_name, TIMESTAMP '2024-01-01' + to_seconds(i % 86400) AS created_date
FROM (SELECT row_number() OVER () AS i FROM timed_rows)
"""


def gen_sparse_buckets(
    spark: SparkSession, data_dir: str, size: int | None = None
) -> DataFrame:
    """Generate a number series with labels, round-robin buckets and nulls at regular intervals."""
    return generate.sparse_buckets(
        spark, _resolve_row_count(spark, data_dir, "wide_records", size)
    )


GEN_SPARSE_BUCKETS_SQL = """
SELECT id, 'row-' || id AS row_label, CAST(id % 17 AS INT) AS bucket_no,
       CASE WHEN id % 11 != 0 THEN 'value-' || id % 100 END AS nullable_text
FROM (SELECT row_number() OVER () AS id FROM wide_records)
"""


def gen_random_wide(
    spark: SparkSession,
    data_dir: str,
    size: int | None = None,
    seed: int = DEFAULT_SEED,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Generate a wide table of bounded random numbers, timestamps, flags, IDs and text, deterministic per seed."""
    return generate.random_wide(
        spark, _resolve_row_count(spark, data_dir, "wide_records", size), seed, as_of
    )


def gen_json_payloads(
    spark: SparkSession,
    data_dir: str,
    size: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate small random JSON documents for load tests, deterministic per seed."""
    return generate.json_payloads(
        spark, _resolve_row_count(spark, data_dir, "timed_rows", size), seed
    )


def gen_fitted_wide(
    spark: SparkSession,
    data_dir: str,
    database_dir: str | None = None,
    size: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit and save a model of the wide table, then generate rows that preserve skew, null rates and correlations."""
    records = read_table(spark, data_dir, "wide_records")
    model = Database(spark, database_dir).save(
        "wide_record_model", lookalike.fit_strata_model(records, RECORD_GROUPS)
    )
    size = _resolve_row_count(spark, data_dir, "wide_records", size)
    return lookalike.generate(
        model, RECORD_GROUPS, records.schema, size, seed
    ).withColumnRenamed("id", "row_id")


def _resolve_row_count(
    spark: SparkSession, data_dir: str, table_name: str, size: int | None
) -> int:
    return read_table(spark, data_dir, table_name).count() if size is None else size
