"""Aggregation jobs: counts, min/max, exact averages and distinct values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabledoc.functions.numeric import decimal_average, integer_average
from tabledoc.jobs import sql_parts
from tabledoc.operators.products import self_cross_join_sizes
from tabledoc.sources.inputs import read_table


def agg_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the wide table's rows and non-key cells without scanning any column data."""
    records_df = read_table(spark, data_dir, "wide_records")
    return records_df.selectExpr(
        "count(*) AS total_rows",
        f"count(*) * {len(records_df.columns) - 1} AS total_cells",
    )


AGG_COUNT_SQL = (
    "SELECT count(*) AS total_rows, count(*) * 10 AS total_cells FROM wide_records"
)


def agg_group_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate by lot code in one pass. Partial aggregation before the shuffle avoids skew from hot keys."""
    return (
        read_table(spark, data_dir, "wide_records")
        .groupBy("column2")
        .agg(
            F.count("*").alias("record_count"),
            F.count_if("column5").alias("flagged_count"),
            F.min("column4").alias("first_time"),
            F.max("column4").alias("last_time"),
        )
    )


AGG_GROUP_BY_SQL = """
SELECT column2, count(*) AS record_count, count(*) FILTER (column5) AS flagged_count,
       min(column4) AS first_time, max(column4) AS last_time
FROM wide_records GROUP BY column2
"""


def agg_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum key and creation timestamp; nulls if the table is empty."""
    return read_table(spark, data_dir, "timed_rows").selectExpr(
        "min(row_id) AS lowest_key",
        "max(row_id) AS highest_key",
        "min(created_date) AS first_created",
        "max(created_date) AS last_created",
    )


AGG_MIN_MAX_SQL = """
SELECT min(row_id) AS lowest_key, max(row_id) AS highest_key,
       min(created_date) AS first_created, max(created_date) AS last_created
FROM timed_rows
"""


def agg_avg_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average quantity per lot code as an integer, truncated toward zero."""
    by_code = read_table(spark, data_dir, "wide_records").groupBy("column2")
    return by_code.agg(integer_average("column8").alias("avg_quantity"))


AGG_AVG_INT_SQL = f"SELECT column2, {sql_parts.integer_average('column8')} AS avg_quantity FROM wide_records GROUP BY 1"


def agg_avg_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact average salary per department, rounded to six decimal places."""
    by_department = read_table(spark, data_dir, "employees").groupBy("department")
    return by_department.agg(decimal_average("salary", 2).alias("avg_salary"))


AGG_AVG_DECIMAL_SQL = f"""
SELECT department, {sql_parts.decimal_average("salary")} AS avg_salary FROM employees GROUP BY department
"""


def agg_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct combinations of lot code, flag and title, treating nulls as equal."""
    return (
        read_table(spark, data_dir, "wide_records")
        .select("column2", "column5", "column7")
        .distinct()
    )


AGG_DISTINCT_SQL = "SELECT DISTINCT column2, column5, column7 FROM wide_records"


def agg_count_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row counts for two-, three- and four-way self cross joins of the catalog from a single count."""
    return self_cross_join_sizes(
        read_table(spark, data_dir, "catalog_objects"), copies=(2, 3, 4)
    )


AGG_COUNT_PRODUCT_SQL = """
WITH size AS (SELECT CAST(count(*) AS HUGEINT) AS n FROM catalog_objects)
SELECT unnest([2, 3, 4]) AS input_count,
       TRY_CAST(unnest([n * n, TRY(n * n * n), TRY(n * n * n * n)]) AS DECIMAL(38,0)) AS row_count
FROM size
"""
