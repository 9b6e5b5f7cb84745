"""CTEs, scalar subqueries and EXISTS subqueries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabledoc.sources.inputs import read_table


def cte_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of column counts across catalog objects."""
    column_counts_df = (
        read_table(spark, data_dir, "catalog_columns")
        .groupBy("object_id")
        .count()
        .toDF("object_id", "width")
    )
    distribution_df = (
        column_counts_df.groupBy("width").count().toDF("column_count", "object_count")
    )
    return distribution_df.selectExpr(
        "*", "column_count * object_count AS total_columns"
    )


CTE_CHAIN_SQL = """
WITH widths(object_id, width) AS (SELECT object_id, count(*) FROM catalog_columns GROUP BY 1),
     objects_per_width(column_count, object_count) AS (SELECT width, count(*) FROM widths GROUP BY 1)
SELECT *, column_count * object_count AS total_columns FROM objects_per_width
"""


def scalar_subquery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each row's age in whole seconds relative to the table's latest ``created_date``."""
    df = read_table(spark, data_dir, "timed_rows")
    age = df.agg(F.max("created_date")).scalar() - F.col("created_date")
    return df.select("row_id", "created_date", age.cast("bigint").alias("age_seconds"))


SCALAR_SUBQUERY_SQL = """
SELECT row_id, created_date, date_sub('second', created_date, (SELECT max(created_date) FROM timed_rows)) AS age_seconds
FROM timed_rows
"""


def exists_subquery(spark: SparkSession, data_dir: str) -> DataFrame:
    """List feed batches with their load type: ``first`` if the employee table is empty, otherwise ``incremental``."""
    has_employees = read_table(spark, data_dir, "employees").exists()
    batches_df = (
        read_table(spark, data_dir, "employee_feed")
        .groupBy("batch_id")
        .agg(F.count("*").alias("delivered_rows"))
    )
    return batches_df.withColumn(
        "load_kind", F.when(~has_employees, "first").otherwise("incremental")
    )


EXISTS_SUBQUERY_SQL = """
SELECT batch_id, count(*) AS delivered_rows,
       CASE WHEN NOT EXISTS (SELECT 1 FROM employees) THEN 'first' ELSE 'incremental' END AS load_kind
FROM employee_feed GROUP BY batch_id
"""
