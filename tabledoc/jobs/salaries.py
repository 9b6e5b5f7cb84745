"""Salary bands and comparisons."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabledoc.functions.numeric import exact_mean
from tabledoc.jobs import sql_parts
from tabledoc.operators.joins import lookup_join
from tabledoc.sources.inputs import read_table

# Inclusive lower bounds of the top two salary levels.
SENIOR_MIN_SALARY = 100_000
MID_LEVEL_MIN_SALARY = 70_000


def salary_level() -> Column:
    """Classify the ``salary`` column as ``Senior``, ``Mid-Level`` or ``Junior``."""
    salary = F.col("salary")
    return (
        F.when(salary >= SENIOR_MIN_SALARY, "Senior")
        .when(salary >= MID_LEVEL_MIN_SALARY, "Mid-Level")
        .otherwise("Junior")
    )


def case_when(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each employee the highest salary level whose threshold they meet."""
    employees = read_table(spark, data_dir, "employees")
    return employees.select(
        "employee_id", "salary", salary_level().alias("salary_level")
    )


SALARY_LEVEL_EXPR = "CASE WHEN salary >= 100000 THEN 'Senior' WHEN salary >= 70000 THEN 'Mid-Level' ELSE 'Junior' END"
CASE_WHEN_SQL = (
    f"SELECT employee_id, salary, {SALARY_LEVEL_EXPR} AS salary_level FROM employees"
)


def salary_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the employee count and minimum and maximum salary per department and salary level."""
    return (
        read_table(spark, data_dir, "employees")
        .groupBy("department", salary_level().alias("salary_level"))
        .agg(
            F.count("*").alias("employee_count"),
            F.min("salary").alias("min_salary"),
            F.max("salary").alias("max_salary"),
        )
    )


SALARY_LEVEL_COUNTS_SQL = f"""
SELECT department, {SALARY_LEVEL_EXPR} AS salary_level,
       count(*) AS employee_count, min(salary) AS min_salary, max(salary) AS max_salary
FROM employees GROUP BY ALL
"""


def above_department_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees paid above their department's mean, with the gap to the company-wide maximum salary.

    The comparison multiplies instead of dividing to avoid rounding the mean. Department totals are aggregated
    and joined back, since a window function would process the largest department in a single task.
    """
    employees = read_table(spark, data_dir, "employees").select(
        "employee_id", "department", "salary"
    )
    department_stats = (
        employees.groupBy("department")
        .agg(
            F.expr("sum(CAST(salary AS decimal(18,2))) AS total"),
            F.count("*").alias("head_count"),
        )
        .withColumn("department_average", exact_mean("total", "head_count"))
    )
    max_salary = employees.agg(F.max("salary")).scalar()
    return (
        lookup_join(
            employees, department_stats, ["department"], spread_by="employee_id"
        )
        .filter("salary * head_count > total")
        .select(
            *employees.columns,
            "department_average",
            (max_salary - F.col("salary")).alias("gap_to_top"),
        )
    )


ABOVE_DEPARTMENT_AVERAGE_SQL = f"""
SELECT employee_id, department, salary, {sql_parts.exact_mean("total", "head_count")} AS department_average,
       CAST(top_salary - salary AS DECIMAL(13,2)) AS gap_to_top
FROM (
    SELECT *, sum(salary) OVER same AS total, count(*) OVER same AS head_count, max(salary) OVER () AS top_salary
    FROM employees WINDOW same AS (PARTITION BY department)
)
WHERE salary * head_count > total
"""
