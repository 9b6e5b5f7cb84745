"""Synthetic table generators. Each applies column expressions to an ID range, so no shuffle is needed at any size."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabledoc.functions.draws import DeterministicRandom
from tabledoc.functions.temporal import timestamp_literal
from tabledoc.functions.text import choose, fill_template

DEFAULT_SEED = 42
DEFAULT_AS_OF = datetime(2026, 1, 1)
FIRST_CREATED_DATE = datetime(2024, 1, 1)
SECONDS_PER_DAY = 86_400

# Departments assigned round-robin to generated employees.
DEPARTMENTS = ("Engineering", "Sales", "Finance", "Operations", "Support")

FEWEST_ROWS_PER_TASK = 10_000
MOST_ROWS_PER_TASK = 5_000_000


def series(spark: SparkSession, size: int) -> DataFrame:
    """Return the numbers 1..size in an ``id`` column, with the partition count scaled to the size."""
    size = max(size, 0)
    parallelism = min(
        spark.sparkContext.defaultParallelism, size // FEWEST_ROWS_PER_TASK
    )
    return spark.range(
        1, size + 1, numPartitions=max(parallelism, size // MOST_ROWS_PER_TASK + 1)
    )


def employees(spark: SparkSession, size: int) -> DataFrame:
    """Generate employees with templated names and emails, round-robin departments and stepped salaries."""
    return series(spark, size).select(
        F.col("id").alias("employee_id"),
        fill_template("Employee {id}").alias("full_name"),
        fill_template("employee{id}@example.test").alias("email"),
        choose(F.col("id") % len(DEPARTMENTS) + 1, *DEPARTMENTS).alias("department"),
        F.expr("CAST(50000 + id % 75 * 1000 AS decimal(12,2)) AS salary"),
    )


def timed_rows(
    spark: SparkSession,
    size: int,
    after_key: int = 0,
    start: datetime = FIRST_CREATED_DATE,
) -> DataFrame:
    """Generate rows with keys following ``after_key`` and timestamps that advance a second per row and wrap daily."""
    row_id = F.col("id") + after_key
    return series(spark, size).select(
        row_id.alias("row_id"),
        fill_template("Dummy {row_id}", row_id=row_id).alias("row_name"),
        F.timestamp_add(
            "SECOND", F.col("id") % SECONDS_PER_DAY, timestamp_literal(start)
        ).alias("created_date"),
    )


def sparse_buckets(spark: SparkSession, size: int) -> DataFrame:
    """Generate labelled rows in 17 round-robin buckets, with a null in every eleventh row."""
    return series(spark, size).selectExpr(
        "id",
        "concat('row-', id) AS row_label",
        "CAST(id % 17 AS int) AS bucket_no",
        "if(id % 11 = 0, NULL, concat('value-', id % 100)) AS nullable_text",
    )


def random_wide(
    spark: SparkSession,
    size: int,
    seed: int = DEFAULT_SEED,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Generate ten random columns: bounded uniform numbers, timestamps up to ``as_of``, flags, GUIDs and text."""
    rng = DeterministicRandom(F.col("id"), seed)
    cent = F.lit(Decimal("0.01"))
    filler = F.repeat(F.lit("X"), rng.below("column10", 50).cast("int"))
    columns = {
        "row_id": F.col("id"),
        "column1": rng.below("column1", 10_000).cast("int"),
        "column2": fill_template("Value_{n}", n=rng.below("column2", 1_000)),
        "column3": (rng.below("column3", 100_000) * cent).cast("decimal(10,2)"),
        "column4": F.timestamp_add(
            "DAY", -rng.below("column4", 3_650), timestamp_literal(as_of)
        ),
        "column5": rng.below("column5", 2) == 1,
        "column6": rng.guid("column6"),
        "column7": fill_template("Description_{n}", n=rng.below("column7", 5_000)),
        "column8": rng.below("column8", 50_000).cast("int"),
        "column9": (rng.below("column9", 1_000_000) * cent).cast("decimal(18,4)"),
        "column10": fill_template("LongText_{filler}", filler=filler),
    }
    return series(spark, size).withColumns(columns).drop("id")


def json_payloads(
    spark: SparkSession, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate small JSON documents with a random number, a GUID and a flag."""
    rng = DeterministicRandom(F.col("id"), seed)
    payload = fill_template(
        '{{ "id": {number}, "value": "{guid}", "flag": {flag} }}',
        number=rng.below("number", 1_000),
        guid=rng.guid("guid"),
        flag=rng.below("flag", 2),
    )
    return series(spark, size).select(
        F.col("id").alias("row_no"), payload.alias("payload")
    )
