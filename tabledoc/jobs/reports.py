"""Reports that stage a table once and run several queries against it."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabledoc.functions.numeric import decimal_average, integer_average
from tabledoc.functions.text import split_lines, text_kind
from tabledoc.jobs import sql_parts
from tabledoc.jobs.ordering import get_top_priced_records
from tabledoc.jobs.selections import PROJECT_NULL_BLANK_UNICODE_SQL
from tabledoc.sources.inputs import read_table
from tabledoc.tables.staging import temporary_table
from tabledoc.tables.stored import Database


def record_statistics() -> list[Column]:
    """Return aggregate expressions for ``wide_records``: row count, mean count, min/max price and exact mean amount."""
    return [
        F.count("*").alias("record_count"),
        integer_average("column1").alias("avg_column1"),
        F.min("column3").alias("min_column3"),
        F.max("column3").alias("max_column3"),
        decimal_average("column9", 4).alias("avg_column9"),
    ]


RECORD_STATISTICS = f"""
count(*) AS record_count, {sql_parts.integer_average("column1")} AS avg_column1,
min(column3) AS min_column3, max(column3) AS max_column3, {sql_parts.decimal_average("column9")} AS avg_column9
"""


def wide_dataset_report(
    spark: SparkSession, data_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Stage ``wide_records`` and save its first rows, top-priced filtered rows, a full extract and summary statistics.

    Returns the statistics: one row per flag value, each including the table's total row and cell counts.
    """
    with temporary_table(read_table(spark, data_dir, "wide_records")) as staged:
        records = staged.rows
        statistics = records.groupBy("column5").agg(*record_statistics())
        summary = statistics.withColumn(
            "total_rows", F.expr("sum(record_count) OVER ()")
        )
        outputs = {
            "record_statistics": summary.withColumn(
                "total_cells", F.col("total_rows") * (len(records.columns) - 1)
            ),
            "first_records": records.orderBy("row_id").limit(100),
            "highest_priced_records": get_top_priced_records(records, 1_000),
            "record_extract": records,
        }
        return Database(spark, database_dir).save_all(outputs)["record_statistics"]


WIDE_DATASET_REPORT_SQL = f"""
SELECT column5, {RECORD_STATISTICS}, (SELECT count(*) FROM wide_records) AS total_rows,
       (SELECT count(*) * 10 FROM wide_records) AS total_cells
FROM wide_records GROUP BY column5
"""


def stage_temp_table(
    spark: SparkSession, data_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Compute text metrics once, stage them in a temporary table and save two SQL reports from it.

    ``text_kinds`` has the row count and maximum byte length per text kind, and ``line_counts`` has the distribution
    of line counts. Returns ``text_kinds``.
    """
    text_metrics = read_table(spark, data_dir, "text_entries").select(
        text_kind("text_content").alias("text_kind"),
        F.octet_length("text_content").alias("utf8_bytes"),
        F.when(F.col("text_content") == "", 0)
        .otherwise(F.array_size(split_lines("text_content")))
        .alias("line_count"),
    )
    queries = {
        "text_kinds": "SELECT text_kind, count(*) AS text_count, max(utf8_bytes) AS most_bytes FROM {} GROUP BY 1",
        "line_counts": "SELECT line_count, count(*) AS text_count FROM {} GROUP BY 1",
    }
    with temporary_table(text_metrics) as staged:
        outputs = {
            name: spark.sql(query.format(staged.view_name))
            for name, query in queries.items()
        }
        return Database(spark, database_dir).save_all(outputs)["text_kinds"]


STAGE_TEMP_TABLE_SQL = f"""
SELECT text_kind, count(*) AS text_count, max(utf8_bytes) AS most_bytes
FROM ({PROJECT_NULL_BLANK_UNICODE_SQL}) GROUP BY text_kind
"""
