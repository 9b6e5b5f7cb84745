"""Sorting, row numbering, top-N and collation jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabledoc.functions.text import CASE_INSENSITIVE, CASE_SENSITIVE
from tabledoc.jobs import sql_parts
from tabledoc.jobs.selections import filter_flagged_high_counts
from tabledoc.operators.collation import count_collation_matches
from tabledoc.operators.gaps import find_key_gaps
from tabledoc.operators.numbering import (
    sort_globally,
    number_rows,
    pad_file_numbers,
    read_numbered,
)
from tabledoc.operators.ranking import top_rows, top_rows_per_group
from tabledoc.sources.inputs import read_table
from tabledoc.tables.stored import Database
from tabledoc.tables.versions import new_export


def row_number_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive global row numbers from 1, ordered by timestamp (nulls first) and then ID."""
    records = read_table(spark, data_dir, "wide_records").select("row_id", "column4")
    return number_rows(records, "row_no", ["column4", "row_id"])


ROW_NUMBER_GLOBAL_SQL = """
SELECT row_id, column4, row_number() OVER (ORDER BY column4 NULLS FIRST, row_id) AS row_no FROM wide_records
"""


def order_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort catalog objects by type (nulls first), then modification date (descending), then ID."""
    objects = read_table(spark, data_dir, "catalog_objects")
    projected = objects.select("object_type", "modify_date", "object_id", "object_name")
    return projected.orderBy("object_type", F.desc("modify_date"), "object_id")


ORDER_BY_SQL = """
SELECT object_type, modify_date, object_id, object_name FROM catalog_objects
ORDER BY object_type NULLS FIRST, modify_date DESC, object_id
"""


def order_by_export(
    spark: SparkSession, data_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Export ``wide_records`` sorted by lot code, price (descending) and ID, and return each row's export position.

    The output is range-partitioned on the full sort key, so a skewed lot code is spread across several files.
    """
    records = read_table(spark, data_dir, "wide_records")
    with new_export(
        spark, Database(spark, database_dir).path_of("sorted_records")
    ) as export_dir:
        sort_globally(records, ["column2", F.desc("column3"), "row_id"]).write.parquet(
            export_dir
        )
        pad_file_numbers(spark, export_dir)
    exported_records = read_numbered(spark, export_dir, records.schema, "sort_pos")
    return exported_records.select("row_id", "sort_pos", "column2", "column3")


ORDER_BY_EXPORT_SQL = """
SELECT row_id, row_number() OVER (ORDER BY column2 NULLS FIRST, column3 DESC NULLS LAST, row_id) AS sort_pos,
       column2, column3
FROM wide_records
"""


def get_top_priced_records(records: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` flagged, high-count records by price, breaking ties by lowest ID."""
    candidates = filter_flagged_high_counts(records).select(
        "row_id", "column1", "column2", "column3", "column4"
    )
    return top_rows(candidates, [F.desc("column3"), "row_id"], limit)


def top_k(spark: SparkSession, data_dir: str, limit: int = 1_000) -> DataFrame:
    """Return the top ``limit`` flagged, high-count rows of ``wide_records`` by price."""
    return get_top_priced_records(read_table(spark, data_dir, "wide_records"), limit)


TOP_K_SQL = """
SELECT CAST(row_number() OVER (ORDER BY column3 DESC NULLS LAST, row_id) AS INT) AS place,
       row_id, column1, column2, column3, column4
FROM wide_records WHERE column1 > 5000 AND column5 QUALIFY place <= 1000
"""


def join_top_n_per_parent(
    spark: SparkSession, data_dir: str, limit: int = 3
) -> DataFrame:
    """Return the top ``limit`` records per lot code by amount (nulls last), breaking ties by lowest ID."""
    records = read_table(spark, data_dir, "wide_records").filter("column2 IS NOT NULL")
    top_records = top_rows_per_group(
        records, ["column2"], [F.desc("column9"), "row_id"], limit
    )
    return top_records.select("column2", "place", "row_id", "column9")


JOIN_TOP_N_PER_PARENT_SQL = """
SELECT column2, CAST(row_number() OVER (PARTITION BY column2 ORDER BY column9 DESC NULLS LAST, row_id) AS INT) AS place,
       row_id, column9
FROM wide_records WHERE column2 IS NOT NULL QUALIFY place <= 3
"""


def sort_case_insensitive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to employees, ordered by name (descending, case-insensitive collation) and then ID."""
    names = read_table(spark, data_dir, "employees").select("employee_id", "full_name")
    return number_rows(
        names,
        "sort_pos",
        [F.collate("full_name", CASE_INSENSITIVE).desc(), "employee_id"],
    )


SORT_CASE_INSENSITIVE_SQL = f"""
SELECT employee_id, full_name,
       row_number() OVER (ORDER BY {sql_parts.collation_key("full_name", 2)} DESC, employee_id) AS sort_pos
FROM employees
"""


def collate_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count employees matching each department value under exact, case-sensitive and case-insensitive comparison."""
    collations = {
        "sensitive_matches": CASE_SENSITIVE,
        "insensitive_matches": CASE_INSENSITIVE,
    }
    return count_collation_matches(
        read_table(spark, data_dir, "employees"), "department", collations
    )


COLLATE_COLUMN_SQL = f"""
SELECT DISTINCT department, count(*) OVER (PARTITION BY department) AS exact_matches,
       count(*) OVER (PARTITION BY {sql_parts.collation_key("department", 3)}) AS sensitive_matches,
       count(*) OVER (PARTITION BY {sql_parts.collation_key("department", 2)}) AS insensitive_matches
FROM employees
"""


def key_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List gaps in the ``timed_rows`` key sequence, which loads never fill as they start after the maximum key."""
    return find_key_gaps(read_table(spark, data_dir, "timed_rows"), "row_id")


KEY_GAP_REPORT_SQL = """
SELECT row_id + 1 AS gap_start, next_id - 1 AS gap_end, TRY(next_id - 1 - row_id) AS missing_keys
FROM (SELECT row_id, lead(row_id) OVER (ORDER BY row_id) AS next_id FROM timed_rows)
WHERE next_id - 1 > row_id
"""
