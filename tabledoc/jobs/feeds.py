"""Jobs that validate and load the raw employee feed."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabledoc.functions.numeric import parse_decimal
from tabledoc.jobs import sql_parts
from tabledoc.jobs.declarations import EMPLOYEES
from tabledoc.operators.joins import lookup_join
from tabledoc.operators.ranking import first_per_group
from tabledoc.session import run_concurrently
from tabledoc.sources.inputs import SCHEMAS, read_files, read_table, table_path
from tabledoc.sources.scratch import materialize
from tabledoc.tables import constraints, loads
from tabledoc.tables.constraints import REJECT_REASON_COLUMN, Rule
from tabledoc.tables.spec import ColumnSpec, TableSpec
from tabledoc.tables.staging import temporary_table
from tabledoc.tables.stored import BatchId, Database, StoredTable
from tabledoc.tables.upserts import UpsertTable

FEED_ID = ColumnSpec("feed_id", "bigint")
CHANGED_AT = ColumnSpec("changed_at", "timestamp_ntz")

FEED_ROW = EMPLOYEES.drop("salary").add(
    ColumnSpec("salary_text", "string", required=True)
)
INSERTED_EMPLOYEES = EMPLOYEES.add(FEED_ID)
CURRENT_EMPLOYEES = EMPLOYEES.add(FEED_ID, CHANGED_AT)
HISTORY = TableSpec(
    (ColumnSpec("batch_id", "bigint", required=True), *CURRENT_EMPLOYEES.columns),
    key=("batch_id", "employee_id"),
)
BATCH_LOG = TableSpec(
    (
        ColumnSpec("batch_id", "bigint", required=True),
        ColumnSpec("row_count", "bigint"),
        ColumnSpec("error_count", "bigint"),
        ColumnSpec("outcome", "string"),
        ColumnSpec("stored_rows", "bigint"),
    ),
    key=("batch_id",),
)


def with_parsed_salary(feed: DataFrame) -> DataFrame:
    """Parse ``salary_text`` into a decimal ``salary`` column, which is null on non-numeric input or overflow."""
    return feed.withColumn("salary", parse_decimal(F.trim("salary_text"), 12, 2))


def feed_rules(feed: DataFrame) -> list[Rule]:
    """Build the row-level validation rules for the output of ``with_parsed_salary``."""
    is_invalid_salary = F.expr("salary_text IS NOT NULL AND salary IS NULL")
    return [
        *constraints.build_column_rules(FEED_ROW, feed),
        Rule("number", "salary_text", is_invalid_salary),
    ]


def validate_feed(feed: DataFrame) -> DataFrame:
    """Add the parsed ``salary`` and a ``reject_reason`` that is set only on invalid rows."""
    return constraints.with_reject_reason(with_parsed_salary(feed), feed_rules(feed))


_SALARY = sql_parts.parse_amount("trim(salary_text, ' ')", 12)
VALIDATED_FEED_QUERY = f"""
SELECT DISTINCT *, {_SALARY} AS salary,
       coalesce(employee_id IS NOT NULL AND salary IS NOT NULL AND length(full_name) <= 100
                AND length(email) <= 255 AND length(department) <= 50, false) AS is_valid
FROM employee_feed
"""


def constraint_check(
    spark: SparkSession, data_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Report the feed's violations of the employee table's constraints; load the feed only if there are none."""
    database = Database(spark, database_dir)
    table = database.table_from(
        "employees", EMPLOYEES, read_table(spark, data_dir, "employees")
    )
    feed = with_parsed_salary(read_table(spark, data_dir, "employee_feed"))
    row_violations = constraints.count_violations(feed, feed_rules(feed), "feed_id")
    key_violations = constraints.count_key_violations(
        feed, EMPLOYEES.key, table.read(), "feed_id"
    )
    report = constraints.with_violation_flag(
        row_violations.union(key_violations), "load_refused"
    )
    report = database.save(
        "feed_violations", report.withColumnRenamed("first_row", "first_feed_id")
    )
    if not report.first().load_refused:
        table.append(feed, check=False)
    return report


_DUPLICATE_IDS_QUERY = (
    "SELECT employee_id FROM employee_feed GROUP BY employee_id HAVING count(*) > 1"
)
_VIOLATIONS = {
    ("not_null", "employee_id"): "employee_id IS NULL",
    ("not_null", "full_name"): "full_name IS NULL",
    ("not_null", "email"): "email IS NULL",
    ("not_null", "department"): "department IS NULL",
    ("not_null", "salary_text"): "salary_text IS NULL",
    ("max_length", "full_name"): "length(full_name) > 100",
    ("max_length", "email"): "length(email) > 255",
    ("max_length", "department"): "length(department) > 50",
    ("number", "salary_text"): f"salary_text IS NOT NULL AND {_SALARY} IS NULL",
    ("key_repeated", "employee_id"): f"employee_id IN ({_DUPLICATE_IDS_QUERY})",
    ("key_stored", "employee_id"): "employee_id IN (SELECT employee_id FROM employees)",
}
CONSTRAINT_CHECK_SQL = f"""
SELECT * RENAME (first_row AS first_feed_id, any_broken AS load_refused)
FROM {sql_parts.tallies("employee_feed", "feed_id", _VIOLATIONS)}
"""


def employee_feed_load(
    spark: SparkSession,
    data_dir: str,
    database_dir: str | None = None,
    feed_dir: str | None = None,
    feed_format: str = "parquet",
) -> DataFrame:
    """Append the first valid feed row for each new employee, and quarantine all other rows with a reject reason.

    Reads the Parquet, CSV or JSON files in ``feed_dir``, defaulting to ``employee_feed``. A row counts as rejected
    if its ``feed_id`` is not in the target table, so rerunning an interrupted load rejects the same rows.
    Malformed lines go to a separate quarantine table.
    """
    database = Database(spark, database_dir)
    table = database.table_from(
        "inserted_employees",
        INSERTED_EMPLOYEES,
        read_table(spark, data_dir, "employees"),
    )
    feed_dir = feed_dir or table_path(data_dir, "employee_feed")
    feed = read_files(
        spark, feed_dir, SCHEMAS["employee_feed"], feed_format, malformed="line"
    )
    if "line" in feed.columns:
        # Materialize once, because whether Spark treats a line as malformed depends on the columns a query reads.
        parsed = materialize(feed)
        malformed = (
            parsed.filter("line IS NOT NULL")
            .selectExpr("line", f"'malformed line' AS {REJECT_REASON_COLUMN}")
            .distinct()
        )
        loads.quarantine(
            database, "inserted_employees_malformed", malformed, row_id="line"
        )
        feed = parsed.filter("line IS NULL").drop("line")
    validated = validate_feed(feed)

    first_valid_rows = first_per_group(
        loads.accepted(validated), ["employee_id"], ["feed_id"]
    )
    table.append(
        first_valid_rows.join(table.read(), "employee_id", "left_anti"), check=False
    )

    reason = F.coalesce(REJECT_REASON_COLUMN, F.lit("key_stored:employee_id"))
    deduplicated = (
        validated.withColumn(REJECT_REASON_COLUMN, reason)
        .drop("salary")
        .dropDuplicates(["feed_id"])
    )
    rejected = deduplicated.join(table.read(), "feed_id", "left_anti")
    loads.quarantine(
        database, "inserted_employees_rejected", rejected, row_id="feed_id"
    )
    return table.read()


EMPLOYEE_FEED_LOAD_SQL = f"""
SELECT *, CAST(NULL AS BIGINT) AS feed_id FROM employees
UNION ALL
SELECT employee_id, full_name, email, department, salary, feed_id
FROM ({VALIDATED_FEED_QUERY}) ANTI JOIN employees USING (employee_id)
WHERE is_valid QUALIFY feed_id = min(feed_id) OVER (PARTITION BY employee_id)
"""


def current_employees(database: Database, employees: DataFrame) -> UpsertTable:
    """Return the upsert target table, initialised from ``employees``.

    Each row keeps its ``changed_at`` and ``feed_id``, so a late or duplicate change never overwrites a newer one.
    """
    database.table_from("current_employees", CURRENT_EMPLOYEES, employees)
    return UpsertTable(
        database, "current_employees", [F.desc("changed_at"), F.desc("feed_id")]
    )


def merge_feed(
    database: Database,
    merge: Callable[[DataFrame], None],
    feed: DataFrame,
    batch: BatchId | None = None,
) -> None:
    """Pass the valid feed rows to ``merge``, and quarantine the invalid ones."""
    validated = validate_feed(feed)
    rejected = loads.rejected(validated).drop("salary").distinct()
    run_concurrently(
        database.spark,
        lambda: loads.quarantine(
            database,
            "current_employees_rejected",
            rejected,
            row_id="feed_id",
            batch=batch,
        ),
        lambda: merge(loads.accepted(validated)),
    )


def employee_feed_upsert(
    spark: SparkSession, data_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Upsert the latest valid change for each employee from a feed with late and duplicate changes."""
    database = Database(spark, database_dir)
    table = current_employees(database, read_table(spark, data_dir, "employees"))
    merge = partial(loads.merge_latest, table.folded, newest_first=table.newest_first)
    merge_feed(database, merge, read_table(spark, data_dir, "employee_feed"))
    return table.read()


EMPLOYEE_FEED_UPSERT_SQL = f"""
WITH winners AS (
    SELECT employee_id, full_name, email, department, salary, feed_id, changed_at FROM ({VALIDATED_FEED_QUERY}) WHERE is_valid
    QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY changed_at DESC NULLS LAST, feed_id DESC) = 1
)
SELECT * FROM winners UNION ALL SELECT *, NULL, NULL FROM employees ANTI JOIN winners USING (employee_id)
"""


def batch_commit_log(
    spark: SparkSession, data_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Append only error-free feed batches to the history table, and log the outcome of every batch.

    All batches are validated in one aggregation and written in one append. The log is written last and counts the
    rows actually stored. Both tables skip batches they already contain, so a rerun completes an interrupted run.
    """
    database = Database(spark, database_dir)
    history = database.table("feed_history", HISTORY)
    log = database.table("feed_batch_log", BATCH_LOG)
    validated = validate_feed(read_table(spark, data_dir, "employee_feed"))

    with temporary_table(
        _filter_new_batches(log, _validate_batches(validated))
    ) as batch_results:
        valid_batches = _filter_new_batches(
            history, batch_results.rows.filter("error_count = 0").select("batch_id")
        )
        committed = lookup_join(
            validated,
            valid_batches,
            ["batch_id"],
            spread_by=F.struct("feed_id", F.spark_partition_id()),
        )
        history.append(HISTORY.conform(committed).distinct(), check=False)
        stored_counts = (
            history.read().groupBy("batch_id").agg(F.count("*").alias("stored_rows"))
        )
        log.append(
            batch_results.rows.join(stored_counts, "batch_id", "left").fillna(
                {"stored_rows": 0}
            ),
            check=False,
        )
    return log.read()


BATCH_COMMIT_LOG_SQL = f"""
SELECT batch_id, count(*) AS row_count, count(*) FILTER (NOT is_valid OR copies > 1) AS error_count,
       CASE WHEN error_count = 0 THEN 'committed' ELSE 'refused' END AS outcome,
       CASE WHEN error_count = 0 THEN row_count ELSE 0 END AS stored_rows
FROM (SELECT *, count(*) OVER (PARTITION BY batch_id, employee_id) AS copies FROM ({VALIDATED_FEED_QUERY}))
GROUP BY batch_id
"""


def _validate_batches(validated: DataFrame) -> DataFrame:
    """Return each batch's row count, error count and outcome. Invalid rows and duplicate-key rows are errors."""
    return (
        validated.selectExpr(
            "feed_id",
            "batch_id",
            "employee_id",
            f"{REJECT_REASON_COLUMN} IS NOT NULL AS is_invalid",
        )
        .distinct()
        .groupBy("batch_id", "employee_id")
        .agg(F.count("*").alias("copies"), F.count_if("is_invalid").alias("invalid"))
        .groupBy("batch_id")
        .agg(
            F.sum("copies").alias("row_count"),
            F.expr("sum(if(copies > 1, copies, invalid)) AS error_count"),
        )
        .selectExpr("*", "if(error_count = 0, 'committed', 'refused') AS outcome")
    )


def _filter_new_batches(table: StoredTable, batches: DataFrame) -> DataFrame:
    if not table.parts:
        return batches
    return batches.join(
        table.read().select("batch_id").distinct(), "batch_id", "left_anti"
    )
