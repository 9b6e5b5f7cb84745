"""Jobs that load stored tables.

Each job returns the stored rows and is idempotent when rerun against the same database. Append jobs identify each
batch by ``load_no``: increment it to append a new batch.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabledoc.functions import json_fields
from tabledoc.functions.temporal import UTC_LOAD_TIMESTAMP_EXPR
from tabledoc.jobs.declarations import EMPLOYEES, TIMED_ROWS
from tabledoc.jobs.generators import GENERATED_EMPLOYEE_COLUMNS
from tabledoc.operators import generate
from tabledoc.operators.documents import shred_json
from tabledoc.operators.long_texts import sort_by_text
from tabledoc.operators.sizing import repartition_if_small
from tabledoc.sources.inputs import read_table
from tabledoc.tables import loads
from tabledoc.tables.constraints import build_column_rules, with_reject_reason
from tabledoc.tables.spec import ColumnSpec, Identity, TableSpec
from tabledoc.tables.stored import BatchId, Database, StoredTable

MIN_EMPLOYEE_COUNT = 500

LOADED_EMPLOYEES = EMPLOYEES.add(ColumnSpec("load_run", "int", required=True))

PRICE_FACTS = TableSpec(
    (
        ColumnSpec("row_id", "bigint", required=True),
        ColumnSpec("quantity", "bigint"),
        ColumnSpec("price", "decimal(18,4)"),
        ColumnSpec("flag", "int"),
        ColumnSpec("record_day", "date"),
    ),
    key=("row_id",),
)

LONG_TEXTS = TableSpec(
    (
        ColumnSpec("id", "bigint", required=True),
        ColumnSpec("entry_label", "string", required=True, max_length=50),
        ColumnSpec("long_text", "string", required=True),
        ColumnSpec(
            "created_date",
            "timestamp_ntz",
            required=True,
            default=UTC_LOAD_TIMESTAMP_EXPR,
        ),
    ),
    key=("id",),
    identity=Identity("id"),
)

PRODUCT_KEY_COLUMNS = (
    ColumnSpec("product_key", "bigint", required=True),
    ColumnSpec("source_format", "string", required=True),
    ColumnSpec("product_id", "bigint"),
    ColumnSpec("product_name", "string"),
)

PRODUCT_STOCK = TableSpec(
    (
        ColumnSpec("product_id", "bigint"),
        ColumnSpec("brand", "string", default="'unbranded'"),
        ColumnSpec("in_stock", "string", default="'false'"),
        ColumnSpec("created_date", "timestamp_ntz", default=UTC_LOAD_TIMESTAMP_EXPR),
    )
)


def insert_select(
    spark: SparkSession,
    data_dir: str,
    database_dir: str | None = None,
    load_no: int = 1,
) -> DataFrame:
    """Insert query results into a table (created if missing), validating the key and casting to the target schema."""
    table = Database(spark, database_dir).table("price_facts", PRICE_FACTS)
    facts = read_table(spark, data_dir, "wide_records").selectExpr(
        "row_id",
        "column8 AS quantity",
        "column3 AS price",
        "column5 AS flag",
        "column4 AS record_day",
    )
    table.append(facts, batch=BatchId("wide records", load_no))
    return table.read()


INSERT_SELECT_SQL = """
SELECT row_id, CAST(column8 AS BIGINT) AS quantity, CAST(column3 AS DECIMAL(18,4)) AS price,
       CAST(column5 AS INT) AS flag, CAST(column4 AS DATE) AS record_day
FROM wide_records
"""


def seed_if_empty(
    spark: SparkSession, data_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Seed the ``timed_rows`` table from its source if the table is empty."""
    table = Database(spark, database_dir).table("timed_rows", TIMED_ROWS)
    loads.seed_if_empty(table, read_table(spark, data_dir, "timed_rows"))
    return table.read()


SEED_IF_EMPTY_SQL = "SELECT * FROM timed_rows"


def employee_table_refresh(
    spark: SparkSession, data_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Ensure the employee table exists and has enough rows, then return it with its non-key columns duplicated.

    The minimum is the row count of ``timed_rows`` or 500, whichever is greater. A table with fewer rows is
    overwritten with generated employees.
    """
    employees = read_table(spark, data_dir, "employees")
    table = Database(spark, database_dir).table_from("employees", EMPLOYEES, employees)
    min_row_count = max(
        read_table(spark, data_dir, "timed_rows").count(), MIN_EMPLOYEE_COUNT
    )
    loads.reload_if_incomplete(
        table, min_row_count, generate.employees(spark, min_row_count)
    )
    return table.read().selectExpr(
        "*", *(f"{name} AS {name}2" for name in EMPLOYEES.names[1:])
    )


EMPLOYEE_TABLE_REFRESH_SQL = f"""
WITH required AS (
    SELECT greatest(count(*), 500) AS n, n > (SELECT count(*) FROM employees) AS is_short FROM timed_rows
), stored AS (
    SELECT * FROM employees WHERE NOT (SELECT is_short FROM required)
    UNION ALL
    SELECT {GENERATED_EMPLOYEE_COLUMNS} FROM (SELECT unnest(range(1, n + 1)) AS i FROM required WHERE is_short)
)
SELECT *, full_name AS full_name2, email AS email2, department AS department2, salary AS salary2 FROM stored
"""


def repair_employee_table(
    table: StoredTable, employees: DataFrame, run_no: int
) -> bool:
    """Reload a partially loaded ``LOADED_EMPLOYEES`` table from its source, setting ``load_run`` to ``run_no``.

    Does nothing if the table already has as many rows as the source. Returns whether anything was written.
    """
    tagged_employees = employees.withColumn("load_run", F.lit(run_no))
    return loads.reload_if_incomplete(
        table, employees.count(), tagged_employees, check=False
    )


def top_up_rows(
    spark: SparkSession,
    data_dir: str,
    database_dir: str | None = None,
    target_count: int | None = None,
) -> DataFrame:
    """Append generated rows to ``timed_rows`` until it has ``target_count`` rows.

    The target defaults to the row count of ``wide_records``. New keys start after the maximum existing key, and
    existing rows are unchanged.
    """
    seed_rows = read_table(spark, data_dir, "timed_rows")
    table = Database(spark, database_dir).table_from(
        "timed_rows", TIMED_ROWS, seed_rows
    )
    target_count = (
        read_table(spark, data_dir, "wide_records").count()
        if target_count is None
        else target_count
    )
    loads.fill_to_row_count(table, target_count, partial(generate.timed_rows, spark))
    return table.read()


TOP_UP_ROWS_SQL = """
SELECT * FROM timed_rows
UNION ALL
SELECT highest + i, 'Dummy ' || (highest + i), TIMESTAMP '2024-01-01' + to_seconds(i % 86400)
FROM (
    SELECT coalesce(max(row_id), 0) AS highest,
           unnest(range(1, (SELECT count(*) FROM wide_records) - count(*) + 1)) AS i
    FROM timed_rows
)
"""


def validate_text_entries(entries: DataFrame) -> DataFrame:
    """Rename the text column to match ``LONG_TEXTS`` and add a reject reason to rows that violate its constraints."""
    texts = entries.withColumnRenamed("text_content", "long_text")
    return with_reject_reason(texts, build_column_rules(LONG_TEXTS, texts))


def seed_long_texts(database: Database, entries: DataFrame) -> StoredTable:
    """Seed ``long_texts`` from the text entries if it is empty, writing invalid rows to ``long_texts_rejected``."""
    table = database.table("long_texts", LONG_TEXTS)
    if table.is_empty():
        validated_entries = validate_text_entries(entries)
        database.save("long_texts_rejected", loads.rejected(validated_entries))
        sorted_entries = sort_by_text(
            loads.accepted(validated_entries), ["entry_id", "entry_label"], "long_text"
        )
        loads.append_with_identity(table, sorted_entries, check=False)
    return table


def long_text_seed(
    spark: SparkSession, data_dir: str, database_dir: str | None = None, runs: int = 2
) -> DataFrame:
    """Seed ``long_texts`` once, assigning each row an identity key and a creation timestamp.

    The load is attempted ``runs`` times to simulate scheduler retries; every attempt after the first is a no-op.
    """
    database = Database(spark, database_dir)
    for _ in range(runs):
        seed_long_texts(database, read_table(spark, data_dir, "text_entries"))
    long_texts = database.open("long_texts").read()
    return long_texts.selectExpr(
        "id",
        "entry_label",
        "long_text",
        "length(long_text) AS text_length",
        "created_date",
    )


def identity_append(
    spark: SparkSession,
    data_dir: str,
    database_dir: str | None = None,
    first: int = 1,
    step: int = 1,
    load_no: int = 1,
) -> DataFrame:
    """Append JSON then XML products with gapless identity keys; the second batch starts after the maximum key."""
    spec = TableSpec(
        PRODUCT_KEY_COLUMNS, ("product_key",), Identity("product_key", first, step)
    )
    table = Database(spark, database_dir).table("product_keys", spec)
    for source_format in ("json", "xml"):
        products = read_table(spark, data_dir, f"products_{source_format}").select(
            "product_id", "product_name"
        )
        batch_df = products.withColumn("source_format", F.lit(source_format))
        loads.append_with_identity(
            table,
            batch_df,
            products.columns,
            check=False,
            batch=BatchId(source_format, load_no),
        )
    return table.read()


IDENTITY_APPEND_SQL = """
SELECT row_number() OVER (ORDER BY source_format, product_id NULLS FIRST, product_name NULLS FIRST) AS product_key, *
FROM (
    SELECT 'json' AS source_format, product_id, product_name FROM products_json
    UNION ALL SELECT 'xml', product_id, product_name FROM products_xml
)
"""


def column_defaults(
    spark: SparkSession,
    data_dir: str,
    database_dir: str | None = None,
    load_no: int = 1,
) -> DataFrame:
    """Insert one row per JSON product, applying column defaults for missing keys and preserving explicit nulls."""
    fields = {
        "document_kind": json_fields.kind("$"),
        "brand": json_fields.scalar("$.brand"),
        "brand_kind": json_fields.kind("$.brand"),
        "in_stock": json_fields.scalar("$.inStock"),
        "in_stock_kind": json_fields.kind("$.inStock"),
    }
    products = repartition_if_small(read_table(spark, data_dir, "products_json"))
    inserts = shred_json(products, "json_data", fields).filter(
        "document_kind = 'object'"
    )
    is_present = {
        name: F.col(f"{name}_kind").isNotNull() for name in ("brand", "in_stock")
    }
    table = Database(spark, database_dir).table("product_stock", PRODUCT_STOCK)
    table.append(
        table.spec.fill_defaults(inserts, is_present),
        batch=BatchId("json products", load_no),
    )
    return table.read()
