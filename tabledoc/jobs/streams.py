"""Streaming jobs that incrementally update tables as files arrive.

Each job resumes from its checkpoint in the database, and its result doesn't depend on arrival order, batch boundaries
or restarts. By default a job processes all available data, then stops and returns the table; see ``StreamConfig``.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabledoc.functions import xml_fields
from tabledoc.jobs import feeds, json_users, sql_parts, xml_products
from tabledoc.jobs.loads import LONG_TEXTS, validate_text_entries
from tabledoc.jobs.reports import RECORD_STATISTICS, record_statistics
from tabledoc.operators.documents import shred_xml
from tabledoc.operators.sizing import repartition_if_small
from tabledoc.session import run_concurrently
from tabledoc.sources.inputs import SCHEMAS, read_table, table_path
from tabledoc.streaming.arrivals import (
    AVAILABLE_NOW,
    StreamConfig,
    maintain_summary_table,
    read_parquet_stream,
    run_stream,
    create_summary_session,
)
from tabledoc.streaming.totals import update_totals
from tabledoc.tables import loads
from tabledoc.tables.constraints import REJECT_REASON_COLUMN
from tabledoc.tables.spec import ColumnSpec, TableSpec
from tabledoc.tables.stored import BatchId, Database

ROLE_TOTALS = TableSpec(
    (
        ColumnSpec("role_name", "string", required=True),
        ColumnSpec("grant_count", "bigint"),
        ColumnSpec("active_grants", "bigint"),
        ColumnSpec("document_count", "bigint"),
    ),
    key=("role_name",),
)
PROCESSED_EXPORTS = TableSpec(
    (ColumnSpec("document_id", "bigint", required=True),), key=("document_id",)
)

_PRODUCT = TableSpec(
    (ColumnSpec("product_id", "bigint"), ColumnSpec("product_name", "string"))
)
INGESTED_PRODUCTS = _PRODUCT.add(
    ColumnSpec("brand", "string"),
    ColumnSpec("price", "decimal(10,2)"),
    ColumnSpec("spec_count", "int"),
)
REJECTED_PRODUCTS = _PRODUCT.add(
    ColumnSpec("xml_data", "string"), ColumnSpec(REJECT_REASON_COLUMN, "string")
)

INGESTED_TEXTS = TableSpec(
    (
        LONG_TEXTS["id"],
        ColumnSpec("entry_id", "bigint"),
        LONG_TEXTS["entry_label"],
        LONG_TEXTS["long_text"],
    ),
    LONG_TEXTS.key,
    LONG_TEXTS.identity,
)


def stream_json_user_roles(
    spark: SparkSession,
    data_dir: str,
    database_dir: str | None = None,
    pace: StreamConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain role grant totals from a stream of account exports, dropping duplicates however late they arrive."""
    database = Database(spark, database_dir)
    totals_table = database.table("role_totals", ROLE_TOTALS)
    processed_table = database.table("counted_exports", PROCESSED_EXPORTS)

    def aggregate_batch(exports_df: DataFrame, batch_id: BatchId) -> None:
        update_totals(
            totals_table, processed_table, exports_df, _aggregate_role_totals, batch_id
        )

    run_stream(
        _read_table_stream(spark, data_dir, "user_documents", pace),
        database,
        "role_totals",
        aggregate_batch,
        pace,
    )
    return totals_table.read()


STREAM_JSON_USER_ROLES_SQL = f"""
SELECT {sql_parts.json_string("role")} AS role_name, count(*) AS grant_count,
       count(*) FILTER (is_active = 'true') AS active_grants, count(DISTINCT document_id) AS document_count
FROM {json_users.ROLE_ENTRIES} WHERE role_name IS NOT NULL GROUP BY ALL
"""


def stream_xml_ingest(
    spark: SparkSession,
    data_dir: str,
    database_dir: str | None = None,
    pace: StreamConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Validate and flatten a stream of XML products, quarantining rows with malformed or missing documents."""
    database = Database(spark, database_dir)
    table = database.table("arrived_products", INGESTED_PRODUCTS)
    quarantine_table = database.table("arrived_products_rejected", REJECTED_PRODUCTS)
    fields = {
        **xml_products.BRAND_FIELD,
        **xml_products.PRICE_FIELD,
        "spec_count": xml_fields.count("/product/specs/*"),
    }

    def ingest_batch(products_df: DataFrame, batch_id: BatchId) -> None:
        validated_df = shred_xml(
            repartition_if_small(products_df), "xml_data", fields
        ).select(
            *products_df.columns,
            *xml_products.catalog_columns("brand", "price"),
            "spec_count",
            F.expr(
                f"if(xml_data IS NULL, 'no document', {xml_fields.ERROR_FIELD}) AS {REJECT_REASON_COLUMN}"
            ),
        )
        loads.load_with_quarantine(
            table, quarantine_table, validated_df, batch=batch_id
        )

    run_stream(
        _read_table_stream(spark, data_dir, "products_xml", pace),
        database,
        "arrived_products",
        ingest_batch,
        pace,
    )
    return table.read()


def stream_feed_upsert(
    spark: SparkSession,
    data_dir: str,
    database_dir: str | None = None,
    pace: StreamConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert a change stream into the employee table; late or duplicate changes never overwrite newer ones.

    Each batch writes only its latest change per key. These are periodically compacted into the table; see ``UpsertTable``.
    """
    database = Database(spark, database_dir)
    table = feeds.current_employees(database, read_table(spark, data_dir, "employees"))

    def upsert_batch(changes_df: DataFrame, batch_id: BatchId) -> None:
        feeds.merge_feed(
            database, partial(table.upsert, batch=batch_id), changes_df, batch_id
        )

    run_stream(
        _read_table_stream(spark, data_dir, "employee_feed", pace),
        database,
        "employee_changes",
        upsert_batch,
        pace,
    )
    return table.read()


STREAM_FEED_UPSERT_SQL = feeds.EMPLOYEE_FEED_UPSERT_SQL


def stream_identity_append(
    spark: SparkSession,
    data_dir: str,
    database_dir: str | None = None,
    pace: StreamConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Append streamed text entries with identity keys that stay unique and gap-free across batches and restarts."""
    database = Database(spark, database_dir)
    table = database.table("arrived_texts", INGESTED_TEXTS)

    def append_batch(entries_df: DataFrame, batch_id: BatchId) -> None:
        validated_df = validate_text_entries(entries_df)
        run_concurrently(
            spark,
            lambda: loads.quarantine(
                database,
                "arrived_texts_rejected",
                loads.rejected(validated_df),
                batch=batch_id,
            ),
            lambda: loads.append_with_identity(
                table, loads.accepted(validated_df), check=False, batch=batch_id
            ),
        )

    run_stream(
        _read_table_stream(spark, data_dir, "text_entries", pace),
        database,
        "arrived_texts",
        append_batch,
        pace,
    )
    return table.read()


def stream_daily_stats(
    spark: SparkSession,
    data_dir: str,
    database_dir: str | None = None,
    pace: StreamConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain streaming statistics for the wide table, grouped by day and flag.

    There is no watermark, so late data is never dropped. The state is one small row per day and flag, not per record.
    """
    records_df = _read_table_stream(
        create_summary_session(spark), data_dir, "wide_records", pace
    )
    daily_stats_df = records_df.groupBy(
        F.expr("CAST(column4 AS date) AS record_day"), "column5"
    ).agg(*record_statistics())
    return maintain_summary_table(
        daily_stats_df, Database(spark, database_dir), "daily_statistics", pace
    ).read()


STREAM_DAILY_STATS_SQL = f"""
SELECT CAST(column4 AS DATE) AS record_day, column5, {RECORD_STATISTICS} FROM wide_records GROUP BY 1, 2
"""


def _read_table_stream(
    spark: SparkSession, data_dir: str, table: str, pace: StreamConfig
) -> DataFrame:
    return read_parquet_stream(spark, table_path(data_dir, table), SCHEMAS[table], pace)


def _aggregate_role_totals(exports: DataFrame) -> DataFrame:
    return (
        json_users.extract_role_grants(exports)
        .groupBy("role_name")
        .agg(
            F.count("*").alias("grant_count"),
            F.expr("count_if(is_active = 'true') AS active_grants"),
            F.count_distinct("document_id").alias("document_count"),
        )
    )
