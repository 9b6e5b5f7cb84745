"""Jobs that compare database schemas and migrate stored tables without data loss."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabledoc.jobs import sql_parts
from tabledoc.jobs.catalog import with_owner_names, with_schema_names
from tabledoc.jobs.declarations import WIDE_RECORDS
from tabledoc.operators.joins import lookup_join
from tabledoc.plans import comparison, deployment, keys
from tabledoc.plans.comparison import (
    ATTRIBUTES,
    COMPARE_EVERYTHING,
    DEFINITION,
    CompareOptions,
)
from tabledoc.plans.data_loss import build_data_loss_rules
from tabledoc.plans.deployment import DeploySettings
from tabledoc.plans.keys import COMPARE_ALL_SETTINGS, KeyOptions
from tabledoc.plans.migration import SchemaChange, migrate, record_outcomes
from tabledoc.sources import files
from tabledoc.sources.inputs import read_table, read_tables
from tabledoc.tables.constraints import count_violations, with_violation_flag
from tabledoc.tables.spec import ColumnSpec, TableSpec
from tabledoc.tables.stored import Database

NARROWER_RECORDS = (
    WIDE_RECORDS.alter("column1", data_type="smallint")
    .alter("column2", max_length=10)
    .alter("column3", data_type="decimal(5,2)")
    .alter("column4", second_digits=0)
    .alter("column5", required=True)
    .drop("column7")
    .alter("column9", data_type="decimal(10,2)")
    .alter("column10", max_length=50)
)

WIDER_RECORDS = (
    WIDE_RECORDS.alter("column1", data_type="bigint")
    .alter("column3", data_type="decimal(18,4)")
    .alter("column8", data_type="bigint")
    .add(ColumnSpec("column11", "string"))
)

# The last change was planned against the original schema, so it hits schema drift once the first is applied.
RECORD_CHANGES = (
    SchemaChange("widen numbers", WIDE_RECORDS, WIDER_RECORDS),
    SchemaChange(
        "shorten remarks", WIDER_RECORDS, WIDER_RECORDS.alter("column10", max_length=50)
    ),
    SchemaChange(
        "add column12", WIDE_RECORDS, WIDE_RECORDS.add(ColumnSpec("column12", "string"))
    ),
)

REQUIRED_RECORDS = (
    WIDE_RECORDS.alter("column1", required=True)
    .alter("column2", required=True)
    .alter("column3", required=True)
    .alter("column4", required=True)
    .alter("column5", required=True)
    .add(ColumnSpec("revision", "int", required=True))
)


def schema_diff(
    spark: SparkSession,
    data_dir: str,
    database_dir: str | None = None,
    options: CompareOptions = COMPARE_EVERYTHING,
) -> DataFrame:
    """Save a diff of the columns added, dropped or changed in the source database relative to the target."""
    diff_df = comparison.column_differences(
        _read_source_columns(spark, data_dir),
        _read_target_columns(spark, data_dir),
        options,
    )
    return Database(spark, database_dir).save("schema_differences", diff_df)


_ATTRIBUTE_DIFF_EXPRS = ", ".join(
    f"CASE WHEN s.{name} IS DISTINCT FROM t.{name} THEN '{name}' END"
    for name in ATTRIBUTES
)
FIRST_DEFINITIONS_CTE = """
WITH definitions AS (
    SELECT 'source' AS side, * RENAME (source_object_id AS object_id) FROM source_columns
    UNION ALL BY NAME
    SELECT 'target' AS side, schema_name, object_name AS table_name, c.*
    FROM catalog_columns c JOIN catalog_objects USING (object_id) JOIN catalog_schemas USING (schema_id)
    WHERE object_type = 'U'
), firsts AS (
    SELECT * REPLACE (lower(schema_name) AS schema_name, lower(table_name) AS table_name,
                      lower(column_name) AS column_name)
    FROM definitions d
    QUALIFY row_number() OVER (
        PARTITION BY side, lower(d.schema_name), lower(d.table_name), lower(d.column_name) ORDER BY object_id, column_no
    ) = 1
)"""
PAIRED_COLUMNS_QUERY = f"""
{FIRST_DEFINITIONS_CTE}
SELECT schema_name, table_name, column_name, s.type_name AS source_type, t.type_name AS target_type,
       CASE WHEN s.side IS NOT NULL AND t.side IS NOT NULL THEN nullif(concat_ws(',', {_ATTRIBUTE_DIFF_EXPRS}), '') END
           AS differences,
       CASE WHEN t.side IS NULL THEN 'added' WHEN s.side IS NULL THEN 'dropped'
            WHEN differences IS NOT NULL THEN 'changed' END AS change_kind,
       s.side IS NULL OR s.type_name != t.type_name OR s.num_scale < t.num_scale
       OR if(s.max_length = -1, 1e18, s.max_length) < if(t.max_length = -1, 1e18, t.max_length)
       OR s.num_precision - s.num_scale < t.num_precision - t.num_scale OR s.is_nullable < t.is_nullable AS is_risky
FROM (SELECT * FROM firsts WHERE side = 'source') s
FULL JOIN (SELECT * FROM firsts WHERE side = 'target') t USING (schema_name, table_name, column_name)
"""

SCHEMA_DIFF_SQL = f"""
SELECT schema_name, table_name, column_name, change_kind, differences, source_type, target_type,
       count(source_type) OVER same_table = 0 OR count(target_type) OVER same_table = 0 AS whole_table
FROM ({PAIRED_COLUMNS_QUERY})
WINDOW same_table AS (PARTITION BY schema_name, table_name)
QUALIFY change_kind IS NOT NULL
"""


def schema_change_plan(
    spark: SparkSession,
    data_dir: str,
    database_dir: str | None = None,
    options: CompareOptions = COMPARE_EVERYTHING,
) -> DataFrame:
    """Save a per-table plan for migrating the target to the source schema, blocking changes that risk data loss."""
    plan_df = comparison.build_change_plan(
        _read_source_columns(spark, data_dir),
        _read_target_columns(spark, data_dir),
        options,
    )
    return Database(spark, database_dir).save("schema_change_plan", plan_df)


SCHEMA_CHANGE_PLAN_SQL = f"""
SELECT schema_name, table_name,
       CASE WHEN count(target_type) = 0 THEN 'create' WHEN count(source_type) = 0 THEN 'drop' ELSE 'alter' END
           AS plan_action,
       count(*) FILTER (change_kind = 'added') AS added, count(*) FILTER (change_kind = 'dropped') AS dropped,
       count(*) FILTER (change_kind = 'changed') AS changed, count(*) FILTER (is_risky) AS risky, risky > 0 AS blocked
FROM ({PAIRED_COLUMNS_QUERY})
GROUP BY schema_name, table_name HAVING count(change_kind) > 0
"""


def schema_key_diff(
    spark: SparkSession,
    data_dir: str,
    database_dir: str | None = None,
    options: KeyOptions = COMPARE_ALL_SETTINGS,
    source_database: str | None = None,
    target_database: str | None = None,
) -> DataFrame:
    """Save a diff of the primary keys and identity columns added, dropped or changed in the source database.

    Either side may be the path of a stored database, whose table specs are then used instead of the input tables.
    """

    def load_keys(
        database_path: str | None,
        default_reader: Callable[[SparkSession, str], DataFrame],
    ) -> DataFrame:
        if database_path and not files.exists(spark, str(database_path)):
            raise FileNotFoundError(f"there is no database at {database_path}")
        return (
            keys.declared_keys(Database(spark, database_path))
            if database_path
            else default_reader(spark, data_dir)
        )

    source_df = load_keys(source_database, _read_source_columns_with_keys)
    target_df = load_keys(target_database, _read_target_columns_with_keys)
    return Database(spark, database_dir).save(
        "key_differences", keys.key_differences(source_df, target_df, options)
    )


SCHEMA_KEY_DIFF_SQL = f"""
{FIRST_DEFINITIONS_CTE}, declared AS (
    SELECT * FROM firsts
    JOIN (SELECT 'target' AS side, * FROM catalog_keys UNION ALL SELECT 'source', * FROM source_keys)
    USING (side, object_id, column_no)
), items AS (
    SELECT side, schema_name, table_name, 'primary_key' AS item_kind, '' AS column_name,
           list(d.column_name ORDER BY key_no, d.column_name) AS members, NULL AS seed, NULL AS step
    FROM declared d WHERE key_no IS NOT NULL GROUP BY side, schema_name, table_name
    UNION ALL
    SELECT side, schema_name, table_name, 'identity', column_name, NULL, identity_seed, identity_step
    FROM declared WHERE coalesce(identity_seed, identity_step) IS NOT NULL
)
SELECT schema_name, table_name, item_kind, column_name,
       CASE WHEN t.side IS NULL THEN 'added' WHEN s.side IS NULL THEN 'dropped' ELSE 'changed' END AS change_kind,
       s.members AS source_key, t.members AS target_key, s.seed AS source_seed, s.step AS source_step,
       t.seed AS target_seed, t.step AS target_step
FROM (SELECT * FROM items WHERE side = 'source') s
FULL JOIN (SELECT * FROM items WHERE side = 'target') t USING (schema_name, table_name, item_kind, column_name)
WHERE s.members IS DISTINCT FROM t.members OR s.seed IS DISTINCT FROM t.seed OR s.step IS DISTINCT FROM t.step
"""


def schema_deploy_all(
    spark: SparkSession,
    data_dir: str,
    database_dir: str | None = None,
    settings_file: str | None = None,
) -> DataFrame:
    """Deploy the source schema to the target database using a settings file, resuming an interrupted run.

    The target is initialized from the catalog tables and ``target_rows``. ``settings_file`` defaults to the
    database's ``deploy_settings.json``, which is created with default settings if missing. Returns the outcome for
    each table in the plan; a table is blocked if its rows have drifted or the change would lose data.
    """
    database = Database(spark, database_dir)
    if settings_file is None:
        settings_file = f"{database.path}/deploy_settings.json"
        if not files.exists(spark, settings_file):
            DeploySettings().save(spark, settings_file)
    settings = DeploySettings.load(spark, settings_file)
    catalog_df = _read_target_columns_with_keys(spark, data_dir)
    database.table_from(deployment.CATALOG, TableSpec.like(catalog_df), catalog_df)
    database.table_from(
        deployment.ROWS, deployment.ROWS_SPEC, _read_target_rows(spark, data_dir)
    )
    return deployment.deploy(
        _read_source_columns_with_keys(spark, data_dir), database, settings
    )


def data_loss_check(
    spark: SparkSession, data_dir: str, proposed_spec: TableSpec = NARROWER_RECORDS
) -> DataFrame:
    """Count, in one scan, the rows whose values a proposed schema would drop, truncate, round, overflow or reject as null."""
    records_df = read_table(spark, data_dir, "wide_records")
    violations_df = count_violations(
        records_df, build_data_loss_rules(WIDE_RECORDS, proposed_spec), "row_id"
    )
    return with_violation_flag(violations_df, "blocked").selectExpr(
        "column_name",
        "rule_name AS loss_kind",
        "violations AS affected_rows",
        "first_row AS first_row_id",
        "blocked",
    )


_DATA_LOSS_CONDITIONS = {
    ("overflow", "column1"): "column1 NOT BETWEEN -32768 AND 32767",
    ("cut", "column2"): "length(column2) > 10",
    ("overflow", "column3"): "abs(column3) >= 1000",
    ("round", "column4"): "epoch_us(column4) % 1000000 != 0",
    ("null", "column5"): "column5 IS NULL",
    ("drop", "column7"): "column7 IS NOT NULL",
    ("overflow", "column9"): "abs(column9) >= 99999999.995",
    ("round", "column9"): "abs(column9) < 99999999.995 AND column9 % 0.01 != 0",
    ("cut", "column10"): "length(column10) > 50",
}
DATA_LOSS_CHECK_SQL = f"""
SELECT column_name, rule_name AS loss_kind, violations AS affected_rows, first_row AS first_row_id,
       any_broken AS blocked
FROM {sql_parts.tallies("wide_records", "row_id", _DATA_LOSS_CONDITIONS)}
"""


def migrate_table(
    spark: SparkSession,
    data_dir: str,
    database_dir: str | None = None,
    changes: tuple[SchemaChange, ...] = RECORD_CHANGES,
) -> DataFrame:
    """Apply schema changes to the stored wide table in order, rejecting a change on data loss or schema drift.

    Each outcome is logged. Returns the stored rows with the number of applied changes.
    """
    database = Database(spark, database_dir)
    table = database.table_from(
        "migrated_records", WIDE_RECORDS, read_table(spark, data_dir, "wide_records")
    )
    outcomes = [migrate(table, change) for change in changes]
    record_outcomes(database, outcomes)
    return table.read().withColumn(
        "changes_applied", F.lit(sum(outcome.applied for outcome in outcomes))
    )


MIGRATE_TABLE_SQL = """
SELECT * REPLACE (column1::BIGINT AS column1, column3::DECIMAL(18,4) AS column3, column8::BIGINT AS column8),
       NULL::VARCHAR AS column11,
       CASE WHEN EXISTS (SELECT 1 FROM wide_records WHERE length(column10) > 50) THEN 1 ELSE 2 END AS changes_applied
FROM wide_records
"""


def migrate_fill_required(
    spark: SparkSession, data_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Make columns of the stored wide table non-nullable, backfilling nulls if the first attempt is rejected.

    Logs both outcomes and the number of values backfilled per column. Returns the stored rows.
    """
    database = Database(spark, database_dir)
    table = database.table_from(
        "completed_records", WIDE_RECORDS, read_table(spark, data_dir, "wide_records")
    )
    change = SchemaChange("require values", WIDE_RECORDS, REQUIRED_RECORDS)
    record_outcomes(
        database, [migrate(table, change), migrate(table, change, fill_required=True)]
    )
    return table.read()


MIGRATE_FILL_REQUIRED_SQL = """
SELECT * REPLACE (coalesce(column1, 0) AS column1, coalesce(column2, '') AS column2, coalesce(column3, 0.00) AS column3,
                  coalesce(column4, TIMESTAMP '1900-01-01') AS column4, coalesce(column5, false) AS column5),
       0 AS revision
FROM wide_records
"""


def _read_source_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "source_columns").withColumnRenamed(
        "source_object_id", "object_id"
    )


def _read_target_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the column definitions of the target's user tables."""
    columns_df, objects_df, schemas_df = read_tables(
        spark, data_dir, "catalog_columns", "catalog_objects", "catalog_schemas"
    )
    user_columns_df = with_owner_names(
        columns_df, objects_df.filter("object_type = 'U'"), schemas_df
    )
    return user_columns_df.withColumnRenamed("object_name", "table_name").select(
        *DEFINITION
    )


def _read_source_columns_with_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    keys_df = read_table(spark, data_dir, "source_keys").withColumnRenamed(
        "source_object_id", "object_id"
    )
    return keys.with_keys(_read_source_columns(spark, data_dir), keys_df)


def _read_target_columns_with_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return keys.with_keys(
        _read_target_columns(spark, data_dir),
        read_table(spark, data_dir, "catalog_keys"),
    )


def _read_target_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the target rows with lowercase schema and table names, using empty strings where no user table matches."""
    rows_df, objects_df, schemas_df = read_tables(
        spark, data_dir, "target_rows", "catalog_objects", "catalog_schemas"
    )
    tables_df = with_schema_names(objects_df.filter("object_type = 'U'"), schemas_df)
    names_df = comparison.lowercase_names(
        tables_df.selectExpr("object_id", "schema_name", "object_name AS table_name")
    )
    return lookup_join(
        rows_df, names_df, ["object_id"], spread_by="row_id", how="left"
    ).fillna("")
