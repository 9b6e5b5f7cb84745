"""Deploy a complete source schema to a target database.

The target consists of two stored tables: a catalog of column definitions and keys, and the rows of all its tables
(see ``rebuilding``). A table exists once the catalog lists it. Planning, validation and rebuilding are joins over all
tables at once, so a deployment runs the same small number of jobs regardless of the table count.
"""

import json
from dataclasses import asdict, dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tabledoc.functions.columns import as_column
from tabledoc.functions.text import CASE_INSENSITIVE, CASE_SENSITIVE
from tabledoc.operators.joins import lookup_join
from tabledoc.plans.comparison import (
    DEFINITION,
    TABLE,
    CompareOptions,
    build_change_plan,
    lowercase_names,
    exclude_tables,
)
from tabledoc.plans.keys import KEY_ATTRIBUTES, key_differences
from tabledoc.plans.migration import fingerprint
from tabledoc.plans.rebuilding import (
    DECIMAL_TYPES,
    TABLE_KEY_COLUMNS,
    count_rebuild_violations,
    rebuild_rows,
)
from tabledoc.sources import files
from tabledoc.sources.scratch import materialize, temporary_folder
from tabledoc.tables.constraints import enforce_constraints
from tabledoc.tables.loads import split_files_by_keys
from tabledoc.tables.spec import ColumnSpec, TableSpec
from tabledoc.tables.stored import BatchId, Database, StoredTable

CATALOG = "catalog"
ROWS = "table_rows"
PLAN = "deployment_plan"
LOG = "deployment_log"
CATALOG_COLUMNS = [*DEFINITION, *KEY_ATTRIBUTES]
ROWS_SPEC = TableSpec(
    (
        *(ColumnSpec(name, "string", required=True) for name in TABLE),
        ColumnSpec("object_id", "bigint", required=True),
        ColumnSpec("row_values", "array<string>", required=True),
    )
)

# Maps catalog types to Spark types. Decimals use their declared precision; all other types are stored as strings.
SPARK_TYPES = {
    "bit": "boolean",
    "tinyint": "smallint",
    "smallint": "smallint",
    "int": "int",
    "bigint": "bigint",
    "float": "double",
    "date": "date",
    "datetime": "timestamp_ntz",
    "datetime2": "timestamp_ntz",
}


class DeploymentError(RuntimeError):
    """Raised when a deployment cannot proceed. The target is left unchanged."""


@dataclass(frozen=True)
class DeploySettings:
    """Deployment options, which can be saved as a JSON file."""

    compare: CompareOptions = CompareOptions()
    block_on_data_loss: bool = True
    block_on_drift: bool = True
    drop_tables_not_in_source: bool = True
    fill_required: bool = False
    verify: bool = True

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the settings to a new file."""
        files.create_text(spark, path, json.dumps(asdict(self), indent=2))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Read a settings file. Missing options use their defaults, and unknown options raise an error."""
        config = json.loads(files.read_text(spark, path))
        compare = CompareOptions(**config.pop("compare", {}))
        return cls(
            replace(
                compare, excluded_tables=tuple(map(tuple, compare.excluded_tables))
            ),
            **config,
        )


def deploy(source: DataFrame, target: Database, settings: DeploySettings) -> DataFrame:
    """Create, rebuild and drop target tables to match ``source``, and return one row per planned table.

    ``key_changes`` reports primary key and identity changes, and ``outcome`` is ``created``, ``rebuilt``,
    ``dropped``, ``kept`` or ``blocked``. A table is blocked, with a ``reason``, if its rows have drifted from the
    catalog, would lose data, or would violate the new definition. A blocked table keeps its rows and definition,
    and doesn't block other tables.

    The plan, rows and catalog are committed in that order, each atomically. If a previous deployment was
    interrupted, this run resumes it.
    """
    catalog = target.open(CATALOG)
    rows_table = target.table(ROWS, ROWS_SPEC)
    if not _is_catalog_publish_pending(rows_table, catalog):
        source = materialize(source.select(*CATALOG_COLUMNS))
        plan_df, plan_version = _resume_or_create_plan(
            source, catalog, target, settings
        )
        with temporary_folder(target.spark, "rebuilt") as staging_path:
            affected_df = _filter_by_tables(rows_table.read(), plan_df, "left_semi")
            rebuilt_df = rebuild_rows(
                affected_df,
                source,
                catalog.read(),
                fill_required=settings.fill_required,
            )
            rebuilt_df = materialize(rebuilt_df, staging_path)
            log_df = target.save(
                LOG,
                _determine_outcomes(
                    plan_df, count_rebuild_violations(rebuilt_df), settings
                ),
            )
            changed_df = log_df.filter("outcome NOT IN ('kept', 'blocked')")
            catalog_part = catalog.write_part(
                _build_deployed_catalog(source, catalog.read(), changed_df)
            )
            if settings.verify:
                _verify_catalog(
                    source, catalog.read_parts([catalog_part]), log_df, settings
                )
            rows_table.publish(
                _write_deployed_rows(rows_table, rebuilt_df, changed_df),
                notes={"deployment": plan_version, "catalog": catalog_part},
            )
    catalog.publish(
        [rows_table.notes["catalog"]],
        batch=BatchId("deployment", rows_table.notes["deployment"]),
    )
    return target.open(LOG).read()


class DeployedTable:
    """Read and append to one table of a target database, using its catalog types and lowercased column names."""

    def __init__(self, target: Database, schema_name: str, table_name: str):
        catalog = target.open(CATALOG)
        self._rows = target.table(ROWS, ROWS_SPEC)
        if _is_catalog_publish_pending(self._rows, catalog):
            raise DeploymentError(
                "a deployment was stopped before its last step; run it again"
            )
        table_key = schema_name.lower(), table_name.lower()
        definitions = (
            lowercase_names(catalog.read())
            .filter(F.struct(*TABLE) == F.struct(*map(F.lit, table_key)))
            .collect()
        )
        if not definitions:
            raise LookupError(
                f"the catalog has no table {table_name!r} in schema {schema_name!r}"
            )
        object_id = min(row.object_id for row in definitions)
        columns = sorted(
            (row for row in definitions if row.object_id == object_id),
            key=lambda row: row.column_no,
        )
        primary_key = sorted(
            (row.key_no, row.column_name) for row in columns if row.key_no is not None
        )
        self.spec = TableSpec(
            tuple(map(_to_column_spec, columns)), tuple(name for _, name in primary_key)
        )
        self._owner = [*map(F.lit, table_key), F.lit(object_id).cast("bigint")]

    def read(self) -> DataFrame:
        table_df = self._rows.read().filter(
            F.struct(*TABLE_KEY_COLUMNS) == F.struct(*self._owner)
        )
        raw_df = table_df.select(
            *(
                F.get("row_values", i).alias(name)
                for i, name in enumerate(self.spec.names)
            )
        )
        return self.spec.collate(self.spec.conform(raw_df))

    def append(self, df: DataFrame) -> None:
        """Append all rows, or raise ``ConstraintViolation`` without appending any."""
        enforce_constraints(df, self.spec, self.read())
        encoders = {
            "boolean": lambda flag: flag.cast("int"),
            "timestamp_ntz": lambda ts: F.translate(ts, " ", "T"),
        }
        values = (
            encoders.get(column.data_type, as_column)(as_column(column.name))
            for column in self.spec.columns
        )
        encoded_df = self.spec.conform(df).select(
            *self._owner, F.array(*(value.cast("string") for value in values))
        )
        self._rows.append(encoded_df.toDF(*ROWS_SPEC.names), check=False)


def _to_column_spec(row: Row) -> ColumnSpec:
    data_type = SPARK_TYPES.get(row.type_name, "string")
    if row.type_name in DECIMAL_TYPES:
        data_type = f"decimal({row.num_precision},{row.num_scale})"
    is_string = data_type == "string"
    collation = (
        CASE_INSENSITIVE
        if "_ci" in (row.collation_name or "").lower()
        else CASE_SENSITIVE
    )
    return ColumnSpec(
        row.column_name,
        data_type,
        required=not row.is_nullable or row.key_no is not None,
        max_length=row.max_length if is_string and row.max_length > 0 else None,
        second_digits=min(row.num_scale, 6) if data_type == "timestamp_ntz" else None,
        collation=collation if is_string and row.collation_name else None,
    )


def _is_catalog_publish_pending(rows_table: StoredTable, catalog: StoredTable) -> bool:
    """Check whether a deployment committed its rows but stopped before publishing the matching catalog."""
    return "deployment" in rows_table.notes and not catalog.has_taken(
        BatchId("deployment", rows_table.notes["deployment"])
    )


def _build_plan(
    source: DataFrame, catalog_df: DataFrame, options: CompareOptions
) -> DataFrame:
    """Build the change plan, including tables that differ only in their primary key or identity settings."""
    key_summary = F.expr(
        "array_join(sort_array(collect_set(item_kind || ' ' || change_kind)), ', ') AS key_changes"
    )
    key_changes_df = (
        exclude_tables(key_differences(source, catalog_df), options.excluded_tables)
        .groupBy(*TABLE)
        .agg(key_summary)
    )
    column_changes_df = build_change_plan(source, catalog_df, options).drop("blocked")
    return (
        column_changes_df.join(key_changes_df, TABLE, "full")
        .fillna({"plan_action": "alter"})
        .fillna(0)
    )


def _resume_or_create_plan(
    source: DataFrame, catalog: StoredTable, target: Database, settings: DeploySettings
) -> tuple[DataFrame, int]:
    """Return a plan and its version, reusing an unfinished plan only if its inputs are unchanged."""
    plan_table = target.open(PLAN)
    inputs = {
        "catalog_version": catalog.version,
        "source_fingerprint": list(fingerprint(source)),
        "options": json.dumps(asdict(settings.compare)),
    }
    is_unfinished = plan_table.exists and not catalog.has_taken(
        BatchId("deployment", plan_table.version)
    )
    has_drifted = is_unfinished and plan_table.notes != inputs
    if has_drifted and settings.block_on_drift:
        raise DeploymentError(
            "drift: the source or the target has changed since the unfinished deployment was planned"
        )
    if has_drifted or not is_unfinished:
        plan_df = _build_plan(source, catalog.read(), settings.compare)
        spec = TableSpec.like(plan_df)
        plan_table.publish(
            [plan_table.write_part(plan_df, spec)], spec=spec, notes=inputs
        )
    return plan_table.read(), plan_table.version


def _determine_outcomes(
    plan_df: DataFrame, violations_df: DataFrame, settings: DeploySettings
) -> DataFrame:
    action = F.col("plan_action")
    skip_drop = (action == "drop") & (not settings.drop_tables_not_in_source)
    checks = [
        (
            "drifted",
            settings.block_on_drift,
            "drift: %d rows don't have the catalog's columns",
        ),
        ("lossy", settings.block_on_data_loss, "data loss: %d rows"),
        ("incomplete", True, "required values are missing: %d rows"),
        ("repeating", True, "the new key repeats: %d rows"),
    ]
    errors = (
        F.when(F.col(name) > 0, F.format_string(message, name))
        for name, enabled, message in checks
        if enabled
    )
    reason = F.when(~skip_drop, F.coalesce(*errors))
    outcome = (
        F.when(skip_drop, "kept")
        .when(reason.isNotNull(), "blocked")
        .when(action == "create", "created")
        .when(action == "alter", "rebuilt")
        .otherwise("dropped")
    )
    joined_df = plan_df.join(violations_df, TABLE, "left").fillna({"stored_rows": 0})
    return joined_df.select(
        *plan_df.columns,
        "stored_rows",
        outcome.alias("outcome"),
        reason.alias("reason"),
    )


def _filter_by_tables(df: DataFrame, tables_df: DataFrame, how: str) -> DataFrame:
    spread_by = F.struct("row_values", F.spark_partition_id())
    return lookup_join(
        df, tables_df.select(*TABLE), TABLE, spread_by=spread_by, how=how
    )


def _write_deployed_rows(
    rows_table: StoredTable, rebuilt_df: DataFrame, changed_df: DataFrame
) -> list[str]:
    """Rewrite only the files that contain rows of changed tables, and return all parts to publish."""
    affected_parts, unaffected_parts = split_files_by_keys(
        rows_table, changed_df.select(*TABLE)
    )
    migrated_df = (
        rebuilt_df.filter("new_values IS NOT NULL")
        .select(*TABLE, "new_object_id", "new_values")
        .toDF(*ROWS_SPEC.names)
    )
    unchanged_df = _filter_by_tables(
        rows_table.read_parts(affected_parts), changed_df, "left_anti"
    )
    return [
        *unaffected_parts,
        rows_table.write_part(
            _filter_by_tables(migrated_df, changed_df, "left_semi").unionByName(
                unchanged_df
            )
        ),
    ]


def _build_deployed_catalog(
    source: DataFrame, catalog_df: DataFrame, changed_df: DataFrame
) -> DataFrame:
    """Combine the source definitions of changed tables with the existing catalog definitions of all other tables."""
    keys_df = changed_df.select(*TABLE).toDF("_schema", "_table")

    def filter_definitions(df: DataFrame, how: str) -> DataFrame:
        keyed_df = df.selectExpr(
            "*", "lower(schema_name) AS _schema", "lower(table_name) AS _table"
        )
        return lookup_join(
            keyed_df, keys_df, keys_df.columns, spread_by="column_name", how=how
        ).select(*CATALOG_COLUMNS)

    return filter_definitions(source, "left_semi").union(
        filter_definitions(catalog_df, "left_anti")
    )


def _verify_catalog(
    source: DataFrame,
    new_catalog_df: DataFrame,
    log_df: DataFrame,
    settings: DeploySettings,
) -> None:
    remaining_df = _build_plan(source, new_catalog_df, settings.compare)
    if not remaining_df.join(
        log_df.filter("outcome IN ('kept', 'blocked')"), TABLE, "left_anti"
    ).isEmpty():
        raise DeploymentError("the new catalog would still differ from the source")
