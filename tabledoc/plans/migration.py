"""Apply a schema change to a stored table atomically."""

import hashlib
import json
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabledoc.functions.columns import as_column
from tabledoc.functions.numeric import high_precision_sum
from tabledoc.plans.data_loss import build_data_loss_rules
from tabledoc.session import run_concurrently
from tabledoc.sources.inputs import literal_rows
from tabledoc.tables import constraints
from tabledoc.tables.spec import ColumnSpec, TableSpec
from tabledoc.tables.stored import BatchId, Database, StoredTable

# Spark SQL literals used to backfill required columns that have no default. Numeric types use zero.
FILL_VALUES = {
    "string": "''",
    "binary": "''",
    "boolean": "false",
    "date": "'1900-01-01'",
    "timestamp": "'1900-01-01 00:00:00'",
    "timestamp_ntz": "'1900-01-01 00:00:00'",
}

LOG_SPEC = TableSpec(
    (
        ColumnSpec("change_name", "string"),
        ColumnSpec("applied", "boolean"),
        ColumnSpec("reason", "string"),
        ColumnSpec("filled", "map<string,bigint>"),
        ColumnSpec("logged_at", "timestamp", default="current_timestamp()"),
    )
)


@dataclass(frozen=True)
class SchemaChange:
    """A named schema change, with the table spec it was planned against."""

    name: str
    planned_from: TableSpec
    target: TableSpec

    @property
    def batch(self) -> BatchId:
        """The idempotency key for this change, which distinguishes it even from changes with the same name."""
        specs_json = json.dumps([self.planned_from.to_dict(), self.target.to_dict()])
        return BatchId(
            f"migration {self.name} {hashlib.sha256(specs_json.encode()).hexdigest()[:16]}"
        )


@dataclass(frozen=True)
class Outcome:
    """A migration result: whether the change is applied, the reason, and the backfilled value count per column."""

    change_name: str
    applied: bool
    reason: str
    filled: dict[str, int] = field(default_factory=dict)


def migrate(
    table: StoredTable,
    change: SchemaChange,
    *,
    fill_required: bool = False,
    allow_data_loss: bool = False,
) -> Outcome:
    """Apply a schema change, unless the table's schema has drifted since planning or data would be lost.

    With ``fill_required``, nulls in required columns are backfilled with the column default or a type default. With
    ``allow_data_loss``, values are dropped, truncated or rounded, and those that don't fit become null. New files
    are validated against the existing data and the new constraints before they are published. A change that alters
    no stored values is metadata-only, and one that has already been applied is skipped.
    """
    batch = change.batch
    current = table.spec
    target = change.target
    if table.has_taken(batch):
        return Outcome(change.name, True, "applied earlier")
    if current != change.planned_from:
        return Outcome(
            change.name,
            False,
            "drift: the table's schema has changed since this change was planned",
        )

    rules = build_data_loss_rules(current, target)
    loss_counts = (
        constraints.collect_violation_counts(
            constraints.count_violations(table.read(), rules)
        )
        if rules
        else {}
    )
    null_counts = {
        rule.column: loss_counts.pop(f"null:{rule.column}", 0)
        for rule in rules
        if rule.name == "null"
    }
    if any(null_counts.values()) and not fill_required:
        missing = {name: count for name, count in null_counts.items() if count}
        return Outcome(
            change.name,
            False,
            f"required values are missing: {constraints.format_violation_counts(missing)}",
        )
    if loss_counts and not allow_data_loss:
        return Outcome(
            change.name,
            False,
            f"data loss: {constraints.format_violation_counts(loss_counts)}",
        )

    parts = table.parts
    if parts and (
        loss_counts or any(null_counts.values()) or _requires_rewrite(current, target)
    ):
        parts = _rewrite_and_verify(
            table,
            _migrate_rows(table.read_parts(parts), current, target, fill_required),
            target,
        )
        if not parts:
            return Outcome(
                change.name,
                False,
                "verification failed: the new files differ from the rows to be stored",
            )
    if violations := _count_constraint_violations(
        table.read_parts(parts, target), current, target
    ):
        return Outcome(
            change.name,
            False,
            f"constraints broken: {constraints.format_violation_counts(violations)}",
        )
    table.publish(parts, spec=target, batch=batch)
    return Outcome(change.name, True, "applied", null_counts)


def record_outcomes(
    database: Database, outcomes: Sequence[Outcome], log_name: str = "migration_log"
) -> None:
    """Append outcomes to the database's migration log."""
    entries = [
        (outcome.change_name, outcome.applied, outcome.reason, outcome.filled)
        for outcome in outcomes
    ]
    log_df = literal_rows(database.spark, entries, LOG_SPEC.drop("logged_at").schema)
    database.table(log_name, LOG_SPEC).append(log_df, check=False)


def fingerprint(df: DataFrame) -> tuple[int, int]:
    """Return the row count and the sum of row hashes, both independent of row order and partitioning."""
    hash_cols = (
        F.to_json(as_column(name)) if "map<" in dtype else as_column(name)
        for name, dtype in df.dtypes
    )
    row_count, hash_sum = df.agg(
        F.count("*"), high_precision_sum(F.xxhash64(F.lit(0), *hash_cols), 0)
    ).first()
    return row_count, int(hash_sum or 0)


def _requires_rewrite(current: TableSpec, target: TableSpec) -> bool:
    """Check whether columns are added, dropped or change type, which forces a rewrite even if all values are valid."""
    return {(c.name, c.data_type) for c in current.columns} != {
        (c.name, c.data_type) for c in target.columns
    }


def _migrate_rows(
    df: DataFrame, current: TableSpec, target: TableSpec, fill_required: bool
) -> DataFrame:
    df, conversions = target.fill_defaults(df), {}
    dtypes = dict(df.dtypes)
    for column in target.columns:
        if column in current.columns:
            continue
        value = column.convert(as_column(column.name), dtypes[column.name])
        if column.max_length is not None:
            value = F.substring(value, 1, column.max_length)
        if column.required and fill_required:
            fill_value = column.default or FILL_VALUES.get(column.data_type, "0")
            value = F.coalesce(
                value, F.expr(f"CAST({fill_value} AS {column.data_type})")
            )
        conversions[column.name] = value
    return target.conform(df.withColumns(conversions))


def _rewrite_and_verify(
    table: StoredTable, df: DataFrame, target: TableSpec
) -> list[str] | None:
    """Stage the rows and return the new parts, or None if the written data's fingerprint doesn't match ``df``.

    Columns with a new default are excluded from the comparison, since a default may be nondeterministic, such as
    the current timestamp or a random ID.
    """
    check_cols = [
        as_column(c.name)
        for c in target.columns
        if c.default is None or c in table.spec.columns
    ]
    part, expected = run_concurrently(
        table.spark,
        lambda: table.write_part(df, target),
        lambda: fingerprint(df.select(*check_cols)),
    )
    return (
        [part]
        if fingerprint(table.read_parts([part], target).select(*check_cols)) == expected
        else None
    )


def _count_constraint_violations(
    df: DataFrame, current: TableSpec, target: TableSpec
) -> dict[str, int]:
    """Count violations of new or changed constraints in the data about to be published."""
    changed_cols = {
        column.name for column in target.columns if column not in current.columns
    }
    violations = {}
    if rules := [
        rule
        for rule in constraints.build_column_rules(target, df)
        if rule.column in changed_cols
    ]:
        violations |= constraints.collect_violation_counts(
            constraints.count_violations(df, rules)
        )
    if target.key and (target.key != current.key or changed_cols & set(target.key)):
        violations |= constraints.collect_violation_counts(
            constraints.count_key_violations(target.collate(df), target.key)
        )
    return violations
