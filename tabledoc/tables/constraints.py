"""Validate rows against a table spec by counting violations or tagging each row with its first violation."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabledoc.functions.columns import ColumnOrName, as_column, quote_identifier
from tabledoc.tables.spec import TableSpec

REJECT_REASON_COLUMN = "reject_reason"


class ConstraintViolation(ValueError):
    """Raised when rows violate table constraints. ``counts`` maps each violated ``rule:column`` to its row count."""

    def __init__(self, counts: dict[str, int]):
        super().__init__(format_violation_counts(counts))
        self.counts = counts


class Rule(NamedTuple):
    """A validation rule for one column. ``broken`` is true for rows that violate it."""

    name: str
    column: str
    broken: Column


def build_column_rules(spec: TableSpec, df: DataFrame) -> list[Rule]:
    """Build the ``not_null``, ``max_length`` and ``type`` rules for the table columns present in ``df``."""
    dtypes, rules = dict(df.dtypes), []
    for column in spec.columns:
        if column.name not in dtypes:
            continue
        quoted_name, conditions = quote_identifier(column.name), {}
        if column.required:
            conditions["not_null"] = f"{quoted_name} IS NULL"
        if column.max_length is not None:
            conditions["max_length"] = (
                f"length(string({quoted_name})) > {column.max_length}"
            )
        if dtypes[column.name] != column.data_type:
            conditions["type"] = (
                f"{quoted_name} IS NOT NULL AND try_cast({quoted_name} AS {column.data_type}) IS NULL"
            )
        rules += [
            Rule(name, column.name, F.expr(condition))
            for name, condition in conditions.items()
        ]
    return rules


def with_reject_reason(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add a ``reject_reason`` column with the first violated rule as ``rule:column``, or null for valid rows."""
    reasons = [F.when(rule.broken, f"{rule.name}:{rule.column}") for rule in rules]
    return df.withColumn(
        REJECT_REASON_COLUMN, F.coalesce(*reasons, F.lit(None).cast("string"))
    )


def count_violations(
    df: DataFrame, rules: Sequence[Rule], row_id: ColumnOrName | None = None
) -> DataFrame:
    """Count rule violations in a single scan.

    Return one row per rule with ``rule_name``, ``column_name``, ``violations`` and ``first_row`` (the lowest
    violating ``row_id``).
    """
    return _aggregate_violations(df, rules, F.lit(1), _row_id_column(row_id))


def count_key_violations(
    df: DataFrame,
    key_cols: Sequence[str],
    existing_df: DataFrame | None = None,
    row_id: ColumnOrName | None = None,
) -> DataFrame:
    """Count duplicate keys (``key_repeated``) and, if ``existing_df`` is given, conflicts with it (``key_stored``).

    The result has the same schema as ``count_violations``. Rows are pre-aggregated by key before the shuffle and
    join, so key skew adds no cost.
    """
    aliases = [f"key{index}" for index in range(len(key_cols))]
    keys_df = (
        df.select(*map(as_column, key_cols), _row_id_column(row_id))
        .toDF(*aliases, "row_id")
        .dropna(subset=aliases)
    )
    counts_df = keys_df.groupBy(*aliases).agg(
        F.count("*").alias("copies"), F.min("row_id").alias("row_id")
    )
    rules = [Rule("key_repeated", ",".join(key_cols), F.expr("copies > 1"))]
    if existing_df is not None:
        counts_df = counts_df.join(
            existing_df.select(*map(as_column, key_cols), F.lit(True)).toDF(
                *aliases, "stored"
            ),
            aliases,
            "left",
        )
        rules.append(Rule("key_stored", ",".join(key_cols), F.col("stored")))
    return _aggregate_violations(counts_df, rules, F.col("copies"), F.col("row_id"))


def with_violation_flag(report_df: DataFrame, flag_col: str) -> DataFrame:
    """Add a flag column to a violation report that is true on every row if any rule is violated."""
    agg_df = report_df.agg(
        F.collect_list(F.struct("*")).alias("_rules"),
        F.expr("max(violations) > 0").alias(flag_col),
    )
    return agg_df.select(F.inline("_rules"), as_column(flag_col))


def collect_violation_counts(report_df: DataFrame) -> dict[str, int]:
    """Collect a report into a dict mapping each violated ``rule:column`` to its row count."""
    return {
        f"{row.rule_name}:{row.column_name}": row.violations
        for row in report_df.collect()
        if row.violations
    }


def format_violation_counts(counts: dict[str, int]) -> str:
    return ", ".join(f"{rule} ({row_count} rows)" for rule, row_count in counts.items())


def enforce_constraints(
    df: DataFrame, spec: TableSpec, existing_df: DataFrame | None = None
) -> None:
    """Raise ``ConstraintViolation`` if ``df`` violates the spec or contains keys already in ``existing_df``."""
    df = spec.fill_defaults(df)
    rules = build_column_rules(spec, df)
    if not rules:
        return
    report_df = count_violations(df, rules)
    if spec.key:
        dtypes = dict(df.dtypes)
        cast_df = df.withColumns(
            {
                name: spec[name].convert(as_column(name), dtypes[name])
                for name in spec.key
            }
        )
        report_df = report_df.union(
            count_key_violations(spec.collate(cast_df), spec.key, existing_df)
        )
    if counts := collect_violation_counts(report_df):
        raise ConstraintViolation(counts)


def _row_id_column(row_id: ColumnOrName | None) -> Column:
    return F.expr("CAST(NULL AS bigint)") if row_id is None else as_column(row_id)


def _aggregate_violations(
    df: DataFrame, rules: Sequence[Rule], weight: Column, row_id: Column
) -> DataFrame:
    flag_cols = [f"broken{index}" for index in range(len(rules))]
    flagged_df = df.select(weight, row_id, *(rule.broken for rule in rules)).toDF(
        "weight", "row_id", *flag_cols
    )
    agg_exprs = [
        F.struct(
            F.lit(rule.name),
            F.lit(rule.column),
            F.expr(f"coalesce(sum(weight) FILTER (WHERE {flag_col}), 0)"),
            F.expr(f"min(row_id) FILTER (WHERE {flag_col})"),
        )
        for rule, flag_col in zip(rules, flag_cols)
    ]
    report_df = flagged_df.agg(F.array(*agg_exprs).alias("tallies")).select(
        F.inline("tallies")
    )
    return report_df.toDF("rule_name", "column_name", "violations", "first_row")
