"""Compare the column definitions of two databases and plan the changes that make the target match the source.

Both inputs are DataFrames with ``schema_name``, ``table_name``, ``object_id``, ``column_name`` and the ``ATTRIBUTES``.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabledoc.operators.joins import partition_by_keys, lookup_join
from tabledoc.sources.inputs import literal_rows
from tabledoc.sources.scratch import materialize

TABLE = ["schema_name", "table_name"]
COLUMN = [*TABLE, "column_name"]
ATTRIBUTES = [
    "column_no",
    "type_name",
    "max_length",
    "num_precision",
    "num_scale",
    "is_nullable",
    "collation_name",
]
DEFINITION = [*TABLE, "object_id", "column_name", *ATTRIBUTES]
UNLIMITED = -1


@dataclass(frozen=True)
class CompareOptions:
    """Options for what a comparison ignores. ``excluded_tables`` holds case-insensitive (schema, table) names."""

    ignore_column_order: bool = False
    ignore_collation: bool = False
    excluded_tables: tuple[tuple[str, str], ...] = ()

    @property
    def attributes(self) -> list[str]:
        """The column attributes to compare."""
        ignored = {
            "column_no": self.ignore_column_order,
            "collation_name": self.ignore_collation,
        }
        return [name for name in ATTRIBUTES if not ignored.get(name)]


COMPARE_EVERYTHING = CompareOptions()


def lowercase_names(definitions_df: DataFrame) -> DataFrame:
    """Lowercase schema, table and column names for case-insensitive matching."""
    return definitions_df.withColumns(
        {name: F.lower(name) for name in COLUMN if name in definitions_df.columns}
    )


def narrows(source: Column, target: Column) -> Column:
    """Check whether a value that fits the target column definition might not fit the source definition."""
    new_length = source["max_length"]
    old_length = target["max_length"]
    new_digits, old_digits = (
        side["num_precision"].cast("bigint") - side["num_scale"]
        for side in (source, target)
    )
    return (
        (source["type_name"] != target["type_name"])
        | (new_length != UNLIMITED)
        & ((old_length == UNLIMITED) | (new_length < old_length))
        | (source["num_scale"] < target["num_scale"])
        | (new_digits < old_digits)
    )


def exclude_tables(df: DataFrame, tables: Sequence[tuple[str, str]]) -> DataFrame:
    """Filter out rows for the given tables (case-insensitive). Names in ``df`` must already be lowercase."""
    if not tables:
        return df
    excluded_df = literal_rows(
        df.sparkSession, tables, "schema_name string, table_name string"
    )
    return df.join(lowercase_names(excluded_df), TABLE, "left_anti")


def match_columns(
    source: DataFrame,
    target: DataFrame,
    attributes: Sequence[str],
    *,
    by_table: bool = False,
) -> DataFrame:
    """Return one row per column on either side, with its ``source`` and ``target`` attributes.

    Columns are matched on lowercased names. Duplicates within a side resolve to the lowest object ID, with ties
    broken by the attributes in order. A single aggregation both deduplicates and matches the two sides.

    With ``by_table``, a table's columns are co-located, so their repeated names compress in the shuffle and a later
    aggregation by table shuffles little data. This materializes both sides first to detect tables that are too
    large for one task; those are still partitioned by column.
    """

    def tag_side(definitions_df: DataFrame, is_source: bool) -> DataFrame:
        definition_expr = f"struct(object_id, {', '.join(attributes)}) AS definition"
        return lowercase_names(definitions_df).selectExpr(
            *COLUMN, definition_expr, f"{is_source} AS is_source"
        )

    def match_sides(definitions_df: DataFrame) -> DataFrame:
        # This aggregation is sort-based, and sorting is much faster with a hash as the leading key than the schema name.
        return (
            definitions_df.groupBy(F.xxhash64(*TABLE).alias("table_hash"), *COLUMN)
            .agg(
                F.expr("min(definition) FILTER (WHERE is_source) AS source"),
                F.expr("min(definition) FILTER (WHERE NOT is_source) AS target"),
            )
            .drop("table_hash")
        )

    combined_df = tag_side(source, True).union(tag_side(target, False))
    splits = (
        partition_by_keys(materialize(combined_df), TABLE)
        if by_table
        else [combined_df]
    )
    return reduce(DataFrame.union, map(match_sides, splits))


def compare_columns(
    source: DataFrame,
    target: DataFrame,
    options: CompareOptions = COMPARE_EVERYTHING,
    *,
    by_table: bool = False,
) -> DataFrame:
    """Extend ``match_columns`` with ``differences`` (the attributes that differ) and ``change_kind``.

    ``change_kind`` is ``added``, ``dropped``, ``changed``, or null if the column is unchanged.
    """
    diff_sql = ", ".join(
        f"if(source.{name} <=> target.{name}, NULL, '{name}')"
        for name in options.attributes
    )
    return (
        exclude_tables(
            match_columns(source, target, ATTRIBUTES, by_table=by_table),
            options.excluded_tables,
        )
        .selectExpr(
            "*",
            f"if(source IS NULL OR target IS NULL, NULL, nullif(concat_ws(',', {diff_sql}), '')) AS differences",
        )
        .selectExpr(
            "*",
            "CASE WHEN target IS NULL THEN 'added' WHEN source IS NULL THEN 'dropped'"
            " WHEN differences IS NOT NULL THEN 'changed' END AS change_kind",
        )
    )


def column_differences(
    source: DataFrame, target: DataFrame, options: CompareOptions = COMPARE_EVERYTHING
) -> DataFrame:
    """Return one row per added, dropped or changed column. ``whole_table`` flags tables missing from one side."""
    compared_df = materialize(
        compare_columns(source, target, options, by_table=True).selectExpr(
            *COLUMN,
            "change_kind",
            "differences",
            "source.type_name AS source_type",
            "target.type_name AS target_type",
        )
    )
    is_whole_table = F.expr(
        "every(change_kind <=> 'added') OR every(change_kind <=> 'dropped') AS whole_table"
    )
    tables_df = compared_df.groupBy(*TABLE).agg(is_whole_table)
    return lookup_join(
        compared_df.filter("change_kind IS NOT NULL"),
        tables_df,
        TABLE,
        spread_by="column_name",
    )


def build_change_plan(
    source: DataFrame, target: DataFrame, options: CompareOptions = COMPARE_EVERYTHING
) -> DataFrame:
    """Return one row per table to create, drop or alter, with change counts. ``blocked`` flags possible data loss."""
    is_dropped_or_newly_required = F.expr(
        "source IS NULL OR target.is_nullable AND NOT source.is_nullable"
    )
    return (
        compare_columns(source, target, options)
        .groupBy(*TABLE)
        .agg(
            F.expr(
                "CASE WHEN count(target) = 0 THEN 'create' WHEN count(source) = 0 THEN 'drop' ELSE 'alter' END"
            ),
            *(
                F.expr(f"count_if(change_kind = '{kind}')")
                for kind in ("added", "dropped", "changed")
            ),
            F.count_if(
                is_dropped_or_newly_required | narrows(F.col("source"), F.col("target"))
            ),
        )
        .toDF(*TABLE, "plan_action", "added", "dropped", "changed", "risky")
        .filter("added + dropped + changed > 0")
        .selectExpr("*", "risky > 0 AS blocked")
    )
