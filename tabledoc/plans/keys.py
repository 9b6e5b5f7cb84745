"""Compare the primary keys and identity settings of two databases.

Both inputs are column definitions (see ``comparison``) that also include the ``KEY_ATTRIBUTES``.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabledoc.plans.comparison import COLUMN, TABLE, match_columns
from tabledoc.sources.inputs import literal_rows
from tabledoc.sources.scratch import materialize
from tabledoc.tables.stored import Database

KEY_ATTRIBUTES = ["key_no", "identity_seed", "identity_step"]
SIDES = ("source", "target")


@dataclass(frozen=True)
class KeyOptions:
    """Settings to ignore when comparing identity columns."""

    ignore_identity_seed: bool = False
    ignore_identity_step: bool = False


COMPARE_ALL_SETTINGS = KeyOptions()


def with_keys(definitions_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Add the ``KEY_ATTRIBUTES`` from ``keys_df``, joining on ``object_id`` and ``column_no``."""
    return definitions_df.join(keys_df, ["object_id", "column_no"], "left").select(
        *definitions_df.columns, *KEY_ATTRIBUTES
    )


def declared_keys(database: Database) -> DataFrame:
    """Return the primary key and identity columns declared in a stored database, with an empty schema name."""
    key_rows = []
    for object_id, table_name in enumerate(database.table_names()):
        spec = database.open(table_name).spec
        positions = {column: position for position, column in enumerate(spec.key, 1)}
        identity = (
            {spec.identity.column: (spec.identity.first, spec.identity.step)}
            if spec.identity
            else {}
        )
        key_rows += [
            (
                "",
                table_name,
                object_id,
                column,
                column_no,
                positions.get(column),
                *identity.get(column, (None, None)),
            )
            for column_no, column in enumerate(spec.names, 1)
            if column in positions or column in identity
        ]
    schema = (
        "schema_name string, table_name string, object_id bigint, column_name string, column_no int, key_no int, "
        "identity_seed bigint, identity_step bigint"
    )
    return literal_rows(database.spark, key_rows, schema)


def key_differences(
    source: DataFrame, target: DataFrame, options: KeyOptions = COMPARE_ALL_SETTINGS
) -> DataFrame:
    """Return one row per added, dropped or changed ``primary_key`` or ``identity``. Key column order matters."""
    matched_df = match_columns(source, target, ["column_no", *KEY_ATTRIBUTES])
    is_key_or_identity = F.coalesce(
        *(f"{side}.{name}" for side in SIDES for name in KEY_ATTRIBUTES)
    ).isNotNull()
    columns_df = materialize(matched_df.filter(is_key_or_identity))
    return _key_changes(columns_df).unionByName(
        _identity_changes(columns_df, options), allowMissingColumns=True
    )


def _key_changes(columns_df: DataFrame) -> DataFrame:
    def collect_key_columns(side: str) -> Column:
        key_cols = F.expr(
            f"collect_list(struct({side}.key_no, column_name)) FILTER (WHERE {side}.key_no IS NOT NULL)"
        )
        return F.when(
            F.size(key_cols) > 0, F.sort_array(key_cols)["column_name"]
        ).alias(f"{side}_key")

    source_key = F.col("source_key")
    target_key = F.col("target_key")
    change_kind = _change_kind(
        source_key.isNotNull(), target_key.isNotNull(), source_key != target_key
    )
    keys_df = columns_df.groupBy(*TABLE).agg(*map(collect_key_columns, SIDES))
    label_cols = F.lit("primary_key").alias("item_kind"), F.lit("").alias("column_name")
    return keys_df.select(
        *TABLE, *label_cols, change_kind, source_key, target_key
    ).filter("change_kind IS NOT NULL")


def _identity_changes(columns_df: DataFrame, options: KeyOptions) -> DataFrame:
    ignored = {
        "seed": options.ignore_identity_seed,
        "step": options.ignore_identity_step,
    }
    settings = {
        f"{side}_{name}": F.col(f"{side}.identity_{name}")
        for side in SIDES
        for name in ignored
    }
    has_identity = (
        F.coalesce(f"{side}_seed", f"{side}_step").isNotNull() for side in SIDES
    )
    differs = F.expr(
        " OR ".join(
            f"NOT ({skip} OR source_{name} <=> target_{name})"
            for name, skip in ignored.items()
        )
    )
    identities_df = columns_df.withColumns(settings).select(
        *COLUMN, _change_kind(*has_identity, differs), *settings
    )
    return identities_df.withColumn("item_kind", F.lit("identity")).filter(
        "change_kind IS NOT NULL"
    )


def _change_kind(in_source: Column, in_target: Column, differs: Column) -> Column:
    added_or_dropped = F.when(in_source & ~in_target, "added").when(
        in_target & ~in_source, "dropped"
    )
    return added_or_dropped.when(differs, "changed").alias("change_kind")
