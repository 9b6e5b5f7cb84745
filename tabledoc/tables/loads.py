"""Load strategies for stored tables. Each is safe to rerun after an interrupted or successful run."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabledoc.functions.columns import ColumnOrName, as_column
from tabledoc.operators.numbering import number_rows
from tabledoc.operators.ranking import first_per_group
from tabledoc.operators.sizing import fits_broadcast
from tabledoc.session import run_concurrently
from tabledoc.sources import files
from tabledoc.sources.scratch import temporary_folder
from tabledoc.tables.constraints import REJECT_REASON_COLUMN, enforce_constraints
from tabledoc.tables.spec import TableSpec
from tabledoc.tables.stored import BatchId, Database, StoredTable


def seed_if_empty(table: StoredTable, df: DataFrame, *, check: bool = True) -> bool:
    """Load ``df`` if the table is empty, and return whether it was loaded."""
    if not table.is_empty():
        return False
    table.replace(df, check=check)
    return True


def reload_if_incomplete(
    table: StoredTable, min_rows: int, df: DataFrame, *, check: bool = True
) -> bool:
    """Overwrite the table with ``df`` if it has fewer than ``min_rows`` rows, and return whether it was reloaded."""
    if table.read().count() >= min_rows:
        return False
    table.replace(df, check=check)
    return True


def fill_to_row_count(
    table: StoredTable,
    target_count: int,
    generate_rows: Callable[[int, int], DataFrame],
) -> int:
    """Append generated rows to bring the table up to ``target_count``, and return the number appended.

    ``generate_rows(count, max_key)`` must return valid rows with keys greater than ``max_key``, which is the
    highest existing key, or 0 for an empty table.
    """
    (key_col,) = table.spec.key
    existing_count, max_key = (
        table.read().agg(F.count("*"), F.max(as_column(key_col))).first()
    )
    missing_count = max(target_count - existing_count, 0)
    if missing_count:
        table.append(generate_rows(missing_count, max_key or 0), check=False)
    return missing_count


def append_with_identity(
    table: StoredTable,
    df: DataFrame,
    order_by: Sequence[ColumnOrName] = (),
    *,
    check: bool = True,
    batch: BatchId | None = None,
) -> None:
    """Append keyless rows, assigning the next consecutive identity values by ``order_by`` or in input order."""
    if table.has_taken(batch):
        return
    identity = table.spec.identity
    last_id = _get_last_identity(table)
    with temporary_folder(table.spark, "numbered") as staging_dir:
        numbered_df = number_rows(df, identity.column, order_by, staging_dir)
        keyed_df = numbered_df.withColumn(
            identity.column, as_column(identity.column) * identity.step + last_id
        )
        if check:
            enforce_constraints(keyed_df, table.spec, table.read())
        part, row_count = run_concurrently(
            table.spark, lambda: table.write_part(keyed_df), numbered_df.count
        )
    table.publish(
        [*table.parts, part],
        batch=batch,
        notes={"last_identity": last_id + row_count * identity.step},
    )
    table.merge_small_parts()


def merge_latest(
    table: StoredTable,
    changes: DataFrame,
    newest_first: Sequence[ColumnOrName],
    *,
    batch: BatchId | None = None,
) -> None:
    """Upsert validated changes, keeping the latest record per key across existing and incoming rows.

    Only files containing a changed key are rewritten. For the other files, only the key columns are read.
    """
    if table.has_taken(batch):
        return
    spec, key_cols = table.spec, list(table.spec.key)
    changes = spec.collate(spec.conform(changes))
    matched_files, unmatched_files = split_files_by_keys(
        table, changes.select(*map(as_column, key_cols)).distinct()
    )
    merged_df = merge_latest_records(
        spec.collate(table.read_parts(matched_files)), changes, key_cols, newest_first
    )
    table.publish([*unmatched_files, table.write_part(merged_df)], batch=batch)


def merge_latest_records(
    existing_df: DataFrame,
    changes: DataFrame,
    key_cols: list[str],
    newest_first: Sequence[ColumnOrName],
) -> DataFrame:
    """Return the latest record per key. If the changes can be broadcast, unaffected rows are not shuffled."""
    if fits_broadcast(changes) and not fits_broadcast(existing_df):
        changed_keys_df = changes.select(*map(as_column, key_cols)).distinct()
        candidates_df = existing_df.join(
            changed_keys_df, key_cols, "left_semi"
        ).unionByName(changes)
        merged_df = existing_df.join(
            changed_keys_df, key_cols, "left_anti"
        ).unionByName(first_per_group(candidates_df, key_cols, newest_first))
        return merged_df.select(*map(as_column, existing_df.columns))
    return first_per_group(existing_df.union(changes), key_cols, newest_first)


def accepted(validated_df: DataFrame) -> DataFrame:
    """Return the rows with a null ``reject_reason``, dropping that column."""
    return validated_df.filter(f"{REJECT_REASON_COLUMN} IS NULL").drop(
        REJECT_REASON_COLUMN
    )


def rejected(validated_df: DataFrame) -> DataFrame:
    """Return the rows with a non-null ``reject_reason``."""
    return validated_df.filter(f"{REJECT_REASON_COLUMN} IS NOT NULL")


def filter_new_rows(df: DataFrame, table: StoredTable, row_id: str) -> DataFrame:
    """Return the rows whose ID is not already in the table.

    The table is scanned only over the input's ID range, which is narrow when IDs increase monotonically.
    """
    min_id, max_id = df.agg(F.min(as_column(row_id)), F.max(as_column(row_id))).first()
    return df.join(
        table.read().filter(as_column(row_id).between(min_id, max_id)),
        row_id,
        "left_anti",
    )


def quarantine(
    database: Database,
    table_name: str,
    df: DataFrame,
    *,
    row_id: str | None = None,
    batch: BatchId | None = None,
) -> None:
    """Append rejected rows to an unconstrained quarantine table, creating it if needed.

    The write is idempotent if ``batch`` is given or ``row_id`` uniquely identifies each row.
    """
    table = database.table(table_name, TableSpec.like(df))
    if row_id and table.parts:
        df = filter_new_rows(df, table, row_id)
    table.append(df, check=False, batch=batch)


def load_with_quarantine(
    table: StoredTable,
    reject_table: StoredTable,
    validated_df: DataFrame,
    *,
    replace: bool = False,
    batch: BatchId | None = None,
) -> None:
    """Append accepted rows to ``table`` and rejected rows to ``reject_table``, or overwrite both, in a single pass.

    Use this when validation is expensive. One write partitions the rows into two directories, which then become
    parts of the two tables, so ``validated_df`` must have the columns of both tables with matching types.
    """
    pending = {
        partition: target
        for partition, target in (("false", table), ("true", reject_table))
        if not target.has_taken(batch)
    }
    if not pending:
        return
    is_rejected = F.col(REJECT_REASON_COLUMN).isNotNull()
    table_cols = {*table.spec.names}
    reject_cols = {*reject_table.spec.names}
    exclusive_cols = {
        name: F.when(is_rejected == (name in reject_cols), as_column(name))
        for name in table_cols ^ reject_cols
    }
    routed_df = validated_df.withColumns(
        {**exclusive_cols, "_rejected": is_rejected}
    ).drop(*{*validated_df.columns} - table_cols - reject_cols)
    with temporary_folder(table.spark, "screened", inside=table.path) as staging_dir:
        routed_df.write.partitionBy("_rejected").parquet(staging_dir)
        for partition, target in pending.items():
            parts, partition_dir = (
                [] if replace else target.parts
            ), f"{staging_dir}/_rejected={partition}"
            if files.exists(table.spark, partition_dir):
                parts.append(target.adopt_part(partition_dir))
            target.publish(parts, batch=batch)
            target.merge_small_parts()


def _get_last_identity(table: StoredTable) -> int:
    """Return the last assigned identity value, or ``first - step`` if none has been assigned."""
    identity = table.spec.identity
    last_id = table.notes.get("last_identity")
    if last_id is None and table.parts:
        agg_func = F.max if identity.step > 0 else F.min
        (last_id,) = table.read().agg(agg_func(as_column(identity.column))).first()
    return identity.first - identity.step if last_id is None else last_id


def split_files_by_keys(
    table: StoredTable, keys_df: DataFrame
) -> tuple[list[str], list[str]]:
    """Split the table's files into two lists of parts: those containing any of the keys, and the rest.

    If the table has only one file, it is treated as a match because scanning it is not worth the cost.
    """
    existing_df = table.read_parts(table.parts)
    all_files = {_get_relative_path(uri) for uri in existing_df.inputFiles()}
    if len(all_files) <= 1:
        return list(all_files), []
    with_path_df = table.spec.collate(
        existing_df.withColumn("_file", F.col("_metadata.file_path"))
    )
    if not table.spec.key:
        with_path_df = with_path_df.select(
            "_file", *map(as_column, keys_df.columns)
        ).distinct()
    matched_files_df = (
        with_path_df.join(keys_df, keys_df.columns, "left_semi")
        .select("_file")
        .distinct()
    )
    matched_files = {_get_relative_path(uri) for (uri,) in matched_files_df.collect()}
    return sorted(matched_files), sorted(all_files - matched_files)


def _get_relative_path(file_uri: str) -> str:
    """Return a data file's path relative to the table root: ``data/<folder>/<file>``."""
    return "/".join(file_uri.split("/")[-3:])
