"""Deduplicate redelivered rows without shuffling the unique ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabledoc.functions.columns import as_column
from tabledoc.operators.sizing import fits_broadcast, repartition_if_small

MOST_BROADCAST_IDS = 2_000_000


def deduplicate_by_id(df: DataFrame, row_id: str) -> DataFrame:
    """Keep one row per value of the fixed-width column ``row_id``, including null. Rows sharing an ID must be identical.

    Duplicate IDs are found from that column alone, and only their rows are shuffled. Falls back to a full shuffle,
    with the same result, if there are too many to broadcast or the table is too small to justify the extra scan.
    """
    duplicate_ids_df = None if fits_broadcast(df) else _find_duplicate_ids(df, row_id)
    if duplicate_ids_df is None:
        return repartition_if_small(df, row_id).dropDuplicates([row_id])
    join_condition = as_column(row_id).eqNullSafe(duplicate_ids_df["_id"])
    unique_df, duplicates_df = (
        df.join(F.broadcast(duplicate_ids_df), join_condition, how)
        for how in ("left_anti", "left_semi")
    )
    return repartition_if_small(unique_df).union(duplicates_df.dropDuplicates([row_id]))


def _find_duplicate_ids(df: DataFrame, row_id: str) -> DataFrame | None:
    """Return the duplicated IDs, or None if there are more than ``MOST_BROADCAST_IDS``."""
    duplicate_ids_df = (
        df.groupBy(as_column(row_id).alias("_id"))
        .count()
        .filter("count > 1")
        .select("_id")
    )
    collected_ids = duplicate_ids_df.limit(MOST_BROADCAST_IDS + 1).toArrow()
    return (
        df.sparkSession.createDataFrame(collected_ids, duplicate_ids_df.schema)
        if len(collected_ids) <= MOST_BROADCAST_IDS
        else None
    )
