"""Running totals over a stream in which duplicate records may arrive arbitrarily late."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabledoc.functions.columns import as_column
from tabledoc.operators.sizing import repartition_if_small
from tabledoc.tables.loads import filter_new_rows
from tabledoc.tables.stored import BatchId, StoredTable


def update_totals(
    totals: StoredTable,
    seen_ids: StoredTable,
    df: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    batch: BatchId,
) -> None:
    """Aggregate the batch's new records and add the result to ``totals``, summing the non-key columns.

    ``seen_ids`` stores the ID of every record counted so far. Without a watermark, streaming deduplication would
    keep those IDs in executor state indefinitely. A table uses no memory, stays compacted, and is scanned only over
    the batch's ID range. It is updated last, so a replayed batch identifies the same new records.
    """
    if seen_ids.has_taken(batch):
        return
    (id_col,) = seen_ids.spec.key
    new_df = repartition_if_small(df, id_col).dropDuplicates([id_col])
    if seen_ids.parts:
        new_df = filter_new_rows(new_df, seen_ids, id_col)

    key_cols = totals.spec.key
    sum_exprs = [
        F.sum(as_column(name)).alias(name)
        for name in totals.spec.names
        if name not in key_cols
    ]
    updated_df = aggregate(new_df)
    if totals.parts:
        updated_df = (
            updated_df.unionByName(totals.read())
            .groupBy(*map(as_column, key_cols))
            .agg(*sum_exprs)
        )
    totals.replace(updated_df, check=False, batch=batch)
    seen_ids.append(new_df.select(as_column(id_col)), check=False, batch=batch)
