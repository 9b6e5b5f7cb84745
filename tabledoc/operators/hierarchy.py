"""Resolve the root of each node in a parent-child hierarchy."""

from pyspark.sql import DataFrame

from tabledoc.functions.columns import ColumnOrName, as_column
from tabledoc.operators.joins import lookup_join
from tabledoc.operators.sizing import fits_broadcast
from tabledoc.sources.scratch import materialize

# A pointer jump against a broadcast table is only a hash lookup, so run several before materializing.
BROADCAST_JUMPS_PER_PASS = 4


def find_roots(
    df: DataFrame, key_col: ColumnOrName, parent_col: ColumnOrName
) -> DataFrame:
    """Return ``node``, its ``root`` and its depth (``links``) for each unique ``key_col`` value.

    A node is a root if its parent is null or matches no key. Nodes in or below a cycle get a null root and depth.

    Uses pointer jumping: each node tracks its highest known ancestor and that ancestor's parent, ``next_up``. Each
    pass advances it to the highest known ancestor of ``next_up``, so a chain of length n takes log n passes. Only
    unresolved nodes are materialized again. A pass resolves at least one node of every chain that has a root, so
    when it resolves none, only cycles remain.
    """
    edges_df = df.select(
        as_column(key_col).alias("node"), as_column(parent_col).alias("parent")
    )
    pointers_df = edges_df.selectExpr(
        "node", "node AS ancestor", "parent AS next_up", "0L AS links"
    )
    resolved_df = pointers_df.filter("next_up IS NULL")
    unresolved_df = pointers_df.filter("next_up IS NOT NULL")
    prev_unresolved_count = None
    while True:
        for _ in range(BROADCAST_JUMPS_PER_PASS if fits_broadcast(pointers_df) else 1):
            unresolved_df = _jump_pointers(unresolved_df, pointers_df)
        updated_df = materialize(unresolved_df)
        pointers_df = resolved_df.union(updated_df)
        resolved_df = pointers_df.filter("next_up IS NULL")
        unresolved_df = updated_df.filter("next_up IS NOT NULL")
        unresolved_count = unresolved_df.count()
        if unresolved_count in (0, prev_unresolved_count):
            break
        prev_unresolved_count = unresolved_count
    return pointers_df.selectExpr(
        "node",
        "if(next_up IS NULL, ancestor, NULL) AS root",
        "if(next_up IS NULL, links, NULL) AS links",
    )


def _jump_pointers(unresolved_df: DataFrame, pointers_df: DataFrame) -> DataFrame:
    ancestors_df = pointers_df.toDF(
        "next_up", "its_ancestor", "its_next_up", "its_links"
    )
    return lookup_join(
        unresolved_df, ancestors_df, ["next_up"], spread_by="node", how="left"
    ).selectExpr(
        "node",
        "coalesce(its_ancestor, ancestor) AS ancestor",
        "its_next_up AS next_up",
        "links + coalesce(its_links + 1, 0) AS links",
    )
