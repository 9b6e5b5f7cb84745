"""Join helpers beyond ``DataFrame.join``: skew-aware lookups, and nesting child rows under their parents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabledoc.functions.columns import ColumnOrName, as_column
from tabledoc.operators.numbering import number_rows
from tabledoc.operators.sizing import fits_broadcast, shuffle_partitions
from tabledoc.sources.scratch import materialize, shared_folder

# Split skewed keys into slices smaller than a shuffle partition, so a few can share one without overloading it.
SLICES_PER_PARTITION = 4


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    *,
    spread_by: ColumnOrName,
    how: str = "inner",
    costly_rows: bool = False,
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table that has few rows per join key.

    If either side is under the broadcast threshold, this is a plain join. Otherwise the rows of each skewed key
    are salted by a hash of ``spread_by``, which must vary within a key, and that key's lookup rows are replicated
    for every salt. Adaptive query execution can't be relied on for this: it doesn't split a join whose input
    comes straight from an aggregation.

    Skew detection reads ``df`` a second time; set ``costly_rows`` to materialize it instead of computing it twice.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the copied lookup rows")
    if costly_rows:
        # A missing setting should fail on small data too, not only once the data has grown.
        shared_folder(df.sparkSession)
    if fits_broadcast(lookup_df) or fits_broadcast(df):
        return df.join(lookup_df, list(on), how)
    if costly_rows:
        df = materialize(df)
    skew_df = find_skewed_keys(df, on)
    if skew_df is None:
        return df.join(lookup_df, list(on), how)

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        condition = [
            as_column(key).eqNullSafe(F.col(skew_key))
            for key, skew_key in zip(on, skew_df.columns)
        ]
        return (
            side_df.join(F.broadcast(skew_df), condition, "left")
            .withColumn("_salt", salt)
            .drop(*skew_df.columns)
        )

    salt_count = F.coalesce("_salts", F.lit(1))
    row_salt = F.pmod(F.hash(as_column(spread_by)), salt_count)
    all_salts = F.explode(F.sequence(F.lit(0), salt_count - 1))
    return (
        add_salt(df, row_salt)
        .join(add_salt(lookup_df, all_salts), [*on, "_salt"], how)
        .drop("_salt")
    )


def nest_children(
    parent_df: DataFrame, child_df: DataFrame, on: Sequence[str], name: str
) -> DataFrame:
    """Add an array of child rows to each parent, sorted by the child columns in order; empty if it has none.

    The array is a single value, so all of a parent's children must fit in one row.
    For an unbounded number of children, use ``paginate_children``.
    """
    child_struct = F.struct(
        *(as_column(column) for column in child_df.columns if column not in on)
    )
    nested_df = child_df.groupBy(*map(as_column, on)).agg(
        F.sort_array(F.collect_list(child_struct)).alias(name)
    )
    return parent_df.join(nested_df, list(on), "left").withColumn(
        name, F.coalesce(as_column(name), F.array())
    )


def paginate_children(
    parent_df: DataFrame,
    child_df: DataFrame,
    on: Sequence[str],
    name: str,
    page_size: int,
) -> DataFrame:
    """Nest children like ``nest_children``, but with one row per page, so a parent may have any number of them.

    ``page_no`` starts at 1, all pages but a parent's last are full, and a childless parent has one empty page.
    """
    key_cols = [as_column(key) for key in on]
    value_cols = [as_column(column) for column in child_df.columns if column not in on]
    numbered_df = number_rows(child_df, "_position", [*key_cols, *value_cols])
    offsets_df = numbered_df.groupBy(*key_cols).agg(F.min("_position").alias("_first"))
    page_no = F.expr(f"(_position - _first) div {page_size:d} + 1 AS page_no")
    page_groups = lookup_join(
        numbered_df, offsets_df, on, spread_by="_position"
    ).groupBy(*key_cols, page_no)
    pages_df = page_groups.agg(
        F.sort_array(F.collect_list(F.struct(*value_cols))).alias(name)
    )
    childless_df = parent_df.join(offsets_df, list(on), "left_anti").withColumns(
        {"page_no": F.lit(1), name: F.array()}
    )
    return childless_df.unionByName(
        lookup_join(pages_df, parent_df, on, spread_by="page_no")
    )


def partition_by_keys(df: DataFrame, on: Sequence[str]) -> list[DataFrame]:
    """Split the input into DataFrames with disjoint keys; the first holds the non-skewed keys, repartitioned by key.

    Grouping it by these keys and any further columns needs no additional shuffle. Skewed keys, if any, go in a second
    DataFrame that keeps its original partitioning. The input is read several times, so it should be materialized.
    """
    key_cols = [as_column(name) for name in on]
    skew_df = find_skewed_keys(df, on)
    if skew_df is None:
        return [df.repartition(*key_cols)]
    condition = [
        column.eqNullSafe(F.col(skew_key))
        for column, skew_key in zip(key_cols, skew_df.columns)
    ]
    regular_df, skewed_rows_df = (
        df.join(F.broadcast(skew_df), condition, how)
        for how in ("left_anti", "left_semi")
    )
    return [regular_df.repartition(*key_cols), skewed_rows_df]


def find_skewed_keys(df: DataFrame, on: Sequence[str]) -> DataFrame | None:
    """Return the keys that exceed one slice's share of the rows, with their salt count in ``_salts``, or None.

    There can't be more skewed keys than slices, so they are safe to collect and broadcast.
    """
    key_names = [f"_key{index}" for index in range(len(on))]
    key_counts_df = (
        df.select(*map(as_column, on)).toDF(*key_names).groupBy(*key_names).count()
    )
    row_fraction = F.col("count") / key_counts_df.agg(F.sum("count")).scalar()
    salt_count = F.least(
        F.ceil(row_fraction * (SLICES_PER_PARTITION * shuffle_partitions(df))), "count"
    )
    skew_df = key_counts_df.select(
        *key_names, salt_count.cast("int").alias("_salts")
    ).filter("_salts > 1")
    arrow_table = skew_df.toArrow()
    return (
        df.sparkSession.createDataFrame(arrow_table, skew_df.schema)
        if arrow_table.num_rows
        else None
    )
