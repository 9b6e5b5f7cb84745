"""Select the top N rows of a table or of each group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabledoc.functions.columns import ColumnOrName, as_column


def top_rows(
    df: DataFrame, order: Sequence[ColumnOrName], limit: int, rank_col: str = "place"
) -> DataFrame:
    """Return the first ``limit`` rows in the given order, with a 1-based rank.

    Each task keeps its own top rows, so the table is never fully sorted and the window sees only ``limit`` rows.
    """
    order = [as_column(key) for key in order]
    return (
        df.orderBy(*order)
        .limit(limit)
        .select(F.row_number().over(Window.orderBy(*order)).alias(rank_col), "*")
    )


def take_rows(df: DataFrame, limit: int, row_number_col: str = "row_no") -> DataFrame:
    """Return ``limit`` arbitrary rows, numbered from 1. Each task stops reading as soon as it reaches the limit."""
    return df.limit(limit).select(
        F.row_number().over(Window.orderBy(F.lit(True))).alias(row_number_col), "*"
    )


def top_rows_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    limit: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based rank.

    Spark also applies a rank filter of this form before the shuffle (for limits up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so a huge group shuffles only ``limit`` rows from each task.
    """
    window = Window.partitionBy(*map(as_column, keys)).orderBy(*map(as_column, order))
    return df.withColumn(rank_col, F.row_number().over(window)).filter(
        as_column(rank_col) <= limit
    )


def first_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group in the given order."""
    return top_rows_per_group(df, keys, order, 1, "_place").drop("_place")
