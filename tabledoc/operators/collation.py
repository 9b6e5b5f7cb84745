"""Compare text under collations."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabledoc.functions.columns import as_column


def count_collation_matches(
    df: DataFrame, column: str, collations: Mapping[str, str]
) -> DataFrame:
    """For each distinct value in a text column, count the rows that match it exactly and under each collation.

    ``collations`` maps output column names to Spark collations. Rows are pre-aggregated by binary equality, so the
    expensive collated comparisons and window functions process each distinct value only once.
    """
    text_col = as_column(column)
    counts_df = df.groupBy(text_col).agg(F.count("*").alias("exact_matches"))
    return counts_df.withColumns(
        {
            name: F.sum("exact_matches").over(
                Window.partitionBy(F.collate(text_col, collation))
            )
            for name, collation in collations.items()
        }
    )
