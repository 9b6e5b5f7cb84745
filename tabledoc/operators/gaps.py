"""Find gaps in the values of an integer key."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabledoc.functions.columns import as_column

KEY_BITS = 64
BLOCK_BITS = 16


def find_key_gaps(df: DataFrame, key: str) -> DataFrame:
    """Return ``gap_start``, ``gap_end`` and ``missing_keys`` for each gap between consecutive keys.

    Keys must be unique and non-null. Adjacent keys are compared within blocks of 65,536 possible values. Each block
    is then aggregated to its min and max key, and the process repeats on progressively larger blocks. This caps
    every window partition at 65,536 rows regardless of key distribution, and requires no sampling.
    """
    key_col = as_column(key).cast("bigint")
    ranges_df = df.select(key_col.alias("low"), key_col.alias("high"))
    gap_dfs = []
    for shift in range(BLOCK_BITS, KEY_BITS + 1, BLOCK_BITS):
        block_id = F.shiftright("low", shift) if shift < KEY_BITS else F.lit(0)
        # The window and the aggregation reuse this shuffle, so the table is scanned only once.
        partitioned_df = ranges_df.withColumn("block", block_id).repartition("block")
        next_low = F.lead("low").over(Window.partitionBy("block").orderBy("low"))
        gap_dfs.append(
            partitioned_df.select("high", next_low.alias("next_low")).filter(
                "next_low - 1 > high"
            )
        )
        ranges_df = partitioned_df.groupBy("block").agg(
            F.min("low").alias("low"), F.max("high").alias("high")
        )
    return reduce(DataFrame.union, gap_dfs).selectExpr(
        "high + 1 AS gap_start",
        "next_low - 1 AS gap_end",
        "try_subtract(next_low - 1, high) AS missing_keys",
    )
