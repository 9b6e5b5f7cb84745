"""Cross joins: compute the full Cartesian product, preview it, or count its rows.

The cost of each operation is proportional to its output, never to a larger underlying product.
"""

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabledoc.functions.columns import as_column
from tabledoc.functions.numeric import integer_divide
from tabledoc.operators.sizing import fits_broadcast, shuffle_partitions

TILES_PER_PARTITION = 4


def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
    """Prefix every column name, since an output file can't have duplicate column names."""
    return df.toDF(*(prefix + name for name in df.columns))


def tiled_cross_join(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Cross join two DataFrames; pass the smaller one as ``right_df``.

    The product is divided into a grid of tiles, and each side is replicated across its own row or column of the
    grid. If ``right_df`` is under the broadcast threshold, there is a single tile and ``left_df`` is not shuffled.
    """
    grid_size = (
        1
        if fits_broadcast(right_df)
        else math.ceil(math.sqrt(TILES_PER_PARTITION * shuffle_partitions(left_df)))
    )

    def assign_tiles(df: DataFrame, axis: str, other_axis: str) -> DataFrame:
        bucket = F.pmod(
            F.hash(F.spark_partition_id(), as_column(df.columns[0])), F.lit(grid_size)
        )
        return df.withColumn(axis, bucket).withColumn(
            other_axis, F.explode(F.sequence(F.lit(0), F.lit(grid_size - 1)))
        )

    join_keys = ["_across", "_down"]
    return (
        assign_tiles(left_df, *join_keys)
        .join(assign_tiles(right_df, *reversed(join_keys)), join_keys)
        .drop(*join_keys)
    )


def preview_cross_join(tables: Mapping[str, DataFrame], limit: int) -> DataFrame:
    """Return ``limit`` arbitrary, different rows of the cross join (all if it has fewer), numbered in ``row_no``.

    ``tables`` maps a column prefix to each table. At most ``limit`` rows of each are read, and the row number is
    decoded as a mixed-radix index to select one row from each.
    """
    spark = next(iter(tables.values())).sparkSession
    heads = {
        prefix: df.limit(limit).agg(F.collect_list(F.struct("*"))).scalar()
        for prefix, df in tables.items()
    }
    quotient, output_cols = F.col("id"), []
    for prefix, df in tables.items():
        radix = F.nullif(F.size(as_column(prefix)), F.lit(0))
        row = F.get(as_column(prefix), (quotient % radix).cast("int"))
        output_cols += [row[name].alias(prefix + name) for name in df.columns]
        quotient = integer_divide(quotient, radix)
    range_df = spark.range(limit, numPartitions=1).withColumns(heads)
    return range_df.filter(quotient == 0).select(
        (F.col("id") + 1).cast("int").alias("row_no"), *output_cols
    )


def self_cross_join_sizes(df: DataFrame, copies: Sequence[int]) -> DataFrame:
    """Return the exact row count of an n-way self cross join for each n in ``copies``; null beyond 38 digits."""
    size = F.count("*").cast("decimal(38,0)")
    join_sizes = [
        F.struct(
            F.lit(n).alias("input_count"),
            reduce(F.try_multiply, [size] * n).alias("row_count"),
        )
        for n in copies
    ]
    return df.agg(F.array(*join_sizes).alias("sizes")).select(F.inline("sizes"))
