"""Sort a table by a text column of arbitrary length.

To choose range partition boundaries, Spark collects up to millions of sampled keys, which can take gigabytes with
full texts as keys. This module partitions on a few bytes of each text and compares full texts only within a partition.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabledoc.functions.columns import as_column
from tabledoc.operators.joins import find_skewed_keys
from tabledoc.operators.sizing import fits_broadcast
from tabledoc.sources.scratch import materialize

KEY_BYTES = 16
# More passes would only improve partition balance, for texts that diverge from a common prefix one at a time.
REFINING_PASSES = 4

# Binary search for the length of the common prefix of two binary values.
_COMMON_PREFIX_LENGTH_SQL = """
    aggregate(
        transform(sequence(30, 0), bit -> shiftleft(1, bit)),
        0,
        (known, more) -> known + if(substring(low, known + 1, more) = substring(high, known + 1, more), more, 0)
    )
"""


def sort_by_text(
    df: DataFrame, leading_cols: Sequence[str], text_col: str
) -> DataFrame:
    """Sort rows across partitions by ``leading_cols`` and then by the full ``text_col``, in code point order.

    A skewed range key is extended with the bytes at which its texts first differ. If the texts are identical, the
    rows are split by input partition instead. A table small enough to broadcast needs no skew handling.
    """
    text_bytes = as_column(text_col).cast("binary")
    range_key = F.struct(
        *map(as_column, leading_cols),
        F.substring(text_bytes, 1, KEY_BYTES).alias("_bytes"),
    )
    keyed_df = df.withColumns(
        {"_range": range_key, "_origin": F.spark_partition_id(), "_equal": F.lit(False)}
    )
    for _ in range(0 if fits_broadcast(df) else REFINING_PASSES):
        skew_df = find_skewed_keys(keyed_df, ["_range"])
        if skew_df is None:
            break
        skewed_rows_df = keyed_df.join(
            F.broadcast(skew_df.toDF("_range", "_salts")), "_range"
        )
        bounds_df = skewed_rows_df.groupBy("_range").agg(
            F.min(text_bytes).alias("low"), F.max(text_bytes).alias("high")
        )
        prefix_df = materialize(
            bounds_df.selectExpr(
                "_range", f"if(low <=> high, -1, {_COMMON_PREFIX_LENGTH_SQL}) AS _fork"
            )
        )
        prefix_len = F.col("_fork")
        next_bytes = F.when(
            prefix_len >= 0, F.substring(text_bytes, prefix_len + 1, KEY_BYTES)
        ).otherwise(b"")
        new_key = F.col("_range").withField(
            "_bytes", F.concat("_range._bytes", next_bytes)
        )
        keyed_df = keyed_df.join(F.broadcast(prefix_df), "_range", "left").withColumns(
            {"_range": new_key, "_equal": prefix_len < 0}
        )
        keyed_df = keyed_df.drop("_fork")
        if prefix_df.filter(prefix_len >= 0).isEmpty():
            break
    partitioned_df = keyed_df.repartitionByRange(
        "_range", F.when(F.col("_equal"), F.col("_origin"))
    )
    return partitioned_df.select(*map(as_column, df.columns)).sortWithinPartitions(
        *map(as_column, leading_cols), text_bytes
    )
