"""Broadcast and partitioning decisions based on Spark's size estimates, made without running a job."""

from pyspark.sql import DataFrame

# Spark gives a scan task at least this much of a file, however expensive its rows are to process.
MIN_SCAN_TASK_BYTES = 4 * 1024 * 1024
# Below this much compressed input, task startup overhead outweighs the gain, even for parsing.
MIN_COMPUTE_TASK_BYTES = 128 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes; for a file scan, it covers only the columns read."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows are under ``spark.sql.autoBroadcastJoinThreshold``, so that Spark broadcasts them unasked."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input across the cores before expensive per-row work, by ``keys`` if any are given.

    An input already large enough to use all cores is returned unchanged, without a shuffle.
    """
    if df.isStreaming:
        return df
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimated_bytes(df)
    num_partitions = min(parallelism, size_bytes // MIN_COMPUTE_TASK_BYTES)
    if num_partitions < 2 or size_bytes >= parallelism * MIN_SCAN_TASK_BYTES:
        return df
    return df.repartition(num_partitions, *keys)


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
