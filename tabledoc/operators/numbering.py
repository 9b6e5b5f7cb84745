"""Sort a table globally and assign consecutive row numbers.

An unpartitioned window would run in a single task. Instead, rows are range-partitioned into sorted files, and a
row's number is its index in its file plus the row count of all earlier files. Because the files are on shared
storage, the numbers stay the same when an executor is lost.
"""

import re
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabledoc.functions.columns import ColumnOrName, as_column
from tabledoc.sources.files import list_names, literal_path, move
from tabledoc.sources.inputs import literal_rows
from tabledoc.sources.scratch import new_scratch_path

# Matches a Spark part file name, capturing the task number and that task's file counter.
_FILE_NAME = re.compile(r"part-(\d+)-.*[-.]c(\d+)\.")

MAX_BROADCAST_OFFSETS = 1_000_000


def sort_globally(df: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Sort rows across partitions, so that the output files hold them in order (see ``pad_file_numbers``).

    Ties are broken by input partition ID, so that a heavily duplicated sort key doesn't end up in a single task.
    """
    return (
        df.withColumn("_origin", F.spark_partition_id())
        .orderBy(*map(as_column, order), "_origin")
        .drop("_origin")
    )


def pad_file_numbers(spark: SparkSession, path: str) -> None:
    """Rename the part files of a completed write so that lexicographic order matches row order.

    Spark pads the task number to only five digits and the file counter to three, so file 1000 would sort before 101.
    """
    for file_name in list_names(spark, path):
        if match := _FILE_NAME.match(file_name):
            padded_name = f"part-{int(match[1]):010d}-sorted-c{int(match[2]):010d}.{file_name[match.end() :]}"
            move(spark, f"{path}/{file_name}", f"{path}/{padded_name}")


def number_rows(
    df: DataFrame,
    name: str,
    order: Sequence[ColumnOrName] = (),
    path: str | None = None,
) -> DataFrame:
    """Add a column that numbers the rows 1..n. Without an ``order``, numbering is arbitrary and needs no shuffle.

    The result is read from a new directory: ``path`` if given, otherwise one in the shared scratch directory.
    """
    path = path or new_scratch_path(df.sparkSession, "numbered")
    (sort_globally(df, order) if order else df).write.parquet(path)
    return read_numbered(df.sparkSession, path, df.schema, name)


def read_numbered(
    spark: SparkSession, path: str, schema: StructType, name: str
) -> DataFrame:
    """Read the Parquet output of a single Spark write, adding a 1-based row number."""
    df = spark.read.schema(schema).parquet(literal_path(path))
    if len(df.inputFiles()) <= 1:
        return df.withColumn(name, F.expr("_metadata.row_index + 1"))

    indexed_df = df.selectExpr(
        "*", "_metadata.file_name AS _file", "_metadata.row_index AS _index"
    )
    row_counts = dict(indexed_df.groupBy("_file").count().collect())
    file_names = sorted(
        row_counts,
        key=lambda file_name: tuple(map(int, _FILE_NAME.match(file_name).groups())),
    )
    start_offsets = accumulate(map(row_counts.get, file_names), initial=1)
    offsets_df = literal_rows(
        spark, zip(file_names, start_offsets), "_file string, _start bigint"
    )
    if len(file_names) <= MAX_BROADCAST_OFFSETS:
        offsets_df = F.broadcast(offsets_df)
    return (
        indexed_df.join(offsets_df, "_file")
        .withColumn(name, F.expr("_start + _index"))
        .drop("_file", "_index", "_start")
    )
