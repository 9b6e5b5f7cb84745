"""Scratch directories on shared storage, so intermediate data survives executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tabledoc.sources import files


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tabledoc-"))
    return sc.getCheckpointDir()


def new_scratch_path(
    spark: SparkSession, purpose: str, inside: str | None = None
) -> str:
    """Return a unique path under ``inside``, or under the checkpoint directory by default."""
    return (
        f"{inside or shared_folder(spark) + '/tabledoc'}/{purpose}-{uuid.uuid4().hex}"
    )


@contextmanager
def temporary_folder(
    spark: SparkSession, purpose: str, inside: str | None = None
) -> Iterator[str]:
    """Yield a new scratch path and delete it on exit, even if an exception is raised."""
    path = new_scratch_path(spark, purpose, inside)
    try:
        yield path
    finally:
        fs, hadoop_path = files.resolve_hadoop_path(spark, path)
        fs.delete(hadoop_path, True)


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write a DataFrame to a new directory on shared storage and read it back, truncating its lineage."""
    path = path or new_scratch_path(rows.sparkSession, "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(files.literal_path(path))
