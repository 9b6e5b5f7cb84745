"""Read and write Parquet directories by literal name, including names with special characters."""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabledoc.sources import files
from tabledoc.sources.scratch import temporary_folder

log = logging.getLogger(__name__)


def write_folders(
    df: DataFrame, folder_name: Column, names: Sequence[str], base_path: str
) -> None:
    """Write rows to new directories in a single pass, routed by ``folder_name``, which must be one of ``names``.

    ``partitionBy`` would percent-encode the names, so rows are partitioned by name index and the directories are
    renamed afterwards. A name with no rows gets an empty directory.
    """
    spark = df.sparkSession
    if existing_names := [
        name for name in names if files.exists(spark, f"{base_path}/{name}")
    ]:
        raise FileExistsError(f"{base_path} already holds {existing_names}")
    position = F.array_position(F.lit(list(names)), folder_name)
    folder_index = F.when(position > 0, position).otherwise(
        F.raise_error("a row's folder is not among the names")
    )
    with temporary_folder(spark, "numbered", inside=base_path) as staging_dir:
        df.withColumn("_folder", folder_index).write.partitionBy("_folder").parquet(
            staging_dir
        )
        for index, name in enumerate(names, 1):
            files.make_folder(spark, f"{staging_dir}/_folder={index}")
            files.move(spark, f"{staging_dir}/_folder={index}", f"{base_path}/{name}")


def scan_folders(
    spark: SparkSession,
    base_path: str,
    names: Sequence[str],
    schema: str | StructType,
    optional: Sequence[str] = (),
) -> DataFrame:
    """Read and union the named directories, adding a ``folder_name`` column. Names are never globbed or decoded.

    Directories in ``optional`` are read if they exist and skipped with a warning otherwise.
    """
    names_to_read = list(names)
    for name in optional:
        if files.exists(spark, f"{base_path}/{name}"):
            names_to_read.append(name)
        else:
            log.warning(
                "Optional source %r is absent from %s; skipping it.", name, base_path
            )

    def scan(name: str | None, *paths: str) -> DataFrame:
        df = spark.read.schema(schema).parquet(*map(files.literal_path, paths))
        return df.withColumn("folder_name", F.lit(name).cast("string"))

    return reduce(
        DataFrame.union,
        [scan(name, f"{base_path}/{name}") for name in names_to_read] or [scan(None)],
    )
