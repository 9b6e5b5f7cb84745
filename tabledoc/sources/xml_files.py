"""Read and write directories of XML files. Each file is written by its own task, so exports scale to any size."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabledoc.functions.columns import ColumnOrName, as_column
from tabledoc.sources.files import list_names, literal_path, move
from tabledoc.sources.scratch import temporary_folder

XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8"?>'


def write_xml(
    df: DataFrame, xml_col: ColumnOrName, path: str, *, root: str | None = None
) -> None:
    """Write each row's compact XML fragment as one line of UTF-8.

    If ``root`` is given, each file is a well-formed document with that root element. Line feeds in values are
    escaped to keep the files splittable for ``read_xml_lines``.
    """
    lines_df = df.select(
        F.replace(as_column(xml_col), F.lit("\n"), F.lit("&#x0A;")).alias("line")
    )

    def wrap_in_root(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"line": [XML_DECLARATION, f"<{root}>"]})
        for batch in batches:
            yield pa.record_batch(
                {"line": batch.column(0).drop_null().cast(pa.string())}
            )
        yield pa.record_batch({"line": [f"</{root}>"]})

    if root:
        # The first task always writes a file. With no rows it would skip ``wrap_in_root`` and leave the file empty.
        placeholder_df = df.sparkSession.range(1, numPartitions=1).selectExpr(
            "string(NULL) AS line"
        )
        lines_df = placeholder_df.union(lines_df).mapInArrow(
            wrap_in_root, "line string"
        )
    lines_df.write.options(maxRecordsPerFile=0, lineSep="\n").text(path)


def write_in_file_order(scan_df: DataFrame, xml_col: Column, path: str) -> None:
    """Write the XML for each row of a Parquet scan, preserving source order (input files sorted by name).

    Concatenating the output files in name order yields exactly that XML, with nothing added. Each input split
    becomes one output file, which avoids a shuffle.
    """
    spark = scan_df.sparkSession
    split_id = F.format_string(
        "%s-%019d", "_metadata.file_name", "_metadata.file_block_start"
    ).alias("_split")
    indexed_df = scan_df.select(
        "*", split_id, F.col("_metadata.row_index").alias("_index")
    )
    sorted_df = indexed_df.sortWithinPartitions("_split", "_index")
    # Spark writes a separator after every row. Every fragment ends with ">", so strip it and use it as the separator.
    xml_df = sorted_df.select("_split", xml_col.alias("text")).withColumn(
        "text", F.expr("left(text, length(text) - 1)")
    )
    with temporary_folder(spark, "splits", inside=path) as staging_dir:
        xml_df.write.partitionBy("_split").options(
            maxRecordsPerFile=0, lineSep=">"
        ).text(staging_dir)
        split_dirs = [
            f"{staging_dir}/{name}"
            for name in list_names(spark, staging_dir)
            if name.startswith("_split=")
        ]
        staged_files = (
            f"{split_dir}/{name}"
            for split_dir in split_dirs
            for name in list_names(spark, split_dir)
        )
        for index, file_path in enumerate(staged_files):
            move(spark, file_path, f"{path}/part-{index:010d}.xml")


def read_xml_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``write_xml`` output as unparsed text into a ``line`` column."""
    return spark.read.text(literal_path(path), lineSep="\n").toDF("line")


def read_xml_rows(
    spark: SparkSession, path: str, row_tag: str, schema: str | StructType
) -> DataFrame:
    """Parse the ``row_tag`` elements of XML documents. Attribute names in ``schema`` are prefixed with ``_``.

    Whitespace and empty strings are preserved. A malformed file fails the job.
    """
    options = {"rowTag": row_tag, "ignoreSurroundingSpaces": False, "mode": "FAILFAST"}
    return spark.read.schema(schema).options(**options).xml(literal_path(path))
