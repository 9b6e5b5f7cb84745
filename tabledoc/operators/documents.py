"""Flatten JSON and XML columns into columns and rows. Only path profiling shuffles, and only its partial counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabledoc.functions import json_fields, xml_fields
from tabledoc.functions.columns import as_column
from tabledoc.functions.shapes import Shape


def shred_json(df: DataFrame, column: str, shape: Shape) -> DataFrame:
    """Parse the JSON in ``column`` and add one column per field in ``shape``."""
    return _with_fields(df, json_fields.read_json(column, shape))


def shred_xml(df: DataFrame, column: str, shape: Shape) -> DataFrame:
    """Parse the XML in ``column`` and add one column per field in ``shape``, plus ``xml_error``."""
    return _with_fields(df, xml_fields.read_xml(column, shape))


def unnest(
    df: DataFrame, column: str, position_column: str | None = None, *, first: int = 0
) -> DataFrame:
    """Explode an array of structs into rows, with the fields as columns. Rows with null or empty arrays are dropped.

    ``position_column`` names an optional output column for the array index, which starts at ``first``.
    """
    exploded_df = df.select(
        "*", F.posexplode(as_column(column)).alias("_position", "_item")
    )
    position_exprs = (
        [(F.col("_position") + first).alias(position_column)] if position_column else []
    )
    return exploded_df.select(
        *(as_column(name) for name in df.columns if name != column),
        *position_exprs,
        "_item.*"
    )


def json_paths(df: DataFrame, column: str) -> DataFrame:
    """Return the occurrence count and row count for each path and value type in a JSON column."""
    counts_df = df.select(as_column(column)).mapInArrow(
        json_fields.count_paths, json_fields.PATH_COUNTS_SCHEMA
    )
    return counts_df.groupBy("json_path", "value_type").agg(
        F.sum("occurrences").alias("occurrences"), F.sum("row_count").alias("row_count")
    )


def xml_paths(df: DataFrame, column: str) -> DataFrame:
    """Return the occurrence count, row count and maximum count per row for each XML element and attribute path."""
    counts_df = df.select(as_column(column)).mapInArrow(
        xml_fields.count_paths, xml_fields.PATH_COUNTS_SCHEMA
    )
    return counts_df.groupBy("xml_path").agg(
        F.expr("sum(per_row * row_count) AS occurrences"),
        F.sum("row_count").alias("row_count"),
        F.max("per_row").alias("max_per_row"),
    )


def _with_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Append a struct's fields as columns using a generator expression.

    With a plain projection, Spark would inline the parser into every downstream filter and reparse each document.
    """
    return df.select("*", F.inline(F.array(struct_col)))
