"""Profile tables: file statistics, null counts, lengths, distinct counts and frequent values.

Each metric takes one scan per table, and only counts or fixed-size sketches are shuffled.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from tabledoc.functions.columns import as_column, quote_identifier
from tabledoc.functions.numeric import hash_bucket
from tabledoc.operators.ranking import top_rows_per_group
from tabledoc.session import run_concurrently
from tabledoc.sources.files import literal_path
from tabledoc.sources.inputs import literal_rows

# 2^16 registers estimate a distinct count with a standard error of 0.4%.
DISTINCT_SKETCH_BITS = 16
# Tracking this many values keeps the count error within 0.05% of the rows counted.
TRACKED_VALUES = 6_000
SKETCHES_PER_COLUMN = 16
# Per-task sketches are first merged into this many groups, so that no single task has to merge them all.
MERGE_GROUPS = 256


def open_tables(spark: SparkSession, paths: Mapping[str, str]) -> dict[str, DataFrame]:
    """Return Parquet tables keyed by name, with each schema inferred from the table's files."""
    read_tasks = [
        partial(spark.read.parquet, literal_path(path)) for path in paths.values()
    ]
    return dict(zip(paths, run_concurrently(spark, *read_tasks)))


def table_sizes(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Return each Parquet table's parent directory, column, row and file counts, size and last modification time."""
    tables = open_tables(spark, paths)
    metadata_df = literal_rows(
        spark,
        [
            (name, paths[name].rstrip("/").rpartition("/")[0], len(df.columns))
            for name, df in tables.items()
        ],
        "table_name string, table_namespace string, column_count int",
    )
    row_counts_df = _union_with_label(
        {name: df.groupBy().count() for name, df in tables.items()}, "table_name"
    )
    file_reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    data_files = {
        name: file_reader.load(literal_path(path)) for name, path in paths.items()
    }
    file_stats_df = (
        _union_with_label(data_files, "table_name")
        .groupBy("table_name")
        .agg(
            F.count("*").alias("files"),
            F.sum("length").alias("bytes"),
            F.max("modificationTime").alias("modified"),
        )
    )
    return (
        metadata_df.join(row_counts_df, "table_name")
        .join(file_stats_df, "table_name", "left")
        .selectExpr(
            "table_name",
            "table_namespace",
            "'BASE TABLE' AS table_type",
            "column_count",
            "count AS row_count",
            "coalesce(files, 0) AS file_count",
            "coalesce(bytes, 0) AS size_bytes",
            "modified AS modified_at",
        )
    )


def column_profiles(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per column of each table: its position, type, null count and, for strings, maximum length."""
    return _union_with_label(
        {name: _column_profile(df) for name, df in tables.items()}, "table_name"
    ).selectExpr(
        "table_name",
        "column_name",
        "column_no",
        "data_type",
        "null_count",
        "null_count > 0 AS has_nulls",
        "max_length",
    )


def distinct_estimates(df: DataFrame) -> DataFrame:
    """Return one row per column, with its exact non-null count and a HyperLogLog estimate of its distinct count."""

    def build_sketch(name: str) -> Column:
        value = as_column(name)
        sketch = F.hll_sketch_agg(
            F.when(F.isnotnull(value), F.xxhash64(value)), DISTINCT_SKETCH_BITS
        )
        return F.struct(
            F.count(value).alias("value_count"), sketch.alias("sketch")
        ).alias(name)

    def merge_sketches(name: str) -> Column:
        value_count = f"coalesce(sum({quote_identifier(name)}.value_count), 0)"
        estimate = f"least(hll_sketch_estimate(hll_union_agg({quote_identifier(name)}.sketch)), {value_count})"
        return F.struct(F.lit(name), F.expr(value_count), F.expr(estimate))

    sketches_df = (
        _with_merge_group(df)
        .groupBy("_merge_group")
        .agg(*map(build_sketch, df.columns))
    )
    return _aggregate_to_rows(sketches_df, map(merge_sketches, df.columns)).toDF(
        "column_name", "value_count", "distinct_estimate"
    )


def length_quantiles(
    columns: Mapping[str, DataFrame], percents: Sequence[int]
) -> DataFrame:
    """Compute length percentiles of text columns, each given as a single-column DataFrame.

    Percentiles come from a length histogram, which merges in parallel and stays small: a million distinct lengths
    would require half a trillion characters. A null is appended to each column so that empty ones are reported too.
    """

    def get_lengths(df: DataFrame) -> DataFrame:
        return (
            df.toDF("text")
            .selectExpr("length(text) AS length")
            .union(df.sparkSession.sql("SELECT int(NULL)"))
        )

    column_window = Window.partitionBy("source_column")
    lengths_df = _union_with_label(
        {name: get_lengths(df) for name, df in columns.items()}, "source_column"
    )
    return (
        lengths_df.groupBy("source_column", "length")
        .agg(F.count("length").alias("texts"))
        .withColumn(
            "texts_so_far", F.sum("texts").over(column_window.orderBy("length"))
        )
        .withColumn("value_count", F.sum("texts").over(column_window))
        .withColumn("pct", F.explode(F.lit(list(percents))))
        .filter("texts_so_far * 100 >= value_count * pct")
        .groupBy("source_column", "pct", "value_count")
        .agg(
            F.max("length").alias("max_length"),
            F.min("length").alias("length_estimate"),
        )
    )


def frequent_values(
    df: DataFrame, columns: Sequence[str], top_k: int = 10
) -> DataFrame:
    """Return the most frequent non-null values of text columns, with counts accurate to 0.1% of the row count.

    A column's values are hash-partitioned across several sketches. A sketch saturated with rare values reports no
    frequent items; it then falls back to one of its values, so that the top-k list is always full.
    """
    sketch_no = hash_bucket("value", max(SKETCHES_PER_COLUMN, top_k)).alias("sketch_no")
    sketch_agg = F.expr(f"approx_top_k_accumulate(value, {TRACKED_VALUES}) AS sketch")
    merge_agg = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {TRACKED_VALUES}), {top_k}) AS leaders"
    )

    def find_candidates(name: str) -> DataFrame:
        return (
            _with_merge_group(
                df.select(as_column(name).alias("value")).filter("value IS NOT NULL")
            )
            .groupBy(sketch_no, "_merge_group")
            .agg(sketch_agg, F.min("value").alias("value"))
            .groupBy("sketch_no")
            .agg(merge_agg, F.min("value").alias("any_value"))
        )

    candidates_df = _union_with_label(
        {name: find_candidates(name) for name in columns}, "column_name"
    ).selectExpr(
        "column_name",
        "inline(if(size(leaders) > 0, leaders, array(named_struct('item', any_value, 'count', 1L))))"
        " AS (frequent_value, count_estimate)",
    )
    ranked_df = top_rows_per_group(
        candidates_df,
        ["column_name"],
        [F.desc("count_estimate"), "frequent_value"],
        top_k,
    )
    return ranked_df.select("column_name", "place", "frequent_value", "count_estimate")


def _column_profile(df: DataFrame) -> DataFrame:
    def profile_field(position: int, field: StructField) -> Column:
        quoted_name = quote_identifier(field.name)
        max_length_sql = (
            f"max(length({quoted_name}))"
            if isinstance(field.dataType, StringType)
            else "int(NULL)"
        )
        metadata_cols = map(
            F.lit, (field.name.lower(), position, field.dataType.simpleString())
        )
        return F.struct(
            *metadata_cols,
            F.expr(f"count(*) - count({quoted_name})"),
            F.expr(max_length_sql),
        )

    metrics = [
        profile_field(position, field) for position, field in enumerate(df.schema, 1)
    ]
    return _aggregate_to_rows(df, metrics).toDF(
        "column_name", "column_no", "data_type", "null_count", "max_length"
    )


def _with_merge_group(df: DataFrame) -> DataFrame:
    return df.withColumn("_merge_group", F.spark_partition_id() % MERGE_GROUPS)


def _aggregate_to_rows(df: DataFrame, metrics: Iterable[Column]) -> DataFrame:
    """Compute structs of aggregates in one scan and return each as a row."""
    return df.agg(F.array(*metrics).alias("measures")).select(F.inline("measures"))


def _union_with_label(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union tables that share a schema, prepending a column with each row's source name."""
    return reduce(
        DataFrame.union,
        (df.select(F.lit(name).alias(label_col), "*") for name, df in tables.items()),
    )
