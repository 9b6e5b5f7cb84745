"""Migrate the rows of many tables to new column definitions in a single job.

Each row is an array of strings in its table's column order. Because all tables share this representation, their rows
are converted and validated together by joining them to the old and new table definitions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabledoc.functions.temporal import MICROSECOND_DIGITS, round_time
from tabledoc.operators.joins import lookup_join
from tabledoc.operators.ranking import first_per_group
from tabledoc.plans.comparison import ATTRIBUTES, TABLE, lowercase_names, narrows

TABLE_KEY_COLUMNS = [*TABLE, "object_id"]

# Inclusive (min, max) bounds of each catalog integer type.
INTEGER_RANGES = {
    "bit": (0, 1),
    "tinyint": (0, 255),
    "smallint": (-(2**15), 2**15 - 1),
    "int": (-(2**31), 2**31 - 1),
    "bigint": (-(2**63), 2**63 - 1),
}
DECIMAL_TYPES = ["decimal", "numeric"]
TIME_TYPES = ["datetime", "datetime2"]

_MAX_DECIMAL_SCALE = 18
_GUID = r"\A\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}\z"


def rebuild_rows(
    df: DataFrame, source: DataFrame, target: DataFrame, *, fill_required: bool
) -> DataFrame:
    """Convert each row (``TABLE_KEY_COLUMNS`` and ``row_values``) to the source schema and flag violations.

    ``new_object_id`` and ``new_values`` hold the rebuilt row: values are truncated or rounded, or null if they can't
    be converted. ``drifted`` flags a column count that doesn't match the target catalog, ``lossy`` flags data loss,
    and ``incomplete`` flags a null in a required column. ``new_key`` is the row's primary key, if any.
    """
    tables_df = df.select(*TABLE_KEY_COLUMNS).distinct()
    old_df = _collect_table_layouts(target, tables_df).withColumnRenamed(
        "layout", "old"
    )
    new_df = first_per_group(
        _collect_table_layouts(source, tables_df.select(*TABLE).distinct()),
        TABLE,
        ["object_id"],
    )
    layouts_df = tables_df.join(old_df, TABLE_KEY_COLUMNS, "left").join(
        new_df.toDF(*TABLE, "new_object_id", "new"), TABLE, "left"
    )

    def map_to_old_column(column: Column) -> Column:
        index = (F.array_position("old.column_name", column["column_name"]) - 1).cast(
            "int"
        )
        return column.withField("place", index).withField(
            "narrows", narrows(column, F.get("old", index))
        )

    def get_stored_value(column: Column) -> Column:
        return F.get("row_values", column["place"])

    def convert_cell(column: Column) -> Column:
        value = get_stored_value(column)
        unchanged = _conversion_result(value, F.lit(True))
        return F.when(
            column["narrows"] & value.isNotNull(), _convert(value, column)
        ).otherwise(unchanged)

    def fill_if_required(converted: Column, column: Column) -> Column:
        return F.coalesce(
            converted["value"],
            F.when(~column["is_nullable"] & fill_required, _default_fill_value(column)),
        )

    def is_dropped(value: Column, index: Column) -> Column:
        return value.isNotNull() & ~F.array_contains("columns.place", index)

    def is_missing(value: Column, column: Column) -> Column:
        return value.isNull() & (~column["is_nullable"] | column["key_no"].isNotNull())

    def extract_key_value(value: Column, column: Column) -> Column:
        normalized = F.when(
            F.lower(column["collation_name"]).contains("_ci"), F.lower(value)
        ).otherwise(value)
        return F.when(column["key_no"].isNotNull(), normalized)

    mappings_df = layouts_df.select(
        *TABLE_KEY_COLUMNS,
        "new_object_id",
        F.array_size("old"),
        F.transform("new", map_to_old_column),
    )
    mappings_df = mappings_df.toDF(
        *TABLE_KEY_COLUMNS, "new_object_id", "old_width", "columns"
    )
    rebuilt_df = (
        lookup_join(
            df,
            mappings_df,
            TABLE_KEY_COLUMNS,
            spread_by=F.struct("row_values", F.spark_partition_id()),
        )
        .select(
            "*", F.explode(F.array(F.transform("columns", convert_cell))).alias("cells")
        )
        .withColumn("new_values", F.zip_with("cells", "columns", fill_if_required))
    )
    has_dropped_values = F.array_size(F.filter("row_values", is_dropped)) > 0
    return rebuilt_df.select(
        *TABLE_KEY_COLUMNS,
        "new_object_id",
        "new_values",
        (~F.array_size("row_values").eqNullSafe(F.col("old_width"))).alias("drifted"),
        (
            F.col("columns").isNull()
            | has_dropped_values
            | F.array_contains("cells.exact", False)
        ).alias("lossy"),
        F.array_contains(F.zip_with("new_values", "columns", is_missing), True).alias(
            "incomplete"
        ),
        F.array_compact(F.zip_with("new_values", "columns", extract_key_value)).alias(
            "new_key"
        ),
    )


def count_rebuild_violations(rebuilt_df: DataFrame) -> DataFrame:
    """Count total rows, rows with each violation and rows with duplicate keys per table in ``rebuild_rows`` output."""
    violation_counts = [
        F.count_if(name).alias(name) for name in ("drifted", "lossy", "incomplete")
    ]
    per_key_df = rebuilt_df.groupBy(*TABLE, "new_key").agg(
        F.count("*").alias("stored_rows"), *violation_counts
    )
    duplicate_count = F.expr(
        "sum(if(size(new_key) > 0 AND stored_rows > 1, stored_rows, 0)) AS repeating"
    )
    totals = [
        F.sum(name).alias(name)
        for name in ("stored_rows", "drifted", "lossy", "incomplete")
    ]
    return per_key_df.groupBy(*TABLE).agg(*totals, duplicate_count)


def _collect_table_layouts(
    definitions_df: DataFrame, tables_df: DataFrame
) -> DataFrame:
    """Collect the ordered column definitions of each table in ``tables_df`` into a ``layout`` array.

    These tables all have rows, so no ``layout`` is longer than a row.
    """
    columns_df = lookup_join(
        lowercase_names(definitions_df),
        tables_df,
        tables_df.columns,
        spread_by="column_no",
    )
    definition = F.struct(*ATTRIBUTES, "column_name", "key_no")
    return columns_df.groupBy(*TABLE_KEY_COLUMNS).agg(
        F.sort_array(F.collect_list(definition)).alias("layout")
    )


def _conversion_result(value: Column, is_exact: Column) -> Column:
    return F.struct(value.alias("value"), is_exact.eqNullSafe(True).alias("exact"))


def _convert(text: Column, column: Column) -> Column:
    """Convert a string for the column's type, returning a struct of ``value`` and ``exact`` (true if lossless)."""
    type_name = column["type_name"]
    scale = column["num_scale"]

    def to_decimal(value: Column) -> Column:
        return value.try_cast(f"decimal(38,{_MAX_DECIMAL_SCALE})")

    def to_timestamp(value: Column) -> Column:
        return F.when(
            value.rlike(r"\A\d{4}-\d\d-\d\d"), value.try_cast("timestamp_ntz")
        )

    def round_to_scale(round_fn, value: Column, max_scale: int) -> Column:
        """Round to the column's scale with one branch per scale, since Spark only rounds to a constant scale."""
        branches = [
            F.when(scale == digits, round_fn(value, digits).cast("string"))
            for digits in range(max_scale)
        ]
        return F.coalesce(*branches, value.cast("string"))

    def keep_if(condition: Column) -> Column:
        return _conversion_result(F.when(condition, text), condition)

    number = round_to_scale(F.round, to_decimal(text), _MAX_DECIMAL_SCALE)
    range_checks = [
        F.when(type_name == name, to_decimal(number).between(*bounds))
        for name, bounds in INTEGER_RANGES.items()
    ]
    integer_digits = F.length(F.regexp_extract(number, r"\A-?0?(\d*)", 1))
    number = F.when(
        F.coalesce(*range_checks, integer_digits <= column["num_precision"] - scale),
        number,
    )
    iso_timestamp = F.translate(
        round_to_scale(round_time, to_timestamp(text), MICROSECOND_DIGITS), " ", "T"
    )
    temporal = F.when(
        type_name == "date", to_timestamp(text).cast("date").cast("string")
    ).otherwise(iso_timestamp)
    truncated = F.when(
        column["max_length"] > 0, F.left(text, column["max_length"])
    ).otherwise(text)
    return (
        F.when(
            type_name.isin(*INTEGER_RANGES, *DECIMAL_TYPES),
            _conversion_result(number, to_decimal(number) == to_decimal(text)),
        )
        .when(
            type_name.isin("date", *TIME_TYPES),
            _conversion_result(temporal, to_timestamp(temporal) == to_timestamp(text)),
        )
        .when(type_name == "float", keep_if(text.try_cast("double").isNotNull()))
        .when(type_name == "uniqueidentifier", keep_if(text.rlike(_GUID)))
        # Only text without markup is known to be valid XML content.
        .when(type_name == "xml", keep_if(~text.rlike("[<&]")))
        .otherwise(_conversion_result(truncated, truncated == text))
    )


def _default_fill_value(column: Column) -> Column:
    """Return the default backfill value for the column's type."""
    type_name = column["type_name"]
    return (
        F.when(type_name.isin(*INTEGER_RANGES, *DECIMAL_TYPES, "float"), "0")
        .when(type_name == "date", "1900-01-01")
        .when(type_name.isin(TIME_TYPES), "1900-01-01T00:00:00")
        .when(type_name == "uniqueidentifier", "00000000-0000-0000-0000-000000000000")
        .otherwise("")
    )
