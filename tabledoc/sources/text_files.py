"""CSV and JSON Lines readers and writers that round-trip strings losslessly."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tabledoc.functions.columns import as_column
from tabledoc.sources.files import literal_path

CSV_NULL = "\\N"

# Spark's defaults trim values, convert CRLF to LF, read empty strings as null and drop NUL characters near a quote.
_CSV = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "nullValue": CSV_NULL,
    "lineSep": "\n",
}
_CSV_WRITE = {
    **_CSV,
    "quoteAll": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CSV_READ = {
    **_CSV,
    "multiLine": True,
    "charToEscapeQuoteEscaping": '"',
    "enforceSchema": False,
}
_JSON_READ = {"lineSep": "\n", "maxStringLen": 2**31 - 1}

# Spark's default formats truncate timestamps to milliseconds.
_TIME_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}


def write_csv(rows: DataFrame, path: str) -> None:
    r"""Write quoted CSV with a header, using ``\N`` as the null marker.

    Spark reads the marker as null even when quoted, so strings of backslashes followed by a final N are escaped
    with an extra backslash, which ``read_csv`` removes.
    """
    escaped_cols = {
        name: F.when(
            column.rlike(r"\A\\+N\z"), F.concat(F.lit("\\"), column)
        ).otherwise(column)
        for name, column in _get_string_columns(rows).items()
    }
    rows.withColumns(escaped_cols).write.options(**_CSV_WRITE, **_TIME_FORMATS).csv(
        path
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    malformed: str | None = None,
) -> DataFrame:
    """Read ``write_csv`` output and validate the header. Values may span lines, so files are not splittable."""
    df = (
        _create_reader(spark, schema, malformed)
        .options(**_CSV_READ)
        .csv(literal_path(path))
    )
    return df.withColumns(
        {
            name: F.when(
                column.rlike(r"\A\\\\+N\z"), F.substr(column, F.lit(2))
            ).otherwise(column)
            for name, column in _get_string_columns(df).items()
        }
    )


def write_json_lines(rows: DataFrame, path: str) -> None:
    """Write one JSON object per row, omitting null fields."""
    rows.write.options(lineSep="\n", **_TIME_FORMATS).json(path)


def read_json_lines(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    malformed: str | None = None,
) -> DataFrame:
    """Read JSON Lines files with no limit on string length."""
    return (
        _create_reader(spark, schema, malformed)
        .options(**_JSON_READ)
        .json(literal_path(path))
    )


def _create_reader(
    spark: SparkSession, schema: str | StructType, malformed: str | None
) -> DataFrameReader:
    """Create a FAILFAST reader, or a PERMISSIVE one if ``malformed`` names a corrupt record column.

    The column is appended to the schema and is null for valid records.
    """
    if not malformed:
        return spark.read.schema(schema).options(mode="FAILFAST", **_TIME_FORMATS)
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    reader = spark.read.schema(StructType([*struct_type]).add(malformed, StringType()))
    return reader.options(
        mode="PERMISSIVE", columnNameOfCorruptRecord=malformed, **_TIME_FORMATS
    )


def _get_string_columns(rows: DataFrame) -> dict:
    return {
        field.name: as_column(field.name)
        for field in rows.schema
        if isinstance(field.dataType, StringType)
    }
