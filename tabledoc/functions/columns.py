"""Helpers for referencing columns by their literal names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def quote_identifier(name: str) -> str:
    """Quote a column name for Spark SQL, handling dots, brackets, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def as_column(value: ColumnOrName) -> Column:
    """Convert a literal column name to a Column, or return an existing Column unchanged."""
    return F.col(quote_identifier(value)) if isinstance(value, str) else value
