"""String formatting, truncation and classification. Lengths are measured in code points."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabledoc.functions.columns import ColumnOrName, as_column

WHITE_SPACE = " \t\r\n"

# Spark's names for the Unicode root collation at tertiary and at secondary strength.
CASE_SENSITIVE = "UNICODE"
CASE_INSENSITIVE = "UNICODE_CI"


def fill_template(
    template: str, *, null_as_empty: bool = False, **values: Column
) -> Column:
    """Render a template such as ``"{code}#{count}"``, whose placeholders name columns or keyword arguments.

    Any null input makes the result null, unless ``null_as_empty`` is set.
    """
    parts = []
    for literal, field, _, _ in Formatter().parse(template):
        if literal:
            parts.append(F.lit(literal))
        if field:
            parts.append(as_column(values.get(field, field)).cast("string"))
    return F.concat_ws("", *parts) if null_as_empty else F.concat(*parts)


def replicate(text: ColumnOrName, count: Column | int) -> Column:
    """Repeat a string ``count`` times with no length limit; null if ``count`` is negative."""
    count = F.lit(count)
    return F.when(count >= 0, F.repeat(as_column(text), count))


def choose(position: Column, *options: Column | str | int) -> Column:
    """Return the option at a 1-based position; null if out of range."""
    in_range = position.between(1, len(options))
    return F.when(
        in_range, F.element_at(F.array(*map(F.lit, options)), position.cast("int"))
    )


def truncate_text(value: ColumnOrName, max_length: int) -> Column:
    """Cast a value to string and truncate it to ``max_length`` code points."""
    return F.substring(as_column(value).cast("string"), 1, max_length)


def trim_white_space(text: ColumnOrName) -> Column:
    """Trim leading and trailing spaces, tabs and line breaks."""
    return F.btrim(as_column(text), F.lit(WHITE_SPACE))


def text_kind(text: ColumnOrName) -> Column:
    """Classify a string as ``null``, ``empty``, ``blank``, ``ascii`` or ``unicode``, using the first match."""
    text = as_column(text)
    return (
        F.when(text.isNull(), "null")
        .when(text == "", "empty")
        .when(trim_white_space(text) == "", "blank")
        .when(F.length(text) == F.octet_length(text), "ascii")
        .otherwise("unicode")
    )


def split_lines(text: ColumnOrName) -> Column:
    """Split a string on CRLF, LF or CR, preserving empty lines; null for null or empty input."""
    text = as_column(text)
    return F.when(text != "", F.split(text, r"\r\n?|\n", -1))


def count_leading_tabs(text: ColumnOrName) -> Column:
    """Count the leading tabs in a string."""
    text = as_column(text)
    return F.octet_length(text) - F.octet_length(F.ltrim(text, F.lit("\t")))
