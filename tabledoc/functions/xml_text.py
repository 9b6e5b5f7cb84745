"""Render columns as compact XML text, using only Spark's string functions."""

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from tabledoc.functions.columns import ColumnOrName, as_column
from tabledoc.functions.temporal import format_iso_timestamp

# Characters that XML 1.0 forbids even when escaped, and their replacement.
FORBIDDEN_CHARS = "".join(
    chr(code) for code in (*range(0x20), 0xFFFE, 0xFFFF) if chr(code) not in "\t\n\r"
)
REPLACEMENT_CHAR = "\ufffd"

# Escapes required for values to round-trip through an XML parser.
CONTENT_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#x0D;"}
ATTRIBUTE_ESCAPES = {**CONTENT_ESCAPES, '"': "&quot;", "\t": "&#x09;", "\n": "&#x0A;"}

# Names that every XML parser accepts.
PORTABLE_NAME_PATTERN = r"[A-Za-z_][A-Za-z0-9_.-]*"


@dataclass(frozen=True)
class Markup:
    """Serialized XML to embed without further escaping."""

    xml: ColumnOrName


Layout = (
    Mapping[str, ColumnOrName | Markup] | Sequence[tuple[str, ColumnOrName | Markup]]
)


class _Leaf(NamedTuple):
    steps: list[str]
    value: Column
    text: Column


def xml_text(df: DataFrame, layout: Layout, tag: str | None = None) -> Column:
    """Serialize each row to XML using a layout that maps paths to values.

    ``@a`` is an attribute of the row element, ``A/B`` is a child of ``A`` and ``A/@b`` is an attribute of ``A``.
    Adjacent paths with a common prefix share an element. Nulls are omitted, as are nested elements whose values
    are all null. Without ``tag``, there is no enclosing row element and all tags come from the paths.
    """
    entries = list(layout.items() if isinstance(layout, Mapping) else layout)
    values = [
        as_column(value.xml if isinstance(value, Markup) else value)
        for _, value in entries
    ]
    leaves = []
    for (path, source), value, field in zip(entries, values, df.select(*values).schema):
        if not re.fullmatch(
            rf"({PORTABLE_NAME_PATTERN}/)*@?{PORTABLE_NAME_PATTERN}", path
        ):
            raise ValueError(f"not a path of XML names: {path!r}")
        if path.startswith("@") and not tag:
            raise ValueError(f"attribute {path!r} needs a row tag")
        if isinstance(source, Markup) and "@" in path:
            raise ValueError(f"attribute {path!r} can't hold markup")
        text = (
            value
            if isinstance(source, Markup)
            else _render_value(value, field.dataType, in_attribute="@" in path)
        )
        leaves.append(_Leaf(path.split("/"), value, text))
    if not tag:
        return F.concat_ws("", *_render_content(leaves))
    if not re.fullmatch(PORTABLE_NAME_PATTERN, tag):
        raise ValueError(f"not an XML name: {tag!r}")
    return _render_element(tag, leaves)


def replace_forbidden_chars(text: ColumnOrName) -> Column:
    """Replace characters that XML forbids with U+FFFD."""
    return F.regexp_replace(
        as_column(text), _build_char_class(FORBIDDEN_CHARS), REPLACEMENT_CHAR
    )


def escape(text: ColumnOrName, *, in_attribute: bool = False) -> Column:
    """Escape a string for use as element content or as a double-quoted attribute value."""
    text = as_column(text)
    escapes = ATTRIBUTE_ESCAPES if in_attribute else CONTENT_ESCAPES
    escaped = replace_forbidden_chars(text)
    for character, entity in escapes.items():
        escaped = F.replace(escaped, F.lit(character), F.lit(entity))
    return F.when(
        text.rlike(_build_char_class([*escapes, *FORBIDDEN_CHARS])), escaped
    ).otherwise(text)


def _build_char_class(characters: Iterable[str]) -> str:
    """Build a regex character class. Java uses a lookup table for single characters but tests ranges sequentially."""
    return "[" + "".join(rf"\x{{{ord(character):X}}}" for character in characters) + "]"


def _render_value(value: Column, data_type: DataType, *, in_attribute: bool) -> Column:
    if isinstance(data_type, BooleanType):
        return value.cast("int").cast("string")
    if isinstance(data_type, (TimestampNTZType, TimestampType)):
        return format_iso_timestamp(value)
    if isinstance(data_type, (NumericType, DateType)):
        # With ANSI mode off, a plain cast would format small decimals in scientific notation.
        return value.try_cast("string")
    return escape(value.cast("string"), in_attribute=in_attribute)


def _is_attribute(leaf: _Leaf) -> bool:
    return bool(leaf.steps) and leaf.steps[0].startswith("@")


def _render_element(tag: str, leaves: list[_Leaf]) -> Column:
    attributes = [
        F.concat(F.lit(f' {leaf.steps[0][1:]}="'), leaf.text, F.lit('"'))
        for leaf in leaves
        if _is_attribute(leaf)
    ]
    if len(attributes) > len({leaf.steps[0] for leaf in leaves if _is_attribute(leaf)}):
        raise ValueError(f"element {tag!r} has an attribute twice")
    content = _render_content([leaf for leaf in leaves if not _is_attribute(leaf)])
    suffix_parts = (
        [F.lit(">"), *content, F.lit(f"</{tag}>")] if content else [F.lit("/>")]
    )
    return F.concat_ws("", F.lit(f"<{tag}"), *attributes, *suffix_parts)


def _render_content(leaves: list[_Leaf]) -> list[Column]:
    content = []
    for tag, group in groupby(
        leaves, key=lambda leaf: leaf.steps[0] if leaf.steps else None
    ):
        child_leaves = [leaf._replace(steps=leaf.steps[1:]) for leaf in group]
        texts = [leaf.text for leaf in child_leaves]
        if tag is None:
            content += texts
        elif len(child_leaves) == 1 and not child_leaves[0].steps:
            content.append(F.concat(F.lit(f"<{tag}>"), *texts, F.lit(f"</{tag}>")))
        else:
            has_non_null = reduce(
                or_, (F.isnotnull(leaf.value) for leaf in child_leaves)
            )
            content.append(F.when(has_non_null, _render_element(tag, child_leaves)))
    return content
