"""Extract values from JSON strings by path.

Documents must conform to RFC 8259, numbers keep their original formatting, and duplicate keys resolve to the first
occurrence. Spark's JSON functions guarantee none of these (they accept trailing text, turn ``7.50`` into ``7.5``
and handle duplicate keys inconsistently), so this module runs Python's parser on Arrow batches. In an invalid or
null document, every path is treated as missing.

A path is ``$`` followed by steps: ``.key``, ``."any key"`` or ``[index]``. Keys are case-sensitive.
"""

import json
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain
from json.encoder import encode_basestring

import pyarrow as pa
from pyspark.sql import Column

from tabledoc.functions.columns import ColumnOrName
from tabledoc.functions.shapes import (
    Field,
    Shape,
    build_columns,
    parse_documents,
    list_array,
    struct_array,
    to_string_list,
)

# Parsed representation: objects are tuples of (key, value) pairs and numbers are their source text as bytes.
JSON_TYPE_NAMES = {
    tuple: "object",
    list: "array",
    str: "string",
    bytes: "number",
    bool: "boolean",
    type(None): "null",
}
JSON_LITERALS = {True: "true", False: "false", None: "null"}
MISSING = ...

PATH_COUNTS_SCHEMA = (
    "json_path string, value_type string, occurrences bigint, row_count bigint"
)

_PATH_STEP_PATTERN = r'\.([^."\[\]]+)|\."([^"]*)"|\[(\d+)\]'
_PUNCTUATION = re.compile(r"[ \t\r\n]*([][{},:])[ \t\r\n]*")
_LONE_SURROGATE = re.compile("[\ud800-\udfff]")


def read_json(documents: ColumnOrName, shape: Shape) -> Column:
    """Parse a JSON column into a struct with one field per entry in ``shape``."""
    return parse_documents(
        documents,
        lambda texts: build_columns(list(_parse(texts)), shape, _resolve_steps),
    )


def scalar(path: str) -> Field:
    """Extract an unescaped string, or the source text of a number or boolean; null otherwise."""

    def build(values: list) -> pa.Array:
        return _to_string_array(
            [
                (
                    v
                    if type(v) in (str, bytes)
                    else JSON_LITERALS[v] if type(v) is bool else None
                )
                for v in values
            ]
        )

    return Field(_steps(path), build)


def string(path: str) -> Field:
    """Extract an unescaped string; null for non-string values."""
    return Field(
        _steps(path),
        lambda values: _to_string_array(
            [v if type(v) is str else None for v in values]
        ),
    )


def fragment(path: str) -> Field:
    """Extract an object or array as compact JSON; null otherwise."""
    return Field(
        _steps(path),
        lambda values: _to_string_array(
            [_serialize_json(v) if type(v) in (tuple, list) else None for v in values]
        ),
    )


def kind(path: str) -> Field:
    """Get the type: ``object``, ``array``, ``string``, ``number``, ``boolean`` or ``null``; SQL NULL if missing."""
    return Field(
        _steps(path),
        lambda values: _to_string_array([JSON_TYPE_NAMES.get(type(v)) for v in values]),
    )


def size(path: str) -> Field:
    """Count an array's elements or an object's distinct keys; null otherwise."""

    def build(values: list) -> pa.Array:
        sizes = [
            len(v) if type(v) is list else len(dict(v)) if type(v) is tuple else None
            for v in values
        ]
        return pa.array(sizes, pa.int32())

    return Field(_steps(path), build)


def elements(path: str, shape: Shape) -> Field:
    """Extract one struct per array element, with ``shape`` paths relative to the element; empty for non-arrays."""

    def build(values: list) -> pa.Array:
        arrays = [v if type(v) is list else () for v in values]
        return list_array(
            arrays,
            struct_array(
                build_columns(list(chain.from_iterable(arrays)), shape, _resolve_steps)
            ),
        )

    return Field(_steps(path), build)


def members(path: str, shape: Shape) -> Field:
    """Extract one struct per object member, like ``elements``, in document order and with a leading ``key`` field."""

    def build(values: list) -> pa.Array:
        objects = [_deduplicate_keys(v) if type(v) is tuple else () for v in values]
        pairs = list(chain.from_iterable(objects))
        columns = build_columns([value for _, value in pairs], shape, _resolve_steps)
        return list_array(
            objects,
            struct_array(
                {"key": _to_string_array([key for key, _ in pairs]), **columns}
            ),
        )

    return Field(_steps(path), build)


def count_paths(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count occurrences and documents by path and value type within each batch. For use with ``mapInArrow``."""
    for batch in batches:
        occurrences, document_counts = Counter(), Counter()
        for document in _parse(to_string_list(batch.column(0))):
            if document is not MISSING:
                typed_paths = _collect_paths_and_types(document)
                occurrences.update(typed_paths)
                document_counts.update(set(typed_paths))
        yield pa.record_batch(
            {
                "json_path": _to_string_array([path for path, _ in occurrences]),
                "value_type": _to_string_array(
                    [value_type for _, value_type in occurrences]
                ),
                "occurrences": pa.array(occurrences.values(), pa.int64()),
                "row_count": pa.array(
                    map(document_counts.get, occurrences), pa.int64()
                ),
            }
        )


def _steps(path: str) -> tuple[str | int, ...]:
    if not re.fullmatch(rf"\$(?:{_PATH_STEP_PATTERN})*", path):
        raise ValueError(f"not a JSON path: {path!r}")
    return tuple(
        int(index) if index else key or quoted_key
        for key, quoted_key, index in re.findall(_PATH_STEP_PATTERN, path)
    )


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _parse(texts: Iterable[str | None]) -> Iterator:
    decode = json.JSONDecoder(
        object_pairs_hook=tuple,
        parse_int=str.encode,
        parse_float=str.encode,
        parse_constant=_reject_constant,
    ).raw_decode
    for text in texts:
        text = (text or "").strip(" \t\r\n")
        try:
            try:
                value, end = decode(text)
            except RecursionError:
                value, end = _decode_iteratively(text, decode)
        except ValueError:
            yield MISSING
        else:
            yield value if end == len(text) else MISSING


def _decode_iteratively(text: str, decode: Callable) -> tuple:
    """Decode a document nested beyond Python's recursion limit, delegating only scalars to ``decode``."""
    pos, stack = 0, []

    def consume(token: str) -> bool:
        nonlocal pos
        match = _PUNCTUATION.match(text, pos)
        consumed = bool(match) and match[1] == token
        pos = match.end() if consumed else pos
        return consumed

    while True:
        if closing_token := "]" if consume("[") else "}" if consume("{") else None:
            stack.append((closing_token, []))
        else:
            value, pos = decode(text, pos)
            stack[-1][1].append(value)
        # An object's items alternate between keys and values.
        while consume(stack[-1][0]):
            closing_token, items = stack.pop()
            if closing_token == "}" and not all(type(key) is str for key in items[::2]):
                raise ValueError("a key is no string")
            value = (
                items
                if closing_token == "]"
                else tuple(zip(items[::2], items[1::2], strict=True))
            )
            if not stack:
                return value, pos
            stack[-1][1].append(value)
        closing_token, items = stack[-1]
        if items and not consume(
            ":" if closing_token == "}" and len(items) % 2 else ","
        ):
            raise ValueError("a separator is missing")


def _resolve_steps(values: list, steps: Sequence[str | int]) -> list[list]:
    objects = [dict(v[::-1]) if type(v) is tuple else {} for v in values]
    return [
        (
            [v[step] if type(v) is list and step < len(v) else MISSING for v in values]
            if type(step) is int
            else [obj.get(step, MISSING) for obj in objects]
        )
        for step in steps
    ]


def _deduplicate_keys(pairs: tuple) -> Sequence[tuple]:
    first_values = dict(pairs[::-1])
    return (
        pairs
        if len(first_values) == len(pairs)
        else [(key, first_values[key]) for key in dict(pairs)]
    )


def _to_string_array(texts: list) -> pa.Array:
    """Build an Arrow string array, replacing lone surrogates, which JSON can escape but UTF-8 cannot encode."""
    try:
        return pa.array(texts, pa.string())
    except UnicodeEncodeError:
        return pa.array(
            [_LONE_SURROGATE.sub("\ufffd", t) if type(t) is str else t for t in texts],
            pa.string(),
        )


def _serialize_json(container: tuple | list) -> str:
    """Serialize a parsed value to JSON. Uses an explicit stack because nesting may exceed the recursion limit."""
    parts, stack = [], [(iter([("", container)]), "")]
    while stack:
        for prefix, value in stack[-1][0]:
            if type(value) is str:
                parts += prefix, encode_basestring(value), ","
            elif type(value) is tuple:
                parts += prefix, "{"
                stack.append(
                    (
                        iter(
                            [
                                (encode_basestring(k) + ":", v)
                                for k, v in _deduplicate_keys(value)
                            ]
                        ),
                        "}",
                    )
                )
                break
            elif type(value) is list:
                parts += prefix, "["
                stack.append((iter([("", v) for v in value]), "]"))
                break
            else:
                parts += (
                    prefix,
                    value.decode() if type(value) is bytes else JSON_LITERALS[value],
                    ",",
                )
        else:
            if parts[-1] == ",":
                parts.pop()
            parts += stack.pop()[1], ","
    return "".join(parts[:-1])


def _collect_paths_and_types(document) -> list[tuple[str, str]]:
    visited = [("$", document)]
    for path, value in visited:
        if type(value) is tuple:
            visited += [
                (f"{path}.{key}", member) for key, member in _deduplicate_keys(value)
            ]
        elif type(value) is list:
            element_path = f"{path}[]"
            visited += [(element_path, element) for element in value]
    return [(path, JSON_TYPE_NAMES[type(value)]) for path, value in visited]
