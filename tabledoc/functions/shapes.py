"""Shared helpers for the JSON and XML readers. A shape specifies which columns to extract from a document.

Each document is parsed once, regardless of the number of columns. Only the document column is sent to the Python
worker, and only the requested columns are returned.
"""

import sys
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tabledoc.functions.columns import ColumnOrName, as_column

# Pickle the readers by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__package__])

# Parsed documents use far more memory than their source text, so process them in small batches.
DOCUMENT_BATCH_SIZE = 256


class Field(NamedTuple):
    """A column in a shape: the path steps to its nodes and a function that converts them to an Arrow array."""

    steps: tuple
    build: Callable[[list], pa.Array]


Shape = Mapping[str, Field]
StepResolver = Callable[[list, Sequence], Sequence[list]]


def build_columns(
    nodes: list, shape: Shape, resolve_steps: StepResolver
) -> dict[str, pa.Array]:
    """Build the columns in ``shape`` from a list of nodes, traversing shared path prefixes only once.

    ``resolve_steps(nodes, steps)`` returns one list per step, with the result of applying that step to each node.
    """
    columns, child_shapes = dict.fromkeys(shape), {}
    for name, (steps, build) in shape.items():
        if steps:
            child_shapes.setdefault(steps[0], {})[name] = Field(steps[1:], build)
        else:
            columns[name] = build(nodes)
    if child_shapes:
        for children, child_shape in zip(
            resolve_steps(nodes, list(child_shapes)), child_shapes.values()
        ):
            columns.update(build_columns(children, child_shape, resolve_steps))
    return columns


def to_string_list(texts: pa.Array) -> list[str | None]:
    """Convert Arrow strings to a Python list. Invalid UTF-8 values become empty strings, which also fail to parse."""
    try:
        return texts.to_numpy(zero_copy_only=False).tolist()
    except pa.ArrowException:
        middle = len(texts) // 2
        return (
            to_string_list(texts[:middle]) + to_string_list(texts[middle:])
            if middle
            else [""]
        )


def struct_array(columns: Mapping[str, pa.Array]) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def list_array(groups: Sequence[Sequence], items: pa.Array) -> pa.ListArray:
    """Split ``items`` into consecutive lists whose lengths match those in ``groups``."""
    return pa.ListArray.from_arrays(
        pa.array(accumulate(map(len, groups), initial=0), pa.int32()), items
    )


def parse_documents(
    documents: ColumnOrName, parse_batch: Callable[[list], Mapping[str, pa.Array]]
) -> Column:
    """Apply ``parse_batch`` to lists of document strings in an Arrow UDF and return its columns as a struct."""

    @F.arrow_udf(from_arrow_type(struct_array(parse_batch([])).type))
    def read_documents(texts: pa.Array) -> pa.Array:
        offsets = range(0, max(len(texts), 1), DOCUMENT_BATCH_SIZE)
        return pa.concat_arrays(
            [
                struct_array(
                    parse_batch(to_string_list(texts.slice(i, DOCUMENT_BATCH_SIZE)))
                )
                for i in offsets
            ]
        )

    return read_documents(as_column(documents))
