"""Extract values from XML strings by path.

Documents must be well-formed XML 1.0 without a DOCTYPE, which prevents external fetches and entity expansion. For
any other input, every path is treated as missing. Spark's ``xpath`` functions fail the whole job on one malformed
document and can't list element names, and ``from_xml`` loses order and repeated tags, so this module runs Python's
parser on Arrow batches.

A path is a sequence of element names or ``*``, such as ``/product/specs/*``, and may end in ``@attribute``. Inside
``nodes``, paths are relative to the matched element (``.``). Names are case-sensitive and have no namespace.
"""

import re
import secrets
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from xml.etree import ElementTree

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
from tabledoc.functions.text import WHITE_SPACE

ERROR_FIELD = "xml_error"
PATH_COUNTS_SCHEMA = "xml_path string, per_row bigint, row_count bigint"

# Only whitespace, comments and processing instructions can precede a DOCTYPE.
_DOCTYPE = re.compile(r"\ufeff?(?>\s+|<!--.*?-->|<\?.*?\?>)*+<!DOCTYPE", re.DOTALL)
_UNKNOWN_VERSION = re.compile(
    r"""\ufeff?<\?xml\s+version\s*=\s*["'](?!1\.[0-9]+["'])"""
)
_OTHER_MARKUP = re.compile(r"<[!?]")
_NAME_PATTERN = r"[^\W\d][\w.-]*"
_PATH_PATTERN = rf"\.|/?(?:(?:{_NAME_PATTERN}|\*)/)*(?:@?{_NAME_PATTERN}|\*)"

# (matches, error): a single wrapper around the document root on success, or no matches and the error message.
_Parsed = tuple[Sequence[ElementTree.Element], str | None]


def read_xml(documents: ColumnOrName, shape: Shape) -> Column:
    """Parse an XML column into a struct with one field per ``shape`` entry, plus any parse error in ``xml_error``."""

    def parse_batch(texts: list) -> dict[str, pa.Array]:
        parsed = list(_parse_all(texts))
        columns = build_columns(
            [matches for matches, _ in parsed], shape, _resolve_steps
        )
        return {
            **columns,
            ERROR_FIELD: pa.array([error for _, error in parsed], pa.string()),
        }

    return parse_documents(documents, parse_batch)


def value(path: str) -> Field:
    """Extract the full text content of the first match, decoded and untrimmed; null if there is no match."""
    return Field(
        _steps(path),
        lambda found: pa.array(
            [_text_content(m[0]) if m else None for m in found], pa.string()
        ),
    )


def local_name(path: str) -> Field:
    """Extract the name of the first match without its namespace prefix; null if there is no match."""
    return Field(
        _steps(path),
        lambda found: pa.array(
            [_strip_namespace(m[0].tag) if m else None for m in found], pa.string()
        ),
    )


def count(path: str) -> Field:
    """Count the nodes matching the path."""
    return Field(_steps(path), lambda found: pa.array(map(len, found), pa.int32()))


def exists(path: str) -> Field:
    """Check whether the path matches any node, even an empty one."""
    return Field(_steps(path), lambda found: pa.array(map(bool, found), pa.bool_()))


def nodes(path: str, shape: Shape) -> Field:
    """Extract one struct per match in document order, with ``shape`` paths relative to the matched node."""

    def build(found: list) -> pa.Array:
        context_nodes = [(node,) for matches in found for node in matches]
        return list_array(
            found, struct_array(build_columns(context_nodes, shape, _resolve_steps))
        )

    return Field(_steps(path), build)


def count_paths(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each batch's documents by element or attribute path and its frequency (``per_row``), for ``mapInArrow``."""
    for batch in batches:
        document_counts = Counter()
        for matches, _ in _parse_all(to_string_list(batch.column(0))):
            for wrapper in matches:
                document_counts.update(Counter(_collect_paths(wrapper)).items())
        yield pa.record_batch(
            {
                "xml_path": pa.array(
                    [path for path, _ in document_counts], pa.string()
                ),
                "per_row": pa.array(
                    [occurrences for _, occurrences in document_counts], pa.int64()
                ),
                "row_count": pa.array(document_counts.values(), pa.int64()),
            }
        )


def _steps(path: str) -> tuple[str, ...]:
    if not re.fullmatch(_PATH_PATTERN, path):
        raise ValueError(f"not an XML path: {path!r}")
    return () if path == "." else tuple(path.lstrip("/").split("/"))


class _SharedParser:
    """A parser reused across documents, since creating one costs as much as parsing a small document.

    Each document is wrapped in a randomly named tag, so its content can neither close the wrapper nor leave it open.
    """

    def __init__(self) -> None:
        builder = ElementTree.TreeBuilder()
        self._tag = f"_{secrets.token_urlsafe(9)}"
        self._tree = builder.start("", {})
        self._parser = ElementTree.XMLParser(target=builder)
        self._parser.feed("<documents>")

    def parse(self, text: str) -> ElementTree.Element:
        """Return a wrapper element around the document root. The parser can't be reused after a ``ParseError``."""
        self._parser.feed(f"<{self._tag}>{text.strip(WHITE_SPACE)}</{self._tag}>")
        documents = self._tree[0]
        wrapper = documents[0]
        del documents[0]
        if len(wrapper) != 1 or wrapper.text or wrapper[0].tail:
            raise ElementTree.ParseError("not a single element")
        return wrapper


def _parse_all(texts: Iterable[str | None]) -> Iterator[_Parsed]:
    """Parse each document like ``_parse``, with a fast path for well-formed XML with only elements and text."""
    shared_parser = _SharedParser()
    for text in texts:
        if not text or _OTHER_MARKUP.search(text):
            yield _parse(text)
            continue
        try:
            yield (shared_parser.parse(text),), None
        except ElementTree.ParseError:
            shared_parser = _SharedParser()
            yield _parse(text)


def _parse(text: str | None) -> _Parsed:
    if text is None:
        return (), None
    if "<!DOCTYPE" in text and _DOCTYPE.match(text):
        return (), "a DOCTYPE is not allowed"
    if "<?xml" in text and _UNKNOWN_VERSION.match(text):
        return (), "unknown XML version"
    wrapper = ElementTree.Element("")
    try:
        wrapper.append(ElementTree.fromstring(text))
    except ElementTree.ParseError as error:
        return (), str(error)
    return (wrapper,), None


def _resolve_steps(found: list, steps: Sequence[str]) -> list[list]:
    return [_find_step_matches(found, step) for step in steps]


def _find_step_matches(found: list, step: str) -> list:
    if step == "*":
        return [[child for node in matches for child in node] for matches in found]
    if step.startswith("@"):
        name = step[1:]
        return [
            [_attribute_node(node, name) for node in matches if name in node.attrib]
            for matches in found
        ]
    return [
        [child for node in matches for child in node.findall(step)] for matches in found
    ]


def _attribute_node(element: ElementTree.Element, name: str) -> ElementTree.Element:
    node = ElementTree.Element(name)
    node.text = element.get(name)
    return node


def _text_content(element: ElementTree.Element) -> str:
    return "".join(element.itertext()) if len(element) else element.text or ""


def _strip_namespace(name: str) -> str:
    return name.rpartition("}")[2]


def _collect_paths(wrapper: ElementTree.Element) -> list[str]:
    visited, attribute_paths = [("", wrapper)], []
    for path, element in visited:
        if len(element):
            visited += [
                (f"{path}/{_strip_namespace(child.tag)}", child) for child in element
            ]
        for name in element.keys():
            attribute_paths.append(f"{path}/@{_strip_namespace(name)}")
    return [path for path, _ in visited[1:]] + attribute_paths
