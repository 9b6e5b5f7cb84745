"""Naive reference implementations of JSON and XML extraction, used to verify job output."""

import json
import re
from decimal import ROUND_HALF_UP, Decimal
from xml.dom import minidom
from xml.parsers.expat import ExpatError

MISSING = object()


class JsonNumber(str):
    """A JSON number that preserves its source text."""


def load_json(text):
    def keep_first_per_key(pairs):
        members = {}
        for key, value in pairs:
            members.setdefault(key, value)
        return members

    try:
        return json.loads(
            text,
            object_pairs_hook=keep_first_per_key,
            parse_int=JsonNumber,
            parse_float=JsonNumber,
            parse_constant=int,
        )
    except (TypeError, ValueError):
        return MISSING


def at(value, *keys):
    for key in keys:
        value = value.get(key, MISSING) if isinstance(value, dict) else MISSING
    return value


def scalar(value, *keys):
    value = at(value, *keys)
    if isinstance(value, bool):
        return str(value).lower()
    return str(value) if isinstance(value, str) else None


def get_json_container(value, *keys):
    value = at(value, *keys)
    return value if isinstance(value, (dict, list)) else None


def compact(value):
    """Serialize a parsed value as compact JSON."""
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{compact(key)}:{compact(member)}" for key, member in value.items()
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(compact, value)) + "]"
    return (
        str(value)
        if isinstance(value, JsonNumber)
        else json.dumps(value, ensure_ascii=False)
    )


def get_json_fragment(value, *keys):
    container = get_json_container(value, *keys)
    return None if container is None else compact(container)


def json_paths(value, path="$"):
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        JsonNumber: "number",
        bool: "boolean",
        type(None): "null",
    }
    yield path, type_names[type(value)]
    if isinstance(value, dict):
        for key, member in value.items():
            yield from json_paths(member, f"{path}.{key}")
    if isinstance(value, list):
        for element in value:
            yield from json_paths(element, f"{path}[]")


def price(text):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text):
        return None
    in_range = abs(Decimal(text)) < Decimal("99999999.995")
    return (
        Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP) + 0 if in_range else None
    )


def load_xml(text):
    """Parse XML into a DOM, or return None if the document is malformed or has a DOCTYPE."""
    try:
        document = minidom.parseString(text)
    except (TypeError, ExpatError):
        return None
    return None if document.doctype else document


def child_elements(node):
    return [child for child in node.childNodes if child.nodeType == child.ELEMENT_NODE]


def matches(document, path):
    nodes = [document] if document else []
    for name in path.strip("/").split("/"):
        children = [child for node in nodes for child in child_elements(node)]
        nodes = [
            child
            for child in children
            if name == "*" or (child.tagName == name and not child.namespaceURI)
        ]
    return nodes


def all_text(node):
    if node.nodeType in (node.TEXT_NODE, node.CDATA_SECTION_NODE):
        return node.data
    return "".join(map(all_text, node.childNodes))


def value(document, path, max_length=None):
    nodes = matches(document, path)
    return all_text(nodes[0])[:max_length] if nodes else None


def xml_price(document):
    return price((value(document, "/product/price") or "").strip(" \t\r\n"))


def xml_paths(node, path=""):
    for child in child_elements(node):
        child_path = f"{path}/{child.localName}"
        yield child_path
        for attribute in child.attributes.values():
            if attribute.name.partition(":")[0] != "xmlns":
                yield f"{child_path}/@{attribute.localName}"
        yield from xml_paths(child, child_path)
