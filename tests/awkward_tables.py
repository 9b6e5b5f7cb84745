"""Small input tables covering edge cases. All names, addresses and malformed documents are synthetic."""

from datetime import datetime
from decimal import Decimal
from itertools import cycle

INT_MAX, INT_MIN = 2**31 - 1, -(2**31)
BYTE_ORDER_MARK = chr(0xFEFF)
NOT_A_CHARACTER = chr(0xFFFF)
DECOMPOSED_E = "e\N{COMBINING ACUTE ACCENT}"
# This local time does not exist in New York because of the daylight saving transition.
DST_GAP_TIME = datetime(2024, 3, 10, 2, 30, 0, 999_999)
NOON = datetime(2025, 6, 1, 12)

TEXTS = [
    "",
    " ",
    "  padded ",
    "\t\tindented\n\tline\r\nthird\rfourth\n\rsixth\n",
    "\r\n",
    "a & b < c > d \"e\" 'f' ]]>",
    "\\N",
    "\\\\N",
    "\\N\n",
    "NULL",
    '"',
    '""',
    "back\\slash, comma\\",
    "#hash",
    "\x00\x01\x1f\x7f\x85",
    BYTE_ORDER_MARK + "marked" + NOT_A_CHARACTER,
    "Zoë 你好 مرحبا 🌵",
    DECOMPOSED_E + "\N{LINE SEPARATOR}",
    "🌵" * 50,
    "🌵" * 51,
    "x" * 50 + " ",
]

_SALARIES = [
    "70000.00",
    "69999.99",
    "100000.00",
    "100000.00",
    "0.00",
    "-1250.00",
    "9999999999.99",
    "-0.01",
    "0.05",
]
_DEPARTMENTS = [
    *["Engineering"] * 2,
    "engineering",
    "Engineering ",
    "",
    "Café",
    "Caf" + DECOMPOSED_E,
    'R&"D"\n',
]

EMPLOYEES = [
    (
        employee_id,
        name,
        f" User{employee_id % 4}@Example.Test",
        department,
        Decimal(salary),
    )
    for employee_id, name, department, salary in zip(
        [-5, 0, *range(1, 40), 2**40],
        cycle(TEXTS),
        cycle(_DEPARTMENTS),
        cycle(_SALARIES),
    )
] + [(50, "n" * 101, "solo@example.test", "Solo", Decimal("1.00"))]

_SALARY_TEXTS = [" 12.345 ", "+1", "-0.005", "9999999999.994"]
_SALARY_TEXTS += ["9999999999.995", "1e3", ".5", "5.", "1\n", "\t1", "", None]

EMPLOYEE_FEED = [
    *(
        (i, 1, NOON, 100 + i, "Typed", "t@example.test", "Sales", text)
        for i, text in enumerate(_SALARY_TEXTS)
    ),
    (20, 2, NOON, 200, "", "", "", "0" * 60 + "7"),
    (20, 2, NOON, 200, "", "", "", "0" * 60 + "7"),
    (21, 2, None, 1, "🌵" * 100, "e" * 255, "d" * 50, "1"),
    (22, 3, NOON, 201, "First", "f@example.test", "Sales", "1"),
    (23, 3, NOON, 201, "Tied", "f@example.test", "Sales", "2"),
    (24, 4, DST_GAP_TIME, 201, "Late", "f@example.test", "Sales", "3"),
    (25, 5, None, 201, "Undated", "f@example.test", "Sales", "4"),
    (26, 6, datetime(2026, 1, 1), 201, "n" * 101, "f@example.test", "Sales", "5"),
    (27, 6, NOON, None, "Nobody", "e" * 256, "d" * 50 + " ", "6"),
    (28, 6, NOON, None, None, None, None, "7"),
    (29, 6, NOON, 2, "Changed", "c@example.test", "Sales", "8"),
]

_NUMBERS = [
    (None, None, None, None),
    (INT_MAX, "99999999.99", -1, "99999999999999.9999"),
    (INT_MAX, "-99999999.99", INT_MAX, "-99999999999999.9999"),
    (INT_MIN, "0.01", -1, "-0.0049"),
    (INT_MIN, "-0.50", INT_MIN, "-0.0050"),
    (5001, "999.99", 0, "1234.5650"),
    (5001, None, 20_000, "99999999.9949"),
    (32_768, "1000.00", -51, "99999999.9950"),
    (-32_768, "0.01", 20_000, "2147483647.9999"),
    (-7, "0.00", 2, "-2147483649.0000"),
    (100_000_000, "999.99", 50, "0.0001"),
]
_TIMES = [
    None,
    NOON,
    DST_GAP_TIME,
    datetime(1969, 12, 31, 23, 59, 59, 500),
    datetime(2020, 2, 29, 0, 0, 0, 120_000),
]

WIDE_RECORDS = [
    (
        row_id,
        count,
        code,
        price and Decimal(price),
        time,
        flag,
        text,
        text,
        quantity,
        amount and Decimal(amount),
        text,
    )
    for row_id, (count, price, quantity, amount), code, time, flag, text in zip(
        [-1, *range(0, 200, 2), 2**50],
        cycle(_NUMBERS),
        cycle(["hot", "hot", "hot", "Hot", "", None, "hot and long "]),
        cycle(_TIMES),
        cycle([True, False, None]),
        cycle([*TEXTS, None, "plain"]),
    )
]

TIMED_ROWS = [
    (row_id, name, time)
    for row_id, name, time in zip(
        [
            -(2**50),
            -65_537,
            -65_536,
            -1,
            0,
            1,
            7,
            14,
            65_535,
            65_536,
            65_538,
            2**32,
            2**48 - 1,
            2**48,
            2**61,
        ],
        cycle(TEXTS),
        cycle([NOON, DST_GAP_TIME.replace(microsecond=0), datetime(2025, 1, 3)]),
    )
]

TEXT_ENTRIES = [
    *(
        (i % 5 or None, label, text)
        for i, (label, text) in enumerate(zip(reversed(TEXTS), TEXTS))
    ),
    *[(7, "again", "the same")] * 4,
    (None, None, None),
    (None, None, None),
    (8, "no text", None),
    (9, None, "no label"),
    (10, "long", "long line\r\n" * 7_000),
]

_ESCAPE = "\\u"
JSON_DOCUMENTS = [
    '{"brand": "Acme", "specs": {"ram": "8 GB", "storage": 512, "processor": true}, "price": 7.50, "inStock": true}',
    '{"brand":"Acme","brand":"Other","specs":{"ram":null,"ram":"4","x":1.0,"x":2},"price":"1.005","inStock":"true"}',
    '{"brand": null, "inStock": [true], "specs": [1, {"a": 1E+2, "a": 2}, [], {}], "price": 1e2}',
    '{"Brand": "Case", "specs": "{\\"ram\\": 1}", "price": " 5", "inStock": "True"}',
    '{"brand": "", "specs": {"ram": "", "a b": 1, "9a": 2, "a.b-c": "<&>\\r\\n", "é": 3, "ok\\n": 4}, "price": -0.005}',
    f'{{"br{_ESCAPE}0061nd": "{_ESCAPE}d83c{_ESCAPE}df35{_ESCAPE}0001", "specs": {{"r{_ESCAPE}0061m": -0}}}}',
    '{"brand": {"name": "x"}, "specs": {"box": {"w": 1.10}, "ports": ["a", null]}, "price": 99999999.995}',
    ' \n{"brand": 12345678901234567890123, "specs": {}, "price": "+99999999.994", "inStock": 1}\t',
    '{"specs": {"deep": ' + "[" * 40 + "]" * 40 + "}}",
    "{}",
    "[]",
    '"text"',
    "12",
    "null",
    None,
    "",
    '{"brand": "Cut',
    "{'brand': 'Single'}",
    '{"brand": "Trailing"} x',
    '{"brand": "Comma",}',
    '{"brand": "Raw\ttab"}',
    '{"brand": "Constant", "price": NaN}',
    '{"brand": "Zero", "price": 01}',
    BYTE_ORDER_MARK + '{"brand": "Marked"}',
]

XML_DOCUMENTS = [
    '<product rev="3"><brand>Acme</brand><specs><ram>8 GB</ram><ports>a</ports><ports/></specs>'
    "<price> 7.50\n</price><inStock>true</inStock></product>",
    "<product><brand/><brand>Second</brand><specs/><specs><ram/><storage>1<b>2</b>3</storage></specs>"
    "<price>1.005</price><price>2</price></product>",
    '<?xml version="1.0" encoding="UTF-16"?><!-- <!DOCTYPE x> --><product><brand> A&amp;B&#x1F335;\r\n</brand><specs>'
    "<!-- <ram>1</ram> --><note><![CDATA[<ram>2</ram><!DOCTYPE x>]]> and<!-- no --> more<?pi x?></note></specs>"
    "</product>",
    '<product xmlns:v="urn:v" v:rev="1"><v:brand>Prefixed</v:brand><specs><v:ram unit="GB" v:unit="x">4</v:ram>'
    "<box><ram>deeper</ram></box></specs><price>1e2</price></product>",
    '<product xmlns="urn:default"><brand>Hidden</brand><specs><ram>1</ram></specs></product>',
    f"<product><brand>{'🌵' * 101}</brand><specs><{'n' * 60}>{'v' * 120}</{'n' * 60}><ram>{'r' * 51}</ram></specs>"
    f"<price>99999999.995</price><inStock>{'y' * 11}</inStock></product>",
    "<Product><brand>Case</brand></Product>",
    BYTE_ORDER_MARK + "<item><product><brand>Inner</brand></product></item>",
    "<product>" + "<a>" * 40 + "</a>" * 40 + "</product>",
    None,
    "",
    "plain text",
    "<a/><b/>",
    "<product><brand>Open</product>",
    "<product><brand>A & B</brand></product>",
    "<product>&nbsp;</product>",
    "<product>&#1;</product>",
    "<v:product/>",
    '<product a="1" a="2"/>',
    ' <?xml version="1.0"?><product/>',
    "<!DOCTYPE product><product><specs><ram>1</ram></specs></product>",
    '<?xml version="1.0"?>\n<!-- c --><!DOCTYPE product [<!ENTITY e SYSTEM "file:///nowhere">]><product>&e;</product>',
]


def _make_product_rows(documents: list) -> list[tuple]:
    rows = [
        (product_id, f"Product {product_id}", document)
        for product_id, document in enumerate(documents)
    ]
    return [
        *rows,
        rows[0],
        rows[0],
        (0, "Cheaper", documents[1]),
        (None, None, documents[0]),
        (None, None, None),
    ]


def _make_export_json(users: str, timestamp: str = '"2025-01-01T00:00:00Z"') -> str:
    return f'{{"users": {users}, "metadata": {{"timestamp": {timestamp}, "version": 1.0}}}}'


_EXPORTS = [
    _make_export_json(
        '[{"id": 7, "name": "Ann", "email": "user1@example.test ", "active": true,'
        ' "roles": ["a", "a", 5, null, ["b"]]},'
        ' 3, null, "{\\"id\\": 1}", [{"id": 2}], {"id": "7", "name": null, "active": "true", "roles": ["A", ""]}]'
    ),
    _make_export_json(
        '[{"id": 7, "name": "Tied", "email": "USER1@example.test", "active": true, "roles": ["a"]}]'
    ),
    _make_export_json(
        '[{"id": 7, "name": "Undated", "active": 1, "roles": "[\\"a\\"]"}, {"id": 7.0}]',
        '"soon"',
    ),
    _make_export_json(
        '[{"id": 8, "id": 9, "active": "True", "roles": {"a": 1}}, {"id": null}]',
        '"2024-03-10T02:30:00.5"',
    ),
    _make_export_json(
        '[{"id": 8, "name": "N", "email": 5, "active": false, "roles": ["b"]}]',
        '"2024-03-10T02:30:00.4999999Z"',
    ),
    _make_export_json(
        '[{"email": "user2@example.test", "active": true, "roles": ["a", true]}]',
        '"2025-12-31T23:59:59.9Z"',
    ),
    _make_export_json("[]", '"2025-02-29T00:00:00"'),
    _make_export_json('{"id": 1}', '"2025-01-01T24:00:00"'),
    _make_export_json('"none"', '"2025-01-01T00:00:60"'),
    _make_export_json("null", '"2025-01-01T00:00:00.12345678"'),
    _make_export_json("[]", '"2025-01-01 00:00:00"'),
    _make_export_json("[]", '"2025-01-01T00:00:00\\n"'),
    _make_export_json("[]", '"0000-01-01T00:00:00"'),
    _make_export_json("[]", '"9999-12-31T23:59:59.5"'),
    _make_export_json("[]", "20250101"),
    '{"users": [{"id": 1}',
    "[]",
    None,
]

CATALOG_SCHEMAS = [(1, "Core"), (2, "odd]name."), (3, "core")]

_OBJECTS = [
    (0, "Zero", "U", 1, 0),
    (1, "Orders", "U", 1, 0),
    (2, "ORDERS", "U", 3, 1),
    (3, "Gone", "U", 2, 2),
    (4, "A view", "V", 1, 3),
    (5, "Unlisted", "U", 99, 404),
    (6, "Untyped", None, 1, 5),
    (7, "Own parent", "u", 1, 7),
    (8, "Ring", "PK", 2, 9),
    (9, "Ring", "F ", 2, 10),
    (10, "Ring", "D", 2, 8),
    (11, "Below ring", "TR", 2, 10),
    (12, "Same", "U", 1, 0),
    *((object_id, "Link", "IT", 1, object_id - 1) for object_id in range(13, 60)),
]

_INT = ("int", 0, 10, 0, True, None)
_TEXT = ("nvarchar", 50, 0, 0, True, "general_ci_as")

CATALOG_COLUMNS = [
    (1, 1, "Id", *_INT),
    (1, 2, "ID", *_TEXT),
    (1, 3, "Note", "nvarchar", -1, 0, 0, True, "general_ci_as"),
    (1, 5, "Price", "decimal", 0, 10, 2, True, None),
    (1, 6, "Old", *_INT),
    (1, 7, "Code", *_TEXT),
    (2, 1, "id", *_TEXT),
    (2, 2, "Extra", *_INT),
    (3, 1, "Id", *_INT),
    (4, 1, "Id", *_INT),
    (5, 1, "Id", *_INT),
    (12, 1, "Id", *_INT),
    (404, 1, "Id", *_INT),
]

SOURCE_COLUMNS = [
    (1, "CORE", "orders", 1, "id", "int", 0, 10, 0, False, None),
    (1, "CORE", "orders", 2, "extra", *_INT),
    (1, "CORE", "orders", 3, "note", "nvarchar", 4000, 0, 0, True, "general_cs_as"),
    (1, "CORE", "orders", 4, "price", "decimal", 0, 10, 4, True, None),
    (1, "CORE", "orders", 6, "new", *_INT),
    (1, "CORE", "orders", 7, "code", "nvarchar", -1, 0, 0, True, None),
    (2, "core", "Orders", 1, "Extra", *_TEXT),
    (3, "core", "same", 1, "id", *_INT),
    (4, "core", "a view", 1, "Id", *_INT),
]

CATALOG_KEYS = [
    (1, 1, 1, 1, 1),
    (1, 2, 2, 5, 5),
    (1, 7, 1, None, None),
    (2, 2, None, None, -1),
    (12, 1, 1, 0, 1),
    (404, 1, 1, 1, 1),
]
SOURCE_KEYS = [
    (1, 1, 1, 2**40, 1),
    (1, 7, 2, None, None),
    (1, 6, None, 1, None),
    (2, 1, 3, 1, 1),
    (3, 1, 9, 0, 1),
    (4, 1, 1, None, None),
]

TARGET_ROWS = [
    (1, 1, ["1", None, "", "2.50", None, "a"]),
    (2, 1, ["2", None, None, "-999999.99", None, "a"]),
    *((3 + i, object_id, ["1"]) for i, object_id in enumerate((3, 4, 5, 12, 404))),
]

_PROPS = [
    '{"k": 51}',
    '{"k": "2147483647"}',
    '{"k": 2147483647}',
    '{"k": 2147483648}',
    '{"k": "0060"}',
    '{"k": 50}',
    '{"k": 60.0}',
    '{"k": "+60"}',
    '{"k": "60\\n"}',
    '{"k": 1, "k": 99}',
    '{"k": 99, "k": 1}',
    '{"K": 99}',
    '{"x": {"k": 99}, "k": 77}',
    '{"k": 99} x',
    "{'k': 99}",
    '[{"k": 99}]',
    None,
]

TABLES = {
    "employees": EMPLOYEES,
    "employee_feed": EMPLOYEE_FEED,
    "wide_records": WIDE_RECORDS,
    "timed_rows": TIMED_ROWS,
    "text_entries": TEXT_ENTRIES,
    "products_json": _make_product_rows(JSON_DOCUMENTS),
    "products_xml": [
        *_make_product_rows(XML_DOCUMENTS),
        (99, "Only here", XML_DOCUMENTS[0]),
    ],
    "user_documents": [*enumerate(_EXPORTS), (0, _EXPORTS[0]), (0, _EXPORTS[0])],
    "catalog_schemas": CATALOG_SCHEMAS,
    "catalog_objects": [
        (object_id, name, object_type, object_type, *owner_ids, DST_GAP_TIME, NOON)
        for object_id, name, object_type, *owner_ids in _OBJECTS
    ],
    "catalog_columns": CATALOG_COLUMNS,
    "source_columns": SOURCE_COLUMNS,
    "catalog_keys": CATALOG_KEYS,
    "source_keys": SOURCE_KEYS,
    "target_rows": TARGET_ROWS,
    "events": [
        (event_id, NOON, 1, event_type, value, props)
        for event_id, props, event_type, value in zip(
            range(100),
            cycle(_PROPS),
            cycle(["view", "View", None]),
            cycle([1.5, None, float("nan"), -2.0, 0.25]),
        )
    ],
}
