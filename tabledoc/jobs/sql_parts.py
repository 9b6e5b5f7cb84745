"""DuckDB SQL fragments shared by the jobs' ``_SQL`` statements."""


def exact_mean(total: str, count: str) -> str:
    """Compute ``total / count`` with integer arithmetic, rounding half away from zero to six decimal places."""
    scaled_total = f"CAST(CAST({total} AS DECIMAL(30,4)) * 10000 AS HUGEINT) * 100"
    rounded = f"sign({total}) * ((2 * abs({scaled_total}) + {count}) // (2 * nullif({count}, 0)))"
    return f"CAST(CAST({rounded} AS DECIMAL(30,0)) * 0.000001 AS DECIMAL(38,6))"


def decimal_average(expr: str) -> str:
    return exact_mean(f"sum({expr})", f"count({expr})")


def integer_average(expr: str) -> str:
    return f"CAST(sum({expr}) // nullif(count({expr}), 0) AS INT)"


def parse_amount(text: str, precision: int) -> str:
    """Parse a plain decimal string, rounding to two decimal places; null on invalid input or overflow."""
    valid_text = f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+(\\.[0-9]+)?') THEN {text} END"
    return (
        f"TRY_CAST(TRY_CAST({valid_text} AS DECIMAL(38,2)) AS DECIMAL({precision},2))"
    )


def grouped_amount(amount: str) -> str:
    """Format an amount with two decimal places and comma thousands separators."""
    rounded = f"abs(CAST({amount} AS DECIMAL(30,2)))"
    sign = f"CASE WHEN CAST({amount} AS DECIMAL(30,2)) < 0 THEN '-' ELSE '' END"
    return f"({sign} || format('{{:,}}', CAST(trunc({rounded}) AS BIGINT)) || right(CAST({rounded} AS VARCHAR), 3))"


def tallies(table: str, row_id: str, conditions: dict[tuple[str, str], str]) -> str:
    """Report the violation count and first violating row ID per (rule, column), and whether any rule failed."""
    union_query = " UNION ALL ".join(
        f"SELECT '{rule}' AS rule_name, '{column}' AS column_name, count(*) AS violations, min({row_id}) AS first_row"
        f" FROM {table} WHERE {condition}"
        for (rule, column), condition in conditions.items()
    )
    return f"(SELECT *, max(violations) OVER () > 0 AS any_broken FROM ({union_query}))"


def collation_key(text: str, strength: int) -> str:
    """Build a hex Unicode collation key. Strength 2 is accent-sensitive; strength 3 is also case-sensitive."""
    return f"regexp_extract(icu_sort_key({text}, 'en') || '01', '^((..)*?01){{{strength}}}')"


def escape_xml_content(text: str) -> str:
    """Escape text for use as XML element content."""
    sanitized = f"regexp_replace({text}, '[\\x00-\\x08\\x0B\\x0C\\x0E-\\x1F\\x{{FFFE}}\\x{{FFFF}}]', chr(65533), 'g')"
    return f"{sanitized}.replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;').replace(chr(13), '&#x0D;')"


def escape_xml_attribute(text: str) -> str:
    """Escape text for use as a double-quoted XML attribute value."""
    return f"""{escape_xml_content(text)}.replace('"', '&quot;').replace(chr(9), '&#x09;').replace(chr(10), '&#x0A;')"""


def json_document(text: str) -> str:
    """Parse text into a document for ``json_at``; null unless it is strictly valid JSON.

    DuckDB normalizes numeric literals, so each number N is first encoded as the string ``N:``, and each string S as ``:S``.
    """
    string_pattern = r'"((?:[^"\\]|\\.)*)"'
    is_nonstandard = f"""regexp_matches(regexp_replace({text}, '{string_pattern}', '""', 'g'), ',\\s*[\\]}}]|(?i)nan|inf')"""
    encoded = f"""regexp_replace({text}, '{string_pattern}|(-?[0-9][0-9.eE+-]*)', '"\\2:\\1"', 'g')"""
    return f"CAST(CASE WHEN json_valid({text}) AND NOT {is_nonstandard} THEN {encoded} END AS JSON)"


def json_at(document: str, *keys: str) -> str:
    """Extract the value at a key path in a ``json_document``."""
    path = "".join(f'.":{key}"' for key in keys)
    return f"json_extract({document}, '${path}')"


def json_scalar(document: str, *keys: str) -> str:
    """Extract a JSON scalar as text, preserving the original form of numbers and booleans."""
    value = json_at(document, *keys)
    return f"CASE WHEN json_type({value}) IN ('VARCHAR', 'BOOLEAN') THEN regexp_replace({value} ->> '$', ':', '') END"


def json_string(document: str, *keys: str) -> str:
    """Extract a JSON string; null for any other type, including numbers and booleans."""
    text = f"({json_at(document, *keys)} ->> '$')"
    return f"CASE WHEN starts_with({text}, ':') THEN substr({text}, 2) END"


def json_array(document: str, *keys: str) -> str:
    """Extract a JSON array's elements as a list; empty for non-array values."""
    return f"json_extract({json_at(document, *keys)}, '$[*]')"


def iso_second(text: str) -> str:
    """Parse an ISO 8601 timestamp, truncating fractional seconds; null if invalid."""
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,7})?Z?"
    is_valid_format = (
        f"regexp_full_match({text}, '{pattern}') AND NOT starts_with({text}, '0000')"
    )
    return (
        f"TRY_CAST(CASE WHEN {is_valid_format} THEN left({text}, 19) END AS TIMESTAMP)"
    )
