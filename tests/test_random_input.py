"""Fuzz tests for jobs and functions. All input text, valid or malformed, is synthetic."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from tabledoc.functions import json_fields
from tabledoc.functions.numeric import parse_decimal
from tabledoc.operators.documents import shred_json
from tabledoc.sources.inputs import SCHEMAS, literal_rows
from tests import brute_force as slow
from tests.helpers import tuples, write_table
from tests.test_jobs_match_sql import assert_matches

CHARACTERS = [
    *"aAeE é ß&<>]\"'\\\t\r\n,-_1",
    *map(chr, (0, 1, 0x7F, 0x85, 0xA0, 0x301, 0x2028, 0xFFFE, 0x1F335)),
]

JOBS = [
    "above_department_average",
    "agg_avg_int",
    "collate_column",
    "data_loss_check",
    "fn_arithmetic_divide",
    "fn_cast_numeric",
    "fn_concat",
    "fn_convert_datetime",
    "fn_dateadd",
    "fn_format_number",
    "join_lateral_lines",
    "order_by_export",
    "project_null_blank_unicode",
    "sort_case_insensitive",
    "stream_daily_stats",
    "xml_publish_auto",
    "xml_publish_nested",
    "xml_publish_path",
    "xml_publish_raw",
    "xml_publish_root",
]


def text(rng: random.Random) -> str:
    repeats = 3_000 if rng.random() < 0.005 else 1
    return "".join(
        character * repeats for character in rng.choices(CHARACTERS, k=rng.randrange(5))
    )


def random_integer(rng: random.Random, max_digits: int) -> int:
    """Return a signed integer with up to `max_digits` digits, biased toward rounding edge cases."""
    return rng.choice([-1, 1]) * int(
        "0" + "".join(rng.choices("0045599123678", k=rng.randrange(max_digits + 1)))
    )


def random_json(rng: random.Random, depth: int = 3) -> str:
    if not depth or rng.random() < 0.25:
        return rng.choice(
            [
                "1",
                "-0",
                "2.50",
                "1e-2",
                "true",
                "false",
                "null",
                '""',
                '"{}"',
                '"é\\n\\"\\/"',
            ]
        )
    values = [random_json(rng, depth - 1) for _ in range(rng.randrange(4))]
    if rng.random() < 0.3:
        return "[" + " ,".join(values) + "]"
    return (
        "{" + ",\n".join(f'"{rng.choice("aabA")}": {value}' for value in values) + "}"
    )


def mutate_text(rng: random.Random, original: str) -> str:
    position = rng.randrange(len(original) + 1)
    return (
        original[:position]
        + rng.choice(["", *'{}[],:"\\.0\t\f'])
        + original[position + rng.randrange(2) :]
    )


@pytest.fixture(scope="module")
def random_dir(spark, tmp_path_factory) -> str:
    rng = random.Random(5)
    directory = tmp_path_factory.mktemp("random")

    def make_employee(employee_id: int) -> tuple:
        return (
            employee_id,
            text(rng),
            text(rng),
            text(rng)[:2],
            Decimal(random_integer(rng, 12)).scaleb(-2),
        )

    def make_wide_record(row_id: int) -> tuple:
        timestamp = datetime(1800, 1, 1) + timedelta(
            microseconds=random_integer(rng, 16)
        )
        price = Decimal(random_integer(rng, 10)).scaleb(-2)
        amount = Decimal(random_integer(rng, 18)).scaleb(-4)
        return (
            row_id,
            random_integer(rng, 9),
            text(rng),
            price,
            timestamp,
            True,
            "",
            "",
            random_integer(rng, 9),
            amount,
            text(rng),
        )

    tables = {
        "employees": [make_employee(n) for n in range(5_000)],
        "wide_records": [make_wide_record(n) for n in range(5_000)],
        "text_entries": [(n, "", text(rng) + text(rng)) for n in range(2_000)],
    }
    for name in SCHEMAS:
        write_table(directory, name, tables.get(name, []))
    return str(directory)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(spark, random_dir, name):
    assert_matches(spark, name, random_dir)


def test_shred_json_matches_reference_implementation(spark):
    rng = random.Random(6)
    documents = [random_json(rng) for _ in range(3_000)]
    documents += [mutate_text(rng, document) for document in documents]
    fields = {
        "whole": json_fields.fragment("$"),
        "a": json_fields.scalar("$.a"),
        "ab": json_fields.scalar("$.a.b"),
    }
    shredded_df = shred_json(
        literal_rows(spark, zip(documents), "doc string"), "doc", fields
    ).drop("doc")
    values = map(slow.load_json, documents)
    assert tuples(shredded_df) == [
        (slow.get_json_fragment(v), slow.scalar(v, "a"), slow.scalar(v, "a", "b"))
        for v in values
    ]


def test_parse_decimal_matches_python_decimal_rounding(spark):
    rng = random.Random(7)
    texts = [
        f"{random_integer(rng, rng.choice([9, 45]))}.{abs(random_integer(rng, 45))}"
        for _ in range(3_000)
    ]
    texts += [mutate_text(rng, number) for number in texts]
    parsed_df = literal_rows(spark, zip(texts), "text string").select(
        parse_decimal("text", 10, 2)
    )
    assert tuples(parsed_df) == [(slow.price(number),) for number in texts]
