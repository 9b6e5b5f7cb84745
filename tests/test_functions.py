import math
import re
from collections import Counter
from datetime import UTC, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tabledoc.functions import numeric, temporal, text
from tabledoc.jobs import scalars
from tabledoc.sources.inputs import literal_rows
from tests.awkward_tables import NOON
from tests.helpers import read_input_rows, session_settings, tuples

GUID_PATTERN = re.compile(r"[0-9A-F]{8}(-[0-9A-F]{4}){3}-[0-9A-F]{12}")


def evaluate(spark, expression, schema, *rows):
    return [
        value
        for (value,) in tuples(literal_rows(spark, rows, schema).select(expression))
    ]


def test_exact_mean_avoids_double_rounding(spark):
    below_half_count = 2_000_000_000_001
    half_count = 2_000_000_000_000
    large_total = Decimal("99999999999999999900000000.0000")
    rows = [
        (Decimal(1_000_000), below_half_count),
        (Decimal(-1_000_000), half_count),
        (large_total, 10**12),
        (None, 0),
    ]
    means = evaluate(
        spark, numeric.exact_mean("total", "n"), "total decimal(38,4), n bigint", *rows
    )
    assert means == [0, Decimal("-0.000001"), Decimal("99999999999999.9999"), None]


def test_integer_average_truncates_toward_zero(spark):
    assert evaluate(
        spark, numeric.integer_average("n"), "n int", (-3,), (-4,), (None,)
    ) == [-3]
    assert evaluate(spark, numeric.integer_average("n"), "n int", (None,)) == [None]


def test_choose_returns_null_for_out_of_range_index(spark):
    positions = [(-1,), (0,), (1,), (2,), (3,), (2**40,), (None,)]
    actual = evaluate(spark, text.choose(F.col("n"), "a", "b"), "n bigint", *positions)
    assert actual == [None, None, "a", "b", None, None, None]


def test_round_time_rounds_half_up_before_epoch(spark):
    timestamps = [
        (datetime(1969, 12, 31, 23, 59, 59, micros),) for micros in (499_999, 500_000)
    ]
    rounded = evaluate(spark, temporal.round_time("t"), "t timestamp_ntz", *timestamps)
    assert rounded == [datetime(1969, 12, 31, 23, 59, 59), datetime(1970, 1, 1)]
    assert evaluate(
        spark, temporal.round_time("t", 3), "t timestamp_ntz", timestamps[0]
    ) == list(timestamps[1])


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_strict_division_fails_on_zero(spark, awkward_dir, ansi):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}), pytest.raises(
        PySparkException, match="by zero"
    ):
        scalars.fn_arithmetic_divide(spark, awkward_dir, strict=True).collect()


def test_buckets_are_uniform_and_depend_only_on_id(spark, sample_dir):
    rows = tuples(scalars.fn_checksum_bucket(spark, sample_dir))
    pairs = {(guid, bucket) for _, guid, bucket in rows}
    assert len(pairs) == len({guid for guid, _ in pairs})
    assert all((guid is None) == (bucket is None) for guid, bucket in pairs)
    sizes = Counter(bucket for guid, bucket in pairs if guid is not None)
    mean = len(pairs) / 1_000
    assert set(sizes) <= set(range(1_000))
    assert all(
        abs(sizes[bucket] - mean) <= 6 * math.sqrt(mean) + 6 for bucket in range(1_000)
    )


def test_newid_fills_only_missing_ids(spark, sample_dir):
    original_guids = {
        row[0]: row[6] for row in read_input_rows(sample_dir, "wide_records")
    }
    rows = tuples(scalars.fn_newid(spark, sample_dir))
    assert {
        row_id: None if is_new else guid for row_id, guid, is_new in rows
    } == original_guids
    new_guids = [guid for _, guid, is_new in rows if is_new]
    assert 0 < len(new_guids) == len(set(new_guids)) and all(
        map(GUID_PATTERN.fullmatch, new_guids)
    )


def test_age_is_relative_to_current_or_as_of_time(spark, awkward_dir):
    as_of = NOON + timedelta(days=2, hours=13)
    start_time = datetime.now(UTC).replace(tzinfo=None)
    assert {
        row[1:] for row in tuples(scalars.fn_current_time(spark, awkward_dir, as_of))
    } == {(as_of, 3)}
    ((now, days),) = {
        row[1:] for row in tuples(scalars.fn_current_time(spark, awkward_dir))
    }
    assert (
        start_time <= now <= datetime.now(UTC).replace(tzinfo=None)
        and days == (now.date() - NOON.date()).days
    )


def test_rows_get_unique_ids_and_same_load_timestamp(spark, sample_dir):
    start_time = datetime.now(UTC).replace(tzinfo=None)
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Kolkata"}):
        first_run, second_run = (
            tuples(scalars.fn_newid_and_time(spark, sample_dir)) for _ in range(2)
        )
    ids = [guid for row in first_run + second_run for guid in row[2:4]]
    assert len(set(ids)) == len(ids) and all(map(GUID_PATTERN.fullmatch, ids))
    ((utc, local),) = {row[4:] for row in first_run}
    assert start_time <= utc <= datetime.now(UTC).replace(tzinfo=None)
    assert local - utc == timedelta(hours=5, minutes=30)
