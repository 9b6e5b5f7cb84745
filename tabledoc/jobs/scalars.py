"""Jobs that apply string, numeric and datetime functions to whole tables. None of them requires a shuffle."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabledoc.functions.draws import new_guid
from tabledoc.functions.numeric import format_amount, hash_bucket, safe_divisor
from tabledoc.functions.temporal import (
    timestamp_literal,
    format_iso_timestamp,
    parse_iso_timestamp,
    utc_now,
)
from tabledoc.functions.text import (
    choose,
    fill_template,
    count_leading_tabs,
    truncate_text,
    replicate,
    split_lines,
)
from tabledoc.jobs import sql_parts
from tabledoc.sources.inputs import read_table

WORKING_DAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday")


def fn_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate string and numeric columns into two labels: one treats nulls as empty, the other propagates them."""
    template = "{column2}#{column1}@{column3}"
    return read_table(spark, data_dir, "wide_records").select(
        "row_id",
        fill_template(template, null_as_empty=True).alias("lenient_label"),
        fill_template(template).alias("strict_label"),
    )


FN_CONCAT_SQL = """
SELECT row_id, concat(column2, '#', column1, '@', column3) AS lenient_label,
       column2 || '#' || column1 || '@' || column3 AS strict_label
FROM wide_records
"""


def fn_string_plus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each feed row as a ``name <email>`` mailbox string, or null if either value is null."""
    mailbox = fill_template("{full_name} <{email}>")
    return read_table(spark, data_dir, "employee_feed").select(
        "feed_id", mailbox.alias("mailbox")
    )


FN_STRING_PLUS_SQL = (
    "SELECT feed_id, full_name || ' <' || email || '>' AS mailbox FROM employee_feed"
)


def fn_replicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build long strings by repeating text, using both a per-row and a fixed repeat count."""
    letters = replicate(F.lit("X"), F.col("column8") % 50)
    return read_table(spark, data_dir, "wide_records").select(
        "row_id",
        fill_template("LongText_{letters}", letters=letters).alias("filler"),
        replicate("column2", 25).alias("repeated_code"),
    )


FN_REPLICATE_SQL = """
SELECT row_id, CASE WHEN column8 % 50 >= 0 THEN 'LongText_' || repeat('X', column8 % 50) END AS filler,
       repeat(column2, 25) AS repeated_code
FROM wide_records
"""


def fn_char(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tabs, line feeds and carriage returns by character code, to find values that need quoting on export."""
    char_codes = {"tabs": 9, "line_feeds": 10, "carriage_returns": 13}
    count_exprs = [
        f"octet_length(text_content) - octet_length(replace(text_content, char({code}))) AS {name}"
        for name, code in char_codes.items()
    ]
    return read_table(spark, data_dir, "text_entries").selectExpr(
        "entry_id", *count_exprs
    )


FN_CHAR_SQL = """
SELECT entry_id, CAST(len(regexp_extract_all(text_content, chr(9))) AS INT) AS tabs,
       CAST(len(regexp_extract_all(text_content, chr(10))) AS INT) AS line_feeds,
       CAST(len(regexp_extract_all(text_content, chr(13))) AS INT) AS carriage_returns
FROM text_entries
"""


def fn_text_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each feed row as a tab-separated line, a CRLF block and an indented card, propagating nulls."""
    templates = {
        "tab_line": "{feed_id}\t{full_name}\t{salary_text}",
        "crlf_block": "{full_name}\r\n{department}\r\n{email}",
        "card": (
            "Employee\n\n"
            "\tName:\t{full_name}\n"
            "\tDepartment:\t{department}\n"
            "\t\tSalary:\t{salary_text}\n\n"
            "End of Report"
        ),
    }
    blocks = [
        fill_template(template).alias(name) for name, template in templates.items()
    ]
    return read_table(spark, data_dir, "employee_feed").select("feed_id", *blocks)


FN_TEXT_BLOCKS_SQL = r"""
SELECT feed_id, feed_id || e'\t' || full_name || e'\t' || salary_text AS tab_line,
       full_name || e'\r\n' || department || e'\r\n' || email AS crlf_block,
       e'Employee\n\n\tName:\t' || full_name || e'\n\tDepartment:\t' || department
           || e'\n\t\tSalary:\t' || salary_text || e'\n\nEnd of Report' AS card
FROM employee_feed
"""


def join_lateral(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each title into one row per word for a word index; records with no words are dropped."""
    words = F.posexplode(F.array_remove(F.split("column7", " "), "")).alias(
        "position", "word"
    )
    exploded = read_table(spark, data_dir, "wide_records").select("row_id", words)
    return exploded.selectExpr("row_id", "position + 1 AS word_no", "word")


JOIN_LATERAL_SQL = """
SELECT row_id, CAST(generate_subscripts(words, 1) AS INT) AS word_no, unnest(words) AS word
FROM (SELECT row_id, regexp_extract_all(column7, '[^ ]+') AS words FROM wide_records)
"""


def join_lateral_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode multi-line text into one row per line, with its line number and leading tab count."""
    entries = read_table(spark, data_dir, "text_entries")
    lines = entries.select(
        "entry_id",
        F.posexplode(split_lines("text_content")).alias("position", "line_text"),
    )
    return lines.select(
        "entry_id",
        F.expr("position + 1 AS line_no"),
        "line_text",
        count_leading_tabs("line_text").alias("indent"),
    )


JOIN_LATERAL_LINES_SQL = r"""
SELECT entry_id, CAST(line_no AS INT) AS line_no, line_text,
       CAST(length(regexp_extract(line_text, '^\t*')) AS INT) AS indent
FROM (
    SELECT entry_id, unnest(lines) AS line_text, generate_subscripts(lines, 1) AS line_no
    FROM (SELECT entry_id, regexp_split_to_array(nullif(text_content, ''), '\r\n|\n|\r') AS lines FROM text_entries)
)
"""


def fn_format_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format amounts with thousands separators and two decimal places, with and without a dollar sign."""
    records = read_table(spark, data_dir, "wide_records")
    amounts = records.select("row_id", format_amount("column9").alias("amount_text"))
    return amounts.withColumn(
        "money_text", fill_template("${amount_text}", null_as_empty=True)
    )


FN_FORMAT_NUMBER_SQL = f"""
SELECT row_id, {sql_parts.grouped_amount("column9")} AS amount_text, concat('$', amount_text) AS money_text
FROM wide_records
"""


def fn_choose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each row's weekday name by index in ``WORKING_DAYS``; weekends are out of range and return null."""
    working_day = choose(F.weekday("created_date") + 1, *WORKING_DAYS)
    return read_table(spark, data_dir, "timed_rows").select(
        "row_id", working_day.alias("working_day")
    )


FN_CHOOSE_SQL = """
SELECT row_id, CASE WHEN isodow(created_date) <= 5 THEN dayname(created_date) END AS working_day FROM timed_rows
"""


def fn_isnull(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill nulls for display: quantity defaults to 0, and title falls back to the lot code, then ``untitled``."""
    return read_table(spark, data_dir, "wide_records").selectExpr(
        "row_id",
        "coalesce(column8, 0) AS quantity",
        "coalesce(column7, column2, 'untitled') AS title",
    )


FN_ISNULL_SQL = """
SELECT row_id, ifnull(column8, 0) AS quantity, ifnull(column7, ifnull(column2, 'untitled')) AS title FROM wide_records
"""


def fn_cast_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast numeric columns to narrower types; values that overflow become null and their rows are flagged."""
    converted = read_table(spark, data_dir, "wide_records").selectExpr(
        "*",
        "try_cast(column9 AS decimal(10,2)) AS amount_rounded",
        "try_cast(column9 AS int) AS amount_int",
        "try_cast(column1 AS decimal(10,2)) AS count_decimal",
    )
    return converted.selectExpr(
        "row_id",
        "amount_rounded",
        "amount_int",
        "count_decimal",
        "column9 IS NOT NULL AND (amount_rounded IS NULL OR amount_int IS NULL)"
        " OR column1 IS NOT NULL AND count_decimal IS NULL AS overflowed",
    )


FN_CAST_NUMERIC_SQL = """
SELECT row_id, TRY_CAST(CAST(column9 AS DECIMAL(30,2)) AS DECIMAL(10,2)) AS amount_rounded,
       TRY_CAST(trunc(column9) AS INT) AS amount_int, TRY_CAST(column1 AS DECIMAL(10,2)) AS count_decimal,
       coalesce(abs(column9) >= 99999999.995, false) OR coalesce(abs(column1::BIGINT) > 99999999, false) AS overflowed
FROM wide_records
"""


def fn_cast_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast integers, GUIDs and long remarks to length-limited strings, and flag truncated remarks."""
    return read_table(spark, data_dir, "wide_records").select(
        "row_id",
        truncate_text("column1", 11).alias("count_text"),
        truncate_text("column6", 36).alias("guid_text"),
        truncate_text("column10", 50).alias("short_remark"),
        F.expr("coalesce(length(column10) > 50, false) AS was_cut"),
    )


FN_CAST_STRING_SQL = """
SELECT row_id, CAST(column1 AS VARCHAR) AS count_text, left(column6, 36) AS guid_text,
       left(column10, 50) AS short_remark, coalesce(length(column10) > 50, false) AS was_cut
FROM wide_records
"""


def fn_convert_datetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each record's timestamp as an ISO 8601 string, then parse it back, rounded to the nearest second."""
    iso_df = read_table(spark, data_dir, "wide_records").select(
        "row_id", format_iso_timestamp("column4").alias("time_text")
    )
    return iso_df.withColumn("whole_second", parse_iso_timestamp("time_text"))


FN_CONVERT_DATETIME_SQL = """
SELECT row_id, strftime(column4, '%Y-%m-%dT%H:%M:%S.%g').replace('.000', '') AS time_text,
       date_trunc('second', column4 + INTERVAL 500 MILLISECONDS) AS whole_second
FROM wide_records
"""


def fn_current_time(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Compute the calendar days from each object's last modification to ``as_of`` (default: the current UTC time)."""
    checked_at = timestamp_literal(as_of) if as_of else utc_now()
    objects = read_table(spark, data_dir, "catalog_objects").withColumn(
        "checked_at", checked_at
    )
    return objects.selectExpr(
        "object_id", "checked_at", "datediff(checked_at, modify_date) AS days_unchanged"
    )


def fn_dateadd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift timestamps back by days and forward by seconds using per-row offsets; negative offsets reverse this."""
    return read_table(spark, data_dir, "wide_records").selectExpr(
        "row_id",
        "timestampadd(DAY, -(column1 % 3650), column4) AS days_back",
        "timestampadd(SECOND, column8 % 86400, column4) AS seconds_on",
    )


FN_DATEADD_SQL = """
SELECT row_id, column4 - to_days(column1 % 3650) AS days_back, column4 + to_seconds(column8 % 86400) AS seconds_on
FROM wide_records
"""


def fn_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each salary toward zero to a multiple of 1,000 and compute the absolute remainder."""
    return read_table(spark, data_dir, "employees").selectExpr(
        "employee_id",
        "CAST(salary - salary % 1000 AS decimal(12,2)) AS salary_step",
        "CAST(abs(salary % 1000) AS decimal(5,2)) AS off_step",
    )


FN_ARITHMETIC_SQL = """
SELECT employee_id, CAST(trunc(salary * 0.001) * 1000 AS DECIMAL(12,2)) AS salary_step,
       CAST(abs(salary - salary_step) AS DECIMAL(5,2)) AS off_step
FROM employees
"""


def fn_divide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide each salary into twelve equal payments in whole cents and compute the remainder in cents."""
    return read_table(spark, data_dir, "employees").selectExpr(
        "employee_id",
        "CAST((salary * 100 div 12) / 100.0 AS decimal(12,2)) AS monthly_payment",
        "CAST(salary * 100 % 12 AS int) AS cents_left",
    )


FN_DIVIDE_SQL = """
SELECT employee_id, CAST((salary * 100)::BIGINT // 12 * 0.01 AS DECIMAL(12,2)) AS monthly_payment,
       CAST((salary - 12 * monthly_payment) * 100 AS INT) AS cents_left
FROM employees
"""


def fn_arithmetic_divide(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Apply exact integer and decimal arithmetic to each record.

    Division by zero returns null and flags the row, or fails the job if ``strict`` is set.
    """
    records = read_table(spark, data_dir, "wide_records")
    operands = records.selectExpr("*", "bigint(column1) AS a", "bigint(column8) AS b")
    # Dividing by a bigint gives a scale of 23, enough to avoid double-rounding errors when casting to a scale of 6.
    return operands.withColumn("divisor", safe_divisor("b", strict=strict)).selectExpr(
        "row_id",
        "a + b AS total",
        "a - b AS difference",
        "a * b AS product",
        "-a AS negated",
        "abs(a) AS magnitude",
        "a div divisor AS quotient",
        "a % divisor AS remainder",
        "CAST(column9 * 0.01 AS decimal(18,6)) AS hundredth",
        "CAST(column3 / divisor AS decimal(14,6)) AS unit_price",
        "b <=> 0 AS zero_divisor",
    )


FN_ARITHMETIC_DIVIDE_SQL = f"""
SELECT row_id, a + b AS total, a - b AS difference, a * b AS product, -a AS negated, abs(a) AS magnitude,
       a // nullif(b, 0) AS quotient, a - quotient * b AS remainder,
       CAST(CAST(column9 AS DECIMAL(30,4)) * 0.01 AS DECIMAL(18,6)) AS hundredth,
       CAST({sql_parts.exact_mean("column3 * sign(b)", "abs(b)")} AS DECIMAL(14,6)) AS unit_price,
       coalesce(b = 0, false) AS zero_divisor
FROM (SELECT *, CAST(column1 AS BIGINT) AS a, CAST(column8 AS BIGINT) AS b FROM wide_records)
"""


def fn_checksum_bucket(
    spark: SparkSession, data_dir: str, num_buckets: int = 1_000
) -> DataFrame:
    """Distribute records evenly and deterministically across buckets by hashing their GUID."""
    records = read_table(spark, data_dir, "wide_records")
    return records.select(
        "row_id", "column6", hash_bucket("column6", num_buckets).alias("bucket_no")
    )


def fn_newid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a GUID for each record that lacks one, preserving existing GUIDs."""
    return read_table(spark, data_dir, "wide_records").select(
        "row_id",
        F.coalesce("column6", new_guid()).alias("guid"),
        F.isnull("column6").alias("is_new"),
    )


def fn_newid_and_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add two new GUIDs and the load timestamp, in both UTC and the session time zone, to each row."""
    return read_table(spark, data_dir, "timed_rows").select(
        "row_id",
        "row_name",
        new_guid().alias("row_guid"),
        new_guid().alias("trace_guid"),
        utc_now().alias("loaded_utc"),
        F.localtimestamp().alias("loaded_local"),
    )
