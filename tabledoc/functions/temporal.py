"""Functions for timestamps without a time zone (``timestamp_ntz``).

``date_trunc`` and ``date_format`` convert these values through the session time zone, which shifts timestamps
that fall in a daylight saving gap. These functions avoid that conversion.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabledoc.functions.columns import ColumnOrName, as_column

MICROSECOND_DIGITS = 6

# YYYY-MM-DDThh:mm:ss from year 1 onward, with up to seven optional fractional digits and an optional Z.
ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,7})?Z?\z"
)

# Column default expression: the UTC load timestamp, truncated to seconds.
UTC_LOAD_TIMESTAMP_EXPR = "timestampadd(SECOND, unix_seconds(current_timestamp()), TIMESTAMP_NTZ '1970-01-01 00:00:00')"


def timestamp_literal(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def utc_now() -> Column:
    """Return the query start time in UTC; ``localtimestamp()`` is the session time zone equivalent."""
    return F.timestamp_add(
        "MICROSECOND",
        F.unix_micros(F.current_timestamp()),
        timestamp_literal(datetime(1970, 1, 1)),
    )


def round_time(time: ColumnOrName, digits: int = 0) -> Column:
    """Round a timestamp half up to ``digits`` fractional-second digits."""
    time = as_column(time)
    step = 10 ** (MICROSECOND_DIGITS - digits)
    remainder = (F.extract(F.lit("SECOND"), time) * 10**MICROSECOND_DIGITS).cast(
        "int"
    ) % step
    return F.timestamp_add(
        "MICROSECOND",
        F.when(remainder * 2 >= step, step - remainder).otherwise(-remainder),
        time,
    )


def parse_iso_timestamp(text: ColumnOrName, *, rounded: bool = True) -> Column:
    """Parse an ISO 8601 timestamp to second precision; null if invalid or outside years 1 to 9999.

    Fractional seconds are rounded half up, or truncated if ``rounded`` is false.
    """
    text = as_column(text)
    truncated_ts = F.when(
        text.rlike(ISO_TIMESTAMP_PATTERN),
        F.substring(text, 1, 19).try_cast("timestamp_ntz"),
    )
    if not rounded:
        return truncated_ts
    can_round_up = ~text.startswith("9999-12-31T23:59:59")
    rounded_up_ts = F.when(
        can_round_up, F.timestamp_add("SECOND", F.lit(1), truncated_ts)
    )
    return F.when(
        F.substring(text, 20, 2).between(".5", ".9"), rounded_up_ts
    ).otherwise(truncated_ts)


def format_iso_timestamp(time: ColumnOrName) -> Column:
    """Format a timestamp as ``YYYY-MM-DDThh:mm:ss``, appending milliseconds (truncated, not rounded) if nonzero."""
    text = F.replace(as_column(time).cast("string"), F.lit(" "), F.lit("T"))
    dot_pos = F.instr(text, ".")
    return F.when(
        dot_pos > 0, F.replace(F.rpad(text, dot_pos + 3, "0"), F.lit(".000"))
    ).otherwise(text)
