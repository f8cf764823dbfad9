"""Strict parsing of date and timestamp strings. Invalid values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00))"
_TIMESTAMP_PATTERN = (
    rf"\A{_DATE_PATTERN}(?: {_TIME_PATTERN}|T{_TIME_PATTERN}{_UTC_OFFSET_PATTERN})?\z"
)


def parse_day(text: Column) -> Column:
    """Parse a valid date in exactly ``yyyy-MM-dd`` format; return null for anything else."""
    # The cast alone also accepts padding, signs and single-digit fields. This runs on every event,
    # and positional checks reject those at a fraction of the cost of a regular expression.
    has_valid_format = (
        (F.octet_length(text) == 10)
        & (text >= "0001")
        & (F.substring(text, 5, 1) == "-")
        & (F.substring(text, 8, 1) == "-")
        & F.substring(text, 10, 1).between("0", "9")
    )
    return F.when(has_valid_format, text.try_cast("date"))


def parse_moment(text: Column) -> Column:
    """Parse a date, naive timestamp or zoned ISO timestamp into a UTC ``timestamp_ntz``.

    The offset is applied arithmetically, so the result is independent of the session time zone.
    """
    local_time = F.substring(text, 1, 19).try_cast("timestamp_ntz")
    sign = F.substring(text, 20, 1)
    offset = F.make_dt_interval(
        hours=F.substring(text, 21, 2).try_cast("int"),
        mins=F.substring(text, 24, 2).try_cast("int"),
    )
    # A failed cast incurs a costly exception, so only cast the offset fields when they are present.
    to_utc = (
        F.when(sign == "-", offset)
        .when(sign == "+", -offset)
        .otherwise(F.make_dt_interval())
    )
    return F.when(text.rlike(_TIMESTAMP_PATTERN), local_time + to_utc)


def moment_layout(text: Column) -> Column:
    """Return the format detected by `parse_moment`: 'date', 'timestamp', 'zoned' or 'invalid'."""
    separator = F.substring(text, 11, 1)
    return (
        F.when(parse_moment(text).isNull(), "invalid")
        .when(separator == "T", "zoned")
        .when(separator == " ", "timestamp")
        .otherwise("date")
    )
