"""Timestamp parsing and extraction of UTC date and time fields.

Nothing here depends on ``spark.sql.session.timeZone``: fields are derived from epoch seconds.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from commitlake.functions.text import is_full_match

SECONDS_PER_DAY = 86_400

_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_RFC_3339 = (
    rf"\d{{4}}-\d\d-\d\dT{_HOUR_MINUTE}:[0-5]\d(?:\.\d+)?(?:Z|[+-]{_HOUR_MINUTE})"
)


def parse_rfc3339(text: Column) -> Column:
    """Parse an RFC 3339 timestamp, truncated to microseconds; null for malformed text, no offset or an invalid date."""
    is_valid = is_full_match(text, _RFC_3339)
    # Apply the offset manually because a cast rejects offsets beyond 18 hours, which RFC 3339 allows.
    local_as_utc = F.concat(F.left(text, F.length(text) - 6), F.lit("Z")).try_cast(
        "timestamp"
    )
    offset = F.right(text, F.lit(6)).try_cast("interval hour to minute")
    return F.when(
        is_valid,
        F.when(text.endswith("Z"), text.try_cast("timestamp")).otherwise(
            local_as_utc - offset
        ),
    )


def utc_date_sql(column: str) -> str:
    """Return the SQL expression for ``utc_date``, for use in views."""
    return (
        f"date_from_unix_date(int(floor(unix_seconds({column}) / {SECONDS_PER_DAY})))"
    )


def utc_hour_sql(column: str) -> str:
    """Return the SQL expression for ``utc_hour``, for use in views."""
    return f"int(pmod(unix_seconds({column}), {SECONDS_PER_DAY}) div 3600)"


def utc_date(column: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.expr(utc_date_sql(column))


def utc_hour(column: str) -> Column:
    """Return the UTC hour of a timestamp."""
    return F.expr(utc_hour_sql(column))


def format_utc_iso(column: str) -> Column:
    """Format a timestamp in UTC as ``YYYY-MM-DDThh:mm:ss.ffffff``."""
    utc_timestamp = F.expr(
        f"timestampadd(MICROSECOND, unix_micros({column}), TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    )
    # Pad manually: a cast omits zero fractional seconds, and date_format would use the session time zone.
    text = F.replace(utc_timestamp.cast("string"), F.lit(" "), F.lit("T"))
    return F.rpad(
        F.when(text.contains("."), text).otherwise(F.concat(text, F.lit("."))), 26, "0"
    )


def utc_ntz_literal(timestamp: datetime) -> Column:
    """Return a UTC ``TIMESTAMP_NTZ`` literal, matching the type of ``loaded_at``. Naive values are treated as UTC."""
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def whole_days_since(loaded_at: Column, now: datetime) -> Column:
    """Count 24-hour days from a ``TIMESTAMP_NTZ`` to ``now``, rounded down; negative for future timestamps."""
    seconds = (utc_ntz_literal(now) - loaded_at).cast("decimal(20, 6)")
    return F.floor(seconds / SECONDS_PER_DAY).cast("long")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds elapsed from ``start`` to ``end``, including fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6
