"""Arithmetic on TIMESTAMP_NTZ columns.

Spark's date_trunc, date_format and timestampdiff convert through the session time zone, which
shifts values that fall in a daylight saving time gap. These functions avoid that conversion.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO-8601 local timestamp with up to nine optional fractional digits and an optional Z suffix.
_ISO_TIMESTAMP_PATTERN = r"^(?!0000)(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,9})?)Z?\z"
ISO_MILLIS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS"
_ISO_MILLIS_LENGTH = len("2000-01-01T00:00:00.000")


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def truncate_to_millis(column: str) -> Column:
    remainder_micros = f"CAST(extract(SECOND FROM {column}) * 1000000 AS INT) % 1000"
    return F.expr(f"timestampadd(MICROSECOND, -({remainder_micros}), {column})")


def epoch_micros(column: str) -> Column:
    return F.expr(f"CAST({_epoch_seconds(column)} * 1000000 AS BIGINT)")


def epoch_millis(column: str) -> Column:
    return F.expr(f"CAST(floor({_epoch_seconds(column)} * 1000) AS BIGINT)")


def _epoch_seconds(column: str) -> str:
    return f"CAST({column} - TIMESTAMP_NTZ '1970-01-01' AS DECIMAL(18, 6))"


def to_utc_ntz(column: str) -> Column:
    """Convert a time-zone-aware timestamp to TIMESTAMP_NTZ in UTC."""
    return F.expr(
        f"timestampadd(MICROSECOND, unix_micros({column}), TIMESTAMP_NTZ '1970-01-01')"
    )


def window_start(column: str, duration: timedelta) -> Column:
    """Return the start of the timestamp's tumbling window, aligning windows to each midnight."""
    midnight = f"CAST(CAST({column} AS DATE) AS TIMESTAMP_NTZ)"
    elapsed_micros = (
        f"CAST(CAST({column} - {midnight} AS DECIMAL(18, 6)) * 1000000 AS BIGINT)"
    )
    return F.expr(
        f"timestampadd(MICROSECOND, -({elapsed_micros} % {to_micros(duration)}), {column})"
    )


def parse_iso_millis(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, truncated to milliseconds. Invalid text or dates yield null."""
    timestamp_str = F.substring(
        F.regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 1), 1, _ISO_MILLIS_LENGTH
    )
    return timestamp_str.try_cast("timestamp_ntz")
