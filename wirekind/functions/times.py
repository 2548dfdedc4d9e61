"""Time expressions that do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wirekind.functions.sql import quoted


def epoch_seconds(timestamp: str) -> Column:
    """Convert a timestamp to exact decimal seconds since the Unix epoch."""
    return F.expr(f"unix_micros({quoted(timestamp)}) * 0.000001BD")


def seconds_since(start_epoch: str, end_epoch: str = "frame_time_epoch") -> Column:
    """Return the seconds between two decimal epochs, or 0 if either is null. Casting last preserves nanoseconds."""
    return F.expr(
        f"coalesce(CAST({quoted(end_epoch)} - {quoted(start_epoch)} AS double), 0D)"
    )


def truncate_epoch(epoch: str, seconds: int) -> Column:
    """Round a decimal epoch down to a multiple of ``seconds``."""
    return F.expr(
        f"floor(CAST(floor({quoted(epoch)}) AS bigint) / {seconds:d}) * {seconds:d}"
    )


def format_utc_timestamp(timestamp: str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC, truncating fractional seconds."""
    utc_timestamp = f"timestampadd(SECOND, unix_seconds({quoted(timestamp)}), TIMESTAMP_NTZ '1970-01-01')"
    return F.expr(f"CAST({utc_timestamp} AS string)")
