"""Timestamp parsing, formatting and arithmetic, all independent of the session time zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline import rules
from hazeline.functions.columns import ColumnOrName, as_column

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

_ISO_SECONDS = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d"
_ISO_LOCAL = _ISO_SECONDS + r"(?:\.\d{1,6})?"
_FEED_TIME = r"^(\d\d)-(\d\d)-(\d{4}) (\d\d:\d\d:\d\d)\z"


def to_micros(dt: datetime) -> int:
    """Convert a datetime to epoch microseconds. Naive datetimes are treated as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc)
    return (aware_dt - EPOCH) // timedelta(microseconds=1)


def from_micros(micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime."""
    return EPOCH + timedelta(microseconds=micros)


def timestamp_literal(dt: datetime) -> Column:
    """Convert a datetime to a timestamp literal. Naive datetimes are treated as UTC."""
    return F.timestamp_micros(F.lit(to_micros(dt)))


def _collect_timestamp_literal(df: DataFrame, agg_expr: Column) -> Column:
    return F.timestamp_micros(
        F.lit(df.agg(F.unix_micros(agg_expr)).first()[0]).cast("long")
    )


def get_max_timestamp(df: DataFrame, time: ColumnOrName) -> Column:
    """Return the maximum ``time`` as a literal, or null. Computed eagerly so filters on it can be pushed down."""
    return _collect_timestamp_literal(df, F.max(time))


def get_min_timestamp(df: DataFrame, time: ColumnOrName) -> Column:
    """Return the minimum ``time`` as a literal, or null. Computed eagerly, like :func:`get_max_timestamp`."""
    return _collect_timestamp_literal(df, F.min(time))


def parse_utc_seconds(text: ColumnOrName) -> Column:
    """Parse the leading ``yyyy-MM-ddTHH:mm:ss`` as a UTC timestamp, ignoring any suffix."""
    utc_text = F.concat(F.substring(text, 1, 19), F.lit("Z"))
    return F.when(as_column(text).rlike(_ISO_SECONDS), utc_text).try_cast("timestamp")


def parse_iso(text: ColumnOrName) -> Column:
    """Parse a full ISO 8601 timestamp using its offset, or UTC if it has none. Other formats return null."""
    text = as_column(text)
    with_offset = F.when(text.rlike(_ISO_LOCAL + r"(?:Z|[+-]\d\d:\d\d)\z"), text)
    return with_offset.when(
        text.rlike(_ISO_LOCAL + r"\z"), F.concat(text, F.lit("Z"))
    ).try_cast("timestamp")


def parse_feed_time(text: ColumnOrName) -> Column:
    """Parse a ``dd-MM-yyyy HH:mm:ss`` timestamp in the feed's time zone. Other formats return null."""
    iso_text = F.regexp_replace(text, _FEED_TIME, f"$3-$2-$1T$4{rules.FEED_OFFSET}")
    return F.when(as_column(text).rlike(_FEED_TIME), iso_text).try_cast("timestamp")


def format_iso(time: ColumnOrName) -> Column:
    """Format a timestamp in UTC, e.g. ``2025-11-11T22:30:00+00:00``, with fractional seconds only if nonzero."""
    since_epoch = F.expr("INTERVAL '0.000001' SECOND") * F.unix_micros(time)
    utc_text = (F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch).cast(
        "string"
    )
    return F.concat(F.translate(utc_text, " ", "T"), F.lit("+00:00"))


def add_seconds(time: ColumnOrName, seconds: int | Column) -> Column:
    """Add ``seconds``, which may be negative, to a timestamp."""
    return F.timestamp_micros(
        F.unix_micros(time) + F.lit(seconds).cast("long") * MICROS_PER_SECOND
    )


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def whole_units_between(
    start: ColumnOrName, end: ColumnOrName, unit_seconds: int
) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in units of ``unit_seconds``, rounded down."""
    return F.floor(micros_between(start, end) / (unit_seconds * MICROS_PER_SECOND))


def period_index(time: ColumnOrName, period_seconds: int) -> Column:
    """Return the index, counted from the epoch, of the fixed-length period containing the timestamp."""
    return F.floor(F.unix_seconds(time) / period_seconds)


def period_start(index: ColumnOrName, period_seconds: int) -> Column:
    """Return the start timestamp of the period with the given :func:`period_index`."""
    return F.timestamp_seconds(as_column(index) * period_seconds)


def hour_start(time: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return period_start(period_index(time, HOUR), HOUR)


def local_day(time: ColumnOrName) -> Column:
    """Return the timestamp's date in the feed's time zone."""
    return F.date_from_unix_date(
        period_index(add_seconds(time, rules.FEED_OFFSET_MINUTES * MINUTE), DAY).cast(
            "int"
        )
    )


def local_hour(time: ColumnOrName) -> Column:
    """Return the timestamp's hour of day (0 to 23) in the feed's time zone."""
    return F.pmod(
        period_index(add_seconds(time, rules.FEED_OFFSET_MINUTES * MINUTE), HOUR),
        F.lit(24),
    ).cast("int")
