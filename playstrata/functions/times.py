"""Parse timestamps and truncate them to UTC periods.

Results are independent of the session time zone and ANSI mode, so they are the same on any
cluster.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

# Components of the supported ISO timestamp formats.
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
_OFFSET_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"

_UTC_NAMES = ("UTC", "Etc/UTC", "GMT", "Z", "+00:00")


def parse_time(text: Column | str, zone: str = "UTC") -> Column:
    """Parse an ISO string into a timestamp, returning null if it is malformed or invalid.

    Strings without an offset are local time in ``zone``, and date-only strings are midnight. Times
    in a DST gap shift forward; ambiguous times resolve to the earlier instant.
    The format is validated first because Spark's cast also accepts strings such as ``2024``.
    """
    text = F.col(text) if isinstance(text, str) else text
    trimmed, suffix = F.trim(text), _zone_suffix(zone)
    # Regex matching costs far more than the cast, so skip it for the common YYYY-MM-DDTHH:MM:SS
    # format. The cast accepts the appended fraction only directly after the seconds, and a 19-byte
    # string starting with a four-digit year must then have two digits in every other field.
    use_fast_path = (
        (F.octet_length(text) == 19) & (F.instr(text, "-") == 5) & (text > "0")
    )
    use_fast_path &= F.instr(text, ":") == 14
    normalized = (
        F.when(use_fast_path, F.concat(text, F.lit(".0"), suffix))
        .when(
            trimmed.rlike(rf"^{_DATE_PATTERN}{_TIME_PATTERN}\z"),
            F.concat(trimmed, suffix),
        )
        .when(
            trimmed.rlike(rf"^{_DATE_PATTERN}{_TIME_PATTERN}{_OFFSET_PATTERN}\z"),
            trimmed,
        )
        .when(
            trimmed.rlike(rf"^{_DATE_PATTERN}\z"),
            F.concat(trimmed, F.lit("T00:00:00"), suffix),
        )
    )
    return normalized.try_cast("timestamp")


def parse_date(text: Column) -> Column:
    """Parse a date in strict ``YYYY-MM-DD`` format, returning null if it is invalid."""
    return F.when(text.rlike(rf"^{_DATE_PATTERN}\z"), text).try_cast("date")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start``, each floored to whole seconds. The result may be negative."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return :func:`seconds_between` in fractional minutes."""
    return seconds_between(start, end) / MINUTE


def add_seconds(instant: Column | str, seconds: int) -> Column:
    """Add ``seconds`` to a timestamp, preserving sub-second precision."""
    return F.timestamp_micros(F.unix_micros(instant) + seconds * 1_000_000)


def period_number(instant: Column | str, period_seconds: int) -> Column:
    """Return the index of the timestamp's fixed-length period, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(instant) / period_seconds)


def utc_hour(instant: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(period_number(instant, HOUR) * HOUR)


def utc_hour_of_day(instant: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return F.pmod(period_number(instant, HOUR), F.lit(24))


def utc_date(instant: Column | str) -> Column:
    """Return the timestamp's UTC date."""
    return F.date_from_unix_date(period_number(instant, DAY).cast("int"))


def utc_week(instant: Column | str) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    return F.trunc(utc_date(instant), "week")


def utc_month(instant: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return F.trunc(utc_date(instant), "month")


def _zone_suffix(zone: str) -> Column:
    """Return the suffix that makes a cast interpret a string without an offset in ``zone``.

    The optimizer folds it to a constant. It is empty when ``zone`` is the session time zone, which
    halves the parsing cost.
    """
    aliases = _UTC_NAMES if zone in _UTC_NAMES else (zone,)
    # Fail here on an unknown zone. The cast would silently return null for every timestamp.
    is_valid_zone = F.to_utc_timestamp(F.timestamp_seconds(F.lit(0)), zone).isNotNull()
    return F.when(F.current_timezone().isin(*aliases), "").when(
        is_valid_zone, f" {zone}"
    )
