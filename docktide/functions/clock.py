"""Parse run times and forecast labels independently of the session time zone.

A run time such as ``2026-10-24T14:00:00+02:00`` has two uses. Its *wall-clock time* (14:00) sets
the snapshot id and partition; its *instant* (12:00 UTC) determines the matching forecast hour.
Neither is converted through the session time zone, which would shift times that fall in a DST gap.
Unparseable text returns null and never raises an error.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_ZONE = "Europe/Paris"
HOURS_PER_DAY = 24
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = HOURS_PER_DAY * SECONDS_PER_HOUR

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_SECONDS = r":[0-5]\d(?:\.\d{1,6})?"
_OFFSET = r"Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00)"
_RUN_TIME_PATTERN = rf"\A{_DATE}(?:[T ]{_HOUR_MINUTE}(?:{_SECONDS})?(?:{_OFFSET})?)?\z"
_FORECAST_LABEL_PATTERN = rf"\A{_DATE}T{_HOUR_MINUTE}\z"
_TIMESTAMP_PADDING = "0000-00-00T00:00:00.000000"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def is_valid_timestamp(text: Column | str) -> Column:
    """Return whether the text is a valid ISO date with an optional time and offset. Never null."""
    return _matches_with_valid_date(text, _RUN_TIME_PATTERN)


def is_readable_label(label: Column | str) -> Column:
    """Return whether a forecast label is exactly a valid ``YYYY-MM-DDTHH:MM``. Never null."""
    return _matches_with_valid_date(label, _FORECAST_LABEL_PATTERN)


def instant(text: Column | str, naive_zone: str = "UTC") -> Column:
    """Parse a run time to a timestamp, interpreting it in ``naive_zone`` if it has no offset."""
    seconds = _seconds_as_if_utc(_strip_offset(text))
    timestamp = F.coalesce(
        F.timestamp_seconds(seconds - _offset_minutes(text) * 60),
        F.to_utc_timestamp(F.timestamp_seconds(seconds), naive_zone),
    )
    return F.when(F.rlike(text, F.lit(_RUN_TIME_PATTERN)), timestamp)


def normalized(text: Column | str) -> Column:
    """Normalize a run time for storage: include seconds, drop a zero fraction, ``Z`` as +00:00."""
    local_time = F.replace(_pad_timestamp(text), F.lit(".000000"))
    offset = F.replace(F.right(text, _offset_length(text)), F.lit("Z"), F.lit("+00:00"))
    return F.when(is_valid_timestamp(text), F.concat(local_time, offset))


def stamp(text: Column | str) -> Column:
    """Format the wall-clock time as ``YYYYMMDDTHHMMSSZ``, appending ``Z`` regardless of offset."""
    whole_seconds = F.substring_index(_pad_timestamp(text), ".", 1)
    return F.when(
        is_valid_timestamp(text),
        F.concat(F.translate(whole_seconds, "-:", ""), F.lit("Z")),
    )


def offset_minutes(text: Column | str) -> Column:
    """Return a run time's signed UTC offset in minutes, or null if it has none."""
    return F.when(is_valid_timestamp(text), _offset_minutes(text))


def label_hour(label: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Convert a forecast label (``YYYY-MM-DDTHH:MM``, local to ``zone``) to its UTC hour.

    An ambiguous label in a DST overlap resolves to the earlier instant; a nonexistent label in a
    DST gap is shifted forward by one hour.
    """
    timestamp = F.to_utc_timestamp(F.timestamp_seconds(_seconds_as_if_utc(label)), zone)
    return F.when(
        F.rlike(label, F.lit(_FORECAST_LABEL_PATTERN)), floor_to_hour(timestamp)
    )


def format_local_time(timestamp: Column | str, zone: str = "UTC") -> Column:
    """Format a timestamp as a valid ISO run time, local to ``zone`` and without an offset."""
    local_time = F.timestamp_add(
        "MICROSECOND", F.unix_micros(_to_local_time(timestamp, zone)), F.expr(_EPOCH)
    )
    return F.replace(local_time.cast("string"), F.lit(" "), F.lit("T"))


def to_epoch_hour(timestamp: Column | str) -> Column:
    """Return the number of whole hours since the epoch."""
    return F.floor(F.unix_seconds(timestamp) / SECONDS_PER_HOUR)


def from_epoch_hour(epoch_hour: Column) -> Column:
    """Return the timestamp at the start of an epoch hour."""
    return F.timestamp_seconds(epoch_hour * SECONDS_PER_HOUR)


def floor_to_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return from_epoch_hour(to_epoch_hour(timestamp))


def hours_after(timestamp: Column | str, hours: Column | int) -> Column:
    """Truncate a timestamp to its UTC hour and add ``hours``."""
    return from_epoch_hour(to_epoch_hour(timestamp) + hours)


def date_in(timestamp: Column | str, zone: str) -> Column:
    """Return the calendar date of a timestamp in ``zone``."""
    epoch_days = F.floor(
        F.unix_seconds(_to_local_time(timestamp, zone)) / SECONDS_PER_DAY
    )
    return F.date_from_unix_date(epoch_days.cast("int"))


def hour_in(timestamp: Column | str, zone: str) -> Column:
    """Return the hour of day (0 to 23) of a timestamp in ``zone``."""
    return F.pmod(to_epoch_hour(_to_local_time(timestamp, zone)), HOURS_PER_DAY).cast(
        "int"
    )


def weekday_in(timestamp: Column | str, zone: str) -> Column:
    """Return the ISO weekday (Monday 1 to Sunday 7) of a timestamp in ``zone``."""
    return F.weekday(date_in(timestamp, zone)) + 1


def is_weekend_in(timestamp: Column | str, zone: str) -> Column:
    """Return whether a timestamp falls on a Saturday or Sunday in ``zone``."""
    return weekday_in(timestamp, zone) >= 6


def _matches_with_valid_date(text: Column | str, pattern: str) -> Column:
    parsed_date = F.when(
        F.rlike(text, F.lit(pattern)), F.substring(text, 1, 10).try_cast("date")
    )
    return parsed_date.isNotNull()


def _offset_length(text: Column | str) -> Column:
    # Check the length because a date-only string also has a hyphen six characters from the end.
    is_signed = F.substring(text, -6, 1).isin("+", "-") & (F.octet_length(text) > 10)
    return F.when(F.endswith(text, F.lit("Z")), 1).when(is_signed, 6).otherwise(0)


def _offset_minutes(text: Column | str) -> Column:
    hours, minutes = (F.substring(text, start, 2).try_cast("int") for start in (-5, -2))
    sign = F.when(F.substring(text, -6, 1) == "-", -1).otherwise(1)
    length = _offset_length(text)
    return F.when(length == 6, sign * (hours * 60 + minutes)).when(length == 1, 0)


def _strip_offset(text: Column | str) -> Column:
    return F.left(text, F.octet_length(text) - _offset_length(text))


def _pad_timestamp(text: Column | str) -> Column:
    """Strip the offset and pad the wall-clock time to ``YYYY-MM-DDTHH:MM:SS.ffffff``."""
    return F.overlay(
        F.lit(_TIMESTAMP_PADDING),
        F.replace(_strip_offset(text), F.lit(" "), F.lit("T")),
        1,
    )


def _seconds_as_if_utc(text: Column | str) -> Column:
    # Casting a string that includes a time zone does a zone lookup per row and is 10x slower.
    local_time = (F.col(text) if isinstance(text, str) else text).try_cast(
        "timestamp_ntz"
    )
    return (local_time - F.expr(_EPOCH)).cast("decimal(20, 6)")


def _to_local_time(timestamp: Column | str, zone: str) -> Column | str:
    return timestamp if zone == "UTC" else F.from_utc_timestamp(timestamp, zone)
