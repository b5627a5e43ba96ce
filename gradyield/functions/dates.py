"""Date and timestamp parsing, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gradyield.functions.text import WHITESPACE, strip

_YEAR = r"(?!0000)\d{4}"
_ISO_DAY = rf"{_YEAR}-\d\d-\d\d"
_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_ISO_TIME = rf"{_HOUR_MINUTE}(?::[0-5]\d(?:\.\d+)?)?(?:Z|[+-]{_HOUR_MINUTE})?"
_ISO_TIMESTAMP = rf"\A{_ISO_DAY}(?:[T ]{_ISO_TIME})?\z"
_NOTICE_TIMESTAMP = rf"(?:{_ISO_DAY}|\d\d?/\d\d?/{_YEAR})(?: {_HOUR_MINUTE}:[0-5]\d)?"


def written_date(text: Column) -> Column:
    """Parse the date part of an ISO 8601 date or timestamp, ignoring any UTC offset."""
    return F.when(text.rlike(_ISO_TIMESTAMP), text.substr(1, 10).try_cast("date"))


def notice_timestamp(text: Column) -> Column:
    """Parse month/day/year or YYYY-MM-DD with an optional HH:MM:SS; return null otherwise.

    Surrounding whitespace is ignored. Two-digit years are rejected as the century is ambiguous.
    """
    year_first = F.regexp_replace(strip(text), r"\A(\d+)/(\d+)/(\d+)", "$3-$1-$2")
    is_valid_format = text.rlike(
        rf"\A{WHITESPACE}*+{_NOTICE_TIMESTAMP}{WHITESPACE}*+\z"
    )
    return F.when(is_valid_format, year_first.try_cast("timestamp_ntz"))
