"""Parse and format dates and times in UTC, regardless of the session time zone.

Spark's casts accept far more than ISO 8601 ("2024" is a timestamp, "12:00" is today at noon), so
input is validated with a regex before casting. A *UTC datetime* is a UTC time stored as
``TIMESTAMP_NTZ``.
"""

from lettermend.functions.sql import Sql, let
from lettermend.functions.text import first_match, matches, is_full_match, replaced

_HOUR = "(?:[01][0-9]|2[0-3])"
_MINUTE = "[0-5][0-9]"
_ISO_DATETIME_PATTERN = (
    r"(?!0000)(?:\d{4}-\d\d-\d\d|\d{8})"
    rf"(?:[T ]{_HOUR}:{_MINUTE}(?::{_MINUTE}(?:\.\d++)?)?(?:Z|[-+]{_HOUR}:?{_MINUTE})?)?"
)
_DATE = r"(?!0000)\d{4}-\d\d?-\d\d?"
_TIME_OF_DAY = r"(?:[01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d(?:\.\d{1,6})?"
# Matches any word other than the tokens allowed in a timestamp: "t", "z" and "utc".
_NON_ISO_WORD_PATTERN = r"(?<![a-z])(?!(?:t|z|utc)(?![a-z]))[a-z]"

# Canonical formats. The date pattern matches every valid date except February 29.
CANONICAL_DATE_PATTERN = (
    r"(?!0000)\d{4}-(?:(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])"
    r"|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31)"
)
CANONICAL_TIME_PATTERN = rf"{_HOUR}:{_MINUTE}:{_MINUTE}(?:\.(?!0{{6}})\d{{6}})?"
CANONICAL_TIMESTAMP_PATTERN = f"{CANONICAL_DATE_PATTERN}T{CANONICAL_TIME_PATTERN}Z"

_MICROS_PER_SECOND = 1_000_000
_SECONDS_PER_DAY = 86_400


def parse_iso_datetime(text: Sql) -> Sql:
    """Parse a trimmed ISO 8601 string to a UTC datetime, or null. Assume UTC if it has no zone."""
    local_text = replaced(
        text, r"^(\d{4})-?(\d\d)-?(\d\d)([T ][0-9:.]{1,15})?.*", "$1-$2-$3$4"
    )
    offset = first_match(text, r":[0-9:.]++([-+].+)", 1)
    offset_minutes = let(
        "hhmm",
        f"coalesce(int(replace({offset}, ':', '')), 0)",
        "hhmm DIV 100 * 60 + hhmm % 100",
    )
    utc_datetime = let(
        "shifted",
        f"timestampadd(MINUTE, -{offset_minutes}, try_cast({local_text} AS TIMESTAMP_NTZ))",
        "IF(year(shifted) >= 1 AND year(shifted) <= 9999, shifted, NULL)",
    )
    return f"""CASE WHEN NOT {is_full_match(text, _ISO_DATETIME_PATTERN)} THEN NULL
        WHEN endswith({text}, 'Z') AND contains({text}, '-')
            THEN try_cast(replace({text}, 'Z', '') AS TIMESTAMP_NTZ)
        ELSE {utc_datetime} END"""


def parse_date(text: Sql) -> Sql:
    """Parse a trimmed YYYY-M-D string to a date, or null if it is invalid."""
    return f"IF({is_full_match(text, _DATE)}, try_cast({text} AS DATE), NULL)"


def is_time_of_day(text: Sql) -> Sql:
    """Check whether a trimmed string is a valid time in H:M:S[.f] format."""
    return is_full_match(text, _TIME_OF_DAY)


def normalize_time_of_day(text: Sql) -> Sql:
    """Format a time of day as HH:MM:SS, with six fractional digits unless all are zero."""
    datetime_text = clock_text(
        f"try_cast(concat('1970-01-01 ', {text}) AS TIMESTAMP_NTZ)"
    )
    return f"substring_index({datetime_text}, 'T', -1)"


def is_ambiguous(text: Sql) -> Sql:
    """Check for a natural-language time ("last friday"), which needs manual review."""
    return matches(f"lower({text})", _NON_ISO_WORD_PATTERN)


def clock_text(utc_datetime: Sql) -> Sql:
    """Format a UTC datetime as YYYY-MM-DDTHH:MM:SS, plus six-digit microseconds if nonzero."""
    padded = "IF(length(printed) > 19, rpad(printed, 26, '0'), printed)"
    return let("printed", f"replace(string({utc_datetime}), ' ', 'T')", padded)


def utc_datetime_to_timestamp(utc_datetime: Sql) -> Sql:
    """Convert a UTC datetime to ``TIMESTAMP_LTZ``."""
    return f"CAST(concat(string({utc_datetime}), 'Z') AS TIMESTAMP_LTZ)"


def format_utc_timestamp(timestamp: Sql) -> Sql:
    """Format a timestamp as an ISO 8601 UTC string with a Z suffix."""
    utc_datetime = f"timestampadd(MICROSECOND, unix_micros({timestamp}), TIMESTAMP_NTZ '1970-01-01')"
    return f"concat({clock_text(utc_datetime)}, 'Z')"


def get_window_index(timestamp: Sql, seconds: int) -> Sql:
    """Return the index of the timestamp's tumbling window, counted from the Unix epoch."""
    micros = f"unix_micros({timestamp})"
    window_micros = f"{seconds * _MICROS_PER_SECOND}L"
    return f"(({micros} - pmod({micros}, {window_micros})) DIV {window_micros})"


def window_start(timestamp: Sql, seconds: int) -> Sql:
    """Return the start of the tumbling window that contains the timestamp."""
    return f"timestamp_seconds({get_window_index(timestamp, seconds)} * {seconds})"


def to_utc_date(timestamp: Sql) -> Sql:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int({get_window_index(timestamp, _SECONDS_PER_DAY)}))"
