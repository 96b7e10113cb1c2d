"""SQL expressions for trimming, cleaning and searching text."""

import re
from collections.abc import Iterable

from lettermend.functions.sql import Sql, lit

# Unicode whitespace characters and the equivalent regex character class.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008"
    "\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
WHITESPACE_PATTERN = r"\p{IsWhite_Space}"

CONTROL_CHAR_PATTERN = r"[\x00-\x1F]"
# Control characters other than tab, line feed and carriage return.
INVALID_CONTROL_CHAR_PATTERN = r"[\x00-\x08\x0B\x0C\x0E-\x1F]"


def trim_whitespace(text: Sql) -> Sql:
    """Strip leading and trailing Unicode whitespace. Spark's ``trim`` only removes spaces."""
    return f"btrim({text}, {lit(WHITESPACE_CHARS)})"


def is_blank(text: Sql) -> Sql:
    """Check whether the text is null, empty or only whitespace."""
    return f"(coalesce({trim_whitespace(text)}, '') = '')"


def label(text: Sql) -> Sql:
    """Normalize text to a grouping key: trim, uppercase and replace null with an empty string."""
    return f"coalesce(upper({trim_whitespace(text)}), '')"


def truncate_text(text: Sql, max_length: int = 200) -> Sql:
    """Truncate text for use in a reason message. Null becomes an empty string."""
    return f"coalesce(left({text}, {max_length}), '')"


def literal_pattern(text: str) -> str:
    """Escape text so that it matches literally in a regex."""
    return re.sub(r'[^\w" ]', lambda match: rf"\x{{{ord(match[0]):x}}}", text)


def matches(text: Sql, pattern: str) -> Sql:
    """Check whether the pattern matches anywhere in the text."""
    return f"regexp_like({text}, {lit(pattern)})"


def is_full_match(text: Sql, pattern: str) -> Sql:
    """Check whether the entire text matches. Unlike ``$``, this rejects a trailing newline."""
    return matches(text, rf"\A(?:{pattern})\z")


def replaced(text: Sql, pattern: str, replacement: str = "") -> Sql:
    """Replace every match of the pattern in the text."""
    return f"regexp_replace({text}, {lit(pattern)}, {lit(replacement)})"


def all_matches(text: Sql, pattern: str, group: int = 0) -> Sql:
    """Return all matches of the pattern as an array."""
    return f"regexp_extract_all({text}, {lit(pattern)}, {group})"


def first_match(text: Sql, pattern: str, group: int = 0) -> Sql:
    """Return the first match of the pattern, or null if there is none."""
    return f"get({all_matches(text, pattern, group)}, 0)"


def contains_any_phrase(text: Sql, phrases: Iterable[str]) -> Sql:
    """Check whether the lowercased text contains any of the phrases. The result is never null."""
    conditions = [
        f"contains(lower(coalesce({text}, '')), {lit(phrase)})" for phrase in phrases
    ]
    return "(" + (" OR ".join(conditions) or "false") + ")"
