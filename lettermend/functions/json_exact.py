"""Fallback parser, built on string functions, for JSON that VARIANT rejects or alters.

VARIANT limits nesting depth and the length of keys and strings, rounds long numbers, and mishandles
surrogates. This parser is exact and has no limits, but is slower. One regex validates the grammar
between adjacent tokens, and a fold with a stack of open containers validates the rest.

The result is an *outline*: the text with its top-level commas and colons replaced by ``COMMA`` and
``COLON``. These control characters never occur in valid JSON, so an outline can be split
unambiguously.
"""

import json
import re

from lettermend.functions.sql import (
    Sql,
    is_in_word_set,
    typed_literal,
    let,
    lit,
    struct,
)
from lettermend.functions.text import (
    all_matches,
    first_match,
    matches,
    is_full_match,
    replaced,
)

STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
OPENERS, _CLOSERS = ("[", "{"), ("]", "}")
COMMA, COLON = "\x01", "\x02"
_SEPARATORS = {",": COMMA, ":": COLON}

# Spark strings cannot hold an unpaired surrogate, so in keys it is encoded as this marker (the
# unassigned code point just below the surrogate range) plus four hex digits. The marker itself is
# encoded the same way, which keeps keys distinct and preserves code point order.
SURROGATE_MARKER = chr(0xD7FF)

_WHITESPACE_PATTERN = r"[ \t\n\r]*+"
_STRICT_STRING = r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?"
_KEY_PATTERN = f"{_WHITESPACE_PATTERN}{_STRICT_STRING}{_WHITESPACE_PATTERN}:"
_LEAF = rf"(?>{_STRICT_STRING}|{_NUMBER}|true|false|null|\[{_WHITESPACE_PATTERN}]|\{{{_WHITESPACE_PATTERN}}})"
_CONTAINER_START = (
    rf"{_WHITESPACE_PATTERN}(?:\[(?!{_WHITESPACE_PATTERN}])|\{{{_KEY_PATTERN})"
)
_TOKEN_GRAMMAR = rf"(?:(?:{_CONTAINER_START})*+{_WHITESPACE_PATTERN}{_LEAF}[\]}} \t\n\r]*+(?:,(?:{_KEY_PATTERN})?+(?!\z)|\z))++"

# Canonical forms of the escapes that must stay escaped, and of the escaped slash.
_CANONICAL_ESCAPES = {
    f"\\u{code:04x}": json.dumps(chr(code))[1:-1] for code in (*range(32), 34, 92)
}
_CANONICAL_ESCAPES["\\/"] = "/"


def outline(text: Sql, canonical: bool) -> Sql:
    """Parse text into an outline, optionally canonical; null unless exactly one JSON value."""
    delimited = _normalize_escapes(_minify(text)) if canonical else text
    for char, separator in _SEPARATORS.items():
        delimiter_pattern = rf'\G((?:{STRING_PATTERN}|[^"{char}]++)*+){char}'
        delimited = replaced(delimited, delimiter_pattern, f"$1{separator}")
    tokens = all_matches(
        delimited, rf'[\[\]{{}}]|(?:{STRING_PATTERN}|[^"\[\]{{}}]++)++'
    )

    # Prepend the closing bracket so that a single regex can validate it against the content.
    member_pattern = f"[^{COMMA}{COLON}]++{COLON}[^{COMMA}]++{COMMA}?"
    is_valid = is_full_match(
        "token || stack[0]",
        rf"]\[[^{COLON}]*+|}}\{{{_WHITESPACE_PATTERN}(?:{member_pattern})*+",
    )
    content = (
        f"IF(token = '}}', {_sort_and_deduplicate_members('stack[0]')}, stack[0])"
        if canonical
        else "stack[0]"
    )
    container = f"IF({is_valid}, {content} || token, NULL)"
    for char, separator in _SEPARATORS.items():
        container = (
            f"replace({container}, IF(size(stack) > 2, {lit(separator)}, ''), '{char}')"
        )
    parsed = f"""aggregate({tokens}, array('')::array<string>, (stack, token) -> CASE
            WHEN {is_in_word_set("token", OPENERS)} THEN array(token) || stack
            WHEN {is_in_word_set("token", _CLOSERS)}
                THEN array(get(stack, 1) || {container}) || slice(stack, 3, size(stack))
            WHEN size(stack) = 1 AND contains(token, {lit(COMMA)}) THEN NULL
            ELSE array(stack[0] || token) || slice(stack, 2, size(stack)) END,
        stack -> IF(size(stack) = 1, stack[0], NULL))"""
    return f"IF({is_full_match(text, _TOKEN_GRAMMAR)}, {parsed}, NULL)"


def whole(outlined: Sql) -> Sql:
    """Convert an outline back to JSON text."""
    return f"replace(replace({outlined}, {lit(COMMA)}, ','), {lit(COLON)}, ':')"


def items(outlined: Sql) -> Sql:
    """Return the JSON text of each element in an array outline; null for any other value."""
    return f"array_remove(split({_strip_brackets(outlined, '[')}, {lit(COMMA)}), '')"


def extract_members(outlined: Sql) -> Sql:
    """Return a map of key to JSON text for a canonical object outline; null for any other value."""
    raw_members = (
        f"str_to_map({_strip_brackets(outlined, '{')}, {lit(COMMA)}, {lit(COLON)})"
    )
    non_null_members = f"map_filter({raw_members}, (token, held) -> isnotnull(held))"
    return (
        f"transform_keys({non_null_members}, (token, held) -> {_decode_key('token')})"
    )


def unescape_string(string: Sql) -> Sql:
    """Decode a canonical JSON string in chunks, since it may exceed the parser's length limit."""
    chunks = replaced(string, r'\G"?(?:[^"\\]|\\u....|\\.){1000000}+', '$0","')
    return f"array_join(from_json(concat('[', {chunks}, ']'), 'array<string>'), '')"


def restore_surrogates(quoted_key: Sql) -> Sql:
    """Decode the surrogate markers in a key to restore its canonical JSON form."""
    escaped = replaced(quoted_key, f"{SURROGATE_MARKER}(?=d[89a-f])", r"\\u")
    return f"replace({escaped}, '{SURROGATE_MARKER}d7ff', '{SURROGATE_MARKER}')"


def _strip_brackets(outlined: Sql, bracket: str) -> Sql:
    return first_match(outlined, rf"(?s)\A{re.escape(bracket)}(.*).", 1)


def _decode_key(string: Sql) -> Sql:
    escaped = f"replace({string}, '{SURROGATE_MARKER}', '{SURROGATE_MARKER}d7ff')"
    return unescape_string(
        replaced(escaped, r"\G((?:[^\\]++|\\(?!ud).)*+)\\u", f"$1{SURROGATE_MARKER}")
    )


def _minify(text: Sql) -> Sql:
    """Strip whitespace, trailing fractional zeros and the sign of zero from valid JSON."""
    keep_pattern = rf"({STRING_PATTERN}|-?[0-9.]++[eE][-+]?[0-9]++|[0-9]++)"
    drop_pattern = r"\s++|-(?=[0.]++(?![1-9]))|\.0++(?![1-9])"
    return replaced(
        text, rf"{keep_pattern}|{drop_pattern}|(\.(?:0*+[1-9])++)0*+", "$1$2"
    )


def _normalize_escapes(text: Sql) -> Sql:
    """Rewrite valid JSON to use only the required escapes."""
    tokens = all_matches(text, r"(?i)\\ud[89ab]..\\ud[c-f]..|\\u....|\\.|[^\\]++")
    return f"""array_join(transform({tokens}, piece -> CASE
        WHEN NOT {matches("piece", r"\A\\[u/]")} THEN piece
        WHEN {is_full_match("piece", r"(?i)\\ud[89a-f]..")} THEN lower(piece)
        ELSE coalesce({typed_literal(_CANONICAL_ESCAPES, "map<string,string>")}[lower(piece)],
                      string(try_parse_json(concat('"', piece, '"')))) END), '')"""


def _sort_and_deduplicate_members(open_object: Sql) -> Sql:
    """Sort the members of an unclosed object outline by key, keeping the last duplicate."""
    key = _decode_key(f"substring_index(member, {lit(COLON)}, 1)")
    entries = f"""transform(split(substr({open_object}, 2), {lit(COMMA)}),
        (member, place) -> {struct(name=key, place="place", member="member")})"""
    deduped = "filter(ordered, (one, place) -> NOT one.name <=> get(ordered, place + 1).name).member"
    return let(
        "ordered",
        f"sort_array({entries})",
        f"'{{' || array_join({deduped}, {lit(COMMA)})",
    )
