"""Strict JSON parsing and canonical JSON serialization on top of Spark's VARIANT type.

A JSON *value* is represented as its canonical text, an array as an array of values and an object as
a map of values. This keeps a missing key (SQL null), ``null`` and ``""`` distinct, as well as
7 and "7".

*Canonical JSON* has no whitespace, keys sorted by code point at every level, minimal lowercase
escapes, and numbers without trailing fractional zeros.

These expressions never throw and have no depth or length limit: input that VARIANT would reject or
alter falls back to ``json_exact``.
"""

from collections.abc import Callable
from uuid import uuid4

from lettermend.functions import json_exact
from lettermend.functions.json_exact import OPENERS, STRING_PATTERN
from lettermend.functions.sql import Sql, is_in_word_set, typed_literal, let, lit
from lettermend.functions.text import all_matches, matches, replaced

NULL = "'null'"

_QUOTE, _BACKSLASH = lit('"'), lit("\\")
# JSON type by a value's first character. Any other character starts a number.
_JSON_TYPE_BY_FIRST_CHAR = {
    '"': "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}
# Characters that valid JSON can start with.
_FIRST_CHARACTERS = "".join(_JSON_TYPE_BY_FIRST_CHAR) + "-0123456789 \t\n\r"

# Input that VARIANT may alter: it rounds numbers that have an exponent or exceed 38 characters,
# sorts keys with a character in or next to the surrogate range by UTF-16 code unit, and replaces
# unpaired surrogates.
_LONG_NUMBER = r"[:,\[]\s*+-?[0-9][0-9.]{0,37}+(?:[0-9.]|[eE][-+]?[0-9]++\s*+[,\]}])"
_FAR = r"\x{D7FF}\x{10000}-\x{10FFFF}"
_FAR_CODE = "u[dD][7-9a-fA-F]"
# The scan for the end of a key stops at the next such character, which keeps matching linear.
_HIGH_CODE_POINT_KEY = (
    rf'(?:[{_FAR}]|\\{_FAR_CODE})(?:[^"\\{_FAR}]++|\\(?!{_FAR_CODE})[ -~])*+"\s*+:'
)
_HIGH = r"\\u[dD][89abAB].."
_LOW = r"\\u[dD][c-fC-F]"
# After another backslash, an apparent high surrogate escape may be literal text.
_UNPAIRED_SURROGATE = rf"{_HIGH}(?!{_LOW})|{_LOW}(?<!{_HIGH}{_LOW})|\\{_HIGH}"
_VARIANT_UNSAFE_UNICODE = (
    rf"(?=[\\{_FAR}])(?:{_HIGH_CODE_POINT_KEY}|{_UNPAIRED_SURROGATE})"
)
# Marks the end of the input during parsing. Randomly generated so that no payload can spoof it.
_END_SENTINEL = uuid4().hex
# Shorter input cannot hit VARIANT's nesting depth limit, which is the lowest of its limits.
_MAX_SAFE_LENGTH = 1000


def get_json_type(value: Sql) -> Sql:
    """Return the JSON type (string, number, boolean, null, object, array); SQL null if absent."""
    type_map = typed_literal(
        _JSON_TYPE_BY_FIRST_CHAR | dict.fromkeys("-0123456789", "number"),
        "map<string,string>",
    )
    return f"{type_map}[left({value}, 1)]"


def is_string(value: Sql) -> Sql:
    """Check whether the value is a string."""
    return f"startswith({value}, {_QUOTE})"


def is_array(value: Sql) -> Sql:
    """Check whether the value is an array."""
    return f"startswith({value}, '[')"


def is_object(value: Sql) -> Sql:
    """Check whether the value is an object."""
    return f"startswith({value}, '{{')"


def is_container(value: Sql) -> Sql:
    """Check whether the value is an object or an array."""
    return is_in_word_set(f"left({value}, 1)", OPENERS)


def has_escapes(value: Sql) -> Sql:
    """Check whether any string in the value contains a quote, backslash or control character."""
    return f"contains({value}, {_BACKSLASH})"


def is_missing(value: Sql) -> Sql:
    """Check whether the value is absent, null or the empty string."""
    return is_in_word_set(f"coalesce({value}, 'null')", ("null", '""'))


def is_empty(value: Sql) -> Sql:
    """Check whether the value is missing, false, zero, or an empty array or object."""
    return matches(
        f"coalesce({value}, 'null')",
        r'\A(?:null|false|""|\[]|\{}|-?[0.]+(?:[eE].+)?)\z',
    )


def to_text(value: Sql) -> Sql:
    """Return a string's decoded content, SQL null for null, or canonical JSON for other values."""
    content = f"substring({value}, 2, length({value}) - 2)"
    return f"""IF({is_string(value)},
        IF({has_escapes(value)}, {json_exact.unescape_string(value)}, {content}),
        IF({value} <> 'null', {value}, string(NULL)))"""


def to_json_string(text: Sql) -> Sql:
    """Encode arbitrary text as a JSON string."""
    needs_escapes = matches(text, r'["\\\x00-\x1F]')
    return f"IF({needs_escapes}, {_encode_json_string(text)}, {wrap_in_quotes(text)})"


def wrap_in_quotes(text: Sql) -> Sql:
    """Quote text that is known to need no escaping, such as a date, as a JSON string."""
    return f"concat({_QUOTE}, {text}, {_QUOTE})"


def serialized(value: Sql) -> Sql:
    """Encode the value's canonical JSON as a JSON string."""
    return wrap_in_quotes(replaced(value, r'["\\]', r"\\$0"))


def is_json(text: Sql) -> Sql:
    """Check whether arbitrary text is exactly one JSON value; never null."""
    return f"isnotnull({_parse_json(text, lit(''), str, canonical=False)})"


def is_json_object(text: Sql) -> Sql:
    """Check whether arbitrary text is exactly one JSON object; never null."""
    starts_with_brace = matches(text, r"\A\s*\{")
    return f"IF({starts_with_brace}, {is_json(text)}, false)"


def canonical(text: Sql, name: str | None = None) -> Sql:
    """Canonicalize JSON text, or just the object member ``name``; null if invalid or absent."""
    if name is None:
        return _parse_json(
            text, _written(_get_variant_field("$[0]", "variant")), json_exact.whole
        )
    member = _written(_get_variant_field(f'$[0]["{name}"]', "variant"))
    return _parse_json(
        text,
        member,
        lambda outline: f"{json_exact.extract_members(outline)}[{lit(name)}]",
    )


def parse_object(text: Sql, keep: Sql | None = None, is_value: bool = False) -> Sql:
    """Parse a JSON object into a map of key to JSON value; null for any other input.

    ``keep`` is a predicate on ``name`` that avoids the cost of converting unused members.
    ``is_value`` indicates that the text is already canonical, which produces a smaller plan.
    """

    def filter_members(members: Sql) -> Sql:
        return f"map_filter({members}, (name, part) -> {keep})" if keep else members

    members = filter_members(_get_variant_field("$[0]", "map<string,variant>"))
    converted = f"""transform_values(
        transform_values({members}, (name, part) -> to_json(part)),
        (name, written) -> {_CANONICAL_JSON_SQL})"""
    return _parse_json(
        text,
        converted,
        lambda outline: filter_members(json_exact.extract_members(outline)),
        not is_value,
    )


def items(text: Sql, is_value: bool = False) -> Sql:
    """Parse a JSON array into an array of JSON values; null for any other input."""
    elements = f"transform({_get_variant_field('$[0]', 'array<variant>')}, part -> to_json(part))"
    return _parse_json(
        text,
        f"transform({elements}, written -> {_CANONICAL_JSON_SQL})",
        json_exact.items,
        not is_value,
    )


def to_json_array(values: Sql) -> Sql:
    """Serialize an array of JSON values as a JSON array, skipping SQL nulls."""
    return f"concat('[', array_join({values}, ','), ']')"


def to_json_object(members: Sql) -> Sql:
    """Serialize a map of JSON values as a JSON object.

    Keys with only word characters need no escaping. Their members can also be sorted as text, since
    a key's closing quote sorts before all word characters.
    """
    key = json_exact.restore_surrogates(_encode_json_string("entry.key"))
    pair = f"concat({key}, ':', coalesce(entry.value, 'null'))"
    simple_pair = f"""concat({_QUOTE}, word, '":', coalesce(its_value, 'null'))"""
    has_simple_keys = matches("array_join(map_keys(by_name), '')", r"\A\w*+\z")
    pairs = f"""IF({has_simple_keys},
        sort_array(map_values(transform_values(by_name, (word, its_value) -> {simple_pair}))),
        transform(sort_array(map_entries(by_name)), entry -> {pair}))"""
    return f"concat('{{', array_join({let('by_name', members, pairs)}, ','), '}}')"


def wrapped_in(name: str, json_text: Sql) -> Sql:
    """Wrap JSON text in an object with the single key ``name``."""
    prefix = lit('{"' + name + '":')
    return f"concat({prefix}, {json_text}, '}}')"


def with_member(members: Sql, name: Sql, value: Sql) -> Sql:
    """Add or replace one member in a map of JSON values."""
    others = f"map_filter({members}, (other_name, other_value) -> other_name <> {name})"
    return f"map_concat(IF(isnull({members}[{name}]), {members}, {others}), map({name}, {value}))"


def depth(value: Sql) -> Sql:
    """Return the nesting depth: 0 for a scalar, 1 for a flat object or array."""
    brackets = replaced(value, rf'(?:{STRING_PATTERN}|[^"\[\]{{}}]++)++')
    level = f"seen[0] + IF({is_in_word_set('bracket', OPENERS)}, 1, -1)"
    return f"""aggregate(
        split({brackets}, ''), array(0, 0),
        (seen, bracket) -> array({level}, greatest(seen[0], seen[1])))[1]"""


def strip_invalid_characters(value: Sql) -> Sql:
    """Remove unpaired surrogates and control characters except tab, LF and CR from string values.

    In canonical JSON these are exactly the characters with a Unicode, ``b`` or ``f`` escape. Keys
    are left unchanged: their tokens include the colon, so they do not end in a quote.
    """
    tokens = all_matches(value, rf'{STRING_PATTERN}:?|[^"]++')
    cleaned = replaced("token", r"(\\\\)|\\[bf]|\\u....", "$1")
    cleaned_tokens = (
        f"transform({tokens}, token -> IF(endswith(token, {_QUOTE}), {cleaned}, token))"
    )
    return f"IF({has_escapes(value)}, array_join({cleaned_tokens}, ''), {value})"


def _parse_json(
    text: Sql,
    from_variant: Sql,
    from_outline: Callable[[Sql], Sql],
    canonical: bool = True,
) -> Sql:
    """Parse text as the VARIANT ``parsed`` if safe, else with ``json_exact``; null if invalid.

    Spark stops after the first complete value and ignores trailing text. The input is therefore
    wrapped in an array with a sentinel: it is exactly one value only if the sentinel is parsed as
    the second element.
    """
    wrapped = f"""concat('[', source, ',"{_END_SENTINEL}"]')"""
    may_be_non_ascii = (
        f"{has_escapes('source')} OR length(source) < octet_length(source)"
    )
    is_lossy = f"""{matches(wrapped, _LONG_NUMBER)}
        OR ({may_be_non_ascii}) AND {matches("source", _VARIANT_UNSAFE_UNICODE)}"""
    result = f"""CASE
        WHEN {_get_variant_field("$[1]", "string")} = '{_END_SENTINEL}' THEN {from_variant}
        WHEN octet_length(source) >= {_MAX_SAFE_LENGTH} OR {is_lossy}
            THEN {from_outline(json_exact.outline("source", canonical))} END"""
    # Skip clearly invalid input: the parser throws on it, which costs more than parsing valid JSON.
    is_invalid = (
        f"source = '' OR NOT contains({lit(_FIRST_CHARACTERS)}, left(source, 1))"
    )
    parsed = f"try_parse_json(IF({is_invalid} OR {is_lossy}, NULL, {wrapped}))"
    parse_expr = let("parsed", parsed, result)
    return let("source", text, parse_expr)


def _get_variant_field(path: str, data_type: str) -> Sql:
    return f"try_variant_get(parsed, {lit(path)}, {lit(data_type)})"


def _written(variant: Sql) -> Sql:
    return let("written", f"to_json({variant})", _CANONICAL_JSON_SQL)


def _encode_json_string(text: Sql) -> Sql:
    return _lower_case_escapes(f"btrim(to_json(array({text})), '[]')")


def _lower_case_escapes(json_text: Sql) -> Sql:
    tokens = all_matches(json_text, r"\\u....|\\.|[^\\]++")
    lowercased = f"IF(startswith(piece, {_BACKSLASH}), lower(piece), piece)"
    return f"array_join(transform({tokens}, piece -> {lowercased}), '')"


# Canonicalizes `written`, the JSON serialized by Spark. Most values need no changes.
_CANONICAL_JSON_SQL = (
    f"IF(contains(written, {lit(r'\u')}), {_lower_case_escapes('written')}, written)"
)
