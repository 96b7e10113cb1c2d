"""Repair candidates for text that should be a JSON object.

A *candidate* is a ``struct<text, steps>``: the rewritten text and the names of the repair steps
applied. Candidates are ordered from least to most invasive, and the first valid object is selected.
Repairs do not track string quoting; an incorrect repair simply fails to parse.
"""

from lettermend.functions import json_values
from lettermend.functions.sql import Sql, let, lit, struct
from lettermend.functions.text import (
    CONTROL_CHAR_PATTERN,
    WHITESPACE_PATTERN,
    WHITESPACE_CHARS,
    is_blank,
    matches,
    replaced,
    trim_whitespace,
)

CANDIDATE_TYPE = "struct<text:string,steps:array<string>>"

_OBJECT_START = r"\A\s*\{"
_TRAILING_COMMA = rf",{WHITESPACE_PATTERN}*+(?=[}}\]])"
_UNQUOTED_KEY = rf"(?<=[{{,{WHITESPACE_PATTERN}])([A-Za-z_]\w*+){WHITESPACE_PATTERN}*+:"
_UNQUOTED_VALUE = rf"(:{WHITESPACE_PATTERN}*+)(?!(?:true|false|null)(?![\w-]))([A-Za-z_][\w-]*+)(?={WHITESPACE_PATTERN}*+[,}}])"
# Matches a trimmed line that needs no trailing comma.
_COMPLETE_LINE = r"\A[}\]]?\z|[{\[,]\z"


def build_candidate(text: Sql, *steps: str) -> Sql:
    """Build a candidate struct from the repaired text and its repair step names."""
    return struct(text=text, steps=f"array({', '.join(map(lit, steps))})")


def first_valid_object(candidates: Sql) -> Sql:
    """Return the first valid object candidate, canonicalized, or null. Later ones are skipped."""
    should_parse = f"isnull(winner.text) AND {matches('tried.text', _OBJECT_START)}"
    parsed = struct(text=json_values.canonical("tried.text"), steps="tried.steps")
    return f"""aggregate(
        {candidates}, CAST(NULL AS {CANDIDATE_TYPE}),
        (winner, tried) -> IF({should_parse}, {parsed}, winner),
        winner -> IF(isnull(winner.text), NULL, winner))"""


def starts_with_brace(text: Sql) -> Sql:
    """Check whether the trimmed text starts with an opening brace."""
    return f"startswith({trim_whitespace(text)}, '{{')"


def build_syntax_candidates(text: Sql) -> Sql:
    """Build candidates for text that starts like an object but is truncated or malformed."""
    unclosed_count = (
        "length(replace(broken, '}', '')) - length(replace(broken, '{', ''))"
    )
    repairs = {
        "closed_unbalanced_braces": f"concat(broken, repeat('}}', {unclosed_count}))",
        "removed_trailing_commas": _drop_trailing_commas("broken"),
        "added_missing_commas_between_fields": _insert_missing_commas("broken"),
        "quoted_unquoted_keys": _quote_keys("broken"),
        "quoted_bareword_values": _quote_values("broken"),
        "combined_json_normalization": _drop_trailing_commas(
            _quote_values(_quote_keys("broken"))
        ),
    }
    candidates = ", ".join(
        build_candidate(repaired, step) for step, repaired in repairs.items()
    )
    changed = f"filter(array({candidates}), (rewrite, place) -> place = 0 OR rewrite.text <> broken)"
    return f"IF({starts_with_brace(text)}, {let('broken', trim_whitespace(text), changed)}, array())"


def build_control_stripped_candidate(text: Sql) -> Sql:
    """Build a candidate with all control characters removed; null if the text has none."""
    cleaned = build_candidate(
        replaced(text, CONTROL_CHAR_PATTERN), "sanitized_json_control_chars"
    )
    return f"IF({matches(text, CONTROL_CHAR_PATTERN)}, {cleaned}, NULL)"


def build_wrapped_candidate(text: Sql) -> Sql:
    """Build a candidate that wraps blank text, a JSON array or a JSON scalar in an object."""
    wrap = json_values.wrapped_in
    is_null = matches(text, r"\A\s*null")
    is_array = matches(text, r"\A\s*\[")
    return f"""CASE
        WHEN {is_blank(text)}
            THEN {build_candidate(wrap("_empty_payload", "'true'"), "wrapped_empty_payload")}
        WHEN {is_null} OR NOT {json_values.is_json(text)} THEN NULL
        WHEN {is_array} THEN {build_candidate(wrap("_array_payload", text), "wrapped_array_payload")}
        ELSE {build_candidate(wrap("_scalar_payload", text), "wrapped_scalar_payload")} END"""


def build_record_candidates(text: Sql) -> Sql:
    """Build candidates for a record that a producer serialized as a string."""
    inner = "substring(sent, 2, length(sent) - 2)"
    for escape, character in (('\\"', '"'), ("\\\\", "\\")):
        inner = f"replace({inner}, {lit(escape)}, {lit(character)})"
    unwrapped = f"""IF(startswith(sent, '"') AND endswith(sent, '"'), {inner}, NULL)"""
    requoted = f"""IF(contains(sent, '"'), NULL, replace(sent, {lit("'")}, '"'))"""
    repairs = {
        "normalized_wrapped_json_string": unwrapped,
        "removed_trailing_commas": _drop_trailing_commas("sent"),
        "replaced_single_quotes_json": requoted,
        "normalized_wrapped_json_and_removed_trailing_commas": _drop_trailing_commas(
            unwrapped
        ),
    }
    candidates = ", ".join(
        build_candidate(repaired, step) for step, repaired in repairs.items()
    )
    return let(
        "sent", trim_whitespace(text), f"array({build_candidate(text)}, {candidates})"
    )


def _drop_trailing_commas(text: Sql) -> Sql:
    return replaced(text, _TRAILING_COMMA)


def _quote_keys(text: Sql) -> Sql:
    return replaced(text, _UNQUOTED_KEY, '"$1":')


def _quote_values(text: Sql) -> Sql:
    return replaced(text, _UNQUOTED_VALUE, '$1"$2"')


def _insert_missing_commas(text: Sql) -> Sql:
    """Append a comma to each line that is missing one when the next line starts a new member."""
    line_feed = lit("\n")
    lacks_comma = f"NOT {matches(trim_whitespace('line'), _COMPLETE_LINE)}"
    next_is_member = matches(
        trim_whitespace("get(all_lines, line_no + 1)"), r'(?s)\A".*:'
    )
    repaired_lines = f"""transform(all_lines, (line, line_no) -> IF(
        {lacks_comma} AND {next_is_member},
        concat(trim(TRAILING {lit(WHITESPACE_CHARS)} FROM line), ','), line))"""
    joined = f"IF(size(all_lines) > 2, array_join({repaired_lines}, {line_feed}), NULL)"
    return let("all_lines", f"split({text}, {line_feed})", joined)
