"""Regex fast path for values that already conform to their field's schema.

Most values in a failed message are valid. A *settled* value is valid and already in canonical
form, including any arrays and records, so a single regex match lets it skip repair and validation.
False positives are not allowed, but false negatives are: they fall back to the full, exact path.
"""

import json
from typing import TYPE_CHECKING

from lettermend.functions.json_exact import STRING_PATTERN
from lettermend.functions.temporal import (
    CANONICAL_DATE_PATTERN,
    CANONICAL_TIME_PATTERN,
    CANONICAL_TIMESTAMP_PATTERN,
)
from lettermend.functions.text import literal_pattern

if TYPE_CHECKING:
    from lettermend.sources.catalog import Field

_DIGITS = r"-?\d{1,29}(?:\.\d{1,9})?"
_DECIMAL = f'(?:"{_DIGITS}"|{_DIGITS})'

_SCALAR_PATTERNS = {
    "INT64": r"-?\d{1,18}",
    "FLOAT64": r"-?\d{1,30}(?:\.\d+)?",
    "NUMERIC": _DECIMAL,
    "BIGNUMERIC": _DECIMAL,
    "BOOL": "(?:true|false)",
    "TIMESTAMP": f'"{CANONICAL_TIMESTAMP_PATTERN}"',
    "DATE": f'"{CANONICAL_DATE_PATTERN}"',
    "DATETIME": f'"{CANONICAL_DATE_PATTERN}T{CANONICAL_TIME_PATTERN}"',
    "TIME": f'"{CANONICAL_TIME_PATTERN}"',
}
_SEPARATOR = r"(?:,|(?=[\]}]))"


def settled_pattern(field: "Field") -> str:
    """Build a regex that matches valid, canonical JSON values for the field."""
    if field.type == "RECORD":
        sorted_children = sorted(field.children, key=lambda child: child.name)
        value_pattern = (
            r"\{" + "".join(map(_build_member_pattern, sorted_children)) + "}"
        )
    else:
        value_pattern = _SCALAR_PATTERNS.get(field.type, STRING_PATTERN)
    if field.repeated:
        return rf"\[(?:{value_pattern}{_SEPARATOR})*+]"
    return f'(?!""){value_pattern}' if field.required else f"(?:{value_pattern}|null)"


def _build_member_pattern(field: "Field") -> str:
    key_pattern = literal_pattern(json.dumps(field.name, ensure_ascii=False))
    return f"(?:{key_pattern}:{settled_pattern(field)}{_SEPARATOR})" + (
        "" if field.required else "?"
    )
