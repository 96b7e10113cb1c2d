"""Quoting and naming helpers for Spark SQL expressions."""

import json
import re
from collections.abc import Collection, Iterable
from datetime import datetime
from string import Formatter

Sql = str

# Quotes, backslashes, control characters, and the brace that would start a ${variable}.
_UNSAFE_IN_LITERAL = re.compile(r"['\\\x00-\x1f]|(?<=\$)\{")


def lit(value: str | int | bool | datetime | None) -> Sql:
    """Build an escaped SQL literal. All values from settings or tables are embedded this way."""
    if value is None:
        return "NULL"
    if isinstance(value, datetime):
        return f"TIMESTAMP_LTZ '{value.isoformat()}'"
    if isinstance(value, str):
        return (
            "'"
            + _UNSAFE_IN_LITERAL.sub(lambda match: f"\\u{ord(match[0]):04x}", value)
            + "'"
        )
    return str(value)


def column(name: str) -> Sql:
    """Quote a column or field name so that it can safely contain any character."""
    return "`" + name.replace("`", "``") + "`"


def typed_literal(value: dict | list | tuple, data_type: str) -> Sql:
    """Build a nested literal of the given type, which is constant-folded before the job starts."""
    return f"from_json({lit(json.dumps(value))}, {lit(data_type)})"


def render_template(template: str, **substitutions: Sql) -> Sql:
    """Fill each ``{placeholder}`` from ``substitutions``, defaulting to the column of that name."""
    parts = []
    for literal_text, placeholder, _, _ in Formatter().parse(template):
        if literal_text:
            parts.append(lit(literal_text))
        if placeholder:
            parts.append(substitutions.get(placeholder, placeholder))
    return f"concat({', '.join(parts)})"


def is_in(expression: Sql, values: Iterable[str | int]) -> Sql:
    """Check whether the expression equals any of the values; false if there are none."""
    literals = ", ".join(lit(value) for value in values)
    return f"{expression} IN ({literals})" if literals else "false"


def is_in_word_set(text: Sql, words: Collection[str]) -> Sql:
    """Check membership in a small set of words that contain no commas.

    Use this instead of ``is_in`` in lambdas and pinned columns. Spark evaluates those in
    interpreted mode, where every ``IN`` match throws an exception internally.
    """
    if not words or any("," in word for word in words):
        raise ValueError(f"expected some words without commas, not {words}")
    return f"(find_in_set({text}, {lit(','.join(words))}) > 0)"


def has_item(items: Sql, item: Sql) -> Sql:
    """Check whether an array contains a non-null item.

    Use this in lambdas, where ``array_contains`` throws internally, like ``IN``.
    """
    return f"exists({items}, each_item -> each_item = {item})"


def struct(**fields: Sql) -> Sql:
    """Build a struct with the given named fields."""
    return (
        "named_struct("
        + ", ".join(f"{lit(name)}, {sql}" for name, sql in fields.items())
        + ")"
    )


def let(name: str, value: Sql, body: Sql) -> Sql:
    """Evaluate ``value`` once and bind it to ``name`` within ``body``.

    SQL has no local variables. ``aggregate`` over an empty array passes its initial value directly
    to the finish function, avoiding the copy that ``transform`` on a one-element array would make.
    """
    return f"aggregate(array(), {value}, (start, none) -> start, {name} -> {body})"


def compact(items: Sql) -> Sql:
    """Remove nulls from an array."""
    return f"filter({items}, present -> isnotnull(present))"


def first(items: Sql, name: str, condition: Sql) -> Sql:
    """Return the first array element that satisfies the condition, or null."""
    return f"get(filter({items}, {name} -> {condition}), 0)"
