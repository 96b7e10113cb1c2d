"""Repair rule definition, with helpers to apply and audit rules.

A rule inspects selected fields of a dead letter and may propose an *edit* for each. ``apply_rules``
applies the edits; ``Rule.proposals`` lists them as a dry run, to audit one rule against a queue.

In addition to the input columns, a rule can reference ``payload``, ``fields`` and ``failed_at``, the
failure time as a UTC string. Its edit expression can also reference ``field``, ``value`` and ``cell``:
a struct of the value's ``kind`` and ``text``, plus any of the more expensive ``_CELL_ATTRIBUTES``
that the rule requests.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lettermend.functions import field_types, json_repair, json_values
from lettermend.functions.sql import (
    Sql,
    compact,
    typed_literal,
    first,
    let,
    lit,
    struct,
    render_template,
)
from lettermend.functions.temporal import format_utc_timestamp
from lettermend.functions.text import trim_whitespace
from lettermend.operators.cells import IS_SCALAR, transform_cells, fields_where
from lettermend.operators.frames import explode_structs, with_columns_once
from lettermend.operators.routing import MANUAL_PREFIX
from lettermend.sources.catalog import FIELD_ATTRIBUTE_TYPES, FIELD_TYPE

# A note with this prefix routes the dead letter to manual review instead of its target table.
NEEDS_REVIEW_PREFIX = f"{MANUAL_PREFIX}required_"

EMPTY_FIELD_ARRAY = typed_literal([], f"array<{FIELD_TYPE}>")
_EMPTY_STRING_ARRAY = "array()::array<string>"
_STATE_TYPE = f"struct<payload:map<string,string>,notes:array<string>,suspects:array<{FIELD_TYPE}>>"
_IS_STRING = json_values.is_string("value")
_TEXT = json_values.to_text("value")

_CELL_ATTRIBUTES = {
    # A string in a scalar field, coerced to the field's type.
    "coerced": f"""IF({_IS_STRING} AND field.type <> 'STRING' AND {IS_SCALAR},
        {field_types.to_typed_json("field.type", field_types.coerce_text("field.type", _TEXT))},
        NULL)""",
    # The elements of an array, or of a string-encoded array in a repeated field.
    "items": f"""IF({json_values.is_array("value")} OR {_IS_STRING} AND field.repeated,
        {json_values.items(trim_whitespace(_TEXT))}, NULL)""",
    # A string in a record field, parsed using the first repair that yields a valid JSON object.
    "record": f"""IF({_IS_STRING} AND field.type = 'RECORD',
        {json_repair.first_valid_object(json_repair.build_record_candidates(_TEXT))}, NULL)""",
}


def _apply_edits(payload: Sql) -> Sql:
    updated = json_values.with_member("edited", "one.field.name", "one.new")
    return f"aggregate(edits, {payload}, (edited, one) -> IF(isnull(one.new), edited, {updated}))"


# The payload with the `edits` column applied.
EDITED_PAYLOAD = _apply_edits("payload")


def edit(
    action: str,
    *notes: Sql,
    to: Sql = "string(NULL)",
    evidence: Sql = _EMPTY_STRING_ARRAY,
) -> Sql:
    """Build an edit struct for the current field: the action, fix notes and optional new value.

    Null notes are omitted. ``evidence`` is an array of strings used when auditing the rule.
    """
    notes_array = f"array({', '.join(notes)})" if notes else _EMPTY_STRING_ARRAY
    return struct(
        field="field", action=lit(action), new=to, notes=notes_array, evidence=evidence
    )


def note(template: str, **params: Sql) -> Sql:
    """Render a fix note, substituting the current field's name for ``{field}``."""
    return render_template(template, field="field.name", **params)


def review_note(template: str, **params: Sql) -> Sql:
    """Render a fix note that routes the dead letter to manual review."""
    return note(NEEDS_REVIEW_PREFIX + template, **params)


def field_named(name: Sql) -> Sql:
    """Look up a target field by name, falling back to a placeholder with a null type."""
    defaults = {"name": name, "required": "false", "repeated": "false"}
    placeholder = struct(**dict.fromkeys(FIELD_ATTRIBUTE_TYPES, "NULL") | defaults)
    return (
        f"coalesce({first('fields', 'known', f'known.name = {name}')}, {placeholder})"
    )


def fields_named(names: Sql) -> Sql:
    """Apply ``field_named`` to an array of names."""
    return f"transform({names}, wanted -> {field_named('wanted')})"


@dataclass(frozen=True)
class Rule:
    """A single repair rule, defined as SQL expressions.

    For rows matching ``applies``, ``edit`` is evaluated for each field in ``visits`` and returns an
    edit or null. ``given`` holds named expressions computed once per row, and ``reads`` lists the
    ``cell`` attributes that the edit uses. ``letter_note`` is an optional row-level note and may
    reference the rule's ``edits``.
    """

    applies: Sql = "true"
    given: Mapping[str, Sql] = field(default_factory=dict)
    visits: Sql | None = None
    edit: Sql | None = None
    reads: tuple[str, ...] = ()
    letter_note: Sql | None = None

    def limited_to(self, condition: Sql) -> "Rule":
        """Return a copy of the rule restricted to fields matching a condition on ``field``."""
        return replace(self, visits=fields_where(condition, self.visits))

    def with_edits(self, df: DataFrame) -> DataFrame:
        """Filter to the rows that the rule applies to and add an ``edits`` array column."""
        applicable_df = _with_context(df.filter(self.applies), [self])
        return with_columns_once(applicable_df, edits=self._own_edits())

    def proposals(self, df: DataFrame, every_letter: bool = False) -> DataFrame:
        """Return one row per edit, with ``field_name``, ``action`` and the resulting ``value``.

        If ``every_letter`` is true, the input is not filtered by ``applies``.
        """
        applicable_df = _with_context(
            df if every_letter else df.filter(self.applies), [self]
        )
        edits = self._own_edits()
        return explode_structs(
            applicable_df, edits, "field", "action", "new", "notes", "evidence"
        ).selectExpr(
            "*",
            "field.name AS field_name",
            "coalesce(new, payload[field.name]) AS value",
        )

    def _own_edits(self) -> Sql:
        return _build_edits(
            self.visits,
            self.edit,
            {name: _CELL_ATTRIBUTES[name] for name in self.reads},
        )


def coalesce_rules(*rules: Rule) -> Rule:
    """Combine rules so that each field is edited by the first applicable rule that selects it."""
    field_arrays = [f"IF({rule.applies}, {rule.visits}, array())" for rule in rules]
    branches = (
        f"WHEN array_contains({fields}, field) THEN {rule.edit}"
        for rule, fields in zip(rules, field_arrays)
    )
    return Rule(
        applies=" OR ".join(f"({rule.applies})" for rule in rules),
        given={name: value for rule in rules for name, value in rule.given.items()},
        visits=f"array_distinct(concat({', '.join(field_arrays)}))",
        edit=f"CASE {' '.join(branches)} END",
        reads=tuple(attribute for rule in rules for attribute in rule.reads),
    )


def apply_rules(
    df: DataFrame, rules: Sequence[Rule], condition: Sql = "true"
) -> DataFrame:
    """Apply the rules in order to the rows matching ``condition``.

    Updates ``payload``, appends to ``notes``, and adds every edited field to ``suspects``.
    Applicability is evaluated before any rule runs; each rule then sees the previous rule's output.

    The rules run as a single ``aggregate`` over the indices of the applicable ones, so a row only
    evaluates the rules that apply to it, and cell attributes appear in the query plan once instead
    of once per rule. The indices are a regular column, so the conditions benefit from Spark's
    codegen and subexpression elimination.
    """
    rule_indices = ", ".join(
        f"IF(({condition}) AND ({rule.applies}), {index}, -1)"
        for index, rule in enumerate(rules)
    )
    context = _build_context(df, rules, condition)
    context["rule_numbers"] = f"array_remove(array({rule_indices}), -1)"
    prepared_df = df.withColumns({name: F.expr(sql) for name, sql in context.items()})
    notes = "notes" if "notes" in df.columns else _EMPTY_STRING_ARRAY
    initial_state = struct(payload="payload", notes=notes, suspects="suspects")
    repaired_state = f"""aggregate(
        rule_numbers,
        {initial_state}::{_STATE_TYPE},
        (state, step) -> {_apply_step(rules)},
        state -> {_update_state(notes=f"array_distinct({compact('state.notes')})")})"""
    result = f"array(IF({condition}, {repaired_state}, {initial_state}))"
    return explode_structs(prepared_df, result, "payload", "notes", "suspects").drop(
        "rule_numbers"
    )


def _apply_step(rules: Sequence[Rule]) -> Sql:
    """Apply the rule at index ``step``, rebuilding ``state`` once for all of its edits."""
    cell_attributes = {}
    for name in sorted({name for rule in rules for name in rule.reads}):
        step_conditions = (
            f"step = {index}" for index, rule in enumerate(rules) if name in rule.reads
        )
        cell_attributes[name] = (
            f"IF({' OR '.join(step_conditions)}, {_CELL_ATTRIBUTES[name]}, NULL)"
        )
    edits = _build_edits(
        _dispatch_by_step(
            [
                (index, rule.visits or EMPTY_FIELD_ARRAY)
                for index, rule in enumerate(rules)
            ]
        ),
        _dispatch_by_step(
            [(index, rule.edit) for index, rule in enumerate(rules) if rule.edit]
        ),
        cell_attributes,
    )
    letter_note = "string(NULL)"
    for index, rule in enumerate(rules):
        if rule.letter_note:
            letter_note = f"IF(step = {index}, {rule.letter_note}, {letter_note})"
    changed_fields = (
        "filter(edits, one -> isnotnull(one.new) AND isnotnull(one.field.type)).field"
    )
    edited_state = _update_state(
        payload=_apply_edits("state.payload"),
        notes="concat(state.notes, array(remark), flatten(edits.notes))",
        suspects=f"state.suspects || {changed_fields}",
    )
    unedited_state = f"IF(isnull(remark), state, {_update_state(notes='state.notes || array(remark)')})"
    return let(
        "edits",
        let("payload", "state.payload", let("suspects", "state.suspects", edits)),
        let(
            "remark",
            letter_note,
            f"IF(size(edits) = 0, {unedited_state}, {edited_state})",
        ),
    )


def _dispatch_by_step(branches: Sequence[tuple[int, Sql]]) -> Sql:
    """Select the branch for ``step`` by binary search. Branches must be in ascending index order."""
    if len(branches) < 2:
        return branches[0][1] if branches else "NULL"
    mid = len(branches) // 2
    return f"IF(step < {branches[mid][0]}, {_dispatch_by_step(branches[:mid])}, {_dispatch_by_step(branches[mid:])})"


def _update_state(**updates: Sql) -> Sql:
    return struct(
        **{name: f"state.{name}" for name in ("payload", "notes", "suspects")} | updates
    )


def _build_edits(
    fields: Sql, cell_edit: Sql, cell_attributes: Mapping[str, Sql]
) -> Sql:
    cell = struct(
        kind=json_values.get_json_type("value"), text=_TEXT, **cell_attributes
    )
    return compact(transform_cells(let("cell", cell, cell_edit), fields))


def _with_context(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    return with_columns_once(df, **_build_context(df, rules))


def _build_context(
    df: DataFrame, rules: Sequence[Rule], condition: Sql = "true"
) -> dict[str, Sql]:
    context = {
        "failed_at": f"IF({condition}, {format_utc_timestamp('failed_timestamp')}, NULL)"
    }
    if "fields" not in df.columns:
        context["fields"] = EMPTY_FIELD_ARRAY
    for rule in rules:
        for name, value in rule.given.items():
            context[name] = f"IF({condition} AND ({rule.applies}), {value}, NULL)"
    return context
