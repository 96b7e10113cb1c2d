"""Validate payloads against the target schema and the configured rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lettermend.functions import field_types, json_values
from lettermend.functions.json_values import is_missing
from lettermend.functions.sql import Sql, compact, let, lit, struct, render_template
from lettermend.functions.text import is_full_match
from lettermend.operators import cells
from lettermend.operators.frames import with_columns_once
from lettermend.settings import Settings
from lettermend.sources.catalog import Catalog

# Maximum number of errors or notes included in a reason string.
_MAX_REASON_PARTS = 5

# The expected type of `node` if its value has a type mismatch, otherwise null.
_EXPECTED_TYPE = f"""CASE
    WHEN isnull(node.value) THEN NULL
    WHEN node.value = 'null' AND NOT node.item
        THEN IF(node.field.repeated AND node.level = 0, 'list', NULL)
    WHEN node.field.repeated AND NOT node.item
        THEN IF({json_values.is_array("node.value")}, NULL, 'list')
    WHEN node.field.type = 'RECORD' THEN IF({json_values.is_object("node.value")}, NULL, 'record')
    WHEN node.value = 'null' OR NOT {field_types.fits("node.field.type", "node.value")}
        THEN node.field.declared_type END"""

# Error messages for the violation `fault`. In an array nested inside a record, an element that
# should be a record but is not is reported as a missing field.
_MISSING_ERROR = """IF(fault.missing, concat(
    IF(fault.level = 0, 'missing_required_field:', 'missing_required_nested_field:'), fault.path),
    NULL)"""
_MISMATCH_ERROR = f"""IF(fault.item AND fault.expected = 'record' AND fault.level > 1,
    {render_template("missing_required_nested_field:{fault.path}")},
    {render_template("type_mismatch:{fault.path}:expected_{fault.expected}")})"""


def find_schema_violations(nodes: Sql) -> Sql:
    """Return a violation for each node that is ``missing``, not the ``expected`` type, or both."""
    violation = struct(
        path="node.path",
        level="node.level",
        item="node.item",
        null_list="node.value <=> 'null' AND node.field.repeated AND NOT node.item",
        missing=f"node.field.required AND {is_missing('node.value')}",
        expected=_EXPECTED_TYPE,
    )
    return f"""filter(
        transform({nodes}, node -> {violation}), fault -> fault.missing OR isnotnull(fault.expected))"""


def can_store(value: Sql, catalog: Catalog) -> Sql:
    """Check whether ``field`` can store a value. Tables accept null arrays; validation does not."""
    return f"forall({find_schema_violations(cells.flatten_nodes(value, catalog))}, fault -> fault.null_list)"


def bad_fields(catalog: Catalog) -> Sql:
    """Return the names of the fields that prevent a payload from being stored."""
    is_invalid = f"NOT {can_store(cells.FIELD_VALUE, catalog)}"
    return f"{cells.fields_where(is_invalid, cells.suspect_fields(catalog))}.name"


def refusal(catalog: Catalog, candidate_fields: Sql) -> Sql:
    """Return a payload's first ``bad_field`` and the ``message`` the target would reject it with.

    Null if all fields are valid and the merge key exists in both the payload and the target.
    """
    message = f"""CASE
        WHEN field.required AND {is_missing("value")}
            THEN {render_template("Missing required field: {field.name}")}
        WHEN {json_values.is_array("value")} AND NOT field.repeated
            THEN {render_template("Array specified for non-repeated field: {field.name}")}
        WHEN NOT ({cells.IS_SCALAR}) THEN {render_template("Type mismatch: {field.name}")}
        WHEN {json_values.is_object("value")}
            THEN {render_template("This field: {field.name} is not a record")}
        ELSE 'Cannot convert value (bad value): ' || {json_values.to_text("value")} END"""
    invalid_fields = cells.fields_where(
        f"NOT {can_store(cells.FIELD_VALUE, catalog)}", candidate_fields
    )
    field_errors = cells.transform_cells(
        struct(bad_field="field.name", message=message), invalid_fields
    )
    merge_key_error = struct(
        bad_field="merge_key", message=render_template("Type mismatch: {merge_key}")
    )
    return f"coalesce(get({field_errors}, 0), IF({has_valid_merge_key()}, NULL, {merge_key_error}))"


def has_valid_merge_key() -> Sql:
    """Check that the merge key is present in both the payload and the target schema."""
    return f"NOT {is_missing(_known_field_value('merge_key'))}"


def is_storable(catalog: Catalog) -> Sql:
    """Check whether a payload can be merged into its target without repair."""
    return f"{has_valid_merge_key()} AND size({bad_fields(catalog)}) = 0"


def storable(letters_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Filter dead letters with a resolved target to those that can be merged without repair."""
    return (
        with_columns_once(letters_df, storable=is_storable(catalog))
        .filter("storable")
        .drop("storable")
    )


def payload_errors(nodes: Sql, settings: Settings) -> Sql:
    """Return a payload's schema and rule violation messages, deduplicated and sorted."""
    schema_errors = f"transform({find_schema_violations(nodes)}, fault -> array({_MISSING_ERROR}, {_MISMATCH_ERROR}))"
    errors = compact(f"{_rule_violations(settings)} || flatten({schema_errors})")
    return f"sort_array(array_distinct({errors}))"


def format_reason(errors: Sql) -> Sql:
    """Join the first few errors or notes into one string, or return null if there are none."""
    return f"IF(size({errors}) > 0, array_join(slice({errors}, 1, {_MAX_REASON_PARTS}), ';'), NULL)"


def check_top_level(letters_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Validate each dead letter against its resolved target, ignoring array and record contents."""
    nodes = cells.transform_cells(cells.CELL_NODE, cells.suspect_fields(catalog))
    return with_columns_once(
        letters_df, errors=payload_errors(nodes, catalog.settings)
    ).selectExpr(
        "dlq_id",
        "size(errors) = 0 AS valid",
        "errors",
        f"{format_reason('errors')} AS reason",
    )


def check_records(letters_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Return one row per missing required subfield or non-record array element in RECORD fields."""
    record_fields = cells.suspect_fields(
        catalog, cells.fields_where("field.type = 'RECORD'")
    )
    nodes = f"flatten(transform({record_fields}, field -> {cells.flatten_nodes(cells.FIELD_VALUE, catalog)}))"
    element_error = (
        f"IF(fault.item AND fault.expected = 'record', {_MISMATCH_ERROR}, NULL)"
    )
    errors = f"""transform(
        {find_schema_violations(f"filter({nodes}, node -> node.level > 0)")},
        fault -> coalesce({_MISSING_ERROR}, {element_error}))"""
    return letters_df.selectExpr("dlq_id", f"explode({compact(errors)}) AS error")


def profile_fields(
    letters_df: DataFrame, catalog: Catalog, target_fields_df: DataFrame
) -> DataFrame:
    """Count absent, null, empty, mistyped and valid values for each top-level target field."""
    states = ("absent", "nulls", "empties", "misfits", "sound")
    state_expr = f"""CASE
        WHEN isnull(value) THEN 'absent'
        WHEN value = 'null' THEN 'nulls'
        WHEN value = '""' THEN 'empties'
        WHEN array_contains(misfits, field_name) THEN 'misfits'
        ELSE 'sound' END"""
    violations = find_schema_violations(
        cells.transform_cells(cells.CELL_NODE, cells.suspect_fields(catalog))
    )
    counts_df = (
        with_columns_once(letters_df, misfits=f"{violations}.path")
        .selectExpr(
            "target_table", "payload", "misfits", "explode(fields.name) AS field_name"
        )
        .selectExpr("*", "payload[field_name] AS value", f"{state_expr} AS state")
        .groupBy(F.col("target_table").alias("table_id"), "field_name")
        .pivot("state", list(states))
        .count()
    )
    top_level_df = target_fields_df.filter("NOT contains(field_path, '.')")
    return (
        top_level_df.selectExpr("table_id", "field_path AS field_name")
        .join(counts_df, ["table_id", "field_name"], "left")
        .fillna(0)
        .selectExpr(
            "table_id", "field_name", f"{' + '.join(states)} AS payloads", *states
        )
    )


def _known_field_value(field_name: Sql) -> Sql:
    """Return a field's payload value, or null if the target lacks the field and would drop it."""
    return f"IF(exists(fields, known -> known.name = {field_name}), payload[{field_name}], NULL)"


def _rule_violations(settings: Settings) -> Sql:
    """Return an array with an error or null per check: merge key, required fields and patterns."""
    checks = [
        f"IF({has_valid_merge_key()}, NULL, concat('merge_key_null:', merge_key))"
    ]
    for name in ("merge_key", *map(lit, settings.required_fields)):
        error = f"concat('missing_required_field:', {name})"
        checks.append(f"IF({is_missing(_known_field_value(name))}, {error}, NULL)")
    for name, pattern in settings.field_patterns.items():
        error = f"""CASE
            WHEN ruled = 'null' THEN NULL
            WHEN NOT {json_values.is_string("ruled")} THEN {lit(f"regex_not_string:{name}")}
            WHEN NOT {is_full_match(json_values.to_text("ruled"), pattern)}
                THEN {lit(f"regex_mismatch:{name}")} END"""
        checks.append(let("ruled", _known_field_value(lit(name)), error))
    return f"array({', '.join(checks)})"
