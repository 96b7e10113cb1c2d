"""Apply all repair rules in order and validate the repaired payloads."""

from pyspark.sql import DataFrame

from lettermend.functions.field_types import DECIMAL_TYPES
from lettermend.functions.json_values import is_string
from lettermend.functions.sql import Sql, is_in_word_set, has_item, let, lit
from lettermend.functions.temporal import CANONICAL_TIMESTAMP_PATTERN
from lettermend.functions.text import is_full_match
from lettermend.operators import cells, fanout, validation
from lettermend.operators.frames import with_columns_once
from lettermend.operators.repair import defaults, hygiene, keys, scalars, shapes
from lettermend.operators.repair.rule import NEEDS_REVIEW_PREFIX, Rule, apply_rules
from lettermend.sources.catalog import Catalog

# The entries in `notes` that require manual review and block replay.
REVIEW_NOTES = (
    f"filter(notes, one_note -> startswith(one_note, {lit(NEEDS_REVIEW_PREFIX)}))"
)

_IS_STANDARD_TIMESTAMP = is_full_match(
    cells.FIELD_VALUE, f'"{CANONICAL_TIMESTAMP_PATTERN}"'
)


def standard_rules(catalog: Catalog) -> tuple[Rule, ...]:
    """Return the rule chain: error-specific repairs first, then those applied to every payload."""
    return (
        hygiene.GUARD_DEPTH,
        keys.REPAIR_EVENT_ID,
        defaults.FILL_REPORTED,
        hygiene.FLAG_UNKNOWN_FIELDS,
        defaults.FILL_REQUIRED,
        scalars.REPAIR_CONVERSION,
        shapes.REPAIR_REPORTED_ARRAY,
        shapes.REPAIR_REPORTED_RECORD,
        scalars.REPAIR_BAD_VALUE,
        hygiene.SHRINK_OVERSIZED_ROWS,
        hygiene.LIMIT_NESTING,
        defaults.REPAIR_PARTITION_COLUMNS,
        defaults.REPAIR_EVENT_TIME.limited_to(f"{_IS_STANDARD_TIMESTAMP} IS NOT TRUE"),
        defaults.BACKFILL_REQUIRED,
        _build_schema_repair_rule(catalog),
        keys.FILL_MERGE_KEY,
    )


def with_suspects(df: DataFrame, catalog: Catalog, where: Sql = "true") -> DataFrame:
    """Add ``suspects``, the potentially invalid fields that repair and validation focus on."""
    return with_columns_once(
        df, suspects=f"IF({where}, {cells.suspect_fields(catalog)}, array())"
    )


def repair(df: DataFrame, catalog: Catalog, where: Sql = "true") -> DataFrame:
    """Sanitize and repair ``payload`` and add ``notes``. Requires the ``suspects`` column."""
    sanitized_df = hygiene.sanitize(df, where)
    rules = standard_rules(catalog)
    fanout_fields = catalog.settings.fanout_fields
    if not fanout_fields:
        return apply_rules(sanitized_df, rules, where)
    if catalog.settings.fanout_after_reshape:
        repaired_df = apply_rules(sanitized_df, rules, where)
    else:
        marked_df = fanout.mark_fields_repeated(sanitized_df, fanout_fields)
        repaired_df = fanout.restore_fields(apply_rules(marked_df, rules, where))
    return with_columns_once(
        fanout.with_choices(repaired_df, fanout_fields),
        notes=f"notes || {fanout.FANOUT_NOTES}",
    )


def remaining_errors(catalog: Catalog, strict: Sql = "false") -> Sql:
    """Return the validation errors of a repaired record, or of all its fan-out children.

    A null array is an error, unless it was nulled to fit the row size limit and ``strict`` is
    false.
    """
    values = (
        fanout.CHILD_VALUES
        if catalog.settings.fanout_fields
        else f"array({cells.FIELD_VALUE})"
    )
    field_nodes = f"flatten(transform({values}, checked -> {cells.flatten_nodes('checked', catalog)}))"
    is_dropped_for_size = f"array_contains(notes, {hygiene.DROPPED_FOR_SIZE_NOTE})"
    fields_to_validate = cells.fields_where(
        f"{strict} OR NOT {is_dropped_for_size}",
        cells.suspect_fields(catalog, "suspects"),
    )
    nodes = f"flatten(transform({fields_to_validate}, field -> {field_nodes}))"
    return validation.payload_errors(nodes, catalog.settings)


def _build_schema_repair_rule(catalog: Catalog) -> Rule:
    """Build a single-pass rule that repairs each suspect value based on its schema and shape.

    Decimals are visited even when valid, because parsing one from a string always adds a note.
    Strings in non-repeated STRING fields are skipped, because none of these repairs apply.
    """
    is_suspect = f"{has_item('doubted', 'field.name')} OR {is_in_word_set('field.type', DECIMAL_TYPES)}"
    is_text = f"field.type = 'STRING' AND NOT field.repeated AND {is_string(cells.FIELD_VALUE)}"
    fields_to_repair = cells.fields_where(
        f"({is_suspect}) AND {cells.FIELD_VALUE} <> 'null' AND NOT ({is_text})"
    )
    single_value_rules = (
        shapes.drop_incomplete_records(catalog),
        shapes.PARSE_RECORD_STRINGS,
        shapes.RESHAPE,
        scalars.COERCE_STRINGS,
        scalars.NORMALIZE_TIMESTAMPS,
    )
    first_edit = f"coalesce({', '.join(rule.edit for rule in single_value_rules)})"
    return Rule(
        visits=let("doubted", "suspects.name", fields_to_repair),
        edit=f"IF(field.repeated, {shapes.NORMALIZE_LISTS.edit}, {first_edit})",
        reads=("coerced", "items", "record"),
    )
