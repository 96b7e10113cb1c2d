"""Queries that apply repair rules to dead letters, individually or as a full chain."""

from pyspark.sql import DataFrame, SparkSession

from lettermend.functions import json_values, temporal
from lettermend.functions.field_types import (
    CHECKED_TYPES,
    DECIMAL_TYPES,
    TEMPORAL_TYPES,
)
from lettermend.functions.json_values import to_text
from lettermend.functions.sql import Sql, lit, is_in
from lettermend.operators import fanout, merge, payloads, targets
from lettermend.operators.cells import IS_RECORD, IS_SCALAR
from lettermend.operators.frames import with_columns_once, spread
from lettermend.operators.payloads import EVENT_ID, PAYLOAD_JSON
from lettermend.operators.repair import chain, defaults, hygiene, keys, scalars, shapes
from lettermend.operators.repair.rule import EDITED_PAYLOAD
from lettermend.queries.deployment import FANOUT_FIELDS, PAYMENTS, open_for_reading
from lettermend.sources.warehouse import Warehouse

_LISTED_TYPES = ("STRING", "INT64", "BOOL", "TIMESTAMP", "RECORD")
_CELL_ACTION_COLUMNS = ("dlq_id", "field_name", "action")
_VALUE_JSON = "coalesce(value, 'null') AS value_json"


def repair_payloads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the full repair chain and return each payload with its fix notes in order."""
    warehouse = open_for_reading(spark, sf_dir)
    letters = chain.with_suspects(_load_targeted_letters(warehouse), warehouse.catalog)
    return chain.repair(letters, warehouse.catalog).selectExpr(
        "dlq_id",
        "target_table",
        f"{PAYLOAD_JSON} AS payload_json",
        "notes",
        f"size({chain.REVIEW_NOTES}) > 0 AS needs_review",
    )


def sanitize_payload_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Strip control characters from payload strings and flag the payloads that changed."""
    letters = payloads.with_payload_json(
        spread(open_for_reading(spark, sf_dir).letters())
    )
    return with_columns_once(
        letters, clean=json_values.strip_invalid_characters("payload_json")
    ).selectExpr(
        "dlq_id",
        "clean AS payload_json",
        "clean <> payload_json AS changed",
        f"IF(changed, {hygiene.CLEANING_NOTE}, NULL) AS note",
    )


def guard_payload_depth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each payload's nesting depth, with a review note if the depth caused its failure."""
    letters = payloads.with_payload_json(
        spread(open_for_reading(spark, sf_dir).letters())
    )
    return with_columns_once(
        letters, depth=json_values.depth("payload_json")
    ).selectExpr(
        "dlq_id",
        "depth",
        f"IF({hygiene.GUARD_DEPTH.applies}, {hygiene.depth_exceeded_note('depth')}, NULL) AS note",
    )


def flag_unknown_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return dead letters with fields not in the target schema, each with a review note."""
    warehouse = open_for_reading(spark, sf_dir)
    catalog = warehouse.catalog
    letters = targets.addressed(
        warehouse.letters(), catalog, f"NOT {targets.IS_SELECTED_FIELD}"
    )
    return (
        with_columns_once(letters, unknown=hygiene.UNKNOWN_FIELD_NAMES)
        .filter("size(unknown) > 0")
        .selectExpr(
            "dlq_id",
            "target_table",
            "size(unknown) AS unknown_count",
            f"{hygiene.unknown_fields_note('unknown')} AS note",
        )
    )


def slim_oversized_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shrink payloads rejected as oversized and list the affected fields."""

    def fields_with_action(action: str) -> Sql:
        return (
            f"sort_array(filter(edits, one -> one.action = {lit(action)}).field.name)"
        )

    return hygiene.SHRINK_OVERSIZED_ROWS.with_edits(
        _load_targeted_letters(open_for_reading(spark, sf_dir))
    ).selectExpr(
        "dlq_id",
        f"{fields_with_action('truncated')} AS truncated",
        f"{fields_with_action('dropped')} AS dropped",
        f"{fields_with_action('manual')} AS manual_fields",
        f"{json_values.to_json_object(EDITED_PAYLOAD)} AS payload_json",
    )


def limit_nesting_depth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the action for each value over the nesting limit in payloads rejected for depth."""
    return hygiene.LIMIT_NESTING.proposals(
        _load_targeted_letters(open_for_reading(spark, sf_dir))
    ).selectExpr(
        "dlq_id",
        "field_name",
        "int(evidence[0]) AS depth",
        "action",
        "IF(action = 'serialized', payload[field_name], NULL) AS serialized_text",
    )


def repair_event_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each payload's event ID, cleaned or replaced as needed."""
    return keys.REPAIR_EVENT_ID.proposals(
        _load_payloads(spark, sf_dir), every_letter=True
    ).selectExpr("dlq_id", f"{to_text('value')} AS event_id", "action")


def fill_merge_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find a value and source for each missing merge key, keying payments on ``payment_id``."""
    warehouse = open_for_reading(spark, sf_dir, merge_keys={PAYMENTS: "payment_id"})
    return keys.FILL_MERGE_KEY.proposals(_load_targeted_letters(warehouse)).selectExpr(
        "dlq_id",
        "merge_key",
        f"{to_text('new')} AS key_value",
        "nullif(action, 'unfilled') AS source",
        "get(evidence, 0) AS source_name",
    )


def fill_missing_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the default value and rule for each missing field. Event IDs have a separate rule."""
    rule = defaults.FILL_MISSING.limited_to(f"field.name <> {lit(EVENT_ID)}")
    return rule.proposals(
        _load_targeted_letters(open_for_reading(spark, sf_dir))
    ).selectExpr("dlq_id", "field_name", "action AS rule", _VALUE_JSON)


def repair_partition_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the dates and timestamps reset to the failure time after a partition error."""
    letters = _load_targeted_letters(open_for_reading(spark, sf_dir))
    return defaults.REPAIR_PARTITION_COLUMNS.proposals(letters).selectExpr(
        *_CELL_ACTION_COLUMNS, f"{to_text('value')} AS new_value"
    )


def repair_event_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each payload's event time, falling back to the failure time if it is unusable."""
    letters = _load_payloads(spark, sf_dir, keep="name = 'event_time'")
    return defaults.REPAIR_EVENT_TIME.proposals(letters).selectExpr(
        "dlq_id", "action", f"{to_text('value')} AS event_time"
    )


def coerce_integers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse string values in integer fields as integers."""
    return _load_parsed_strings(
        spark, sf_dir, ("INT64",), "bigint(standard_text) AS int_value"
    )


def coerce_floats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse string values in floating-point fields as finite doubles."""
    return _load_parsed_strings(
        spark, sf_dir, ("FLOAT64",), "double(standard_text) AS float_value"
    )


def coerce_decimals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse string values in decimal fields as exact decimals, if they fit the field's type."""
    return _load_parsed_strings(
        spark, sf_dir, DECIMAL_TYPES, "standard_text AS decimal_text"
    )


def coerce_booleans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse string values in boolean fields as booleans."""
    return _load_parsed_strings(
        spark, sf_dir, ("BOOL",), "boolean(standard_text) AS bool_value"
    )


def coerce_dates_and_times(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Normalize string values in temporal fields and flag ambiguous ones."""
    ambiguous_expr = f"{temporal.is_ambiguous('raw_value')} AS ambiguous"
    return _load_parsed_strings(
        spark, sf_dir, TEMPORAL_TYPES, "standard_text AS normalized", ambiguous_expr
    )


def repair_type_conversion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the action (coerce, null or review) for each suspect value in a conversion failure."""
    letters = _load_targeted_letters(
        open_for_reading(spark, sf_dir),
        is_in("field.type", CHECKED_TYPES),
        "event_type",
    )
    return scalars.REPAIR_CONVERSION.proposals(letters).selectExpr(
        *_CELL_ACTION_COLUMNS, "notes[0] AS note"
    )


def repair_reported_bad_value(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the action for each field holding the bad value quoted in the warehouse error."""
    return scalars.REPAIR_BAD_VALUE.proposals(
        _load_targeted_letters(open_for_reading(spark, sf_dir))
    ).selectExpr("dlq_id", "field_name", "bad_value", "action")


def normalize_timestamps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Normalize each timestamp to UTC or replace it with the failure time."""
    letters = _load_targeted_letters(
        open_for_reading(spark, sf_dir), "field.type = 'TIMESTAMP'"
    )
    return scalars.NORMALIZE_TIMESTAMPS.proposals(letters).selectExpr(
        *_CELL_ACTION_COLUMNS, f"{to_text('value')} AS new_value"
    )


def normalize_repeated_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Normalize repeated fields to typed arrays and report the positions that failed conversion."""
    letters = _load_targeted_letters(
        open_for_reading(spark, sf_dir),
        f"field.repeated AND {is_in('field.type', _LISTED_TYPES)}",
    )
    return shapes.NORMALIZE_LISTS.proposals(letters).selectExpr(
        "dlq_id",
        "field_name",
        "evidence[0] AS shape",
        "value AS items_json",
        f"slice(evidence, 2, {shapes.MAX_REPORTED_POSITIONS})::array<int> AS invalid_positions",
        "size(evidence) > 1 AS manual",
    )


def parse_record_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse string-encoded records where possible, applying only safe fixes."""
    letters = _load_targeted_letters(open_for_reading(spark, sf_dir), IS_RECORD)
    return shapes.PARSE_RECORD_STRINGS.proposals(letters).selectExpr(
        *_CELL_ACTION_COLUMNS,
        "IF(action = 'parsed', coalesce(get(evidence, 0), 'plain'), NULL) AS method",
        "IF(action = 'parsed', value, NULL) AS record_json",
    )


def null_incomplete_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each incomplete record's missing required fields and whether it is set to null."""
    warehouse = open_for_reading(spark, sf_dir)
    letters = _load_targeted_letters(warehouse, IS_RECORD)
    return (
        shapes.drop_incomplete_records(warehouse.catalog)
        .proposals(letters)
        .selectExpr(
            *_CELL_ACTION_COLUMNS,
            "size(evidence) AS missing_count",
            f"array_join(slice(evidence, 1, {shapes.MAX_REPORTED_PATHS}), '|') AS missing_paths",
        )
    )


def repair_named_array_field(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repair arrays in fields that the error reports as not repeated."""
    letters = _load_targeted_letters(open_for_reading(spark, sf_dir))
    return shapes.REPAIR_REPORTED_ARRAY.proposals(letters).selectExpr(
        *_CELL_ACTION_COLUMNS, _VALUE_JSON
    )


def repair_named_record_field(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repair values in fields that the error reports as not being a record."""
    letters = _load_targeted_letters(open_for_reading(spark, sf_dir))
    return shapes.REPAIR_REPORTED_RECORD.proposals(letters).selectExpr(
        *_CELL_ACTION_COLUMNS, _VALUE_JSON
    )


def reshape_scalar_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the action and resulting value for each object or array in a scalar field."""
    letters = _load_targeted_letters(open_for_reading(spark, sf_dir))
    return (
        shapes.RESHAPE.limited_to(IS_SCALAR)
        .proposals(letters)
        .selectExpr(*_CELL_ACTION_COLUMNS, _VALUE_JSON)
    )


def fan_out_list_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode each unrepaired payload into one row per combination of SKU and quantity."""
    return fanout.children(
        _load_targeted_letters(open_for_reading(spark, sf_dir)), FANOUT_FIELDS
    ).selectExpr(
        "dlq_id",
        "int(child_no) AS child_no",
        f"{merge.MERGE_KEY_VALUE} AS event_id",
        f"{PAYLOAD_JSON} AS payload_json",
    )


def _load_payloads(
    spark: SparkSession, sf_dir: str, keep: Sql | None = None
) -> DataFrame:
    return payloads.with_payload(
        spread(open_for_reading(spark, sf_dir).letters()), keep
    )


def _load_targeted_letters(
    warehouse: Warehouse, field_filter: Sql | None = None, *extra_fields: str
) -> DataFrame:
    """Load dead letters with resolved targets, pruning payloads to matching and extra fields."""
    keep = (
        field_filter and f"{targets.IS_SELECTED_FIELD} OR {is_in('name', extra_fields)}"
    )
    return targets.addressed(
        warehouse.letters(), warehouse.catalog, keep, field_filter or "true"
    )


def _load_parsed_strings(
    spark: SparkSession, sf_dir: str, types: tuple[str, ...], *results: Sql
) -> DataFrame:
    warehouse = open_for_reading(spark, sf_dir)
    parsed = scalars.parse_string_fields(warehouse.letters(), warehouse.catalog, *types)
    return parsed.selectExpr("dlq_id", "field_name", "raw_value", *results)
