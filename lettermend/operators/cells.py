"""Iterate over cells: the fields of a letter's target schema paired with their payload values.

Per-cell expressions reference ``field``, a catalog field struct, and ``value``, which is null if
the field is absent from the payload. All of a letter's cells are processed within its own row, so
nothing here requires a shuffle.
"""

from pyspark.sql import DataFrame

from lettermend.functions import json_values
from lettermend.functions.sql import Sql, let, struct
from lettermend.functions.text import is_full_match
from lettermend.operators.frames import explode_structs
from lettermend.sources.catalog import FIELD_TYPE, Catalog

# The payload's value for `field`.
FIELD_VALUE = "payload[field.name]"
IS_SCALAR = "NOT field.repeated AND field.type <> 'RECORD'"
IS_RECORD = "field.type = 'RECORD'"
IS_SINGLE_RECORD = f"NOT field.repeated AND {IS_RECORD}"

# A cell, or an array element or record member nested in it. `level` is 0 for the cell itself.
_NODE_TYPE = (
    f"struct<path:string,level:int,item:boolean,field:{FIELD_TYPE},value:string>"
)
CELL_NODE = struct(
    path="field.name", level="0", item="false", field="field", value="value"
)


def fields_where(condition: Sql, fields: Sql = "fields") -> Sql:
    """Filter the fields by a condition on ``field``."""
    return f"filter({fields}, field -> {condition})"


def suspect_fields(catalog: Catalog, fields: Sql = "fields") -> Sql:
    """Return the fields that fail the fast pattern check, or are required but absent."""
    passes_precheck = is_full_match(
        f"concat(field.shape, {FIELD_VALUE})", catalog.settled_pattern
    )
    return fields_where(f"coalesce(NOT {passes_precheck}, field.required)", fields)


def transform_cells(body: Sql, fields: Sql = "fields") -> Sql:
    """Evaluate ``body`` for each field, preserving order."""
    return f"transform({fields}, field -> {let('value', FIELD_VALUE, body)})"


def explode_cells(letters: DataFrame, fields: Sql = "fields") -> DataFrame:
    """Explode each letter into one row per field, with ``field`` and ``value`` columns."""
    cell = struct(field="field", value=FIELD_VALUE)
    return explode_structs(
        letters, f"transform({fields}, field -> {cell})", "field", "value"
    )


def flatten_nodes(value: Sql, catalog: Catalog) -> Sql:
    """Flatten a value of ``field`` and its schema-defined descendants into a depth-first array.

    The tree is expanded one level at a time, so the expression size is independent of the schema.
    """
    element_node = struct(
        path="concat(node.path, '[', string(place), ']')",
        level="node.level + 1",
        item="true",
        field="node.field",
        value="listed_item",
    )
    member_node = struct(
        path="concat(node.path, '.', child.name)",
        level="node.level + 1",
        item="false",
        field="child",
        value="record[child.name]",
    )
    elements = json_values.items("node.value", is_value=True)
    element_nodes = f"transform({elements}, (listed_item, place) -> {element_node})"
    member_nodes = let(
        "record",
        json_values.parse_object("node.value", is_value=True),
        f"transform(scopes[node.field.scope], child -> {member_node})",
    )
    child_nodes = f"""CASE
        WHEN node.level <> open_level THEN array()
        WHEN node.field.repeated AND NOT node.item
            THEN IF({json_values.is_array("node.value")}, {element_nodes}, array())
        WHEN node.field.type = 'RECORD' AND {json_values.is_object("node.value")} THEN {member_nodes}
        ELSE array() END"""
    root = struct(
        path="field.name", level="0", item="false", field="field", value=value
    )
    return f"""aggregate(
        IF({IS_SCALAR}, array(), sequence(0, {max(catalog.levels - 1, 0)})),
        array({root}::{_NODE_TYPE}),
        (nodes, open_level) -> flatten(transform(nodes, node -> array(node) || {child_nodes})))"""
