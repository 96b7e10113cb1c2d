"""Fan-out: explode an array in a non-repeated field into one child row per element.

A configured field *fans out* if it is non-repeated in the target schema and the payload holds an
array of two or more elements. Multiple such fields produce their Cartesian product. Child rows are
only generated for merging; their validity is determined by checking each element once.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lettermend.functions import json_values
from lettermend.functions.sql import Sql, typed_literal, let, struct, render_template
from lettermend.operators import cells, validation
from lettermend.operators.frames import with_columns_once
from lettermend.sources.catalog import FIELD_ATTRIBUTE_TYPES, Catalog

# The values of `field` across a letter's child rows.
CHILD_VALUES = f"coalesce(choices[field.name], array({cells.FIELD_VALUE}))"
# One fix note per fan-out field, with its element count.
FANOUT_NOTES = "transform(map_entries(choices), one -> concat('fanout_', one.key, '_', size(one.value)))"

_CHILD_COUNT = (
    "aggregate(map_values(choices), 1L, (product, items) -> product * size(items))"
)
# Above this count, a letter's child rows are generated across multiple tasks.
_CHILDREN_PER_CHUNK = 4096


def with_choices(
    letters: DataFrame, fanout_fields: Sequence[str], where: Sql = "true"
) -> DataFrame:
    """Add ``choices``, a map from the name of each field that fans out to its elements."""
    is_non_repeated = (
        "exists(fields, known -> known.name = fanned AND NOT known.repeated)"
    )
    is_array = json_values.is_array("payload[fanned]")
    field_names = typed_literal(fanout_fields, "array<string>")
    array_fields = (
        f"filter({field_names}, fanned -> {where} AND {is_array} AND {is_non_repeated})"
    )
    entry = struct(
        name="fanned", items=json_values.items("payload[fanned]", is_value=True)
    )
    entries = f"transform({array_fields}, fanned -> {entry})"
    return with_columns_once(
        letters,
        choices=f"map_from_entries(filter({entries}, one -> size(one.items) > 1))",
    )


def children(
    letters: DataFrame, fanout_fields: Sequence[str], where: Sql = "true"
) -> DataFrame:
    """Generate one row per combination of elements, numbered by ``child_no``.

    The last field varies fastest. A child's key is its parent's key plus the index of each element,
    so replays are idempotent. Each child can be derived from its number alone, so large fan-outs
    are split into chunks and distributed across tasks before any payload is built.
    """
    with_counts = with_choices(letters, fanout_fields, where).selectExpr(
        "*", f"{_CHILD_COUNT} AS children"
    )
    small_fanouts = with_counts.filter(f"children <= {_CHILDREN_PER_CHUNK}").selectExpr(
        "*", "1L shares", "0L share"
    )
    num_chunks = f"least(ceil(children / {_CHILDREN_PER_CHUNK}), ceil(sqrt(children)))"
    num_partitions = int(letters.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    large_fanouts = (
        with_counts.filter(f"children > {_CHILDREN_PER_CHUNK}")
        .selectExpr("*", f"{num_chunks} AS shares")
        .selectExpr("*", "explode(sequence(0L, shares - 1)) AS share")
        .repartition(num_partitions, "dlq_id", "share")
    )
    child_numbers = "explode(sequence(share, children - 1, shares)) AS child_no"
    child_rows = with_columns_once(
        small_fanouts.union(large_fanouts).selectExpr("*", child_numbers),
        payload=_child_payload(),
    )
    return child_rows.drop("choices", "children", "shares", "share")


def _child_payload() -> Sql:
    """Build a child's payload, using the mixed-radix digits of ``child_no`` as element indexes."""
    sizes = "transform(map_values(choices), items -> size(items))"
    stride = f"aggregate(slice({sizes}, order + 2, size(choices)), 1L, (product, n) -> product * n)"
    index = f"int(child_no DIV {stride} % size(one.value))"
    selection = let(
        "place", index, struct(name="one.key", place="place", item="one.value[place]")
    )
    raw_key = "payload[merge_key]"
    parent_key = (
        f"IF({json_values.is_empty(raw_key)}, '', {json_values.to_text(raw_key)})"
    )
    suffixes = f"transform(picks, pick -> {render_template('__fanout_{pick.name}_{pick.place}')})"
    child_key = let(
        "key",
        f"{parent_key} || array_join({suffixes}, '')",
        json_values.to_json_string("key"),
    )
    inherited = "map_filter(payload, (name, held) -> isnull(choices[name]) AND name <> merge_key)"
    child_payload = let(
        "picks",
        f"transform(map_entries(choices), (one, order) -> {selection})",
        f"map_concat({inherited}, map_from_arrays(picks.name, picks.item), map(merge_key, {child_key}))",
    )
    return f"IF(size(choices) = 0, payload, {child_payload})"


def mark_fields_repeated(letters: DataFrame, fanout_fields: Sequence[str]) -> DataFrame:
    """Mark the ``fields`` that fan out as repeated, until ``restore_fields`` is called.

    Repair then converts each element instead of collapsing the array.
    """
    attributes = {name: f"field.{name}" for name in FIELD_ATTRIBUTE_TYPES}
    updated_field = f"IF(isnull(choices[field.name]), field, {struct(**attributes | {'repeated': 'true'})})"
    return with_columns_once(
        with_choices(letters, fanout_fields),
        fields=f"transform(fields, field -> {updated_field})",
        stored_fields="fields",
    )


def restore_fields(letters: DataFrame) -> DataFrame:
    """Undo ``mark_fields_repeated`` for ``fields`` and ``suspects``."""
    suspects = cells.fields_where(
        "array_contains(suspects.name, field.name)", "stored_fields"
    )
    return with_columns_once(letters, fields="stored_fields", suspects=suspects).drop(
        "stored_fields"
    )


def count_invalid_children(
    letters: DataFrame, catalog: Catalog, fanout_fields: Sequence[str]
) -> DataFrame:
    """Count the total and invalid child rows of each letter that fans out.

    A child is valid if all of its cells are, so the total and valid counts are products over cells.
    """
    valid_values = (
        f"filter({CHILD_VALUES}, choice -> {validation.can_store('choice', catalog)})"
    )
    suspects = cells.suspect_fields(
        catalog, cells.fields_where("field.name <> merge_key")
    )
    with_counts = with_columns_once(
        with_choices(letters, fanout_fields).filter("size(choices) > 0"),
        children=_CHILD_COUNT,
        storable=f"aggregate({suspects}, 1L, (product, field) -> product * size({valid_values}))",
    )
    return with_counts.selectExpr(
        "dlq_id",
        "children",
        "children - storable AS invalid_children",
        "children = storable AS accepted",
        "IF(children = storable, children, 0) AS rows_to_merge",
    )
