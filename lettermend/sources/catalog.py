"""Schema catalog for the target tables."""

import json
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from lettermend.settings import Settings
from lettermend.sources.settled import settled_pattern

# Maps field type aliases to their canonical names.
_TYPE_ALIASES = {"INTEGER": "INT64", "FLOAT": "FLOAT64", "BOOLEAN": "BOOL"}

# Spark types for scalar fields. Others, including BIGNUMERIC, TIME and JSON, are stored as strings.
_SPARK_TYPES = {
    "INT64": LongType(),
    "FLOAT64": DoubleType(),
    "NUMERIC": DecimalType(38, 9),
    "BOOL": BooleanType(),
    "TIMESTAMP": TimestampType(),
    "DATE": DateType(),
    "DATETIME": TimestampNTZType(),
}

# Field metadata used in SQL expressions. `scope` is the key for a record's child fields in the
# target's `scopes` map, and `shape` selects the field's branch of `Catalog.settled_pattern`.
FIELD_ATTRIBUTE_TYPES = {
    "name": "string",
    "type": "string",
    "declared_type": "string",
    "required": "boolean",
    "repeated": "boolean",
    "scope": "string",
    "shape": "string",
}
FIELD_TYPE = f"struct<{','.join(map(':'.join, FIELD_ATTRIBUTE_TYPES.items()))}>"


@dataclass(frozen=True)
class Field:
    """A top-level column or nested field of a target table."""

    name: str
    declared_type: str
    mode: str = "NULLABLE"
    children: tuple["Field", ...] = ()

    @property
    def type(self) -> str:
        """The canonical name of the field's type."""
        return _TYPE_ALIASES.get(self.declared_type, self.declared_type)

    @property
    def required(self) -> bool:
        """Whether the field requires a value."""
        return self.mode == "REQUIRED"

    @property
    def repeated(self) -> bool:
        """Whether the field is an array."""
        return self.mode == "REPEATED"

    @property
    def levels(self) -> int:
        """The field's maximum nesting depth, counting both arrays and records."""
        return self.repeated + max(
            (1 + child.levels for child in self.children), default=0
        )

    @property
    def spark_type(self) -> DataType:
        """The Spark data type used to store the field."""
        if self.children:
            base_type = _to_struct_type(self.children)
        else:
            base_type = _SPARK_TYPES.get(self.type, StringType())
        return ArrayType(base_type) if self.repeated else base_type


@dataclass(frozen=True)
class TargetTable:
    """A table that replayed messages are merged into."""

    table_id: str
    fields: tuple[Field, ...]
    merge_key: str

    @property
    def key_field(self) -> Field | None:
        """The merge key field, or None if the table lacks it and so cannot be merged into."""
        return next(
            (field for field in self.fields if field.name == self.merge_key), None
        )

    @property
    def layout(self) -> StructType:
        """The table's Spark schema, including nested fields."""
        return _to_struct_type(self.fields)


class Catalog:
    """Target tables indexed by ID, with the settings used to resolve each message's target.

    Each message is joined to its target's row in ``as_table``, and expressions iterate over that
    row's fields. This keeps plan size and per-message cost independent of the number of targets.
    """

    def __init__(self, targets: Iterable[TargetTable], settings: Settings):
        self.targets = {target.table_id: target for target in targets}
        self.settings = settings
        # Targets with identical schemas share one tuple of fields, which is serialized only once.
        self._schemas = {
            id(target.fields): target.fields for target in self.targets.values()
        }

    @classmethod
    def from_rows(cls, rows: Iterable[tuple], settings: Settings) -> "Catalog":
        """Build a catalog from rows of the ``target_fields`` table."""
        entries_by_table = defaultdict(set)
        for table_id, path, ordinal, field_type, mode in rows:
            entries_by_table[table_id].add((ordinal, path, field_type, mode))
        build_fields = cache(_build_field_tree)
        merge_keys = settings.merge_keys
        targets = (
            TargetTable(
                table_id,
                build_fields(frozenset(entries)),
                merge_keys.get(table_id, settings.merge_key),
            )
            for table_id, entries in sorted(entries_by_table.items())
        )
        return cls(targets, settings)

    @cached_property
    def levels(self) -> int:
        """The maximum nesting depth across all targets, counting both arrays and records."""
        return max((field.levels for field in self._top_level()), default=0)

    @cached_property
    def settled_pattern(self) -> str:
        """A regex for a top-level field's ``shape`` prefix followed by a valid, canonical value."""
        return "|".join(prefix + pattern for pattern, prefix in self._shapes.items())

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``target_table`` with its ``merge_key``, ``fields`` and ``scopes``."""
        return spark.createDataFrame(self._described).selectExpr(
            "inline(targets)",
            f"from_json(fields, 'array<{FIELD_TYPE}>') AS fields",
            f"from_json(scopes, 'map<string,array<{FIELD_TYPE}>>') AS scopes",
        )

    @cached_property
    def _described(self) -> pa.Table:
        rows = {}
        for schema_id, fields in self._schemas.items():
            scopes = dict(self._describe("", fields))
            fields_json = json.dumps(scopes.pop(""))
            rows[schema_id] = {
                "targets": [],
                "fields": fields_json,
                "scopes": json.dumps(scopes),
            }
        for target in self.targets.values():
            entry = {"target_table": target.table_id, "merge_key": target.merge_key}
            rows[id(target.fields)]["targets"].append(entry)
        return pa.Table.from_pylist(list(rows.values()))

    @cached_property
    def _shapes(self) -> dict[str, str]:
        counts = Counter(map(settled_pattern, self._top_level()))
        return {
            pattern: f"{rank}:"
            for rank, (pattern, _) in enumerate(counts.most_common())
        }

    def _top_level(self) -> Iterator[Field]:
        return (field for fields in self._schemas.values() for field in fields)

    def _describe(
        self, scope: str, fields: tuple[Field, ...]
    ) -> Iterator[tuple[str, list[dict]]]:
        child_scopes = {
            field.name: f"{scope}/{field.name}"
            for field in fields
            if field.type == "RECORD"
        }
        yield scope, [
            {
                "name": field.name,
                "type": field.type,
                "declared_type": field.declared_type,
                "required": field.required,
                "repeated": field.repeated,
                "scope": child_scopes.get(field.name),
                "shape": self._shapes.get(settled_pattern(field)),
            }
            for field in fields
        ]
        for field in fields:
            if field.name in child_scopes:
                yield from self._describe(child_scopes[field.name], field.children)


def _build_field_tree(
    entries: frozenset[tuple[int, str, str, str]],
) -> tuple[Field, ...]:
    """Build nested fields from (ordinal, path, type, mode) entries."""
    by_parent = defaultdict(list)
    for _, path, field_type, mode in sorted(entries):
        by_parent[path.rpartition(".")[0]].append((path, field_type, mode))

    def build_children(parent: str) -> tuple[Field, ...]:
        return tuple(
            Field(
                path.rpartition(".")[2],
                dtype,
                mode,
                build_children(path) if dtype == "RECORD" else (),
            )
            for path, dtype, mode in by_parent.get(parent, ())
        )

    return build_children("")


def _to_struct_type(fields: Iterable[Field]) -> StructType:
    return StructType([StructField(field.name, field.spark_type) for field in fields])
