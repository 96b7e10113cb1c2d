"""Detect schema drift between the catalog and the stored target tables."""

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from lettermend.functions.sql import Sql, column, lit, struct
from lettermend.sources.catalog import Field, TargetTable

OK = "ok"
NOT_LISTED = "not_listed"
_CONFLICT_FINDINGS = ("mode_mismatch", "type_mismatch")


def findings(stored_schema: StructType, target: TargetTable) -> dict[str, str]:
    """Map each field path in the table or the catalog to its schema difference, or to ``OK``."""
    actual = dict(_iter_field_paths(stored_schema))
    expected = dict(_iter_field_paths(target.layout))

    def compare_field(path: str) -> str:
        if path not in actual:
            return "not_stored"
        if path not in expected:
            return NOT_LISTED
        mismatches = (
            name
            for name, a, b in zip(_CONFLICT_FINDINGS, actual[path], expected[path])
            if a != b
        )
        return next(mismatches, OK)

    return {path: compare_field(path) for path in expected | actual}


def describe_schema_conflicts(stored_schema: StructType, target: TargetTable) -> str:
    """Describe the conflicts that block a merge. Missing columns are added, so they do not count."""
    path_findings = findings(stored_schema, target).items()
    return ", ".join(
        f"{finding} in {path}"
        for path, finding in path_findings
        if finding in _CONFLICT_FINDINGS
    )


def audit_schemas(tables: Mapping[str, tuple[DataFrame, TargetTable]]) -> DataFrame:
    """Return one row per ``stored_table`` and ``field_path``, with its ``finding``.

    For a REQUIRED field that matches the catalog, ``missing_rows`` counts the rows where it is null
    or empty. A table is ``mergeable`` if it has every catalog field with the expected type and
    mode. Each table is scanned once, reading only its required fields.
    """
    return reduce(
        DataFrame.union, (_audit_table(name, *pair) for name, pair in tables.items())
    )


def _audit_table(table_name: str, df: DataFrame, target: TargetTable) -> DataFrame:
    path_findings = findings(df.schema, target)
    required_paths = set(_iter_required_paths(target.fields))
    entries = []
    for path, finding in path_findings.items():
        missing_count = "bigint(NULL)"
        if finding == OK and path in required_paths:
            missing_count = (
                f"count_if({_is_missing_at_path('', df.schema, path.split('.'))})"
            )
        entries.append(
            struct(
                field_path=lit(path), finding=lit(finding), missing_rows=missing_count
            )
        )
    return df.selectExpr(
        f"array({', '.join(entries)}) AS entries", "count(*)"
    ).selectExpr(
        f"{lit(table_name)} AS stored_table",
        "inline(entries)",
        f"{lit(set(path_findings.values()) <= {OK, NOT_LISTED})} AS mergeable",
    )


def _element_type(data_type: DataType) -> DataType:
    return data_type.elementType if isinstance(data_type, ArrayType) else data_type


def _iter_field_paths(
    schema: StructType, prefix: str = ""
) -> Iterator[tuple[str, tuple[bool, str]]]:
    """Yield ``(path, (is_array, type_name))`` for each field, using the element type for arrays."""
    for field in schema:
        path = prefix + field.name
        element_type = _element_type(field.dataType)
        is_record = isinstance(element_type, StructType)
        yield path, (
            element_type is not field.dataType,
            "record" if is_record else element_type.simpleString(),
        )
        if is_record:
            yield from _iter_field_paths(element_type, f"{path}.")


def _iter_required_paths(fields: Sequence[Field], prefix: str = "") -> Iterator[str]:
    for field in fields:
        if field.required:
            yield prefix + field.name
        yield from _iter_required_paths(field.children, f"{prefix}{field.name}.")


def _is_missing_at_path(prefix: Sql, schema: StructType, path: Sequence[str]) -> Sql:
    """Check whether the value at ``path`` is missing in any non-null parent record."""
    name, *rest = path
    value = prefix + column(name)
    data_type = schema[name].dataType
    if not rest:
        return (
            f"coalesce({value}, '') = ''"
            if data_type == StringType()
            else f"isnull({value})"
        )
    record = f"item{len(rest)}" if isinstance(data_type, ArrayType) else value
    condition = f"isnotnull({record}) AND {_is_missing_at_path(f'{record}.', _element_type(data_type), rest)}"
    return condition if record == value else f"exists({value}, {record} -> {condition})"
