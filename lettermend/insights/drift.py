"""Detect schema drift (payload fields missing from target schemas) and suggest fields to add."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lettermend.functions import json_values, temporal
from lettermend.functions.sql import Sql, typed_literal, first, let
from lettermend.operators import targets
from lettermend.operators.frames import with_columns_once
from lettermend.sources.catalog import Catalog

# Candidate field types, narrowest first, mapped to the value types that each can store.
_COMPATIBLE_VALUE_TYPES = {
    "BOOL": ["boolean"],
    "INT64": ["integer"],
    "FLOAT64": ["integer", "fraction"],
    "DATE": ["day"],
    "TIMESTAMP": ["day", "moment"],
    "STRING": ["boolean", "integer", "fraction", "number", "day", "moment", "string"],
}


def summarize_schema_drift(dlq_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Return record and job counts, first and last seen times, and JSON types per unknown field."""
    return (
        _explode_unknown_fields(dlq_df, catalog)
        .groupBy("target_table", "field_name")
        .agg(
            F.count("*").alias("letters"),
            F.count_distinct("pipeline_job_id").alias("jobs"),
            F.min("failed_timestamp").alias("first_seen"),
            F.max("failed_timestamp").alias("last_seen"),
            F.expr(
                f"sort_array(collect_set({json_values.get_json_type('value')})) AS json_kinds"
            ),
        )
    )


def suggest_fields(dlq_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Suggest the narrowest type and mode that fit all observed values of each unknown field.

    ``unblocked`` counts records with no other unknown field, so it can be used to rank suggestions.
    """
    is_array = json_values.is_array("value")
    items = json_values.items("value", is_value=True)
    elements = f"IF({is_array}, {items}, array_remove(array(value), 'null'))"
    value_types = f"sort_array(array_distinct(transform({elements}, single -> {_infer_value_type('single')})))"
    candidate_types = typed_literal(
        [
            {"name": name, "holds": compatible}
            for name, compatible in _COMPATIBLE_VALUE_TYPES.items()
        ],
        "array<struct<name:string,holds:array<string>>>",
    )
    narrowest_type = first(
        candidate_types, "tried", "size(array_except(sorts, tried.holds)) = 0"
    )
    return (
        with_columns_once(_explode_unknown_fields(dlq_df, catalog), sorts=value_types)
        .groupBy("target_table", "field_name")
        .agg(
            F.count("*").alias("letters"),
            F.expr("count_if(unknown_names = 1) AS unblocked"),
            F.expr("array_distinct(flatten(collect_set(sorts))) AS sorts"),
            F.expr(f"bool_or({is_array}) AS some_lists"),
            F.expr(f"bool_or(NOT {is_array} AND value <> 'null') AS some_singles"),
        )
        .selectExpr(
            "target_table",
            "field_name",
            f"""CASE WHEN some_lists AND some_singles THEN 'JSON' WHEN size(sorts) = 0 THEN 'STRING'
                ELSE coalesce({narrowest_type}.name, 'JSON') END AS field_type""",
            "IF(some_lists AND field_type <> 'JSON', 'REPEATED', 'NULLABLE') AS field_mode",
            "letters",
            "unblocked",
        )
    )


def _explode_unknown_fields(dlq_df: DataFrame, catalog: Catalog) -> DataFrame:
    is_unknown = f"NOT {targets.IS_SELECTED_FIELD} AND NOT startswith(name, '_')"
    unknown_fields_df = with_columns_once(
        targets.addressed(dlq_df, catalog, is_unknown), unknown_names="size(payload)"
    )
    return unknown_fields_df.selectExpr(
        "* EXCEPT (payload)", "explode(payload) AS (field_name, value)"
    )


def _infer_value_type(value: Sql) -> Sql:
    """Infer a JSON value's type, distinguishing integers, floats, dates and timestamps."""
    string_subtype = f"""CASE WHEN isnull({temporal.parse_iso_datetime("sent")}) THEN 'string'
        WHEN isnull({temporal.parse_date("sent")}) THEN 'moment' ELSE 'day' END"""
    return f"""CASE
        WHEN {json_values.is_string(value)} THEN {let("sent", json_values.to_text(value), string_subtype)}
        WHEN isnotnull(try_cast({value} AS BIGINT)) THEN 'integer'
        WHEN abs(try_cast({value} AS DOUBLE)) < double('Infinity') THEN 'fraction'
        ELSE {json_values.get_json_type(value)} END"""
