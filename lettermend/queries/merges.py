"""Payload validation and merges into target tables."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from lettermend.insights import previews
from lettermend.operators import fanout, merge, stored_schemas, targets, validation
from lettermend.operators.cells import IS_RECORD
from lettermend.plans import chores
from lettermend.queries.deployment import (
    EVENT_ID_RULE,
    FANOUT_FIELDS,
    ORDERS,
    PAYMENTS,
    READING_COLUMNS,
    READINGS,
    get_due_letters,
    open_for_reading,
    open_for_writing,
)


def validate_payloads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate each unrepaired payload's key, required fields, ID pattern and top-level types."""
    warehouse = open_for_reading(spark, sf_dir, field_patterns=EVENT_ID_RULE)
    catalog = warehouse.catalog
    return validation.check_top_level(
        targets.addressed(warehouse.letters(), catalog), catalog
    )


def validate_nested_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report missing fields and malformed elements in unrepaired nested records, by path."""
    warehouse = open_for_reading(spark, sf_dir)
    catalog = warehouse.catalog
    letters = targets.addressed(
        warehouse.letters(), catalog, targets.IS_SELECTED_FIELD, IS_RECORD
    )
    return validation.check_records(letters, catalog)


def validate_fanout_children(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check whether all child rows are valid for each order with multiple SKUs or quantities."""
    warehouse = open_for_reading(spark, sf_dir)
    orders = targets.filter_by_target(warehouse.letters(), warehouse.catalog, ORDERS)
    return fanout.count_invalid_children(orders, warehouse.catalog, FANOUT_FIELDS)


def field_quality_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile how often each target field is missing, empty or mistyped in failed payloads."""
    warehouse = open_for_reading(spark, sf_dir)
    letters = targets.addressed(warehouse.letters(), warehouse.catalog)
    return validation.profile_fields(
        letters, warehouse.catalog, warehouse.target_fields.scan()
    )


def audit_all_targets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Audit every target field for completeness and conformance to the catalog schema."""
    warehouse = open_for_reading(spark, sf_dir)
    stored_tables = {}
    for table_id, target in warehouse.catalog.targets.items():
        table = warehouse.target(table_id)
        stored_tables[table_id] = (
            replace(table, layout=table.stored_schema()).scan(),
            target,
        )
    return stored_schemas.audit_schemas(stored_tables)


def latest_payload_per_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest due payload per target and key, with a count of superseded payloads."""
    warehouse = open_for_reading(spark, sf_dir)
    return merge.get_latest_per_key(get_due_letters(warehouse), warehouse.catalog)


def merge_impact_by_target(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the inserts and updates per target if due payloads were merged without repair."""
    warehouse = open_for_reading(spark, sf_dir)
    catalog = warehouse.catalog
    letters = targets.addressed(get_due_letters(warehouse), catalog)
    impact = previews.preview_merge_impact(
        letters, catalog, warehouse.stored_keys(catalog.targets)
    )
    all_targets = warehouse.target_fields.scan().select("table_id").distinct()
    return all_targets.join(impact, "table_id", "left").fillna(0)


def preview_column_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Preview, per order column, the stored values a set-based merge would update or null out."""
    warehouse = open_for_reading(spark, sf_dir)
    catalog = warehouse.catalog
    orders = targets.filter_by_target(get_due_letters(warehouse), catalog, ORDERS)
    valid_rows = validation.storable(orders, catalog).selectExpr(
        "*", "true AS whole_row"
    )
    return previews.column_changes(
        warehouse.target(ORDERS).scan(), valid_rows, catalog.targets[ORDERS]
    )


def merge_set_based(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the latest valid order per key in one set-based merge and return the table."""
    warehouse = open_for_writing(spark, sf_dir)
    chores.merge_storable(warehouse, ORDERS, whole_rows=True)
    return warehouse.target(ORDERS).scan()


def merge_preserve_absent(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply valid orders as successive partial updates and return the table."""
    warehouse = open_for_writing(spark, sf_dir)
    chores.merge_storable(warehouse, ORDERS, whole_rows=False)
    return warehouse.target(ORDERS).scan()


def merge_outage_letters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge readings that were dead-lettered by an outage and return the table."""
    warehouse = open_for_writing(spark, sf_dir)
    chores.merge_after_outage(warehouse, READINGS)
    return warehouse.target(READINGS).scan()


def merge_with_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge due payments, quarantining invalid ones, and return each payment's outcome."""
    outcomes = chores.merge_with_quarantine(open_for_writing(spark, sf_dir), PAYMENTS)
    return outcomes.withColumnRenamed("key", "event_id")


def replay_type_errors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Coerce, validate and merge readings that failed type conversion, and return the table."""
    warehouse = open_for_writing(spark, sf_dir)
    chores.replay_conversion_failures(warehouse, READINGS, READING_COLUMNS)
    return warehouse.target(READINGS).scan()
