"""Resolve the target table for each dead letter."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lettermend.functions.sql import Sql, let, lit, is_in
from lettermend.functions.text import is_blank, trim_whitespace
from lettermend.operators import hints, payloads
from lettermend.operators.frames import with_columns_once, spread
from lettermend.settings import Settings
from lettermend.sources.catalog import Catalog

IS_SELECTED_FIELD = "array_contains(wanted_names, name)"


def qualify_table_name(name: Sql, settings: Settings) -> Sql:
    """Qualify a table name as ``project.dataset.table``; null if a needed default is not set."""
    default_target = lit(settings.default_target or None)
    normalized_name = f"replace(IF({is_blank(name)}, {default_target}, {trim_whitespace(name)}), ':', '.')"
    dataset_prefix = (
        settings.default_dataset and f"{settings.project}.{settings.default_dataset}."
    )
    prefix = f"""CASE regexp_count({normalized_name}, '[.]') WHEN 2 THEN ''
        WHEN 1 THEN {lit(f"{settings.project}.")} ELSE {lit(dataset_prefix or None)} END"""
    return f"concat({prefix}, {normalized_name})"


def no_target_reason(settings: Settings) -> Sql:
    """Return the reason that target resolution failed. Only meaningful for rows without a target."""
    qualified_name = qualify_table_name("table_name", settings)
    raw_name = let(
        "written", trim_whitespace("table_name"), "IF(written <> '', written, 'empty')"
    )
    last_attempted_name = qualify_table_name(
        "coalesce(attempted, table_name)", settings
    )
    return let(
        "attempted",
        hints.attempted_table(),
        f"""IF(isnull({qualified_name}), concat('unmapped_table_name:', {raw_name}), coalesce(
            concat('destination_table_not_found:', {last_attempted_name}),
            concat('unmapped_attempted_table:', attempted)))""",
    )


def with_target(df: DataFrame, catalog: Catalog) -> DataFrame:
    """Add ``target_table``: the row's table if it is in the catalog, else the one its job attempted.

    Error details are only parsed for the few rows whose own table is not in the catalog.
    """

    def lookup_table(name: Sql) -> Sql:
        return f"IF({is_in(name, catalog.targets)}, {name}, NULL)"

    attempted_name = f"IF(isnull(attempted), NULL, {qualify_table_name('attempted', catalog.settings)})"
    fallback = let(
        "tried",
        let("attempted", hints.attempted_table(), attempted_name),
        lookup_table("tried"),
    )
    qualified_df = df.selectExpr(
        "*", f"{qualify_table_name('table_name', catalog.settings)} AS resolved_name"
    )
    checked_df = qualified_df.selectExpr(
        "*", f"{lookup_table('resolved_name')} AS listed_name"
    )
    target_table = f"coalesce(listed_name, IF(isnull(resolved_name), NULL, {fallback}))"
    return with_columns_once(checked_df, target_table=target_table).drop("listed_name")


def with_fields(
    df: DataFrame, catalog: Catalog, field_filter: Sql = "true"
) -> DataFrame:
    """Add the ``merge_key``, ``fields`` and ``scopes`` of each row's target table.

    Also adds ``wanted_names``, the names of the fields matching ``field_filter``, a condition on
    ``field``. The catalog's size was checked when it was read, so it is safe to broadcast.
    """
    schemas_df = catalog.as_table(df.sparkSession).selectExpr(
        "*", f"filter(fields, field -> {field_filter}).name AS wanted_names"
    )
    return df.join(F.broadcast(schemas_df), "target_table", "left")


def filter_with_target(df: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the dead letters that have a resolved target table."""
    return with_target(spread(df), catalog).filter("isnotnull(target_table)")


def addressed(
    df: DataFrame,
    catalog: Catalog,
    payload_filter: Sql | None = None,
    field_filter: Sql = "true",
) -> DataFrame:
    """Return the dead letters that have both a target and a payload, with the target's fields.

    If ``payload_filter`` is given, the payload keeps only the entries whose ``name`` matches it. The
    filter may use ``IS_SELECTED_FIELD`` to keep the fields selected by ``field_filter``.
    """
    return payloads.with_payload(
        with_fields(filter_with_target(df, catalog), catalog, field_filter),
        payload_filter,
    )


def filter_by_target(df: DataFrame, catalog: Catalog, table_id: str) -> DataFrame:
    """Return the ``addressed`` rows for one target table. Other messages are never parsed."""
    return addressed(df, catalog).filter(f"target_table = {lit(table_id)}")


def filter_with_event_id(df: DataFrame, catalog: Catalog) -> DataFrame:
    """Add ``event_id`` and return the dead letters that have both a target and an event ID."""
    keyed_df = with_columns_once(
        filter_with_target(df, catalog),
        event_id=payloads.message_key(payloads.EVENT_ID),
    )
    return keyed_df.filter("isnotnull(event_id)")


def resolution(df: DataFrame, catalog: Catalog) -> DataFrame:
    """Report how each dead letter's target was resolved, or why resolution failed."""
    return with_target(spread(df), catalog).selectExpr(
        "dlq_id",
        "resolved_name",
        "target_table",
        """CASE WHEN target_table = resolved_name THEN 'table_name'
            WHEN isnotnull(target_table) THEN 'attempted_table' END AS found_by""",
        f"IF(isnull(target_table), {no_target_reason(catalog.settings)}, NULL) AS reason",
    )
