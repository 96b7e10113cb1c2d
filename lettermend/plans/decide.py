"""Compute each dead letter's outcome, with no aggregations or writes."""

from pyspark.sql import DataFrame

from lettermend.functions import json_values
from lettermend.functions.sql import Sql, lit, render_template
from lettermend.operators import decisions, recovery, routing, targets, validation
from lettermend.operators.decisions import verdict
from lettermend.operators.frames import repartition_evenly, with_columns_once
from lettermend.operators.payloads import EVENT_ID, PARSE_ERROR, to_key
from lettermend.operators.repair import chain
from lettermend.settings import Settings
from lettermend.sources.catalog import Catalog
from lettermend.sources.terms import ErrorTerms

# Input columns passed through to the outcome for use by downstream tables.
_PASSTHROUGH_COLUMNS = (
    "dlq_id",
    "original_message",
    "error_type",
    "error_message",
    "error_details",
    "failed_timestamp",
    "retry_count",
    "table_name",
)
# Pending CDC events are stored with their payload; other rows that match a guard do not need one.
_NEEDS_PAYLOAD = "coalesce(guard, 'cdc') = 'cdc'"
_IS_DELIVERABLE = "isnull(guard) AND isnotnull(payload) AND isnotnull(target_table)"


def decide(
    letters_df: DataFrame, catalog: Catalog, terms: ErrorTerms, *extra_columns: str
) -> DataFrame:
    """Return one outcome row per dead letter, passing through any ``extra_columns``.

    Each row has the ``route``, ``target_table`` and ``sent_id`` (the original event ID); the
    ``decision``, ``fix_applied`` and ``discard_reason`` to write back to the queue; the final
    ``payload``; and ``original_json``, the payload before repair if it was repaired.

    For failures caused only by an outage, ``direct_merge`` is ``stored`` (mergeable as is),
    ``keyless`` (missing merge key) or ``refused`` (rejected by the target schema). Repair then
    takes its hints from ``refusal``, since the outage error message has none. ``merge_error`` is
    null until a write fails.
    """
    settings = catalog.settings
    decoded_df = recovery.with_decoded_message(
        letters_df.select(*_PASSTHROUGH_COLUMNS, *extra_columns), terms
    )
    partitioned_df = _sort_partitions_by_error(
        repartition_evenly(decoded_df, like=letters_df)
    )
    with_guard_df = routing.with_guard(partitioned_df, terms, settings)
    parsed_df = _parse_or_recover_payload(
        targets.with_target(with_guard_df, catalog), settings
    )
    prechecked_df = chain.with_suspects(
        targets.with_fields(parsed_df, catalog), catalog, _IS_DELIVERABLE
    )
    repair_input_df = _evaluate_direct_merge(prechecked_df, catalog).selectExpr(
        "* EXCEPT (error_message)",
        f"{_IS_DELIVERABLE} AND coalesce(direct_merge, 'refused') = 'refused' AS repairing",
        "payload AS original_payload",
        "error_message AS first_error_message",
        "coalesce(refusal.message, error_message) AS error_message",
    )
    # A schema rejection is never a size error, even if the value it quotes looks like one.
    remaining_errors = chain.remaining_errors(catalog, strict="isnotnull(refusal)")
    errors = "array()::array<string>" if settings.fix_only else remaining_errors
    validated_df = with_columns_once(
        chain.repair(repair_input_df, catalog, where="repairing"),
        error_message="first_error_message",
        review_notes=chain.REVIEW_NOTES,
        errors=f"IF(repairing AND size({chain.REVIEW_NOTES}) = 0, {errors}, NULL)",
    )
    original_json = json_values.to_json_object("original_payload")
    return with_columns_once(validated_df, verdict=_verdict(settings)).selectExpr(
        *_PASSTHROUGH_COLUMNS,
        *extra_columns,
        f"{_route(settings)} AS route",
        "target_table",
        f"IF(intact, {to_key(f'original_payload[{lit(EVENT_ID)}]')}, NULL) AS sent_id",
        "verdict.*",
        f"IF({_NEEDS_PAYLOAD}, payload, NULL) AS payload",
        f"IF(repairing, {original_json}, NULL) AS original_json",
        "direct_merge",
        "refusal",
        "string(NULL) AS merge_error",
    )


def undeliverable_verdict(has_payload: Sql, settings: Settings) -> Sql:
    """Return a discard verdict if the payload or target is missing, otherwise null."""
    no_target_reason = targets.no_target_reason(settings)
    return f"""CASE
        WHEN NOT {has_payload} THEN {verdict(decisions.DISCARD, "''", PARSE_ERROR)}
        WHEN isnull(target_table)
            THEN {verdict(decisions.DISCARD, "'routing_config_validation'", no_target_reason)} END"""


def _sort_partitions_by_error(letters_df: DataFrame) -> DataFrame:
    """Sort each partition by error. Streaming DataFrames cannot be sorted and are returned as is.

    Rows with similar errors take the same few branches of a very large expression, so the CPU
    evaluates them faster when they are adjacent.
    """
    if letters_df.isStreaming:
        return letters_df
    return letters_df.sortWithinPartitions("error_type", "table_name", "error_message")


def _parse_or_recover_payload(letters_df: DataFrame, settings: Settings) -> DataFrame:
    """Add ``payload``, recovered if necessary, and ``intact``: whether it parsed as sent."""
    parsed_df = with_columns_once(
        letters_df, payload=json_values.parse_object("original_message")
    )
    flagged_df = parsed_df.selectExpr("*", "isnotnull(payload) AS intact")
    return recovery.recover(flagged_df, _NEEDS_PAYLOAD, settings.json_repair)


def _evaluate_direct_merge(letters_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Add ``direct_merge`` and ``refusal``: whether an outage failure can merge without repair."""
    is_eligible = (
        f"{lit(not catalog.settings.fix_only)} AND operational AND {_IS_DELIVERABLE}"
    )
    is_key_missing = json_values.is_missing("payload[merge_key]")
    rejection = f"IF({is_eligible} AND NOT {is_key_missing}, {validation.refusal(catalog, 'suspects')}, NULL)"
    return with_columns_once(letters_df, refusal=rejection).selectExpr(
        "*",
        f"""CASE WHEN NOT ({is_eligible}) THEN NULL WHEN {is_key_missing} THEN 'keyless'
            WHEN isnull(refusal) THEN 'stored' ELSE 'refused' END AS direct_merge""",
    )


def _route(settings: Settings) -> Sql:
    return f"""CASE
        WHEN isnotnull(guard) THEN guard
        WHEN NOT intact AND {lit(settings.json_repair)} THEN 'recover'
        WHEN NOT intact THEN IF(error_class = 'transport', 'transport', 'unparsed')
        WHEN isnull(target_table) THEN 'no_target'
        WHEN isnotnull(direct_merge) THEN 'direct'
        ELSE 'repair' END"""


def _verdict(settings: Settings) -> Sql:
    unrecoverable_prefix = routing.MANUAL_PREFIX + "unrecoverable_transport_error"
    failure_reason = (
        f"IF(inflated.too_large, 'inflated_content_too_large', {PARSE_ERROR})"
    )
    transport_error_verdict = verdict(
        decisions.DISCARD,
        lit(f"{unrecoverable_prefix}_route"),
        render_template(
            unrecoverable_prefix + ":{error_type}:{why}", why=failure_reason
        ),
    )
    missing_key_verdict = verdict(
        decisions.RETRY_PENDING,
        "'unexpected_processing_error'",
        render_template(
            "retry_pending_unexpected_processing_error:Missing merge key in payload: {merge_key}"
        ),
    )
    notes = "array_join(notes || recovery_notes, ',')"
    direct_merge_notes = (
        f"concat_ws(',', {lit(decisions.DIRECT_MERGE_FIX)}, recovery_notes)"
    )
    repair_decision = (
        decisions.FIX_ONLY if settings.fix_only else decisions.FIX_AND_REPLAY
    )
    return f"""CASE
        WHEN isnotnull(guard) THEN {routing.guard_verdict("isnotnull(payload)")}
        WHEN isnull(payload) AND error_class = 'transport' THEN {transport_error_verdict}
        WHEN NOT ({_IS_DELIVERABLE}) THEN {undeliverable_verdict("isnotnull(payload)", settings)}
        WHEN direct_merge = 'keyless' THEN {missing_key_verdict}
        WHEN direct_merge = 'stored' THEN {verdict(decisions.REPLAY, direct_merge_notes)}
        WHEN size(review_notes) > 0
            THEN {verdict(decisions.DISCARD, notes, validation.format_reason("review_notes"))}
        WHEN size(errors) > 0
            THEN {verdict(decisions.DISCARD, notes, validation.format_reason("errors"))}
        ELSE {verdict(repair_decision, notes)} END"""
