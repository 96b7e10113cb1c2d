"""Derive letter verdicts from the results of warehouse merges and retry topic publishes."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lettermend.functions.sql import Sql, lit, struct, render_template
from lettermend.functions.text import truncate_text, contains_any_phrase
from lettermend.operators import decisions, hints
from lettermend.operators.decisions import verdict
from lettermend.operators.routing import GUARDS, MANUAL_PREFIX
from lettermend.settings import Settings
from lettermend.sources.terms import ErrorTerms

_ATTEMPT_ORDER = ("attempted_at", "attempt_id")

# Reason templates for letters that will be retried in a later run.
_MERGE_FAILED_REASON = "retry_pending_operational_merge_error:{error}"
_PUBLISH_FAILED_REASON = "retry_pending_requeue_publish_failed:{error_type}"
_UNEXPECTED_ERROR_REASON = "retry_pending_unexpected_processing_error:{error}"


def classify_failure(terms: ErrorTerms) -> Sql:
    """Classify a merge failure as a payload, operational or unexpected error."""
    is_bad_payload = contains_any_phrase("error_text", terms.phrases_of("bad_payload"))
    is_outage = contains_any_phrase(
        "error_text", terms.phrases_of("outage", "merge_outage")
    )
    return f"""CASE WHEN {is_bad_payload} THEN 'payload' WHEN {is_outage} THEN 'operational'
        ELSE 'unexpected' END"""


def direct_merge_verdict(settings: Settings) -> Sql:
    """Build the verdict for an operational-error letter whose direct merge failed.

    Reads the letter's ``tries`` and the merge's ``cause`` and ``error``.
    """
    limit_prefix = MANUAL_PREFIX + "poison_pill_dlq_requeue_limit"
    discard = verdict(
        decisions.DISCARD,
        lit(f"{limit_prefix}_route"),
        render_template(limit_prefix + "_hit:{tries}"),
    )
    requeue = verdict(
        decisions.REQUEUED,
        lit(decisions.REQUEUE_AFTER_MERGE_FIX),
        "'requeued_after_operational_merge_error'",
    )
    return f"""CASE
        WHEN cause = 'operational' AND tries >= {settings.max_retries} THEN {discard}
        WHEN cause = 'operational' AND {lit(bool(settings.retry_topic))} THEN {requeue}
        ELSE {_retry_pending_verdict(lit(decisions.DIRECT_MERGE_FIX))} END"""


def is_merged_into(table_id: str) -> Sql:
    """Check whether an outcome depends on a write to the target table.

    This includes operational-error letters with invalid payloads, because an unavailable target
    cannot reject them.
    """
    is_replayed = decisions.decision_in(decisions.REPLAY, decisions.FIX_AND_REPLAY)
    return f"target_table <=> {lit(table_id)} AND ({is_replayed} OR direct_merge <=> 'refused')"


def apply_merge_failure(
    outcomes: DataFrame,
    table_id: str,
    error: str,
    terms: ErrorTerms,
    settings: Settings,
) -> DataFrame:
    """Update a run's outcomes after its merge into one target table failed with ``error``."""
    new_verdict = f"IF(isnull(direct_merge), {_retry_pending_verdict('fix_applied')}, {direct_merge_verdict(settings)})"
    classified = outcomes.selectExpr("*", f"{lit(error)} AS error_text").selectExpr(
        "* EXCEPT (error_text)",
        f"{classify_failure(terms)} AS cause",
        f"{truncate_text('error_text')} AS error",
        f"{hints.NEXT_RETRY_COUNT} AS tries",
    )
    flagged = classified.withColumn(
        "merge_error", F.expr(f"IF({is_merged_into(table_id)}, error, merge_error)")
    )
    return _override_verdict(flagged, is_merged_into(table_id), new_verdict).drop(
        "cause", "error", "tries"
    )


def apply_publish_failure(outcomes: DataFrame) -> DataFrame:
    """Mark all of a run's requeued outcomes as retry-pending after a failed publish."""
    merge_reason = render_template(_MERGE_FAILED_REASON, error="merge_error")
    pending_verdict = f"""IF(isnull(merge_error),
        {verdict(decisions.RETRY_PENDING, "fix_applied", render_template(_PUBLISH_FAILED_REASON))},
        {verdict(decisions.RETRY_PENDING, lit(decisions.DIRECT_MERGE_FIX), merge_reason)})"""
    return _override_verdict(
        outcomes, decisions.decision_in(decisions.REQUEUED), pending_verdict
    )


def build_failure_rows(
    letters: DataFrame, write_kind: str, error: str, run_id: str, now: datetime
) -> DataFrame:
    """Build one failed write attempt row per letter."""
    return letters.selectExpr(
        f"xxhash64({lit(run_id)}, {lit(write_kind)}, dlq_id) AS attempt_id",
        "dlq_id",
        f"{lit(write_kind)} AS write_kind",
        f"{lit(now)} AS attempted_at",
        "false AS succeeded",
        f"{lit(error)} AS error_text",
    )


def _retry_pending_verdict(fix_applied: Sql) -> Sql:
    reason = f"IF(cause = 'operational', {render_template(_MERGE_FAILED_REASON)}, {render_template(_UNEXPECTED_ERROR_REASON)})"
    return verdict(decisions.RETRY_PENDING, fix_applied, reason)


def _override_verdict(
    outcomes: DataFrame, condition: Sql, new_verdict: Sql
) -> DataFrame:
    current_verdict = f"struct({', '.join(decisions.VERDICT_COLUMNS)})"
    return decisions.with_verdict(
        outcomes, f"IF({condition}, {new_verdict}, {current_verdict})"
    )


def triage_failed_merges(
    attempts: DataFrame, letters: DataFrame, terms: ErrorTerms, settings: Settings
) -> DataFrame:
    """Return the cause, next action and reason for each failed merge of an existing letter."""
    repair = verdict("REPAIR", "''")
    next_action = f"IF(cause = 'payload', {repair}, {direct_merge_verdict(settings)})"
    failures = attempts.filter("write_kind = 'merge' AND NOT succeeded").selectExpr(
        "attempt_id",
        "dlq_id",
        f"{classify_failure(terms)} AS cause",
        f"{truncate_text('error_text')} AS error",
    )
    return (
        failures.distinct()
        .join(
            letters.selectExpr("dlq_id", f"{hints.NEXT_RETRY_COUNT} AS tries"), "dlq_id"
        )
        .withColumn("next", F.expr(next_action))
        .selectExpr(
            "attempt_id",
            "dlq_id",
            "cause",
            "next.decision action",
            "next.discard_reason reason",
        )
    )


def get_latest_verdicts(attempts: DataFrame, letters: DataFrame) -> DataFrame:
    """Derive each unprocessed letter's verdict from its latest merge or publish attempt."""
    attempt_result = F.struct(
        *_ATTEMPT_ORDER,
        "write_kind",
        "succeeded",
        F.expr(truncate_text("error_text")).alias("error"),
    )
    latest_attempts = (
        attempts.filter("write_kind IN ('merge', 'publish')")
        .groupBy("dlq_id")
        .agg(F.max(attempt_result).alias("answer"))
    )
    merge_fix = lit(decisions.DIRECT_MERGE_FIX)
    publish_fix = lit(decisions.REQUEUE_FIX)
    merge_reason = render_template(_MERGE_FAILED_REASON, error="answer.error")
    publish_reason = render_template(_PUBLISH_FAILED_REASON)
    verdict_expr = f"""CASE
        WHEN answer.write_kind = 'merge' AND answer.succeeded
            THEN {verdict(decisions.REPLAY, merge_fix)}
        WHEN answer.write_kind = 'merge'
            THEN {verdict(decisions.RETRY_PENDING, merge_fix, merge_reason)}
        WHEN answer.succeeded
            THEN {verdict(decisions.REQUEUED, publish_fix, render_template(GUARDS["requeue"].reason))}
        ELSE {verdict(decisions.RETRY_PENDING, publish_fix, publish_reason)} END"""
    unprocessed = letters.filter("NOT reprocessed").selectExpr(
        "dlq_id", "coalesce(error_type, '') AS error_type"
    )
    verdicts = latest_attempts.join(unprocessed, "dlq_id").withColumn(
        "verdict", F.expr(verdict_expr)
    )
    return verdicts.select("dlq_id", "verdict.*")


def resolve_final_outcomes(
    attempts: DataFrame, due_letters: DataFrame, terms: ErrorTerms, settings: Settings
) -> DataFrame:
    """Compute each letter's final outcome from its merge attempts, with requeueing disabled.

    Every non-terminal failure increments the retry count, so the count at each attempt follows
    from its rank and no iteration is needed. A retry guard ends the sequence after at most a few
    attempts; later ones cannot affect the result and are filtered out.
    """
    max_retries = settings.max_retries
    loop_retries = min(settings.loop_retries, settings.max_retries)
    letters = due_letters.selectExpr(
        "dlq_id",
        f"{hints.RETRY_COUNT} AS retries",
        f"IF({hints.is_operational(terms)}, {loop_retries}, {max_retries}) AS retry_limit",
    )
    (min_retry_count,) = due_letters.selectExpr(
        f"coalesce(min({hints.RETRY_COUNT}), 0)"
    ).first()
    merge_results = attempts.filter("write_kind = 'merge'").selectExpr(
        "dlq_id",
        *_ATTEMPT_ORDER,
        f"IF(succeeded, 'stored', {classify_failure(terms)}) AS answer",
    )
    ranked = (
        merge_results.distinct()
        .withColumn(
            "used",
            F.row_number().over(Window.partitionBy("dlq_id").orderBy(*_ATTEMPT_ORDER)),
        )
        .filter(f"used <= {max(max_retries - min_retry_count, 1)}")
    )

    def build_result(outcome: Sql, attempts_used: Sql, failures: Sql) -> Sql:
        return struct(
            attempts_used=f"bigint({attempts_used})",
            final_retries=f"retries + {failures}",
            outcome=outcome,
        )

    def build_guard_result(failures: Sql) -> Sql:
        guard = (
            f"IF(retries + {failures} >= {max_retries}, 'max_retry', 'loop_detected')"
        )
        return build_result(guard, failures, failures)

    terminal_result = f"""CASE
        WHEN retries >= retry_limit THEN {build_guard_result("0")}
        WHEN retries + used > retry_limit THEN NULL
        WHEN answer = 'stored' THEN {build_result("'replayed'", "used", "used - 1")}
        WHEN answer = 'payload' THEN {build_result("'needs_repair'", "used", "used - 1")}
        WHEN answer = 'operational' AND retries + used >= {max_retries}
            THEN {build_result("'requeue_limit'", "used", "used - 1")}
        WHEN retries + used = retry_limit THEN {build_guard_result("used")} END"""
    return (
        ranked.join(letters, "dlq_id")
        .groupBy("dlq_id", "retries")
        .agg(
            F.expr(f"min({terminal_result}) AS first_end"), F.max("used").alias("used")
        )
        .withColumn(
            "result",
            F.expr(
                f"""coalesce(first_end, {build_result("'open'", "used", "used")})"""
            ),
        )
        .select(
            "dlq_id", "result.outcome", "result.attempts_used", "result.final_retries"
        )
    )
