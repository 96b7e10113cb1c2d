"""Guards that route dead letters by error and retry count, before any payload processing."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from lettermend.functions import json_values
from lettermend.functions.sql import Sql, lit, render_template
from lettermend.functions.text import truncate_text
from lettermend.operators import decisions, hints
from lettermend.operators.frames import with_columns_once
from lettermend.operators.payloads import PARSE_ERROR
from lettermend.settings import Settings
from lettermend.sources.terms import ErrorTerms

# Reasons and notes with this prefix mark a dead letter as requiring manual review.
MANUAL_PREFIX = "manual_intervention_"


@dataclass(frozen=True)
class Guard:
    """The verdict values that a guard assigns to matching rows. ``reason`` is a string template."""

    decision: str
    fix_applied: str
    reason: str


def _manual_review_guard(route_label: str, reason: str) -> Guard:
    return Guard(
        decisions.DISCARD, f"{MANUAL_PREFIX}{route_label}_route", MANUAL_PREFIX + reason
    )


# Verdict values by route. Dashboards and saved searches match on these strings.
GUARDS = {
    "poison": _manual_review_guard(
        "poison_pill_error_type", "poison_pill_error_type:{error_type}"
    ),
    "max_retry": _manual_review_guard(
        "poison_pill_max_retry", "poison_pill_max_retry_exceeded:{retries}"
    ),
    "loop": _manual_review_guard(
        "poison_pill_reprocessing_loop",
        "poison_pill_reprocessing_loop_detected:{retries}",
    ),
    "cdc": Guard(
        decisions.CDC_PENDING,
        "cdc_pending_route",
        "cdc_pending_routed:{error_type}{remark}",
    ),
    "publish_failed": _manual_review_guard(
        "dlq_publish_failed", "dlq_publish_failed:{message}"
    ),
    "observability": _manual_review_guard(
        "observability_error_type", "observability_error_type:{error_type}:{message}"
    ),
    "decorator": _manual_review_guard(
        "partition_decorator", "partition_decorator_failure:{message}"
    ),
    "manual": _manual_review_guard("error_type", "error_type:{error_type}:{message}"),
    "requeue": Guard(
        decisions.REQUEUED, decisions.REQUEUE_FIX, "requeued_by_error_type:{error_type}"
    ),
}


def with_guard(df: DataFrame, terms: ErrorTerms, settings: Settings) -> DataFrame:
    """Add ``error_class``, ``operational`` and ``guard``, the name of the first matching guard."""
    classified_df = df.selectExpr(
        "*",
        f"{hints.error_class(terms)} AS error_class",
        f"{hints.is_operational(terms)} AS operational",
    )
    return with_columns_once(
        classified_df,
        guard=f"""CASE
            WHEN error_class = 'poison' THEN 'poison'
            WHEN {hints.RETRY_COUNT} >= {settings.max_retries} THEN 'max_retry'
            WHEN {hints.RETRY_COUNT} >= {settings.loop_retries} AND operational THEN 'loop'
            WHEN error_class IN ('cdc', 'publish_failed', 'observability') THEN error_class
            WHEN {hints.has_partition_decorator(terms)} THEN 'decorator'
            WHEN error_class = 'manual' THEN 'manual'
            WHEN error_class = 'requeue' AND {lit(bool(settings.retry_topic))} THEN 'requeue'
            END""",
    )


def guard_verdict(has_payload: Sql) -> Sql:
    """Return the verdict of the row's guard, or null if no guard matched."""
    params = {
        "retries": f"string({hints.RETRY_COUNT})",
        "message": truncate_text("error_message"),
        "remark": f"IF({has_payload}, '', concat(':parse_note:', {PARSE_ERROR}))",
    }
    branches = " ".join(
        f"WHEN {lit(route)} THEN "
        + decisions.verdict(
            guard.decision,
            lit(guard.fix_applied),
            render_template(guard.reason, **params),
        )
        for route, guard in GUARDS.items()
    )
    return f"CASE guard {branches} END"


def route(df: DataFrame, terms: ErrorTerms, settings: Settings) -> DataFrame:
    """Add the matching guard's ``route`` and verdict. The route defaults to "payload"."""
    verdict = guard_verdict(json_values.is_json_object("original_message"))
    guarded_df = with_guard(df, terms, settings)
    return decisions.with_verdict(guarded_df, verdict).selectExpr(
        "* EXCEPT (guard)", "coalesce(guard, 'payload') AS route"
    )
