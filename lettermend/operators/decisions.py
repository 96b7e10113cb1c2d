"""Decision codes that a run can assign to a letter, and helpers for building verdicts."""

from pyspark.sql import DataFrame

from lettermend.functions.sql import Sql, lit, is_in, struct
from lettermend.operators.frames import explode_structs

REPLAY = "REPLAY"
FIX_AND_REPLAY = "FIX_AND_REPLAY"
FIX_ONLY = "FIX_ONLY"
DISCARD = "DISCARD"
CDC_PENDING = "CDC_PENDING_ROUTED"
REQUEUED = "REQUEUED_TO_INPUT_TOPIC"
RETRY_PENDING = "RETRY_PENDING"

# `fix_applied` values for letters that were requeued or merged without repair.
DIRECT_MERGE_FIX = "operational_error_direct_merge_attempt"
REQUEUE_FIX = "requeue_by_error_type_to_input_topic"
REQUEUE_AFTER_MERGE_FIX = "operational_error_requeued_to_input_topic"

VERDICT_COLUMNS = ("decision", "fix_applied", "discard_reason")


def decision_in(*decisions: str) -> Sql:
    """Check whether a row's ``decision`` is one of the given values."""
    return is_in("decision", decisions)


def verdict(decision: str, fix_applied: Sql, reason: Sql = "string(NULL)") -> Sql:
    """Build a verdict struct of ``decision``, ``fix_applied`` and ``discard_reason``."""
    return struct(
        decision=lit(decision), fix_applied=fix_applied, discard_reason=reason
    )


def with_verdict(letters: DataFrame, verdict_expr: Sql) -> DataFrame:
    """Set the verdict columns from an expression that evaluates to a verdict struct or null."""
    return explode_structs(letters, f"array({verdict_expr})", *VERDICT_COLUMNS)
