"""Select the batch of letters for a run to process."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lettermend.functions.sql import Sql, lit, is_in
from lettermend.operators.ordering import FAILURE_ORDER, with_row_index
from lettermend.settings import Settings

# Maximum batch size to select with a top-k, whose final stage runs in a single task.
TOP_K_ROWS = 10_000


def is_eligible(settings: Settings) -> Sql:
    """Check whether a letter is unprocessed and passes the error type and table filters."""
    condition = f"reprocessed = false AND NOT {is_in('error_type', settings.skipped_error_types)}"
    if settings.table_name:
        condition += f" AND table_name = {lit(settings.table_name)}"
    return condition


def is_due(settings: Settings) -> Sql:
    """Check whether a letter is eligible and past its grace period."""
    return f"{is_eligible(settings)} AND failed_timestamp < {lit(settings.due_before)}"


def due(letters: DataFrame, settings: Settings) -> DataFrame:
    """Filter to the letters due for processing. All predicates are pushed down to the scan."""
    return letters.filter(is_due(settings))


def fetch_oldest(due_letters: DataFrame, count: int) -> DataFrame:
    """Return the first ``count`` due letters in failure order.

    The cutoff is computed from the two sort columns alone. Messages are then read with a timestamp
    filter that lets the scan skip files.
    """
    sort_keys = due_letters.select(*FAILURE_ORDER)
    if count <= TOP_K_ROWS:
        num_cores = sort_keys.sparkSession.sparkContext.defaultParallelism
        oldest_keys = sort_keys.coalesce(num_cores).orderBy(*FAILURE_ORDER).limit(count)
    else:
        oldest_keys = with_row_index(sort_keys, FAILURE_ORDER).filter(
            f"place < {count}"
        )
    (cutoff,) = oldest_keys.selectExpr(
        "max(struct(unix_micros(failed_timestamp), dlq_id))"
    ).first()
    if cutoff is None:
        return due_letters.limit(0)
    cutoff_ts = f"timestamp_micros({cutoff[0]})"
    cutoff_id = lit(cutoff[1])
    return due_letters.filter(
        f"failed_timestamp <= {cutoff_ts} AND (failed_timestamp < {cutoff_ts} OR dlq_id <= {cutoff_id})"
    )


def with_position(batch: DataFrame, size: int) -> DataFrame:
    """Add a 1-based ``position`` in failure order to a batch of at most ``size`` letters."""
    if size > TOP_K_ROWS:
        indexed = with_row_index(batch, FAILURE_ORDER)
        return indexed.selectExpr("* EXCEPT (place)", "int(place + 1) AS position")
    sorted_batch = batch.orderBy(*FAILURE_ORDER).limit(size)
    return sorted_batch.withColumn(
        "position", F.row_number().over(Window.orderBy(*FAILURE_ORDER))
    )


def assign_backlog_runs(due_letters: DataFrame, size: int) -> DataFrame:
    """Split the backlog into runs of ``size`` letters, with 1-based run numbers and positions."""
    return with_row_index(due_letters.select(*FAILURE_ORDER), FAILURE_ORDER).selectExpr(
        "dlq_id",
        f"place DIV {size} + 1 AS run_no",
        f"int(place % {size} + 1) AS position",
        "failed_timestamp",
    )
