"""Reports on pending CDC events: backlog size, version gaps and releasable changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lettermend.functions.text import label
from lettermend.operators.frames import prepare_for_skew_join
from lettermend.operators.ordering import partition_by_range
from lettermend.operators.release import (
    KEY_COLUMNS,
    is_exhausted,
    is_ready,
    get_versioned_changes,
)
from lettermend.settings import Settings


def status(pending_df: DataFrame, settings: Settings) -> DataFrame:
    """Summarize changes by status and error type, including ready and retry-exhausted counts."""
    return pending_df.groupBy(
        "status", F.expr(label("error_type")).alias("error_type")
    ).agg(
        F.count("*").alias("changes"),
        F.count_distinct("merge_key_value").alias("distinct_keys"),
        F.expr(f"count_if({is_exhausted(settings)}) AS exhausted"),
        F.expr(f"count_if({is_ready(settings)}) AS ready"),
        F.min("first_seen_at").alias("oldest_seen"),
    )


def find_version_gaps(pending_df: DataFrame, settings: Settings) -> DataFrame:
    """Find gaps in each key's version sequence and count the pending changes that each gap blocks.

    A hot key's versions are spread across several range partitions (``slice``). Each partition is
    scanned independently, then joined to a summary of the higher versions in later partitions.
    The summary has one row per key and partition.
    """
    versions_df = partition_by_range(
        get_versioned_changes(pending_df, settings)
        .groupBy(*KEY_COLUMNS, "version")
        .agg(F.expr("count_if(status = 'PENDING') AS waiting")),
        order=[*KEY_COLUMNS, "version"],
    )

    def add_higher_version_stats(
        df: DataFrame, partition_cols: list[str], prefix: str
    ) -> DataFrame:
        desc_window = Window.partitionBy(*partition_cols).orderBy(F.desc("version"))
        return df.withColumns(
            {
                f"{prefix}_next": F.lag("version").over(desc_window),
                f"{prefix}_waiting": F.sum("waiting").over(desc_window)
                - F.col("waiting"),
            }
        )

    partition_stats_df = versions_df.groupBy(*KEY_COLUMNS, "slice").agg(
        F.min("version").alias("version"), F.sum("waiting").alias("waiting")
    )
    later_partitions_df = add_higher_version_stats(
        partition_stats_df, KEY_COLUMNS, "beyond"
    ).drop("version", "waiting")
    return (
        add_higher_version_stats(versions_df, [*KEY_COLUMNS, "slice"], "within")
        .join(later_partitions_df, [*KEY_COLUMNS, "slice"])
        .selectExpr(
            *KEY_COLUMNS,
            "version AS after_version",
            "coalesce(within_next, beyond_next) AS before_version",
            "within_waiting + beyond_waiting AS blocked",
        )
        .filter("before_version - 1 > after_version")
    )


def find_releasable_changes(pending_df: DataFrame, settings: Settings) -> DataFrame:
    """Return ready changes not blocked by a version gap, deduplicated by key and version.

    The change with the latest event time is kept. ``copies`` is the count before deduplication.
    """
    first_gaps_df = (
        find_version_gaps(pending_df, settings)
        .groupBy(*KEY_COLUMNS)
        .agg(F.min("before_version").alias("barrier"))
    )
    return (
        get_versioned_changes(pending_df.filter(is_ready(settings)), settings)
        .groupBy(*KEY_COLUMNS, "version")
        .agg(
            F.expr("max(struct(event_timestamp, pending_key, operation)) AS latest"),
            F.count("*").alias("copies"),
        )
        .join(prepare_for_skew_join(first_gaps_df), KEY_COLUMNS, "left")
        .filter("isnull(barrier) OR version < barrier")
        .select(
            *KEY_COLUMNS, "version", "latest.pending_key", "latest.operation", "copies"
        )
    )
