"""Global ordering and row indexing without moving all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lettermend.functions.sql import typed_literal
from lettermend.sources.scratch import materialize

FAILURE_ORDER = ("failed_timestamp", "dlq_id")
# The failure order columns combined into a single sortable struct.
FAILURE_SORT_KEY = f"struct({', '.join(FAILURE_ORDER)})"

# `monotonically_increasing_id` stores a row's offset within its partition in this many low bits.
_OFFSET_BITS = 33


def partition_by_range(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sort rows into similarly sized range partitions, adding ``slice`` and ``offset``.

    Partition boundaries are sampled and could change on a task retry, so the result is
    materialized before anything is derived from it.
    """
    sorted_df = df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id())
    return materialize(sorted_df).selectExpr(
        "* EXCEPT (_id)",
        f"int(shiftright(_id, {_OFFSET_BITS})) AS slice",
        f"_id & {2**_OFFSET_BITS - 1} AS offset",
    )


def with_row_index(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``place``, each row's 0-based index in the given total order."""
    partitioned = partition_by_range(df, order)
    row_counts = dict(partitioned.groupBy("slice").count().collect())
    partition_ids = range(max(row_counts, default=0))
    start_indexes = list(
        accumulate((row_counts.get(i, 0) for i in partition_ids), initial=0)
    )
    return partitioned.selectExpr(
        "* EXCEPT (slice, offset)",
        f"{typed_literal(start_indexes, 'array<bigint>')}[slice] + offset AS place",
    )
