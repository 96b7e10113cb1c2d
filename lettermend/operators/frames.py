"""Query plan helpers that evaluate expensive expressions once per row and across all cores."""

import math

from pyspark.sql import DataFrame

from lettermend.functions.sql import Sql, column, struct
from lettermend.operators.ordering import FAILURE_ORDER
from lettermend.session import allow_duplicate_json_keys
from lettermend.sources.tables import get_scan_size_bytes

# A file of this size is enough to keep one core busy processing payloads.
_BYTES_PER_BUSY_CORE = 256 * 1024
# Typical size of a Parquet row group, which cannot be split across tasks.
_ROW_GROUP_BYTES = 128 * 1024 * 1024
# One core takes about a minute to compute verdicts for a file of this size.
_BYTES_PER_PARTITION = 16 * 1024 * 1024
# Spark's size estimate exceeds this value when the actual size is unknown.
_UNKNOWN_BYTES = 1 << 50


def with_columns_once(df: DataFrame, **columns: Sql) -> DataFrame:
    """Add or replace columns, computing each exactly once per row.

    The optimizer inlines a projected column into every filter and lambda that uses it, which would
    re-parse a message for each of its fields. Generators are never inlined, so the columns are
    emitted by a single-row generator. Filters on other columns are still pushed down past it.
    """
    return explode_structs(df, f"array({struct(**columns)})", *columns)


def explode_structs(df: DataFrame, structs: Sql, *names: str) -> DataFrame:
    """Explode an array of structs into rows, with the struct fields as the columns ``names``."""
    allow_duplicate_json_keys(df.sparkSession)
    replaced_cols = ", ".join(column(name) for name in df.columns if name in names)
    other_cols = f"* EXCEPT ({replaced_cols})" if replaced_cols else "*"
    return df.selectExpr(
        other_cols, f"inline({structs}) AS ({', '.join(map(column, names))})"
    )


def spread(letters: DataFrame) -> DataFrame:
    """Repartition input that may fit in one row group to use idle cores. Rows are unchanged."""
    return (
        repartition_evenly(letters, letters)
        if get_scan_size_bytes(letters) < _ROW_GROUP_BYTES
        else letters
    )


def repartition_evenly(letters: DataFrame, like: DataFrame) -> DataFrame:
    """Repartition into even, size-bounded partitions, the same number per core. Rows are unchanged.

    Use this for work that costs far more than a shuffle. File splits would be skewed, because
    unprocessed letters are concentrated in a few files. The input size is taken from the files of
    the plain scan ``like``; streaming micro-batches get one partition per core.
    """
    num_cores = letters.sparkSession.sparkContext.defaultParallelism
    if letters.isStreaming:
        return letters.repartition(num_cores, *FAILURE_ORDER)
    size_bytes = get_scan_size_bytes(like)
    if not _BYTES_PER_BUSY_CORE < size_bytes < _UNKNOWN_BYTES:
        return letters
    partitions_per_core = math.ceil(size_bytes / (num_cores * _BYTES_PER_PARTITION))
    num_partitions = min(
        num_cores * partitions_per_core, math.ceil(size_bytes / _BYTES_PER_BUSY_CORE)
    )
    return letters.repartition(num_partitions, *FAILURE_ORDER)


def prepare_for_skew_join(aggregated: DataFrame) -> DataFrame:
    """Rebalance rows aggregated by a join key that may be skewed on the other side of the join.

    Adaptive query execution only splits a skewed partition if both sides are shuffled for the join
    itself, and the aggregated side would otherwise reuse the aggregation's shuffle.
    """
    return aggregated.hint("rebalance")
