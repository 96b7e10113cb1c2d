"""Deterministic, size-limited sampling for training classifiers."""

import math
from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def draw(*key_columns: Column | str) -> Column:
    """Hash the given columns to a deterministic pseudorandom value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*key_columns), 11) / float(1 << 53)


def sample_rows(df: DataFrame, max_rows: int) -> DataFrame:
    """Return the ``max_rows`` rows with the lowest ``draw``, or all rows if there are fewer."""
    candidates = df.filter(
        F.col("draw") < _compute_sampling_threshold(max_rows, df.count())
    )
    return candidates.orderBy("draw").limit(max_rows)


def sample_per_label(
    df: DataFrame, label_counts: Mapping[str, int], max_rows: int
) -> DataFrame:
    """Return a stratified sample of the ``max_rows`` lowest distinct ``draw`` values per ``label``.

    ``label_counts`` gives the approximate number of distinct ``draw`` values for each label. Rows
    above the sampling threshold are filtered before the shuffle so large labels do not cause skew.
    """
    thresholds = (
        (label, _compute_sampling_threshold(max_rows, count))
        for label, count in label_counts.items()
    )
    threshold_by_label = F.create_map(*map(F.lit, chain.from_iterable(thresholds)))
    row_number = F.row_number().over(Window.partitionBy("label").orderBy("draw"))
    candidates = df.filter(
        F.col("draw") < threshold_by_label[F.col("label")]
    ).dropDuplicates(["label", "draw"])
    return (
        candidates.withColumn("place", row_number)
        .filter(F.col("place") <= max_rows)
        .drop("place")
    )


def _compute_sampling_threshold(sample_size: int, total_rows: int) -> float:
    """Return a ``draw`` cutoff that retains ``sample_size`` rows with a six-sigma margin."""
    return (sample_size + 6 * math.sqrt(sample_size) + 20) / max(total_rows, 1)
