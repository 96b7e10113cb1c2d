"""Test helpers for writing Parquet tables and comparing rows."""

from collections import Counter
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq

CONFIGURATION_TABLES = ("error_terms", "target_fields")
TABLES = (
    *CONFIGURATION_TABLES,
    "dead_letters",
    "dead_letters_plain",
    "order_events",
    "device_readings",
    "pending_changes",
    "manual_reviews",
    "fix_results",
    "write_attempts",
    "job_metrics",
)


def write_rows(path, rows, like):
    """Write rows using the schema of the Parquet file ``like``; missing columns are set to null."""
    pq.write_table(pa.Table.from_pylist(rows, pq.read_schema(like)), path)


def collect_as_dicts(df):
    """Collect a DataFrame's rows as dictionaries."""
    return df.toArrow().to_pylist()


def assert_same_rows(actual, expected):
    """Assert that both inputs have the same rows, ignoring row order but counting duplicates.

    Each input is a DataFrame, or an iterable of dictionaries or tuples with values in column order.
    """
    actual_counts, expected_counts = (
        Counter(
            map(
                _normalize_for_comparison,
                collect_as_dicts(rows) if hasattr(rows, "toArrow") else rows,
            )
        )
        for rows in (actual, expected)
    )
    if actual_counts != expected_counts:
        extra, missing = (
            sorted(map(ascii, rows))
            for rows in (
                actual_counts - expected_counts,
                expected_counts - actual_counts,
            )
        )
        diff = "\n".join(
            [
                *(f"+ {row[:600]}" for row in extra[:4]),
                *(f"- {row[:600]}" for row in missing[:4]),
            ]
        )
        raise AssertionError(
            f"{len(extra)} unexpected and {len(missing)} missing rows:\n{diff}"
        )


def _normalize_for_comparison(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_for_comparison, value))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value
