"""Streaming jobs that incrementally update tables from dead letters and metric points.

Dead letters are inherently late-arriving, and none may be lost. A watermark would drop late
records, while streaming state without a watermark grows unbounded on the executors. These jobs
therefore store their state in tables, and each micro-batch reads and rewrites only the affected
part. Every write is tagged with the batch ID, so retrying a batch after a restart is idempotent.
"""
