"""Scalar Spark SQL expression builders for text, JSON, numbers, times and field types.

Every function takes and returns SQL expression strings, for use with ``selectExpr`` or ``expr``.
The repair rules add up to thousands of expression nodes; as strings they reach the JVM in one call
instead of one call per node. No expression depends on the session's time zone or ANSI mode.
"""
