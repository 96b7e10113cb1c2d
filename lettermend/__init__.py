"""Repair and replay of dead letters on Apache Spark."""
