"""Brute-force Python reference model used to verify the Spark jobs.

It processes one dead letter at a time and shares no code with the library.
"""
