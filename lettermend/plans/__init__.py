"""Jobs that compose operators and persist their results."""
