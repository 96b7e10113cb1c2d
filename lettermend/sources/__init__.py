"""Table I/O, the target schema catalog and error classification terms."""
