"""Text corpus preparation for language model training.

Each module implements one DataFrame operator; ``queries`` applies them to a directory of tables.
Operators read only the columns named in their arguments, so other input columns cannot cause name
collisions. Nothing else in the library depends on this package.
"""
