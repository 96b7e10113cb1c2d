"""DataFrame operators, with one module per dead-letter processing step.

Each dead letter is a single row that operators add columns to. Common columns:

``payload``
    the message as a map of JSON values, or null if it is not a JSON object
``target_table``, ``fields``, ``merge_key``
    the dead letter's destination table, its top-level fields, and the name of its merge key
``key``
    the payload's merge key value as a string, or null if it is missing
"""
