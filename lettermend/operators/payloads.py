"""Parse a letter's raw message into a payload."""

from pyspark.sql import DataFrame

from lettermend.functions import json_values
from lettermend.functions.sql import Sql, let, lit
from lettermend.operators.frames import with_columns_once, spread

EVENT_ID = "event_id"
RAW_MESSAGE_NAME = "_raw_original_message"

PAYLOAD_JSON = json_values.to_json_object("payload")

# The reason parsing failed. Only meaningful for letters without a payload.
PARSE_ERROR = f"""CASE
    WHEN isnull(original_message) THEN 'unsupported_original_message_type'
    WHEN {json_values.is_json("original_message")} THEN 'original_message_not_json_object'
    ELSE 'invalid_json' END"""


def to_key(value: Sql) -> Sql:
    """Convert a JSON value to a string key, or null if missing. 7 and "7" produce the same key."""
    key_text = f"IF({json_values.is_missing('key_value')}, NULL, {json_values.to_text('key_value')})"
    return let("key_value", value, key_text)


def message_key(field_name: str) -> Sql:
    """Extract a key from the raw message, for jobs that need nothing else from the payload."""
    return to_key(json_values.canonical("original_message", field_name))


def with_payload(letters: DataFrame, field_filter: Sql | None = None) -> DataFrame:
    """Parse each message into ``payload``, dropping letters whose message is not a JSON object.

    If ``field_filter`` is given, the payload keeps only the fields whose ``name`` satisfies it.
    """
    parsed = with_columns_once(
        letters, payload=json_values.parse_object("original_message", field_filter)
    )
    return parsed.filter("isnotnull(payload)")


def with_payload_json(letters: DataFrame) -> DataFrame:
    """Add canonical ``payload_json``, dropping letters whose message is not a JSON object."""
    canonicalized = with_columns_once(
        letters, payload_json=json_values.canonical("original_message")
    )
    return canonicalized.filter(json_values.is_object("payload_json"))


def filter_unparseable(letters: DataFrame) -> DataFrame:
    """Return the letters whose message is not a JSON object."""
    flagged = with_columns_once(
        spread(letters), has_payload=json_values.is_json_object("original_message")
    )
    return flagged.filter("NOT has_payload").drop("has_payload")


def canonicalize_payloads(letters: DataFrame) -> DataFrame:
    """Return each letter's canonical payload, content hash, event key and any parse error."""
    parsed = with_columns_once(
        spread(letters), payload=json_values.parse_object("original_message")
    )
    return with_columns_once(parsed, payload_json=PAYLOAD_JSON).selectExpr(
        "dlq_id",
        f"IF(isnull(payload), {PARSE_ERROR}, NULL) AS parse_error",
        "payload_json",
        "sha1(payload_json) AS payload_hash",
        f"coalesce({to_key(f'payload[{lit(EVENT_ID)}]')}, dlq_id) AS event_key",
    )
