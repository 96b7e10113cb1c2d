"""Raw message parsing and recovery of messages that are not JSON objects."""

from pyspark.sql import DataFrame, SparkSession

from lettermend.operators import payloads, recovery
from lettermend.queries.deployment import open_for_reading


def parse_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each message's canonical form, content hash and event key, or its parse error."""
    return payloads.canonicalize_payloads(open_for_reading(spark, sf_dir).letters())


def salvage_non_objects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recover objects from blank, array or scalar messages and those with control characters."""
    return recovery.salvage_non_objects(open_for_reading(spark, sf_dir).letters())


def repair_json_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the syntax fix, if any, that repairs each malformed JSON object."""
    return recovery.repair_syntax(open_for_reading(spark, sf_dir).letters())


def recover_transport_payloads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode payloads, handling base64, compression, invalid UTF-8 and control characters."""
    warehouse = open_for_reading(spark, sf_dir)
    decoded = recovery.decode_transport(warehouse.letters(), warehouse.terms)
    return decoded.selectExpr("dlq_id", "payload_json", "repair AS note")
