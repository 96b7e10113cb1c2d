"""Warehouse configuration for the predefined queries."""

from importlib.resources import files
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from lettermend.operators import fetch
from lettermend.operators.payloads import EVENT_ID
from lettermend.operators.repair.keys import ID_PATTERN
from lettermend.settings import Settings, parse_settings_file
from lettermend.sources.scratch import session_folder
from lettermend.sources.warehouse import Warehouse

ORDERS = "proj.ds.order_events"
PAYMENTS = "proj.ds.payment_events"
READINGS = "proj.iot.device_readings"
PLAIN_QUEUE = "proj.ops.dead_letters_plain"

# The columns of a reading that devices send; the warehouse adds the others.
READING_COLUMNS = ("device_id", "reading", "healthy", "measured_at", "unit")
FANOUT_FIELDS = ("sku", "quantity")
EVENT_ID_RULE = {EVENT_ID: ID_PATTERN}
MANUAL_REVIEW_THRESHOLD = 100

SETTINGS_FILE = files(__package__) / "settings.json"


def settings(**overrides: Any) -> Settings:
    """Load the deployment's settings file and apply launch parameter overrides."""
    return Settings.load(
        parse_settings_file(SETTINGS_FILE.name, SETTINGS_FILE.read_text()), overrides
    )


def open_for_reading(spark: SparkSession, folder: str, **overrides: Any) -> Warehouse:
    """Open the warehouse in ``folder`` for reading."""
    return Warehouse(spark, settings(**overrides), folder)


def open_for_writing(spark: SparkSession, folder: str, **overrides: Any) -> Warehouse:
    """Open the warehouse in ``folder``, directing writes to a new temporary state directory."""
    return Warehouse(spark, settings(**overrides), folder, session_folder(spark))


def get_due_letters(warehouse: Warehouse) -> DataFrame:
    """Return all dead letters that are due for processing."""
    return fetch.due(warehouse.letters(), warehouse.settings)
