"""In-memory Parquet tables and derived dead-letter attributes for the reference model."""

import re
from collections import defaultdict
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from functools import cached_property

import pyarrow.parquet as pq

from tests.model.values import (
    ABSENT,
    as_text,
    missing,
    parse,
    parse_object,
    stored,
    trim,
    format_utc_timestamp,
)

NOW = datetime(2024, 1, 31, tzinfo=UTC)
ORDERS = "proj.ds.order_events"
PAYMENTS = "proj.ds.payment_events"
READINGS = "proj.iot.device_readings"
STORAGE_NAMES = {ORDERS: "order_events", READINGS: "device_readings"}


@dataclass
class Field:
    name: str
    declared: str | None = None
    mode: str | None = None
    children: dict | None = None

    def __post_init__(self):
        aliases = {"INTEGER": "INT64", "FLOAT": "FLOAT64", "BOOLEAN": "BOOL"}
        self.type = aliases.get(self.declared, self.declared)
        self.required, self.repeated = self.mode == "REQUIRED", self.mode == "REPEATED"
        self.scalar = not self.repeated and self.type != "RECORD"

    def store(self, value):
        """Coerce a value to this field's type and mode, raising ValueError if incompatible."""
        if value in (None, ABSENT) and not self.required:
            return None
        if (
            self.required
            and missing(value)
            or self.repeated
            and not isinstance(value, list)
        ):
            raise ValueError(self.name)
        return (
            list(map(self._store_one, value))
            if self.repeated
            else self._store_one(value)
        )

    def accepts(self, value):
        try:
            self.store(value)
        except ValueError:
            return False
        return True

    def _store_one(self, value):
        if self.type == "RECORD" and isinstance(value, dict):
            return {
                name: child.store(value.get(name))
                for name, child in self.children.items()
            }
        coerced = (
            None if value is None or self.type == "RECORD" else stored(self.type, value)
        )
        if coerced is None:
            raise ValueError(self.name)
        return coerced


class Tables:
    def __init__(self, folder):
        self.folder = str(folder)

    def rows(self, name):
        return pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()

    def columns(self, name):
        return pq.read_schema(f"{self.folder}/{name}.parquet").names

    def stored_rows(self, table_id):
        return self.rows(STORAGE_NAMES[table_id]) if table_id in STORAGE_NAMES else []

    @cached_property
    def catalog(self):
        catalog = defaultdict(dict)
        rows = self.rows("target_fields")
        for row in sorted(
            rows,
            key=lambda r: (r["field_path"].count("."), r["field_no"], r["field_path"]),
        ):
            *parents, name = row["field_path"].split(".")
            fields = catalog[row["table_id"]]
            for parent in parents:
                fields = fields[parent].children
            fields[name] = Field(name, row["field_type"], row["field_mode"], {})
        return dict(catalog)

    @cached_property
    def terms(self):
        return {
            row["term"]: (row["term_kind"], row["term_class"])
            for row in self.rows("error_terms")
        }

    def hits(self, phrase_class, text):
        lowered = (text or "").lower()
        return any(
            t in lowered
            for t, entry in self.terms.items()
            if entry == ("phrase", phrase_class)
        )

    @cached_property
    def letters(self):
        """All dead letters, ordered by failure timestamp (nulls first), then by DLQ ID."""
        min_timestamp = datetime.min.replace(tzinfo=UTC)
        letters = (Letter(self, row) for row in self.rows("dead_letters"))
        return sorted(
            letters,
            key=lambda letter: (
                letter.failed_timestamp or min_timestamp,
                letter.dlq_id,
            ),
        )

    @property
    def due(self):
        return [letter for letter in self.letters if letter.due]

    @property
    def parsed(self):
        return [letter for letter in self.letters if letter.payload is not None]

    @property
    def addressed(self):
        return [letter for letter in self.parsed if letter.target]


def resolve_table_id(name):
    normalized = (trim(name) or "order_events").replace(":", ".")
    return {2: "", 1: "proj."}.get(normalized.count("."), "proj.ds.") + normalized


def get_merge_key(payload):
    value = (payload or {}).get("event_id")
    return None if missing(value) else as_text(value)


class Letter:
    def __init__(self, tables, row):
        vars(self).update(row)
        self.tables, self.row = tables, row
        self.payload = parse_object(self.original_message)
        self.details = parse_object(self.error_details) or {}
        self.key = get_merge_key(self.payload)
        self.retries = self.retry_count or 0
        self.code = (self.error_type or "").upper()
        self.says = (self.error_message or "").lower()
        self.failed_at = format_utc_timestamp(self.failed_timestamp)
        term_kind, term_class = tables.terms.get(trim(self.code), (None, None))
        self.error_class = term_class if term_kind == "type" else None
        is_outage = tables.hits("outage", self.says)
        self.operational = self.code == "BIGQUERY_INSERT_FAILED" and is_outage

        attempted = self.detail("attempted_table")
        self.names_tried = [resolve_table_id(self.table_name)] + [
            resolve_table_id(attempted)
        ] * bool(attempted)
        self.target = next(
            (name for name in self.names_tried if name in tables.catalog), None
        )
        self.fields = tables.catalog.get(self.target, {})

        delay_elapsed = (
            self.failed_timestamp
            and NOW - self.failed_timestamp > timedelta(minutes=90)
        )
        self.waiting = bool(self.reprocessed is False and delay_elapsed)
        self.due = self.waiting and self.error_type not in (
            None,
            "DESERIALIZATION_ERROR",
        )

    def detail(self, name):
        value = self.details.get(name)
        return value if isinstance(value, str) and trim(value) else None

    def cells(self, payload=None):
        payload = self.payload if payload is None else payload
        return [
            (field, payload[name])
            for name, field in self.fields.items()
            if name in payload
        ]

    def bad_fields(self, payload):
        return sorted(
            n for n, field in self.fields.items() if not field.accepts(payload.get(n))
        )

    def can_store(self, payload):
        return bool(
            get_merge_key(payload)
            and "event_id" in self.fields
            and not self.bad_fields(payload)
        )

    @property
    def storable(self):
        return self.can_store(self.payload)

    @property
    def parse_error(self):
        if self.original_message is None:
            return "unsupported_original_message_type"
        if parse(self.original_message) is ABSENT:
            return "invalid_json"
        return "original_message_not_json_object" if self.payload is None else None

    @property
    def missing_fields(self):
        raw_names = self.details.get("missing_fields")
        names = raw_names if isinstance(raw_names, list) else []
        return [name for name in names if isinstance(name, str) and trim(name)]

    @property
    def array_field(self):
        return self._named(r"Array specified for non-repeated field:\s*((?a:\w+))")

    @property
    def record_field(self):
        return self._named(r"This field:\s*((?a:\w+))\s+is not a record")

    @property
    def bad_value(self):
        types = "INT64|FLOAT64|NUMERIC|BIGNUMERIC|BOOL|BOOLEAN|TIMESTAMP|DATE|DATETIME"
        message = trim(self.error_message)
        for prefix_pattern in (r"bad value\):", f"Invalid ({types}) value:"):
            for match in re.finditer(prefix_pattern, message, re.IGNORECASE):
                rest = trim(message[match.end() :])
                if rest and "\n" not in rest:
                    return trim(rest.strip("'\"")) or None
        return None

    @cached_property
    def decorated(self):
        error_text = f"{self.says} {(self.error_details or '').lower()}"
        return bool(
            self.tables.hits("decorator", error_text)
            or re.search(r"\$[0-9]{8}(?!\w)", error_text)
            or ("decorator" in error_text and trim(self.code) == "PARTITION_ERROR")
        )

    @cached_property
    def guard(self):
        """The (route, reason) of the first matching guard rule, or None if no rule matches."""
        error_type = self.error_type
        excerpt = (self.error_message or "")[:200]
        parse_note = f":parse_note:{self.parse_error}" if self.payload is None else ""
        reasons = {
            "poison": f"@poison_pill_error_type:{error_type}",
            "max_retry": f"@poison_pill_max_retry_exceeded:{self.retries}",
            "loop": f"@poison_pill_reprocessing_loop_detected:{self.retries}",
            "cdc": f"cdc_pending_routed:{error_type}{parse_note}",
            "publish_failed": f"@dlq_publish_failed:{excerpt}",
            "observability": f"@observability_error_type:{error_type}:{excerpt}",
            "decorator": f"@partition_decorator_failure:{excerpt}",
            "manual": f"@error_type:{error_type}:{excerpt}",
            "requeue": f"requeued_by_error_type:{error_type}",
        }
        conditions = {
            self.error_class: True,
            "max_retry": self.retries >= 5,
            "loop": self.retries >= 3 and self.operational,
            "decorator": self.decorated,
        }
        matches = [
            (r, re.sub("^@", "manual_intervention_", reasons[r]))
            for r in reasons
            if conditions.get(r)
        ]
        return matches[0] if matches else None

    @property
    def route(self):
        if self.guard:
            return self.guard[0]
        if self.payload is None:
            return "transport" if self.error_class == "transport" else "unparsed"
        if not self.target:
            return "no_target"
        return "direct" if self.operational else "repair"

    def _named(self, pattern):
        match = re.search(pattern, self.error_message or "")
        return match and match[1]
