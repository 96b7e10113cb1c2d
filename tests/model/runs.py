"""Reference model that validates, routes and merges dead letters sequentially."""

import copy
import hashlib
import itertools
import uuid
from collections import defaultdict
from dataclasses import dataclass, replace

from tests.model import repair
from tests.model import values as v
from tests.model.letters import NOW, Letter, get_merge_key, resolve_table_id
from tests.model.recovery import recover_payload
from tests.model.values import ABSENT, canonical

FANOUT_FIELDS = ("sku", "quantity")
GUARD_DECISIONS = {"cdc": "CDC_PENDING_ROUTED", "requeue": "REQUEUED_TO_INPUT_TOPIC"}


@dataclass
class Outcome:
    letter: Letter
    decision: str
    payload: dict | None = None
    notes: list | None = None
    rows: tuple = ()

    @property
    def review_notes(self):
        return [
            note for note in self.notes or () if note.startswith(repair.REVIEW_PREFIX)
        ]

    @property
    def retry_count(self):
        retried = self.decision in ("RETRY_PENDING", "REQUEUED_TO_INPUT_TOPIC")
        return self.letter.retries + 1 if retried else self.letter.retry_count


def get_fanout_arrays(letter, payload):
    values = {f.name: value for f, value in letter.cells(payload) if not f.repeated}
    return {
        n: values[n]
        for n in FANOUT_FIELDS
        if isinstance(values.get(n), list) and values[n][1:]
    }


def children(letter, payload):
    arrays = get_fanout_arrays(letter, payload)
    if not arrays:
        return [payload]
    parent_id = "" if v.empty(payload.get("event_id")) else get_merge_key(payload)
    return [
        payload
        | {name: arrays[name][index] for name, index in zip(arrays, indices)}
        | {
            "event_id": parent_id
            + "".join(f"__fanout_{n}_{i}" for n, i in zip(arrays, indices))
        }
        for indices in itertools.product(
            *(range(len(items)) for items in arrays.values())
        )
    ]


def refusal(letter, payload):
    """Return the first invalid field's name and the error message the target would report."""
    name = next((n for n in letter.fields if n in letter.bad_fields(payload)), None)
    if name is None:
        return "event_id", "Type mismatch: event_id"
    field = letter.fields[name]
    value = payload.get(name)
    conditions = {
        f"Missing required field: {name}": field.required and v.missing(value),
        f"Array specified for non-repeated field: {name}": isinstance(value, list)
        and not field.repeated,
        f"This field: {name} is not a record": isinstance(value, dict) and field.scalar,
        f"Cannot convert value (bad value): {v.as_text(value)}": field.scalar,
    }
    return name, next(filter(conditions.get, conditions), f"Type mismatch: {name}")


def decide(letter, repair_json=False, fix_only=False, fan_out=False):
    recovery_notes, payload = recover_payload(letter, repair_json)
    if letter.guard or payload is None or not letter.target:
        return Outcome(letter, GUARD_DECISIONS.get(letter.route, "DISCARD"), payload)
    if letter.operational and not fix_only:
        if get_merge_key(payload) is None:
            return Outcome(letter, "RETRY_PENDING", payload)
        if letter.can_store(payload):
            return Outcome(letter, "REPLAY", payload, rows=(payload,))

    letter_to_repair = copy.copy(letter)
    if letter.operational and not fix_only:
        letter_to_repair.error_message = refusal(letter, payload)[1]
        letter_to_repair.says = letter_to_repair.error_message.lower()
    if fan_out:
        fanout_fields = {
            n: replace(letter.fields[n]) for n in get_fanout_arrays(letter, payload)
        }
        for field in fanout_fields.values():
            field.repeated, field.scalar = True, False
        letter_to_repair.fields = letter.fields | fanout_fields
    payload, notes = repair.repaired(letter_to_repair, payload)
    if fan_out:
        notes += [
            f"fanout_{name}_{len(items)}"
            for name, items in get_fanout_arrays(letter, payload).items()
        ]
    discarded = Outcome(letter, "DISCARD", payload, notes + recovery_notes)
    if discarded.review_notes:
        return discarded
    if fix_only:
        return replace(discarded, decision="FIX_ONLY")
    rows = children(letter, payload) if fan_out else [payload]
    has_null_array = any(
        field.repeated and value is None
        for field, value in letter.cells(payload)
        if letter.operational
        or f"dropped_complex_{field.name}_for_row_size" not in notes
    )
    if has_null_array or not all(map(letter.can_store, rows)):
        return discarded
    return replace(discarded, decision="FIX_AND_REPLAY", rows=tuple(rows))


def merged(tables, table_id, patches=(), whole_rows=(), columns=None):
    """Return the target rows after upserting each patch in order, then the last full row per key."""
    fields, rows_by_key = tables.catalog[table_id], {}
    for row in tables.stored_rows(table_id):
        rows_by_key.setdefault(row["event_id"], []).append(row)
    latest_rows = {get_merge_key(payload): payload for payload in whole_rows}.values()
    update_cols = dict.fromkeys(columns or itertools.chain(*latest_rows))
    for payload in (
        *patches,
        *({n: p.get(n) for n in ("event_id", *update_cols)} for p in latest_rows),
    ):
        updates = {
            name: fields[name].store(payload[name])
            for name in payload
            if name in fields
        }
        for row in rows_by_key.setdefault(
            get_merge_key(payload), [dict.fromkeys(fields)]
        ):
            row.update(updates)
    return [row for rows in rows_by_key.values() for row in rows]


def build_archive_message(letter, null_default):
    if letter.original_message is None:
        return null_default
    value = v.parse(letter.original_message)
    return canonical(
        {"_raw_original_message": letter.original_message} if value is ABSENT else value
    )


def upsert_pending(tables, letters):
    """Return the ``pending_changes`` rows after upserting the dead letters."""

    def sha1(value):
        return hashlib.sha1(canonical(value).encode()).hexdigest()

    rows = {row["pending_key"]: row for row in tables.rows("pending_changes")}
    for letter in letters:
        payload = letter.payload
        if payload is None:
            payload = {"_raw_original_message": str(letter.original_message)}
        operation, version, timestamp = (
            payload.get(fallback if v.empty(payload.get(name)) else name)
            for name, fallback in (
                ("operation", "op"),
                ("version", "event_version"),
                ("timestamp", "event_timestamp"),
            )
        )
        op_code = v.trim(v.as_text(operation)).upper()
        op_aliases = {
            "INSERT": "I C INSERT",
            "UPDATE": "U UPDATE",
            "DELETE": "D DELETE",
        }
        key_fields = {
            "target_table": letter.table_name,
            "merge_key": "event_id",
            "merge_key_value": v.as_text(payload.get("event_id")),
            "operation": next(
                (op for op in op_aliases if op_code in op_aliases[op].split()), None
            ),
            "event_version": v.stored("INT64", version),
            "event_id": v.as_text(payload.get("event_id")),
            "payload_hash": sha1(payload),
            "error_type": letter.error_type,
        }
        key = sha1(
            key_fields
            | {"dlq_table": "proj.ops.dead_letters", "dlq_row_id": letter.dlq_id}
        )
        new_row = dict.fromkeys(tables.columns("pending_changes")) | {
            "pending_key": key,
            "pending_id": str(uuid.UUID(key[:32])),
            **{"retry_count": 0, "first_seen_at": NOW, "created_at": NOW},
        }
        details = v.parse(letter.error_details)
        rows.setdefault(key, new_row).update(
            key_fields,
            source_dlq_table="proj.ops.dead_letters",
            payload_json=canonical(payload),
            route_reason=letter.guard[1],
            source_metadata_json="{}" if details is ABSENT else canonical(details),
            max_retry_count=5,
            source_dlq_row_id=letter.dlq_id,
            event_timestamp=v.parse_iso_timestamp(timestamp),
            error_message=letter.error_message,
            status="PENDING",
            next_retry_at=NOW,
            updated_at=NOW,
        )
    return list(rows.values())


def apply_pending(tables, pending):
    """Apply due CDC changes in version order and return the target rows by ``(table, merge key)``.

    Mutates the ``pending`` rows in place.
    """
    target_rows = defaultdict(list)
    changes_by_key = defaultdict(list)
    for table_id in tables.catalog:
        for row in tables.stored_rows(table_id):
            target_rows[table_id, row["event_id"]].append(row)
    for row in pending:
        if None not in (row["merge_key_value"], row["event_version"]):
            changes_by_key[
                resolve_table_id(row["target_table"]), row["merge_key_value"]
            ].append(row)

    def has_exhausted_retries(row):
        return row["retry_count"] >= (
            5 if row["max_retry_count"] is None else row["max_retry_count"]
        )

    def is_ready(row):
        is_due = row["next_retry_at"] and row["next_retry_at"] <= NOW
        return row["status"] == "PENDING" and not has_exhausted_retries(row) and is_due

    def apply_change(key, row):
        fields = tables.catalog.get(key[0])
        payload = v.parse_object(row["payload_json"])
        if fields and row["operation"] == "DELETE":
            target_rows[key].clear()
            return True
        if (
            not fields
            or row["operation"] not in ("INSERT", "UPDATE")
            or payload is None
        ):
            return False
        payload["event_id"] = key[1]
        update_cols = [
            name for name in fields if name in payload or not target_rows[key]
        ]
        if not (key[1] and "event_id" in fields):
            return False
        if not all(fields[name].accepts(payload.get(name)) for name in update_cols):
            return False
        target_rows[key] = target_rows[key] or [dict.fromkeys(fields)]
        for target_row in target_rows[key]:
            target_row.update(
                {name: fields[name].store(payload.get(name)) for name in update_cols}
            )
        return True

    for key, rows in changes_by_key.items():
        versions = sorted({row["event_version"] for row in rows})
        pending_rows = (row for row in rows if row["status"] == "PENDING")
        for row in sorted(
            pending_rows, key=lambda row: (row["event_version"], row["pending_key"])
        ):
            version = row["event_version"]
            if not is_ready(row) or version != versions[0] + versions.index(version):
                break
            if any(
                x["status"] == "RESOLVED" and x["event_version"] >= version
                for x in rows
            ):
                row.update(status="RESOLVED", resolution="SUPERSEDED")
            elif apply_change(key, row):
                row.update(status="RESOLVED", resolution="APPLIED")
            else:
                break
    for row in pending:
        row["retry_count"] += bool(is_ready(row))
        if row["status"] == "PENDING" and has_exhausted_retries(row):
            row["status"] = "MANUAL"
    return target_rows
