"""Generators for edge-case rows that still fit the table schemas.

All data here is synthetic, including the deliberately corrupted strings.
"""

import base64
import gzip
import json
import random
import zlib
from datetime import UTC, datetime, timedelta

ALL_TYPES_TABLE = "proj.lab.zoo"
_FIELD_TYPES = "INT64 FLOAT NUMERIC BIGNUMERIC BOOL TIMESTAMP DATE DATETIME TIME STRING JSON GEOGRAPHY"
# A target schema covering every field type and mode, with three levels of nesting.
ALL_TYPES_FIELDS = [
    ("event_id", "STRING", "REQUIRED"),
    ("event_time", "TIMESTAMP", "NULLABLE"),
    *(
        (f"one_{field_type.lower()}", field_type, "NULLABLE")
        for field_type in _FIELD_TYPES.split()
    ),
    *(
        (f"many_{field_type.lower()}", field_type, "REPEATED")
        for field_type in _FIELD_TYPES.split()
    ),
    ("pens", "RECORD", "REPEATED"),
    ("pens.label", "STRING", "REQUIRED"),
    ("pens.geo", "RECORD", "NULLABLE"),
    ("pens.geo.seen", "DATE", "REPEATED"),
    ("pens.geo.lat", "NUMERIC", "REQUIRED"),
]

_ESCAPE = "\\" + "u"
_STRINGS = [
    *("", " ", "7", " +007\t", "-0", "1,204.9 usd"),
    *("no-5", "7,5", "2e3", "1e999", "5e-10", "0e-10"),
    *("0e99999", "1.5000000000", ".5", "5.", "NaN", "-inf"),
    *("1_000", "0x1F", "1d", "\u0663", "\xa012"),
    *("9223372036854775807", "9223372036854775808", "-9223372036854775808.9"),
    *("9" * 29, "1" + "0" * 29),
    "578960446186580977117854925043439539266.34992332820282019728792003956564819967",
    "578960446186580977117854925043439539266.34992332820282019728792003956564819968",
    *(
        "Twenty-One",
        "two billion, six",
        "one,two",
        "hundred",
        "zero",
        "zero thousand",
        "and only",
    ),
    *(
        "nine hundred hundred EUR",
        "one thousand million",
        "about ten",
        " YES ",
        "f",
        "1",
        "tru",
    ),
    *(
        "2024-01-05T10:00:00Z",
        " 2024-02-29 23:59 ",
        "2023-02-29",
        "2024-1-5",
        "20240105",
        "2024",
    ),
    *(
        "2024-03-10T02:30:00",
        "2024-11-03T01:30:00-00:30",
        "20240105T10:00:00.1234567+2330",
    ),
    *(
        "2024-04-31T00:00:00Z",
        "2024-01-05T24:00:00Z",
        "2024-01-05T10:00:60Z",
        "2024-01-05t10:00z",
    ),
    *(
        "0001-01-01T00:00:00+01:00",
        "9999-12-31T23:59:59-01:00",
        "0000-01-01",
        "1582-10-10T00:00Z",
    ),
    *(
        "2024-01-05T10:00:00.000000Z",
        "1969-12-31T23:59:59.5Z",
        "2024-01-05 10:00:00 UTC",
        "12:00",
    ),
    *(
        "20240105T10:00Z",
        "last friday",
        "7:5:3",
        "23:59:59.25",
        "23:59:59.1234567",
        "24:00:00",
    ),
    *("a\x00b\x1fc\x0b\t\n\r\x7f", "\x01", _ESCAPE + "0001"),
    *('say "hi" \\', "\U0001f600\uff01\u2028"),
    *(
        ' ["1", 2.9, "x", null, true] ',
        "[1,",
        "[]",
        "{'zone_no': 7}",
        '{"zone_no": 7,}',
        "{[{",
    ),
    *(
        '"{\\"account\\": \\"a\\"}"',
        '"{\\"zone_no\\": 1, }"',
        '{"city": "x"}',
        "id\n",
        "???",
    ),
]
# JSON-encoded test values.
JSON_VALUES = [
    *(
        json.dumps(text, ensure_ascii=index % 2 == 0)
        for index, text in enumerate(_STRINGS)
    ),
    *("null", "true", "false", "0", "1", "-0.0"),
    *("1.50", "-2.9", "20240105", "1e2", "1E-9", "1e999"),
    *(
        "9223372036854775808",
        "1234567890" * 4 + "1",
        "0." + "1234567890" * 4,
        "0.1234567891",
    ),
    *("[]", "{}", "[3]", '["3"]', "[null]"),
    *("[[1]]", '[1, null, "two"]', '["a", "b", "a"]', "[4, 5]"),
    *(
        '[true, "no", 1]',
        '["2024-01-05", 5, false]',
        json.dumps(["x"] * 12),
        '[1.5, "2.50"]',
    ),
    f'"lone {_ESCAPE}d800 and {_ESCAPE}DC00 and paired {_ESCAPE}d83d{_ESCAPE}de00"',
    json.dumps(
        {"\U0001f600": 1, "\uff01": 2, "b\x1f": ["\x1e"], "a": {"z": 1, "y": "}"}}
    ),
    *('{"zone_no": 1, "geo": {"lat": 1, "lon": "2"}}', '{"zone_no": "", "geo": {}}'),
    '{"zone_no": 1.5}',
    '{"account": "a", "wallets": [{"brand": "b"}, {}, 3, null]}',
    '{"account": 5, "wallets": null}',
    *(
        '[{"label": "p", "grams": " 3"}, {"grams": 1}, null]',
        '[{"label": {"b": 1, "a": 2}}]',
    ),
    '[{"label": "p", "geo": {"lat": "1.25", "seen": ["2024-1-5"]}, "extra": 1}]',
    '[{"label": "p", "geo": {"seen": [null]}}]',
    *(
        "[" * 14 + "]" * 14,
        '{"a":' * 15 + '"]"' + "}" * 15,
        json.dumps("\U0001f600" * 16001),
    ),
]

_VALID_PAYLOADS = {
    "order_events": {
        "quantity": "2",
        "created_at": '"2024-01-05T10:00:00Z"',
        "sku": '"s"',
    },
    " proj:iot.device_readings\xa0": {
        "device_id": "3",
        "measured_at": '"2024-01-05T10:00:00Z"',
    },
    "ds.payment_events": {
        "payment_id": '"p"',
        "total": '"1.50"',
        "due_day": '"2024-01-05"',
        "memo": '"m"',
        "payer": '{"account": "a"}',
    },
    "lab.zoo": {},
    "ops.audit_notes": {"note_id": '"n"'},
}
_EXTRA_FIELD_NAMES = "event_time event_type op operation version timestamp id key x_id _x Status a.b".split()
_ERROR_TYPES = [
    *("BIGQUERY_INSERT_FAILED", "bigquery_schema_error") * 4,
    *("TYPE_CONVERSION_ERROR", "VALIDATION_ERROR") * 4,
    *(
        "PARTITION_ERROR",
        " PARTITION_ERROR",
        "SCHEMA_MISMATCH",
        "NESTING_DEPTH_EXCEEDED",
        None,
        "",
    ),
    *("MESSAGE_TOO_LARGE", "INVALID_UTF8", " out_of_order_event\xa0"),
    *("VERSION_CONFLICT", "RATE_LIMITED"),
    *(
        "FK_NOT_FOUND",
        "MAX_RETRY_EXCEEDED",
        "LOGGING_SINK_ERROR",
        "DESERIALIZATION_ERROR",
    ),
]
_TIMESTAMPS = [
    *(datetime(2024, 1, day, 3, 10, tzinfo=UTC) for day in (2, 9, 16, 25)),
    datetime(2024, 1, 9, 3, 20, tzinfo=UTC),
    datetime(2024, 1, 9, 3, 30, 0, 1, tzinfo=UTC),
    datetime(2023, 11, 5, 6, 30, 0, 120000, tzinfo=UTC),
    datetime(1969, 12, 31, 23, 59, 59, 500000, tzinfo=UTC),
    datetime(2024, 1, 30, 22, 30, tzinfo=UTC),
    None,
]


def generate_malformed_messages():
    """Return messages that are invalid or borderline as JSON objects."""
    valid_json = '{"event_id": "b?>>", "quantity": 1, "created_at": "2024-01-05", "note": "~~~???\xe9"}'
    payloads = [
        valid_json.encode(),
        valid_json.encode("latin-1"),
        valid_json.encode().replace(
            b"~", b"\xf0\x9f\xed\xa0\x80\xe2\x82\xc0\xaf\xf4\x90"
        ),
        valid_json.replace("~", "\x02").encode(),
        valid_json[:-1].encode(),
        b"[1]",
    ]
    gzipped = gzip.compress(valid_json.encode(), mtime=0)
    payloads += [
        gzipped,
        gzipped[:-3],
        gzipped + b"junk",
        zlib.compress(payloads[1]),
        zlib.compress(b"{}")[:-1],
    ]
    encoded = [
        encode(payload).decode()
        for payload in payloads
        for encode in (base64.b64encode, base64.urlsafe_b64encode)
    ]
    return [
        *(None, "", " \xa0", "null", " true", "12.50"),
        *('"{}"', "[1, {}]", "{}", "{} {}", "{},{}", "{}]"),
        *('{"a": NaN}', '{"a": 01}', '{"a": 1e}', "{1e5: 2}"),
        *("\ufeff{}", "\xa0{}", '{"a": "\\x"}', "===="),
        *(valid_json + " x", valid_json[:-1], valid_json[:-1] + ", }"),
        *(valid_json.replace("~", "\x00"), valid_json.replace("~", "\n")),
        *('{"a": ",}", "b": [1,],}', "{a: 1, b : 2}"),
        *('{"a": on-hold, "b": true, "c": nullish }', "{a:b,}"),
        *('{\r\n "a": 1\r\n "b": [\n]\n}', '{"a": 1\n"b": 2}'),
        '{"event_id": 1, "event_id": "last"}',
        *encoded,
        *(f" {text.rstrip('=')}\n" for text in encoded),
    ]


def letter(message, **columns):
    """Build a dead letter due for replay into the default table, with optional column overrides."""
    return {
        "original_message": (
            json.dumps(message) if isinstance(message, dict) else message
        ),
        "error_type": "VALIDATION_ERROR",
        "failed_timestamp": _TIMESTAMPS[0],
        "reprocessed": False,
    } | columns


def generate_edge_case_rows(target_fields, seed=7):
    """Return edge-case rows to append, keyed by table name."""
    rng = random.Random(seed)
    all_types_fields = [
        {
            "table_id": ALL_TYPES_TABLE,
            "field_path": path,
            "field_no": index // 2,
            "field_type": field_type,
            "field_mode": mode,
        }
        for index, (path, field_type, mode) in enumerate(ALL_TYPES_FIELDS)
    ]
    letters = [
        *_generate_field_letters(rng, [*target_fields, *all_types_fields]),
        *_generate_malformed_letters(rng),
    ]
    for index, row in enumerate(letters):
        row["dlq_id"] = f"odd-{rng.randrange(16**4):04x}-{index}"
        row["pipeline_job_id"] = rng.choice(["flood", "flood", "", None])
    plain_letters = [
        row | {"error_message": rng.choice([None, "Quota exceeded", "table decorator"])}
        for row in rng.choices(letters[-400:], k=600)
    ]
    return {
        "target_fields": all_types_fields,
        "dead_letters": letters,
        "dead_letters_plain": plain_letters,
        "write_attempts": list(_generate_write_attempts(rng, letters)),
        "pending_changes": list(_generate_pending_changes(rng)),
        "job_metrics": list(_generate_metric_points(rng)),
    }


def _generate_field_letters(rng, target_fields):
    """Yield a dead letter with a random error for each pair of top-level field and test value."""
    for table_name, valid_payload in _VALID_PAYLOADS.items():
        short_name = table_name.strip().rpartition(".")[2]
        paths = [
            row["field_path"]
            for row in target_fields
            if row["table_id"].endswith(short_name)
        ]
        field_names = [path for path in paths if "." not in path]
        for name, value in (
            (name, value) for name in field_names for value in JSON_VALUES
        ):
            payload = {
                "event_id": f'"odd-{rng.randrange(300)}"',
                **valid_payload,
                name: value,
            }
            if rng.random() < 0.2:
                payload[rng.choice(field_names + _EXTRA_FIELD_NAMES)] = rng.choice(
                    JSON_VALUES
                )
            missing_field = rng.choice(field_names)
            if rng.random() < 0.4:
                payload.pop(missing_field, None)
            message = (
                "{"
                + ", ".join(
                    f'"{key}": {json_value}' for key, json_value in payload.items()
                )
                + "}"
            )
            yield letter(
                message,
                table_name=table_name,
                **_generate_error_columns(rng, name, value, missing_field),
            )


def _generate_malformed_letters(rng):
    for message in generate_malformed_messages():
        for error_type in (
            "COMPRESSION_ERROR",
            "VALIDATION_ERROR",
            "BATCH_DUPLICATE",
            "FK_NOT_FOUND",
        ):
            yield letter(message, error_type=error_type)
        yield letter(message, **_generate_error_columns(rng, "note", "1", "note"))
    for table_name in ("gone", "a.b.c.d", "Order_Events", " "):
        for attempted_table in (" lab:zoo", "lost", " ", 4):
            details = json.dumps({"attempted_table": attempted_table})
            yield letter(
                {"event_id": "t"}, table_name=table_name, error_details=details
            )
    for quantities in ([1, 2], ["3", "x"], [1, None], [5]):
        for event_id in ("fan", 0, None):
            order = {
                "event_id": event_id,
                "created_at": "2024-01-05",
                "sku": ["a", None, {"b": 1}],
            }
            yield letter(order | {"quantity": quantities})


def _generate_error_columns(rng, field_name, value, missing_field):
    messages = [
        *(
            None,
            "Quota Exceeded",
            "backend error\nat line 7",
            "row too large",
            "DEPTH of nesting",
        ),
        *(
            "bad partition",
            "t$20240105",
            "t$202401056",
            "decorator",
            "\U0001f600" * 201,
        ),
        f"Array specified for non-repeated field:\n{field_name}.",
        f"Array specified for non-repeated field: {field_name}",
        f"This field: {field_name} is not a record",
        f"This field: {missing_field}\tis not a record",
        f"(Bad Value): x\nthen invalid DATE value:\n {value[:90]} ",
        f"cannot convert (bad value): {value[:90]}",
    ]
    details = [
        *(None, None, "[]", '{"id": 0,}', '{"key_value": "", "id": false}'),
        json.dumps({"missing_fields": [missing_field, missing_field, " ", 7, "nope"]}),
        json.dumps({"partition_column": f" {field_name} "}),
    ]
    return {
        "error_type": rng.choice(_ERROR_TYPES),
        "error_message": rng.choice(messages),
        "error_details": rng.choice(details),
        "failed_timestamp": rng.choice(_TIMESTAMPS),
        "retry_count": rng.choice([None, 0, 0, 0, 1, 2, -1, -3, 3, 4, 5]),
    }


def _generate_write_attempts(rng, letters):
    error_texts = [
        None,
        "HTTP 503",
        "http 503",
        "Invalid JSON, backend error",
        "?" * 300,
        "odd",
        "odd",
    ]
    for attempt_id, row in enumerate(rng.choices(letters[:500], k=2500)):
        attempt = {
            "attempt_id": attempt_id,
            "dlq_id": row["dlq_id"],
            "write_kind": rng.choice(["merge"] * 8 + ["publish", "probe"]),
            "attempted_at": rng.choice(_TIMESTAMPS[:4]),
            "succeeded": rng.random() < 0.1,
            "error_text": rng.choice(error_texts),
        }
        yield from [attempt] * rng.choice([1, 1, 2])


def _generate_pending_changes(rng):
    versions = [*rng.choices(range(-50, 900), k=700), -(2**63), 2**63 - 1, None]
    for index, version in enumerate(versions):
        yield {
            "pending_key": f"odd-{index}",
            "pending_id": f"odd-{index}",
            "target_table": rng.choice([None, "ds.order_events"]),
            "merge_key_value": "flood",
            "event_version": version,
            "status": rng.choice(["PENDING", "RESOLVED"]),
            "retry_count": rng.randrange(7),
        }


def _generate_metric_points(rng):
    for _ in range(400):
        yield {
            "job_id": f"odd-{rng.randrange(3)}",
            "job_name": rng.choice(["redrive-odd", "Redrive", "x-redrive"]),
            "metric_type": rng.choice(["user_counter", "user_counter", "is_failed"]),
            "metric_name": rng.choice(["discarded_routed_to_manual", "fetched", None]),
            "point_time": _TIMESTAMPS[7]
            + timedelta(seconds=rng.randrange(-3000, 3000)),
            "metric_value": rng.choice([None, -20, 0, 1, 40, 100]),
        }
