"""Tests that the ledger matches a plain regex scan and scans each blob once per rule version."""

import hashlib
import re
from dataclasses import replace

import pyarrow as pa
import pyarrow.parquet as pq

from lettermend.llm import queries
from lettermend.llm.secret_ledger import BASE_RULES, RULES, BlobLedger
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    make_document_rows,
    make_edge_case_rows,
)
from tests.support import assert_same_rows

# All credentials in this module are synthetic test data.
HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "EXAMPLE0" * 2
TEXTS = [
    f'𝔘é token = "{HEX}" and {ACCESS}',
    f"{HEX[1:]} AKIASHORT password=short PassWd : 'long.enough' apikey=token=12345678",
    f"secret=token = 12345678 x{HEX}{HEX.upper()} AKIAAKIA{'1' * 32}",
    f"api_key={HEX}\n" * 2000,
    "see postgres://admin:hunter22@db and ghp_" + "x" * 36,
    "-----BEGIN RSA PRIVATE KEY-----\nAAAA\n-----END RSA PRIVATE KEY-----"
    " eyJaaaaaaaa.eyJbbbbbbbb.cccccccc",
]


def find_baseline_spans(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    return [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]


def listed(spans):
    return ",".join(
        ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
    )


def test_findings_match_plain_regex_scan(spark, tmp_path):
    rows = [
        *make_document_rows(TEXTS * 2),
        {"doc_id": 0, "text": TEXTS[0]},
        {"text": TEXTS[1]},
        *make_edge_case_rows(),
    ]
    pq.write_table(
        pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA), tmp_path / "documents.parquet"
    )
    expected, kinds_seen = [], set()
    for row in rows:
        text = row["text"] or ""
        base_spans = find_baseline_spans(text)
        extra_spans = [
            (rule.kind, *match.span())
            for rule in RULES[3:]
            for match in re.finditer(rule.pattern, text)
        ]
        counts = [
            sum(kind == rule.kind for kind, *_ in base_spans) for rule in BASE_RULES
        ]
        digest = hashlib.sha256(listed(base_spans).encode()).hexdigest()
        expected.append(
            (row.get("doc_id"), *counts, digest, listed(base_spans + extra_spans))
        )
        kinds_seen.update(kind for kind, *_ in base_spans + extra_spans)
    assert kinds_seen == {rule.kind for rule in RULES}
    assert_same_rows(queries.secret_findings(spark, str(tmp_path)), expected)


def test_scans_only_new_blob_rule_pairs(spark, tmp_path):
    def run_scan(history, rules):
        """Return the finding kinds per version and the count of newly scanned (blob, rule) pairs."""
        ledger = BlobLedger(spark, str(tmp_path), rules)
        count_before = ledger.table.scan().filter("isnull(start)").count()
        versions_df = spark.createDataFrame(
            history, "path string, blob int, text string"
        )
        results = ledger.scan(versions_df, id_columns=["path", "blob"]).collect()
        kinds = {
            tuple(row.version): [finding.kind for finding in row.findings]
            for row in results
        }
        return kinds, ledger.table.scan().filter("isnull(start)").count() - count_before

    history = [("a", 1, HEX), ("a", 2, "removed"), ("copy", 1, HEX)]
    expected = {("a", 1): ["hex"], ("a", 2): [], ("copy", 1): ["hex"]}
    assert run_scan(history, BASE_RULES) == (expected, 2 * 3)

    history.append(("renamed", 3, HEX))
    expected["renamed", 3] = ["hex"]
    assert run_scan(history, BASE_RULES) == (expected, 0)

    history.append(("a", 3, ACCESS))
    expected["a", 3] = ["access"]
    assert run_scan(history, BASE_RULES) == (expected, 3)

    stricter_rules = (*BASE_RULES[:2], replace(BASE_RULES[2], min_length=40))
    assert run_scan(history, stricter_rules) == (
        dict.fromkeys(expected, []) | {("a", 3): ["access"]},
        3,
    )


def test_empty_table(spark, tmp_path):
    assert BlobLedger(spark, str(tmp_path)).scan(documents(spark, [])).collect() == []
