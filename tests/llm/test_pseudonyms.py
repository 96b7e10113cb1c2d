"""Tests that pseudonymization is deterministic and reversible, and preserves format and validity."""

import ipaddress
import random
import re
from datetime import date, datetime, timedelta

import pytest

from lettermend.llm.pseudonyms import feistel, pseudonymize, pseudonymize_text
from tests.llm.corpus import documents, make_document_rows, make_edge_case_rows
from tests.support import assert_same_rows

# The key and all PII in this module are synthetic test data.
KEY = "it's a ${test} key"


def luhn_holds(number):
    digits = [int(char) for char in reversed(number) if char.isdigit()]
    return (
        sum(sum(divmod(digit << pos % 2, 10)) for pos, digit in enumerate(digits)) % 10
        == 0
    )


def iban_holds(iban):
    compact = iban.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def day_of(text):
    formats = {
        "9999-": "%Y-%m-%d",
        "9999/": "%Y/%m/%d",
        "99.99": "%d.%m.%Y",
        "99/99": "%m/%d/%Y",
    }
    return datetime.strptime(text, formats[shape(text)[:5]])


def shape(text):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "9", text)))


VALIDATORS = {
    "card": luhn_holds,
    "iban": iban_holds,
    "date": day_of,
    "ip": ipaddress.IPv4Address,
    "ssn": lambda number: not re.search("^(000|666|9)|-00-|-0000", number),
    "phone": bool,
    "email": lambda address: address.endswith(".org"),
}


def generate_pii_examples():
    rng = random.Random(0)
    for _ in range(60):
        prefix = str(rng.randrange(10**11, 10 ** rng.randint(12, 18)))
        yield "card", next(
            filter(luhn_holds, (prefix + digit for digit in "0123456789"))
        )
        yield "ip", ".".join(str(rng.randrange(256)) for _ in range(4))
        yield "date", str(date(1900, 1, 1) + timedelta(rng.randrange(73_049)))
        yield "ssn", f"{rng.choice([1, 665, 667, 899]):03}-{rng.randint(1, 99):02}-0001"
    yield from (("card", x) for x in ("4111 1111 1111 1111", "3782-822463-10005"))
    yield from (
        ("iban", x) for x in ("GB82WEST12345698765432", "DE89 3704 0044 0532 0130 00")
    )
    yield from (("date", x) for x in ("29.02.2024", "12/31/2099", "1900/01/01"))
    yield from (
        ("email", x) for x in ("Jo.Doe+7@mail2.example.org", "zoë_1@example.org")
    )
    phones = (
        "+1 (017) 555-0113",
        "(212) 555-0199",
        "212.555.0199",
        "+44 20 7946 0958",
        "+12125550199",
    )
    yield from (("phone", x) for x in phones)


def replaced(spark, texts, key=KEY):
    return (
        pseudonymize(documents(spark, make_document_rows(texts)), key)
        .orderBy("doc_id")
        .collect()
    )


def test_feistel_network_permutes_entire_domain(spark):
    radixes = {"id % 7": 7, "id div 7 % 10": 10, "id div 70": 3}
    symbols = ", ".join(
        f"named_struct('n', int({n}), 'radix', {r})" for n, r in radixes.items()
    )
    outputs = [
        tuple(x)
        for (x,) in spark.range(210)
        .selectExpr(feistel(f"array({symbols})", KEY))
        .collect()
    ]
    domain = [(n % 7, n // 7 % 10, n // 70) for n in range(210)]
    assert sorted(outputs) == sorted(domain)
    assert sum(map(tuple.__eq__, outputs, domain)) < 8


def test_pseudonyms_differ_from_input_but_preserve_format_and_validity(spark):
    cases = list(generate_pii_examples())
    for (kind, value), row in zip(
        cases, replaced(spark, [f"é see {value}." for _, value in cases])
    ):
        [(detected_kind, pseudonym)] = row.pseudonyms
        assert (detected_kind, row.text) == (kind, f"é see {pseudonym}.")
        assert pseudonym != value and shape(pseudonym) == shape(value)
        assert VALIDATORS[kind](pseudonym)


def test_pseudonyms_are_consistent_across_documents_and_formats(spark):
    texts = [
        "4111111111111111 on 2024-02-29T10:00 by +1 (212) 555-0199, ann@example.org",
        "4111-1111-1111-1111 on 29.02.2024 by 212-555-0199, ANN@Example.org",
    ]
    first, second = (
        [pseudonym for _, pseudonym in row.pseudonyms] for row in replaced(spark, texts)
    )
    assert first[0] == second[0].replace("-", "")
    assert day_of(first[1]) == day_of(second[1])
    assert re.sub(r"\D", "", first[2]) == "1" + second[2].replace("-", "")
    assert first[3] == second[3].lower()
    assert replaced(spark, texts, "another key")[0].pseudonyms[0].pseudonym != first[0]


def test_long_text_round_trips_with_same_key(spark):
    text = "; ".join(value for _, value in generate_pii_examples()) + "\n"
    docs = documents(spark, make_document_rows([text * 20]))
    pseudonymized_df = docs.withColumn("text", pseudonymize_text("text", KEY))
    assert pseudonymized_df.first().text != text * 20
    assert (
        pseudonymized_df.select(pseudonymize_text("text", KEY, restore=True)).first()[0]
        == text * 20
    )


def test_invalid_values_and_edge_case_rows_are_unchanged(spark):
    invalid = "4111111111111112 2023-02-29 1899-12-31 256.1.1.1 01.2.3.4 1.2.3.4.5 666-12-3456"
    unrelated = (
        "GB83WEST12345698765432 v2.0 a4111111111111111f @home a@b 3.4111111111111111"
    )
    rows = [*make_document_rows([invalid, unrelated]), *make_edge_case_rows()]
    result_df = pseudonymize(documents(spark, rows), KEY)
    assert_same_rows(result_df, [(row["doc_id"], row["text"], []) for row in rows])
    assert pseudonymize(documents(spark, []), KEY).collect() == []


def test_plan_has_no_python_udf_or_shuffle_and_key_is_required(spark, sample):
    docs = spark.read.parquet(f"{sample}/documents.parquet")
    plan = pseudonymize(docs, KEY)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Exchange", plan)
    with pytest.raises(ValueError):
        pseudonymize(docs, "")
