"""Tests for the value expressions, using thousands of randomly mutated synthetic inputs."""

import base64
import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lettermend.functions import field_types, json_exact, json_values, transport
from lettermend.functions.sql import column, lit
from lettermend.functions.text import is_full_match
from lettermend.operators.frames import with_columns_once
from lettermend.sources.catalog import Field
from lettermend.sources.settled import settled_pattern
from tests import awkward
from tests.model import values as v
from tests.support import assert_same_rows, collect_as_dicts

SHORT_VALUES = [text for text in awkward.JSON_VALUES if len(text) < 200]

ADVERSARIAL_JSON = [
    '{"a":1},"\ufdd0"] junk',
    '{"a":1},{"b":2}',
    '{"b":"\ufdd0123","c":"\\ufdd0ud800"}',
    '{"b":{"\\udc00":1,"\\uD800":2,"?":3,"\ud7ffd800":4,"\ue000":5,"\U00010000":6,"\\u003f":7}}',
    '{"b":[-0.0,-0,1.50,100,1.0e+5,-0e0,"\\/\\u0041\\u001F\\u000a\\\\u0041"], "\ud7ff" : { } }',
    *(
        '[1e5,"a":2]',
        '{"a":1e5,2}',
        "[1e5}",
        "1e5,2",
        "[1e5]]",
        "[[1e5]",
        "[1e5,]",
        '["\x01",1e5]',
    ),
]


def evaluate_expressions(spark, texts, **expressions):
    df = spark.createDataFrame(pa.table({"text": pa.array(texts, pa.string())}))
    return with_columns_once(df.repartition(8), **expressions)


def mutate_texts(originals, alphabet, count):
    """Yield randomly chosen originals with up to two characters inserted, replaced or deleted."""
    rng = random.Random(11)
    for _ in range(count):
        characters = list(rng.choice(originals))
        for _ in range(rng.randrange(3)):
            index = rng.randrange(len(characters) + 1)
            characters[index : index + rng.randrange(2)] = rng.choice([*alphabet, ""])
        yield "".join(characters)


@pytest.mark.parametrize("reader", ["either", "exact only"])
def test_canonicalizes_valid_json_and_rejects_invalid_json(spark, monkeypatch, reader):
    if reader == "exact only":
        monkeypatch.setattr(json_values, "_LONG_NUMBER", "")
    objects = [f'{{"b": {value}, "a": [{value}]}}' for value in SHORT_VALUES]
    texts = list(
        mutate_texts([*SHORT_VALUES, *objects], '{}[]",:\\ \n019.eE-+ud', 30_000)
    )
    texts += ADVERSARIAL_JSON
    expected = []
    for text in texts:
        value = v.parse(text)
        derived = (v.canonical(value), v.depth(value), v.canonical(v.cleaned(value)))
        inner = value.get("b", v.ABSENT) if isinstance(value, dict) else v.ABSENT
        parsed = (
            value is not v.ABSENT,
            None if inner is v.ABSENT else v.canonical(inner),
        )
        expected.append(
            (text, *parsed, *([None] * 3 if value is v.ABSENT else derived))
        )
    actual = evaluate_expressions(
        spark,
        texts,
        valid=json_values.is_json("text"),
        inner=json_values.canonical("text", "b"),
        value=json_values.canonical("text"),
    ).selectExpr(
        "*", json_values.depth("value"), json_values.strip_invalid_characters("value")
    )
    assert_same_rows(actual, expected)


def test_emoji_values_do_not_require_exact_parser(spark, monkeypatch):
    monkeypatch.setattr(json_exact, "outline", lambda *_: "string(NULL)")
    texts = [
        '{"b": "📦 sent", "a": ["\\uD83D\\udce6"]}',
        '{"a": "' + "📦 " * 100_000 + '"}',
    ]
    actual = evaluate_expressions(spark, texts, value=json_values.canonical("text"))
    assert_same_rows(actual, [(text, v.canonical(v.parse(text))) for text in texts])


def test_preserves_surrogate_encoding_and_order_in_keys_and_values(spark):
    tokens = [
        "📦",
        "퟿",
        "",
        "\\ud83d",
        "\\uDCE6",
        "\\ud83d\\udce6",
        "\\ud7ff",
        "\\uffff",
    ]
    tokens += ["\\\\", "ud83d", '\\"', ":", "\\u001F", "\\n", " "]
    rng = random.Random(5)
    texts = [
        '{"%s" :"%s","k":["%s"],"":{"":1,"%s":2}}'
        % tuple(
            "".join(rng.choices(tokens, k=rng.choice([0, 0, 1, 3]))) for _ in range(4)
        )
        for _ in range(10_000)
    ]
    parsed_df = evaluate_expressions(
        spark, texts, payload=json_values.parse_object("text")
    )
    actual = parsed_df.selectExpr("text", json_values.to_json_object("payload"))
    assert_same_rows(actual, [(text, v.canonical(v.parse(text))) for text in texts])


def test_parses_large_values_without_truncation(spark):
    texts = [
        "0." + "0" * 300_000 + "100",
        "[" + '"\\b", ' * 100_000 + "1e5]",
        "{" + ", ".join(f'"{i}": "\\f"' for i in range(50_000)) + "}",
    ]
    nested = "[" * 999 + "]" * 999
    expected = [
        (text, v.canonical(v.parse(text)), v.depth(v.parse(text))) for text in texts
    ]
    actual = evaluate_expressions(
        spark, [*texts, nested], value=json_values.canonical("text")
    )
    assert_same_rows(
        actual.selectExpr("*", json_values.depth("value")),
        [*expected, (nested, nested, 999)],
    )


def test_parsing_has_no_depth_or_length_limit(spark):
    nested = '{"k":' * 1200 + "[]" + "}" * 1200
    long_string = '"' + ("x" * 999_999 + "\\n") * 21 + '"'
    values = [
        nested,
        long_string,
        f'{{"{"n" * 50_001}":1}}',
        f'{{"{"！" * 26_000}":1}}',
    ]
    texts = [f'{{"b": [{value}] , "\\ud800": 1, "a": 0, "a": 2}}' for value in values]
    parsed_df = evaluate_expressions(
        spark, texts, payload=json_values.parse_object("text")
    )
    item_df = with_columns_once(
        parsed_df, item=json_values.items("payload['b']", is_value=True) + "[0]"
    )
    actual = item_df.selectExpr(
        json_values.to_json_object("payload"), f"length({json_values.to_text('item')})"
    )
    lengths = [len(nested), 21_000_000, 50_007, 26_006]
    expected_json = [f'{{"a":2,"b":[{value}],"\\ud800":1}}' for value in values]
    assert_same_rows(actual, zip(expected_json, lengths))


def test_parses_scientific_notation_integers_without_precision_loss(spark):
    cases = {
        "9007199254740993e0": 2**53 + 1,
        "9.223372036854775807e18": 2**63 - 1,
        "9.223372036854775808e18": None,
        "-92233720368547758089E-1": -(2**63),
        "1e19": None,
        "0e999": 0,
        "5e-999": 0,
    }
    actual = evaluate_expressions(
        spark, list(cases), number=field_types.parse_integer("text")
    )
    assert_same_rows(actual, cases.items())


@pytest.mark.parametrize("field_type", field_types.CHECKED_TYPES)
def test_type_checks_casts_and_coercion_match_reference_model(spark, field_type):
    strings = [value for value in map(v.parse, SHORT_VALUES) if isinstance(value, str)]
    coercible = [text for text in strings if v.coerced(field_type, text) is not None]
    mutated = [
        text
        for text in mutate_texts(
            list(map(v.as_text, coercible)), "0123459 .,:-+eTZ", 4000
        )
        if not re.search(r"[eE][-+]?\d{5}", text.replace(",", ""))
    ]
    values = [
        *mutated,
        *(value for value in map(v.parse, mutated) if isinstance(value, v.JsonNumber)),
    ]
    coerced_expr = field_types.coerce_text(lit(field_type), json_values.to_text("text"))
    result_df = evaluate_expressions(
        spark,
        list(map(v.canonical, values)),
        fits=field_types.fits(lit(field_type), "text"),
        coerced=field_types.to_typed_json(lit(field_type), coerced_expr),
        settled=is_full_match(
            "text", settled_pattern(Field("f", field_type, "REQUIRED"))
        ),
    ).selectExpr(
        "*", f"IF(fits, {field_types.stored(field_type, 'text')}, NULL) AS stored"
    )

    actual, expected = [], []
    for row in collect_as_dicts(result_df):
        value = v.parse(row["text"])
        stored_value = v.stored(field_type, value)
        assert row["fits"] == (stored_value is not None) >= row["settled"], row
        coerced_value = v.coerced(field_type, v.as_text(value))
        actual.append(
            (row["text"], row["stored"], v.stored(field_type, v.parse(row["coerced"])))
        )
        expected.append(
            (row["text"], stored_value, v.stored(field_type, coerced_value))
        )
    assert_same_rows(actual, expected)


def test_invalid_utf8_replacement_follows_unicode_recommendation(spark):
    rng = random.Random(5)
    edge_bytes = bytes.fromhex(
        "41 80 8f 90 9f a0 bf c0 c1 c2 df e0 e1 ed ef f0 f1 f4 f5 ff"
    )
    contents = [
        bytes(rng.choices(edge_bytes, k=rng.randrange(1, 7))) for _ in range(20_000)
    ]
    texts = [base64.b64encode(content).decode() for content in contents]
    candidates = transport.build_decoding_candidates("text", "decoded", "NULL")
    decoded_df = evaluate_expressions(
        spark, texts, decoded=transport.decode_base64("text")
    )
    expected = zip(texts, (content.decode(errors="replace") for content in contents))
    assert_same_rows(
        decoded_df.selectExpr("text", f"{candidates}[1].text AS first_reading"),
        expected,
    )


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(st.text(), max_size=30))
def test_sql_quoting_round_trips_arbitrary_text(spark, texts):
    texts = [*texts, "it's", "\\", "${env:HOME}", "\\%\\_", "--", "a`b"]
    assert list(spark.range(1).selectExpr(*map(lit, texts)).first()) == texts
    assert spark.range(1).selectExpr(f"1 AS {column('a`.b')}").columns == ["a`.b"]
