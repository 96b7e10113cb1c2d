"""Performance regression tests that guard against unnecessary work per dead letter."""

import json

import pytest

from lettermend.functions import field_types, json_values, numeric, temporal
from lettermend.functions.sql import is_in_word_set, typed_literal, is_in
from lettermend.operators import fanout, side_tables, targets
from lettermend.operators.repair import chain, rule
from lettermend.plans.decide import decide
from lettermend.queries.deployment import open_for_reading
from tests.awkward import letter


def fail_if_evaluated(monkeypatch, module, name, data_type):
    """Patch an expression builder so its expression raises if evaluated for any row."""
    error_expr = f"CAST(raise_error('{name} was reached') AS {data_type})"
    monkeypatch.setattr(module, name, lambda *args, **kwargs: error_expr)


def test_letters_with_same_error_type_are_processed_consecutively(spark, make_tables):
    error_types = ["SCHEMA_MISMATCH", "PARTITION_ERROR"] * 3
    rows = [
        letter({"event_id": "k"}, dlq_id=str(i), error_type=error_type)
        for i, error_type in enumerate(error_types)
    ]
    warehouse = open_for_reading(spark, make_tables(dead_letters=rows).folder)
    outcomes = decide(warehouse.letters(), warehouse.catalog, warehouse.terms).collect()
    assert [outcome.error_type for outcome in outcomes] == sorted(error_types)


def test_rule_conditions_are_evaluated_outside_interpreted_fold(spark, make_tables):
    rows = [
        letter({"event_id": "k"}, dlq_id=dlq_id) for dlq_id in ("singled_out", "other")
    ]
    warehouse = open_for_reading(spark, make_tables(dead_letters=rows).folder)
    resolved_df = targets.addressed(warehouse.letters(), warehouse.catalog)
    rules = [
        rule.Rule(
            "dlq_id = 'singled_out'", visits="fields", edit=rule.edit("kept", "'seen'")
        )
    ]
    repaired_df = rule.apply_rules(
        chain.with_suspects(resolved_df, warehouse.catalog), rules
    )
    notes_df = repaired_df.select("dlq_id", "notes")
    plan = notes_df._jdf.queryExecution().optimizedPlan().toString()
    (plan_node,) = (line for line in plan.splitlines() if "singled_out" in line)
    assert "Project" in plan_node
    assert dict(notes_df.collect()) == {"singled_out": ["seen"], "other": []}


def test_is_in_word_set_matches_is_in(spark):
    words = ("DATE", "DATETIME", '""')
    texts = [*words, "TIME", "date", "DATE,DATETIME", ",", "", None]
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    results = df.selectExpr(
        is_in_word_set("text", words), is_in("text", words)
    ).collect()
    assert all(actual is expected for actual, expected in results)


def test_per_field_expressions_avoid_functions_that_throw_on_match(spark, sample):
    for repair_rule in chain.standard_rules(
        open_for_reading(spark, str(sample)).catalog
    ):
        per_field_sql = f"{repair_rule.visits} {repair_rule.edit}"
        assert " IN (" not in per_field_sql and "array_contains(" not in per_field_sql


def test_fanout_skips_item_parsing_for_non_arrays(spark, make_tables, monkeypatch):
    rows = [letter({"event_id": "k", "sku": "one"}, dlq_id="a")]
    warehouse = open_for_reading(spark, make_tables(dead_letters=rows).folder)
    resolved_df = targets.addressed(warehouse.letters(), warehouse.catalog)
    fail_if_evaluated(monkeypatch, json_values, "items", "array<string>")
    assert fanout.with_choices(resolved_df, ("sku", "quantity")).first().choices == {}


def test_object_keys_are_checked_for_escapes_in_one_pass(spark, monkeypatch):
    assertion_template = "isnull(assert_true({} = 'ba'))"
    monkeypatch.setattr(
        json_values, "matches", lambda text, _: assertion_template.format(text)
    )
    json_expr = json_values.to_json_object("map('b', '1', 'a', NULL)")
    assert spark.sql(f"SELECT {json_expr}").first()[0] == '{"a":null,"b":1}'


@pytest.mark.parametrize(
    "names", [[], ["a_", "a0", "a", "", "B"], ["a!", "a", 'a"', "a b", "é"]]
)
def test_objects_are_serialized_with_sorted_keys(spark, names):
    json_expr = json_values.to_json_object(
        typed_literal(dict.fromkeys(names, "1"), "map<string,string>")
    )
    expected = json.dumps(
        dict.fromkeys(sorted(names), 1), separators=",:", ensure_ascii=False
    )
    assert spark.sql(f"SELECT {json_expr}").first()[0] == expected


def test_well_formed_strings_use_coercion_fast_path(spark, monkeypatch):
    fail_if_evaluated(monkeypatch, numeric, "find_number", "string")
    fail_if_evaluated(monkeypatch, temporal, "clock_text", "string")
    cases = [
        ("INT64", " -42 ", "-42"),
        ("FLOAT64", "10.50", "10.5"),
        ("DATE", "2024-01-31", "2024-01-31"),
        ("DATETIME", "2024-01-31T08:00:00.250000", "2024-01-31T08:00:00.250000"),
        ("TIME", "18:30:00", "18:30:00"),
    ]
    df = spark.createDataFrame(cases, "type string, sent string, standard string")
    coerced_df = df.selectExpr("type", "sent", field_types.coerce_text("type", "sent"))
    assert coerced_df.collect() == cases


def test_invalid_letter_is_archived_without_reparsing(spark, make_tables, monkeypatch):
    rows = [
        letter(
            {"sku": "one", "event_id": "k"}, dlq_id="a", error_type="VALIDATION_ERROR"
        )
    ]
    warehouse = open_for_reading(spark, make_tables(dead_letters=rows).folder)
    outcomes_df = decide(warehouse.letters(), warehouse.catalog, warehouse.terms)
    fail_if_evaluated(monkeypatch, json_values, "canonical", "string")
    (archived_row,) = side_tables.archive_rows(
        outcomes_df, warehouse.settings
    ).collect()
    assert archived_row.fixed_message == '{"event_id":"k","sku":"one"}'


def test_is_json_accepts_every_valid_leading_character(spark):
    valid_texts = ["{}", "[]", '""', "true", "false", "null", "-1", *"0123456789"]
    valid_texts += [space + "1" for space in " \t\n\r"]
    df = spark.createDataFrame(
        [(text,) for text in (*valid_texts, "", "x", "+1", None)], "t string"
    )
    results = df.selectExpr("t", json_values.is_json("t")).collect()
    assert [text for text, is_json in results if is_json] == valid_texts
