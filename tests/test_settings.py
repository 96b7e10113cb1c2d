"""Tests for loading and validating settings."""

from datetime import UTC, datetime

import pytest

from lettermend.settings import (
    Settings,
    SettingsError,
    read_environment_settings,
    parse_settings_file,
)

REQUIRED = {"project": "p", "queue_table": "q"}


def test_later_layers_override_earlier_ones():
    file_settings = parse_settings_file(
        "s.json", '{"merge_key": "a", "limit": 7, "job_name": "n"}'
    )
    env_settings = read_environment_settings(
        {"LETTERMEND_MERGE_KEY": "b", "LIMIT": "8"}
    )
    settings = Settings.load(
        REQUIRED, file_settings, env_settings, {"job-name": "m", "limit": None}
    )
    assert (settings.merge_key, settings.limit, settings.job_name) == ("b", 7, "m")


def test_string_values_are_parsed_and_settings_round_trip():
    raw = {
        "as_of": "2024-01-31",
        "fanout_fields": "a, b,",
        "field_patterns": '{"a": "x"}',
    }
    settings = Settings.load(REQUIRED, raw, {"fix_only": "true"})
    assert settings.as_of == datetime(2024, 1, 31, tzinfo=UTC)
    assert (settings.fanout_fields, settings.field_patterns) == (("a", "b"), {"a": "x"})
    assert settings.fix_only is True
    assert Settings.load(settings.as_mapping()) == settings


def test_yaml_settings():
    pytest.importorskip("yaml")
    assert Settings.load(
        REQUIRED, parse_settings_file("s.yaml", "DRY_RUN: true")
    ).dry_run


@pytest.mark.parametrize(
    "wrong",
    [
        {"project": " "},
        {"limit": "1e3"},
        {"limit": "-1"},
        {"limit": "10\n"},
        {"fix_only": "yes"},
        {"as_of": "noon"},
        {"merge_mode": "eager"},
        {"merge_keys": "[]"},
        {"fanout_fields": "event_id"},
        {"limmit": "1"},
    ],
)
def test_invalid_settings_are_rejected(wrong):
    with pytest.raises(SettingsError):
        Settings.load(REQUIRED, wrong)


@pytest.mark.parametrize(
    ("sizes", "expected"),
    [
        ({}, 500),
        ({"limit": 1000}, 1000),
        ({"limit": 9000}, 5000),
        ({"batch_size": 0}, 5000),
        ({"batch_size": 0, "max_records": 0}, None),
    ],
)
def test_run_size(sizes, expected):
    assert Settings.load(REQUIRED, sizes).run_size == expected
