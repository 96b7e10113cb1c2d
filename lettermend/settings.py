"""Replay job settings: table names, dead-letter selection and processing options."""

import json
import re
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, field, fields
from datetime import UTC, datetime, timedelta
from typing import Any

SET_BASED = "set_based"
PER_MESSAGE = "per_message"

DESERIALIZATION_ERROR_TYPE = "DESERIALIZATION_ERROR"
ENVIRONMENT_PREFIX = "LETTERMEND_"


class SettingsError(ValueError):
    """A setting is missing, unknown or malformed."""


@dataclass(frozen=True)
class Settings:
    """Configuration for a run. The README describes each setting."""

    # Tables
    project: str = ""
    queue_table: str = ""
    default_dataset: str = ""
    default_target: str = ""
    id_column: str = "dlq_id"
    archive_table: str = "manual_reviews"
    fix_log_table: str = "fix_results"
    pending_table: str = "pending_changes"
    outbox_table: str = "retry_outbox"
    stored_as: dict[str, str] = field(default_factory=dict)
    day_partitions: dict[str, str] = field(default_factory=dict)
    key_buckets: int = 8

    # Dead-letter selection
    as_of: datetime | None = None
    grace_minutes: int = 90
    excluded_error_types: tuple[str, ...] = (DESERIALIZATION_ERROR_TYPE,)
    table_name: str = ""
    limit: int = 0
    batch_size: int = 500
    max_records: int = 5000

    # Routing
    max_retries: int = 5
    loop_retries: int = 3
    retry_topic: str = ""
    retry_count_attribute: str = "dlq_retry_count"

    # Repair, validation and merge
    json_repair: bool = False
    fanout_fields: tuple[str, ...] = ()
    fanout_after_reshape: bool = False
    required_fields: tuple[str, ...] = ()
    field_patterns: dict[str, str] = field(default_factory=dict)
    merge_key: str = "event_id"
    merge_keys: dict[str, str] = field(default_factory=dict)
    merge_mode: str = SET_BASED

    # Run mode
    fix_only: bool = False
    dry_run: bool = False
    job_name: str = "redrive"

    def __post_init__(self) -> None:
        required = (
            "project",
            "queue_table",
            "pending_table",
            "outbox_table",
            "merge_key",
        )
        if missing := [name for name in required if not getattr(self, name)]:
            raise SettingsError(f"missing required settings: {', '.join(missing)}")
        if self.merge_mode not in (SET_BASED, PER_MESSAGE):
            raise SettingsError(f"merge_mode must be {SET_BASED} or {PER_MESSAGE}")
        if {self.merge_key, *self.merge_keys.values()} & set(self.fanout_fields):
            raise SettingsError("a merge key cannot be a fan-out field")
        if not self.key_buckets:
            raise SettingsError("key_buckets must be at least 1")
        if not all(
            re.fullmatch(r"\w+=.+", entry) for entry in self.day_partitions.values()
        ):
            raise SettingsError(
                "a day partition must be given as folder_name=time_column"
            )
        if self.as_of is not None and self.as_of.tzinfo is None:
            raise SettingsError("as_of needs a time zone")

    @classmethod
    def load(cls, *layers: Mapping[str, Any]) -> "Settings":
        """Build settings from mappings of raw values, with later mappings taking precedence.

        Names are case-insensitive and may use hyphens, and values may be strings, so a settings
        file, environment variables and launch parameters can all be passed without preprocessing.
        """
        types = {setting.name: setting.type for setting in fields(cls)}
        values = {}
        for layer in layers:
            for raw_name, raw in layer.items():
                name = raw_name.lower().replace("-", "_")
                if name not in types:
                    raise SettingsError(f"unknown setting: {raw_name}")
                if raw is None:
                    continue
                try:
                    values[name] = _PARSERS[types[name]](raw)
                except ValueError as error:
                    raise SettingsError(f"{name}: {error}") from error
        return cls(**values)

    def as_mapping(self) -> dict[str, Any]:
        """Return the settings as a JSON-serializable dict that ``load`` accepts."""
        return asdict(self) | {"as_of": self.as_of and self.as_of.isoformat()}

    @property
    def now(self) -> datetime:
        """The effective run time: ``as_of`` if set, otherwise the current UTC time."""
        return self.as_of or datetime.now(UTC)

    @property
    def due_before(self) -> datetime:
        """The replay cutoff. Messages that failed at or after it are in their grace period."""
        return self.now - timedelta(minutes=self.grace_minutes)

    @property
    def skipped_error_types(self) -> tuple[str, ...]:
        """The error types to skip. Deserialization errors are fetched if JSON repair is enabled."""
        repairable = {DESERIALIZATION_ERROR_TYPE} if self.json_repair else set()
        return tuple(
            name for name in self.excluded_error_types if name not in repairable
        )

    @property
    def run_size(self) -> int | None:
        """The maximum number of messages per run, or None if unlimited. Limits of 0 are ignored."""
        return min(
            filter(None, (self.limit or self.batch_size, self.max_records)),
            default=None,
        )


def parse_settings_file(filename: str, content: str) -> dict[str, Any]:
    """Parse raw settings from the content of a JSON or YAML file. YAML requires PyYAML."""
    if filename.endswith((".yaml", ".yml")):
        try:
            import yaml
        except ImportError as error:
            raise SettingsError(
                "YAML settings need PyYAML; use JSON instead"
            ) from error
        parse = yaml.safe_load
        parse_error = yaml.YAMLError
    else:
        parse = json.loads
        parse_error = json.JSONDecodeError
    try:
        values = parse(content)
    except parse_error as error:
        raise SettingsError(f"{filename}: {error}") from error
    if not isinstance(values, dict):
        raise SettingsError(f"{filename} must hold a mapping of settings")
    return values


def read_environment_settings(environment: Mapping[str, str]) -> dict[str, str]:
    """Extract raw settings from prefixed environment variables, such as LETTERMEND_MERGE_KEY."""
    return {
        name.removeprefix(ENVIRONMENT_PREFIX): value
        for name, value in environment.items()
        if name.startswith(ENVIRONMENT_PREFIX)
    }


def _parse_str(raw: Any) -> str:
    return str(raw).strip()


def _parse_int(raw: Any) -> int:
    if not re.fullmatch("[0-9]+", str(raw)):
        raise ValueError(f"expected digits, got {raw!r}")
    return int(raw)


def _parse_bool(raw: Any) -> bool:
    if not isinstance(raw, bool) and raw not in ("true", "false"):
        raise ValueError(f"expected true or false, got {raw!r}")
    return raw in (True, "true")


def _parse_timestamp(raw: Any) -> datetime:
    timestamp = datetime.fromisoformat(str(raw))
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _parse_names(raw: Any) -> tuple[str, ...]:
    parts = raw if isinstance(raw, list | tuple) else str(raw).split(",")
    return tuple(dict.fromkeys(filter(None, map(_parse_str, parts))))


def _parse_mapping(raw: Any) -> dict[str, str]:
    mapping = json.loads(raw) if isinstance(raw, str) else raw
    if not isinstance(mapping, Mapping):
        raise ValueError(f"expected a mapping, got {raw!r}")
    return {str(name): str(value) for name, value in mapping.items()}


_PARSERS: dict[Any, Callable[[Any], Any]] = {
    str: _parse_str,
    int: _parse_int,
    bool: _parse_bool,
    datetime | None: _parse_timestamp,
    tuple[str, ...]: _parse_names,
    dict[str, str]: _parse_mapping,
}
