"""Settings for all jobs. Precedence, highest first: environment variables, TOML file, defaults."""

import os
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, fields, replace
from enum import StrEnum
from pathlib import Path
from typing import get_args

from tillstream.errors import ConfigurationError

ENVIRONMENT_PREFIX = "TILLSTREAM_"


class LandingFormat(StrEnum):
    """Format of the files in the landing directory."""

    JSON_LINES = "json_lines"
    LINE_ARCHIVE = "line_archive"


class Feeds(StrEnum):
    """Event source for the Bronze job."""

    FILES = "files"
    TOPIC = "topic"
    BOTH = "both"


class DedupStrategy(StrEnum):
    """Deduplication strategy for the Silver job. See `tillstream.streaming.silver` for a comparison."""

    EVENT_ID = "event_id"
    RECENT_EVENT_ID = "recent_event_id"
    CONTENT = "content"
    FIRST_DELIVERY = "first_delivery"


@dataclass(frozen=True)
class Settings:
    """Job paths and limits. Unset paths default to locations under `root`; see `tillstream.lake.Lake`."""

    root: str = "lake"
    landing_path: str | None = None
    bronze_path: str | None = None
    topic_bronze_path: str | None = None
    silver_path: str | None = None
    quarantine_path: str | None = None
    gold_path: str | None = None
    metrics_path: str | None = None
    checkpoint_path: str | None = None

    feeds: Feeds = Feeds.FILES
    landing_format: LandingFormat = LandingFormat.JSON_LINES
    extended_fields: bool = False
    topic_archive_path: str | None = None
    broker_servers: str | None = None
    topics: str = "orders"

    bronze_trigger: str = "10 seconds"
    trigger: str = "60 seconds"
    max_files_per_trigger: int = 30
    max_records_per_trigger: int | None = None
    state_partitions: int | None = None
    silver_dedup: DedupStrategy | None = None
    silver_lateness: str = "10 minutes"
    gold_lateness: str = "2 minutes"
    max_clock_lead_sec: int | None = None

    dashboard_days: int = 1
    dashboard_refresh_ms: int = 5000
    log_level: str = "INFO"


def load_settings(
    path: str | None = None,
    environment: Mapping[str, str] | None = None,
    defaults: Settings = Settings(),
) -> Settings:
    """Override `defaults` with a TOML file, then with environment variables such as TILLSTREAM_METRICS_PATH."""
    environment = os.environ if environment is None else environment
    env_vars = {
        field.name: ENVIRONMENT_PREFIX + field.name.upper()
        for field in fields(Settings)
    }
    overrides = {
        name: environment[env_var]
        for name, env_var in env_vars.items()
        if environment.get(env_var)
    }
    return with_overrides(defaults, (_read_toml(path) if path else {}) | overrides)


def with_overrides(settings: Settings, overrides: Mapping[str, object]) -> Settings:
    """Return a copy of `settings` with overrides applied, converting each value to its declared type."""
    types = {
        field.name: (get_args(field.type) or [field.type])[0]
        for field in fields(Settings)
    }
    if unknown := sorted(overrides.keys() - types.keys()):
        raise ConfigurationError(f"unknown settings: {', '.join(unknown)}")
    return replace(
        settings,
        **{
            name: _convert_setting(name, str(value), types[name])
            for name, value in overrides.items()
        },
    )


def _convert_setting(name: str, raw_value: str, target_type: type) -> object:
    try:
        value = (
            {"true": True, "false": False}[raw_value.lower()]
            if target_type is bool
            else target_type(raw_value)
        )
    except (KeyError, ValueError):
        raise ConfigurationError(
            f"{raw_value!r} is no valid value for the setting {name}"
        ) from None
    if target_type is int and value < 0:
        raise ConfigurationError(f"the setting {name} cannot be negative")
    return value


def _read_toml(path: str) -> dict[str, object]:
    try:
        return tomllib.loads(Path(path).read_text(encoding="utf-8"))
    except (OSError, tomllib.TOMLDecodeError) as error:
        raise ConfigurationError(
            f"cannot read the settings in {path}: {error}"
        ) from error
