import re
from dataclasses import fields
from pathlib import Path

import pytest

from tillstream.config import DedupStrategy, Settings, load_settings
from tillstream.errors import ConfigurationError


def test_defaults():
    settings = load_settings(environment={})
    assert (settings.bronze_trigger, settings.trigger) == ("10 seconds", "60 seconds")
    assert settings.max_files_per_trigger == 30
    assert (settings.silver_lateness, settings.gold_lateness) == (
        "10 minutes",
        "2 minutes",
    )


def test_example_file_lists_all_settings_and_matches_defaults():
    example_path = Path(__file__).parents[1] / "settings.example.toml"
    setting_names = re.findall(
        r"^(?:# )?(\w+) = ", example_path.read_text(), re.MULTILINE
    )
    assert setting_names == [field.name for field in fields(Settings)]
    assert load_settings(str(example_path), {}) == Settings()


def test_environment_overrides_file_and_file_overrides_defaults(tmp_path):
    config_path = tmp_path / "settings.toml"
    config_path.write_text(
        'metrics_path = "from-file"\ndashboard_days = 3\nextended_fields = true\nsilver_dedup = "content"'
    )
    environment = {
        "TILLSTREAM_METRICS_PATH": "from-env",
        "TILLSTREAM_STATE_PARTITIONS": "4",
        "TILLSTREAM_ROOT": "",
    }
    assert load_settings(str(config_path), environment) == Settings(
        metrics_path="from-env",
        dashboard_days=3,
        extended_fields=True,
        silver_dedup=DedupStrategy.CONTENT,
        state_partitions=4,
    )


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        ("rot = 'x'", "unknown settings: rot"),
        ("dashboard_days = 'many'", "dashboard_days"),
        ("max_files_per_trigger = -1", "negative"),
        ("extended_fields = 'maybe'", "extended_fields"),
        ("silver_dedup = 'none'", "silver_dedup"),
        ("root = ", "cannot read"),
    ],
)
def test_invalid_settings_raise_descriptive_errors(tmp_path, content, complaint):
    config_path = tmp_path / "settings.toml"
    config_path.write_text(content)
    with pytest.raises(ConfigurationError, match=complaint):
        load_settings(str(config_path), {})
