"""Tests for validating settings on construction and loading them from INI files."""

import pytest

from volkeeper import Settings
from volkeeper.functions.durations import Duration


@pytest.mark.parametrize(
    "values",
    [
        {"retention_time": "3m"},
        {"retention_time": ""},
        {"backup_service_period": 59},
        {"report_period": 599},
        {"full_backup_depth": -1},
        {"backup_min_interval": "1800"},
        {"receiver": "ops@cloud.example"},
    ],
)
def test_rejects_invalid_settings(values):
    with pytest.raises(ValueError):
        Settings(**values)


def test_invalid_timeout_falls_back_to_five_minutes():
    assert Settings(backup_cycle_timeout="soon").cycle_timeout == Duration(0, 300)
    assert Settings(backup_cycle_timeout="1h").cycle_timeout == Duration(0, 3600)


def test_loads_settings_from_file(tmp_path):
    path = tmp_path / "service.conf"
    # The email addresses are synthetic test data.
    path.write_text(
        "[conductor]\n"
        "backup_workers = 4\n"
        "backup_cycle_timout = 20min\n"
        'backup_metadata_key="__automated"\n'
        "full_backup_depth = 4\n"
        "count_failed_backups = no\n"
        "[notification]\n"
        "receiver = a@x.example, b@x.example\n"
    )
    assert Settings.from_file(str(path)) == Settings(
        backup_cycle_timeout="20min",
        backup_metadata_key="__automated",
        full_backup_depth=4,
        count_failed_backups=False,
        receiver=("a@x.example", "b@x.example"),
        retention_metadata_key=None,
        sender_email=None,
    )
