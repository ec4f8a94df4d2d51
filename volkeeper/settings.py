"""Backup service settings, validated on construction."""

from __future__ import annotations

import configparser
from dataclasses import dataclass, fields
from datetime import datetime

from volkeeper.functions.durations import Duration

# Default value (UTC) of a job's current time. Jobs never read the wall clock, so their results
# are deterministic for the same inputs.
DEFAULT_NOW = datetime(2024, 3, 31, 12)

DEFAULT_CYCLE_TIMEOUT = "5min"

# Minimum allowed value of each numeric setting.
_MIN_VALUES = {
    "backup_service_period": 60,
    "backup_min_interval": 0,
    "full_backup_depth": 0,
    "failed_backup_age": 0,
    "retention_service_period": 60,
    "delete_pause": 0,
    "report_period": 600,
    "report_page_size": 1,
}

_FILE_SECTIONS = ("conductor", "notification")
# Alternative spellings found in existing configuration files.
_FILE_ALIASES = {"backup_cycle_timout": "backup_cycle_timeout"}
_UNSET_UNLESS_IN_FILE = (
    "backup_metadata_key",
    "retention_metadata_key",
    "sender_email",
)


@dataclass(frozen=True)
class Settings:
    """Backup service configuration. Periods, intervals and ages are in seconds.

    Attributes:
        backup_service_period: time between backup cycles.
        backup_min_interval: minimum time between two backups of a volume; 0 disables the check.
        backup_cycle_timeout: how long a cycle waits for its backups; 5min if the value is invalid.
        follow_polls: whether cycles read a backup's status from the latest poll response in the
            call log instead of from the cloud's full backup listing.
        backup_metadata_key: server metadata key that opts in; unset selects every server.
        full_backup_depth: incrementals between two full backups; 0 makes every backup full.
        count_failed_backups: whether failed backups count toward the interval and the depth.
        failed_backup_age: how far failed backups are backdated, so retention soon removes them.
        retention_service_period: time between retention cycles.
        retention_time: how long backups are retained unless their server overrides it.
        retention_metadata_key: server metadata key for retention overrides; unset ignores them.
        delete_pause: delay between delete requests for expired backups; 0 disables rate limiting.
        pace_per_project: whether that rate limit applies per project instead of across the fleet.
        report_period: minimum time between two reports.
        report_per_project: whether the report period is tracked per project. If not, a project
            that could not be reached waits until the next fleet-wide report.
        report_page_size: number of tasks per report page.
        report_spool: mail spool directory. If set, the service delivers reports there and purges
            only the tasks of accepted reports. If unset, reports go to an outbox.
        sender_email: sender address for reports; if unset, reports are only logged.
        receiver: addresses that receive the reports of all projects.
        project_receiver_domain: without ``receiver``, reports go to the project's name at this
            domain; without either, they go to the project's members.
    """

    backup_service_period: int = 1800
    backup_min_interval: int = 1800
    backup_cycle_timeout: str = DEFAULT_CYCLE_TIMEOUT
    follow_polls: bool = False
    backup_metadata_key: str | None = "backup"
    full_backup_depth: int = 2
    count_failed_backups: bool = True
    failed_backup_age: int = 315_360_000
    retention_service_period: int = 1200
    retention_time: str = "2w3d"
    retention_metadata_key: str | None = "retention"
    delete_pause: int = 0
    pace_per_project: bool = False
    report_period: int = 86_400
    report_per_project: bool = False
    report_page_size: int = 500
    report_spool: str | None = None
    sender_email: str | None = "backups@cloud.example"
    receiver: tuple[str, ...] = ()
    project_receiver_domain: str | None = None

    def __post_init__(self) -> None:
        for name, minimum in _MIN_VALUES.items():
            value = getattr(self, name)
            if not isinstance(value, int) or value < minimum:
                raise ValueError(
                    f"{name} must be an integer of at least {minimum}, got {value!r}"
                )
        if isinstance(self.receiver, str):
            raise ValueError("receiver must be a sequence of addresses, not one text")
        Duration.parse(self.retention_time)

    @property
    def retention(self) -> Duration:
        """The default retention period."""
        return Duration.parse(self.retention_time)

    @property
    def cycle_timeout(self) -> Duration:
        """The cycle timeout. Falls back to the default if invalid, so a typo cannot stop backups."""
        try:
            return Duration.parse(self.backup_cycle_timeout)
        except ValueError:
            return Duration.parse(DEFAULT_CYCLE_TIMEOUT)

    @classmethod
    def from_file(cls, path: str) -> Settings:
        """Read the ``[conductor]`` and ``[notification]`` sections of an INI file.

        Unknown options are ignored. The metadata keys and the sender are unset unless the file
        specifies them.
        """
        parser = configparser.ConfigParser(interpolation=None)
        with open(path, encoding="utf-8") as file:
            parser.read_file(file)
        defaults = {field.name: field.default for field in fields(cls)}
        values = dict.fromkeys(_UNSET_UNLESS_IN_FILE)
        for section in filter(parser.has_section, _FILE_SECTIONS):
            for option, raw_value in parser.items(section):
                name = _FILE_ALIASES.get(option, option)
                if name in defaults:
                    values[name] = _parse_setting(
                        defaults[name], raw_value.strip("\"'")
                    )
        return cls(**values)


def _parse_setting(default: object, raw_value: str) -> object:
    if isinstance(default, bool):
        if raw_value.lower() not in configparser.ConfigParser.BOOLEAN_STATES:
            raise ValueError(f"{raw_value!r} is neither true nor false")
        return configparser.ConfigParser.BOOLEAN_STATES[raw_value.lower()]
    if isinstance(default, int):
        return int(raw_value)
    if isinstance(default, tuple):
        return tuple(item.strip() for item in raw_value.split(",") if item.strip())
    return raw_value or None


DEFAULTS = Settings()
