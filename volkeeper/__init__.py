"""Schedule, track, expire and report on a cloud fleet's volume backups with Spark."""

from volkeeper.settings import Settings

__all__ = ["Settings"]
