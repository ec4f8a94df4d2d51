"""Structured Streaming jobs over the three logs.

Log rows may be duplicated or arrive arbitrarily late and must still be counted exactly once, so
watermarks never drop data. Spark state holds only recent data: in-progress backups and the last
hour of requests. Older data is kept in store tables, where each micro-batch looks up its own keys
and commits those that changed.
"""
