"""Column expressions for durations, timestamps, IDs, payloads, quotas and text.

Arguments that refer to row values are SQL expression strings, usually just column names.
"""
