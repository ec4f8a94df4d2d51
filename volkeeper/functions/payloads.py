"""Parsing of the JSON payloads that writers send to the store.

Writers are inconsistent about quoting numbers and booleans, so every member is first parsed as a
string. Members are stored in a map, which distinguishes an explicit null from a missing key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    sha1,
    when,
)

from volkeeper.functions.binding import bind_once

# Non-string columns: name -> (SQL type, accepted string values).
_ACCEPTED_VALUES = {
    "backup_status": ("int", "'0', '1', '2', '3', '4'"),
    "backup_completed": ("int", "'0', '1'"),
    "incremental": ("boolean", "'true', 'false'"),
}

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# Numeric literals whose original formatting the JSON parser would not preserve.
_NUMBER_PATTERN = (
    r"(?:-?(?:0|[1-9]\d*+)(?:\.\d++(?:[eE][+-]?\d++)?|[eE][+-]?\d++)|-0)(?=\s*+[,}])"
)
_UP_TO_NUMBER_PATTERN = rf'\G((?:{_STRING_PATTERN}|[^":]++|:(?!\s*+{_NUMBER_PATTERN}))*+:\s*+)({_NUMBER_PATTERN})'


def parse_json_object(payload: str) -> Column:
    """Parse a payload into a map of strings; null unless it is exactly one JSON object.

    The parser ignores trailing content after a complete value. To detect it, the payload is parsed
    as the first element of an array and must be followed by a sentinel holding its own digest,
    which the payload cannot contain.
    """
    digest = sha1(payload)
    quoted_payload = regexp_replace(payload, _UP_TO_NUMBER_PATTERN, '$1"$2"')
    parsed = from_json(
        concat(lit("["), quoted_payload, lit(', {"end": "'), digest, lit('"}]')),
        "array<map<string,string>>",
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )
    return bind_once(
        parsed, lambda objects: when(get(objects, 1)["end"] == digest, objects[0])
    )


def member_value_sql(col_name: str) -> str:
    """Return SQL that casts a ``members`` entry to its column's type, or null if invalid."""
    raw_value = f"members['{col_name}']"
    if col_name not in _ACCEPTED_VALUES:
        return raw_value
    data_type, accepted_values = _ACCEPTED_VALUES[col_name]
    return f"IF({raw_value} IN ({accepted_values}), try_cast({raw_value} AS {data_type}), NULL)"


def insert_value_sql(col_name: str) -> str:
    """Like :func:`member_value_sql`, but for inserts, where ``incremental`` defaults to false."""
    if col_name == "incremental":
        return f"IF(map_contains_key(members, '{col_name}'), {member_value_sql(col_name)}, false)"
    return member_value_sql(col_name)


def assignment_sql(col_name: str) -> str:
    """Return SQL for ``struct<ts, request_id, value>`` if a request sets the column, else null.

    The structs sort chronologically, so the maximum is the latest assignment.
    """
    return f"""
        IF(map_contains_key(members, '{col_name}'),
           struct(ts, request_id, {member_value_sql(col_name)} AS value),
           NULL)"""
