"""Formatting and normalization of messages shown to tenants and operators."""

from __future__ import annotations

from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, expr, lit

from volkeeper.functions.ids import UUID_PATTERN


def render_template(template: str, **values: Column) -> Column:
    """Replace each ``{name}`` placeholder with the given value, or else the column of that name.

    Nulls render as empty strings.
    """
    parts: list[Column | str] = []
    for literal, field_name, _, _ in Formatter().parse(template):
        if literal:
            parts.append(lit(literal))
        if field_name:
            parts.append(values.get(field_name, field_name))
    return concat_ws("", *parts)


def escape_html(value: str) -> Column:
    """Escape a value for use between HTML tags. Null renders as ``None``."""
    return expr(f"""
        coalesce(
            replace(replace(replace(string({value}), '&', '&amp;'), '<', '&lt;'), '>', '&gt;'),
            'None')""")


def normalize_failure_reason(reason: str) -> Column:
    """Mask UUIDs and numbers and collapse whitespace so that similar failures group together."""
    ids_masked = f"regexp_replace(coalesce({reason}, ''), '{UUID_PATTERN}', '<id>')"
    numbers_masked = f"regexp_replace({ids_masked}, '[0-9]+', '<n>')"
    single_line = rf"trim(regexp_replace({numbers_masked}, r'[ \t\r\n]+', ' '))"
    return expr(rf"regexp_replace({single_line}, r'\A\z', '(none)')")
