"""Let-binding for column expressions, to avoid re-evaluating a subexpression."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    The optimizer would otherwise inline it at every reference. Inside a lambda it would then be
    re-evaluated for each element, which takes quadratic time on long arrays.
    """
    return transform(array(value), body)[0]
