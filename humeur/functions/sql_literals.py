"""Large constant expressions written as SQL text.

Lexicons and model parameters become array literals of hundreds of values. Building
them value by value through the Python Column API costs one JVM round trip per value;
writing them as one SQL expression costs one. The helpers below render exact literals:
strings with quotes and backslashes escaped, floats and doubles that parse back to the
very same binary value.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def sql_string(value: str | None) -> str:
    if value is None:
        return "CAST(NULL AS STRING)"
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_double(value: float | None) -> str:
    if value is None:
        return "CAST(NULL AS DOUBLE)"
    value = float(value)
    if math.isfinite(value):
        return f"{value!r}D"
    return f"CAST('{'NaN' if math.isnan(value) else ('Infinity' if value > 0 else '-Infinity')}' AS DOUBLE)"


def sql_float(value: float | None) -> str:
    """A FLOAT literal; ``value`` must already be a 32-bit float widened to a double, so
    narrowing it back is exact."""
    if value is None:
        return "CAST(NULL AS FLOAT)"
    return f"CAST({sql_double(value)} AS FLOAT)"


def quoted_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def double_array(values: Iterable[float]) -> Column:
    """An ``array<double>`` literal, built in one call."""
    items = ", ".join(sql_double(v) for v in values)
    return F.expr(f"CAST(array({items}) AS ARRAY<DOUBLE>)")


def string_array(values: Iterable[str]) -> Column:
    items = ", ".join(sql_string(v) for v in values)
    return F.expr(f"CAST(array({items}) AS ARRAY<STRING>)")
