"""Helpers for safely embedding identifiers and Python values in Spark expressions."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def sql_name(name: str) -> str:
    """Quote a column or view name for use as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(base_name: str, existing_names: Iterable[str]) -> str:
    """Return a helper column name that does not collide with existing names, ignoring case."""
    existing_names = {name.lower() for name in existing_names}
    name = f"_{base_name}"
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def sql_double(value: float) -> str:
    """Return a SQL expression for this exact double, including infinities."""
    return f"double('{float(value)!r}')"


def double_array_sql(values: Iterable[float]) -> str:
    """Return a SQL expression for an array of these exact doubles."""
    return f"array({', '.join(map(sql_double, values))})"


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build an array or map literal of the given DDL type.

    The value is sent to the JVM as one JSON string, which Catalyst constant-folds into a literal.
    ``F.lit`` would make several JVM calls per element.
    """
    return from_json(lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})
