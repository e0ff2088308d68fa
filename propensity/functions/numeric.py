"""Numeric column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    format_string,
    instr,
    lit,
    nanvl,
    regexp_replace,
    try_divide,
    when,
)


def nan_to_null(value: Column) -> Column:
    """Cast to double and replace NaN with null, since Spark sorts NaN above every number."""
    return nanvl(value.cast("double"), lit(None))


def finite_or_null(value: Column) -> Column:
    """Cast to double and replace NaN and infinities with null."""
    number = value.cast("double")
    return when(F.abs(number) < math.inf, number)


def format_double(value: Column) -> Column:
    """Format a double as the shortest string that round-trips: ``28.0``, ``73.5``, ``1.0E7``.

    A cast does this, but before Java 19 it emits extra digits for some very large and very small
    values: 2e23 becomes ``1.9999999999999998E23``. Those values are reformatted with the fewest
    digits needed, so category names do not depend on the JVM version.
    """
    text = value.cast("string")
    candidates = [format_string(f"%.{decimals}e", value) for decimals in (14, 15, 16)]
    shortest = coalesce(
        *[when(col.cast("double") == value, col) for col in candidates], text
    )
    normalised = regexp_replace(shortest, r"(\.\d+?)0*e\+?(-?)0*(\d)", "$1E$2$3")
    return when(instr(text, "E") > 17, normalised).otherwise(text)


def percentage(part: Column, total: Column) -> Column:
    """Return ``100 * part / total``, or null if ``total`` is zero."""
    return try_divide(part * 100.0, total)
