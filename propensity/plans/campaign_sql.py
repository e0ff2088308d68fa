"""DuckDB SQL fragments shared by the reference queries of several jobs.

Constants ending in ``_CTE`` belong in a ``WITH`` clause.
"""

from __future__ import annotations

from collections.abc import Sequence

from propensity.plans.campaign import CATEGORICAL, NUMERIC


def unpivot_sql(table: str, columns: Sequence[str], value_type: str) -> str:
    """Build a subquery that unpivots to ``column_name, value``, keeping the original columns."""
    selects = [
        f"SELECT *, '{name}' AS column_name, {name}::{value_type} AS value FROM {table}"
        for name in columns
    ]
    return f"({' UNION ALL '.join(selects)})"


def iqr_bounds_cte(table: str) -> str:
    """Build the ``fences`` CTE with the quartiles and IQR bounds of each numeric column."""
    return f"""
    fences AS (
        SELECT *, q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound
        FROM (
            SELECT column_name,
                   quantile_disc(value, 0.25) FILTER (NOT isnan(value)) AS q1,
                   quantile_disc(value, 0.75) FILTER (NOT isnan(value)) AS q3
            FROM {unpivot_sql(table, NUMERIC, "DOUBLE")}
            GROUP BY column_name
        )
    )"""


def outlier_flags_cte(table: str) -> str:
    """Build the ``flagged`` (outlier flags) and ``clean`` (no outliers) CTEs using ``fences``."""
    flags = ", ".join(f"""1 - (SELECT count(*) FROM fences
                 WHERE column_name = '{name}' AND {name} BETWEEN lower_bound AND upper_bound
                )::INT AS {name}_out""" for name in NUMERIC)
    return f"""
    flagged AS (
        SELECT *, age_out + annual_premium_out + vintage_out AS outliers
        FROM (SELECT *, {flags} FROM {table})
    ),
    clean AS (
        SELECT * EXCLUDE (age_out, annual_premium_out, vintage_out, outliers)
        FROM flagged
        WHERE outliers = 0
    )"""


def weighted_cte(table: str) -> str:
    """Build the ``weighted`` CTE: rows labelled 0 or 1, with class-balancing weight ``copies``."""
    return f"""
    weighted AS (
        SELECT * EXCLUDE (class_size), max(class_size) OVER () // class_size AS copies
        FROM (
            SELECT *, count(*) OVER (PARTITION BY response) AS class_size
            FROM {table}
            WHERE response IN (0, 1)
        )
    )"""


UNPIVOTED_NUMERIC = unpivot_sql("policyholders", NUMERIC, "DOUBLE")
UNPIVOTED_CATEGORICAL = unpivot_sql("policyholders", CATEGORICAL, "VARCHAR")
CLEAN_CTE = f"{iqr_bounds_cte('policyholders')}, {outlier_flags_cte('policyholders')}"

CONFUSION_COLUMNS = """
    count(*) FILTER (response = 1 AND prediction = 1) AS tp,
    count(*) FILTER (response = 0 AND prediction = 0) AS tn,
    count(*) FILTER (response = 0 AND prediction = 1) AS fp,
    count(*) FILTER (response = 1 AND prediction = 0) AS fn"""

RATE_COLUMNS = """
    avg((prediction = response)::INT) AS accuracy,
    avg(prediction) FILTER (response = 1) AS sensitivity,
    avg(1 - prediction) FILTER (response = 0) AS specificity,
    (sensitivity + specificity) / 2 AS balanced_accuracy"""
