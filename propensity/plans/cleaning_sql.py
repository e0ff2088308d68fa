"""DuckDB reference queries for :mod:`propensity.plans.cleaning`."""

from propensity.plans.campaign import NUMERIC
from propensity.plans.campaign_sql import CLEAN_CTE, UNPIVOTED_NUMERIC
from propensity.plans.profiles_sql import STATISTICS_COLUMNS

IQR_BOUNDS = f"WITH {CLEAN_CTE} SELECT * FROM fences"

OUTLIER_FLAGS = f"WITH {CLEAN_CTE} SELECT * FROM flagged"

REMOVE_OUTLIERS = f"WITH {CLEAN_CTE} SELECT * FROM clean"

CLEANING_EFFECT = f"WITH {CLEAN_CTE}" + " UNION ALL ".join(
    f"""
    SELECT '{stage}' AS stage, '{name}' AS column_name, count(*) AS n_rows,
           100 * count(*) / (SELECT nullif(count(*), 0) FROM policyholders) AS pct_rows,
           {STATISTICS_COLUMNS}
    FROM (SELECT {name}::DOUBLE AS value FROM {table})
    """
    for stage, table in {"before": "policyholders", "after": "clean"}.items()
    for name in NUMERIC
)

RETENTION_RATE = f"""
    WITH {CLEAN_CTE}
    SELECT count(*) AS n_before, count(*) FILTER (outliers = 0) AS n_after,
           100 * n_after / nullif(n_before, 0) AS pct_kept
    FROM flagged
"""

RETENTION_BY_CHANNEL = f"""
    WITH {CLEAN_CTE}
    SELECT policy_sales_channel,
           count(*) AS n_before,
           count(*) FILTER (outliers = 0) AS n_after,
           100 * n_after / n_before AS pct_kept,
           count(*) FILTER (response = 1) AS positives_before,
           count(*) FILTER (response = 1 AND outliers = 0) AS positives_after
    FROM flagged
    GROUP BY policy_sales_channel
"""

IQR_BOUNDS_BY_CHANNEL = f"""
    WITH numbers AS (
        SELECT policy_sales_channel, column_name, if(isnan(value), NULL, value) AS value
        FROM {UNPIVOTED_NUMERIC}
    ),
    fenced AS (
        SELECT *, quantile_disc(value, 0.25) OVER whole AS q1,
               quantile_disc(value, 0.75) OVER whole AS q3
        FROM numbers
        WINDOW whole AS (PARTITION BY policy_sales_channel, column_name)
    )
    SELECT policy_sales_channel, column_name, count(value) AS n, q1, q3, lower_bound, upper_bound,
           count(*) FILTER (value < lower_bound OR value > upper_bound) AS n_outside
    FROM (
        SELECT *, q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound
        FROM fenced
    )
    GROUP BY ALL
"""
