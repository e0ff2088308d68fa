"""DuckDB reference queries for the non-random results of :mod:`propensity.plans.sampling`."""

from propensity.plans.campaign_sql import CLEAN_CTE, weighted_cte

IMBALANCE_RATIO = """
    SELECT (ones <= zeros)::INT AS minority_class, greatest(zeros, ones) AS n_major,
           least(zeros, ones) AS n_minor, n_major // nullif(n_minor, 0) AS ratio
    FROM (
        SELECT count(*) FILTER (response = 0) AS zeros, count(*) FILTER (response = 1) AS ones
        FROM policyholders
    )
"""

OVERSAMPLE_MINORITY = f"""
    WITH {weighted_cte("policyholders")}
    SELECT * EXCLUDE (copies, copy_no)
    FROM (SELECT *, unnest(range(copies)) AS copy_no FROM weighted)
"""

BALANCED_CAMPAIGN_TABLE = f"""
    WITH {CLEAN_CTE}, {weighted_cte("clean")},
    staged AS (
        SELECT 'raw' AS stage, response, 1 AS copies FROM policyholders
        UNION ALL SELECT 'clean', response, 1 FROM clean
        UNION ALL SELECT 'balanced', response, copies FROM weighted
    )
    SELECT stage, response, sum(copies)::BIGINT AS n,
           100 * sum(copies) / sum(sum(copies)) OVER (PARTITION BY stage) AS pct
    FROM staged
    WHERE response IN (0, 1)
    GROUP BY stage, response
"""
