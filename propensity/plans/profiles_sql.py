"""DuckDB reference queries for :mod:`propensity.plans.profiles`."""

from propensity.plans.campaign import COLUMNS, NUMERIC, PROFILE_COLUMNS
from propensity.plans.campaign_sql import (
    UNPIVOTED_CATEGORICAL,
    CLEAN_CTE,
    UNPIVOTED_NUMERIC,
    unpivot_sql,
)

STATISTICS_COLUMNS = """
    count(if(isfinite(value), value, NULL)) AS n,
    avg(if(isfinite(value), value, NULL)) AS mean,
    stddev_samp(if(isfinite(value), value, NULL)) AS stddev,
    min(if(isfinite(value), value, NULL)) AS min_value,
    max(if(isfinite(value), value, NULL)) AS max_value"""

TABLE_SHAPE = " UNION ALL ".join(f"""
    SELECT table_name, ordinal_position::INT AS column_no, column_name,
           CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
                          ELSE lower(data_type) END AS data_type,
           (SELECT count(*) FROM {table}) AS n_rows,
           count(*) OVER ()::INT AS n_columns
    FROM information_schema.columns
    WHERE table_name = '{table}'
    """ for table in ("policyholders", "past_campaign"))

NULL_REPORT = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) FILTER ({name} IS NULL) AS n_null, count(*) AS n_rows
    FROM policyholders
    """ for name in COLUMNS)

DESCRIBE_NUMERIC_COLUMNS = (
    f"SELECT column_name, {STATISTICS_COLUMNS} FROM {UNPIVOTED_NUMERIC} GROUP BY ALL"
)

DESCRIBE_TEXT_COLUMNS = f"""
    SELECT column_name, count(value) AS n, count(DISTINCT value) AS n_levels,
           min(value) AS min_value, max(value) AS max_value
    FROM {UNPIVOTED_CATEGORICAL}
    GROUP BY column_name
"""

EXACT_QUANTILES = " UNION ALL ".join(f"""
    SELECT column_name, {pct} AS pct, count(*) FILTER (NOT isnan(value)) AS n,
           quantile_disc(value, {pct / 100}) FILTER (NOT isnan(value)) AS value
    FROM {UNPIVOTED_NUMERIC}
    GROUP BY column_name
    """ for pct in (25, 50, 75))

_BOXED_CTE = f"""
    boxed AS (
        SELECT *, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
        FROM (
            SELECT column_name, value,
                   quantile_cont(value, 0.25) OVER whole AS q1,
                   quantile_cont(value, 0.5) OVER whole AS median,
                   quantile_cont(value, 0.75) OVER whole AS q3
            FROM (SELECT column_name, if(isfinite(value), value, NULL) AS value FROM {UNPIVOTED_NUMERIC})
            WINDOW whole AS (PARTITION BY column_name)
        )
    )"""

BOX_STATS = f"""
    WITH {_BOXED_CTE}
    SELECT column_name, q1, median, q3,
           least(min(value) FILTER (value >= low), q1) AS whisker_low,
           greatest(max(value) FILTER (value <= high), q3) AS whisker_high,
           count(*) FILTER (value < low OR value > high) AS n_fliers
    FROM boxed
    GROUP BY column_name, q1, median, q3
"""

BOX_FLIERS = f"""
    WITH {_BOXED_CTE}
    SELECT column_name, value, if(value < low, 'low', 'high') AS side, count(*) AS n
    FROM boxed
    WHERE value < low OR value > high
    GROUP BY ALL
"""

CLASS_BALANCE = """
    SELECT response, count(*) AS n, 100 * count(*) / sum(count(*)) OVER () AS pct
    FROM policyholders
    WHERE response IS NOT NULL
    GROUP BY response
"""

RESPONSE_RATE_BY_CATEGORY = f"""
    SELECT column_name, value, count(*) AS n, sum(response)::BIGINT AS n_positive,
           avg(response) AS response_rate
    FROM {UNPIVOTED_CATEGORICAL}
    WHERE response IN (0, 1)
    GROUP BY column_name, value
"""

NUMERIC_BY_LABEL = f"""
    WITH {CLEAN_CTE},
    ranged AS (
        SELECT column_name, response, value,
               min(value) OVER whole AS low, max(value) OVER whole AS high
        FROM {unpivot_sql("clean", NUMERIC, "DOUBLE")}
        WHERE response IN (0, 1)
        WINDOW whole AS (PARTITION BY column_name)
    )
    SELECT column_name, response,
           if(low = high, 0, least(floor((20 * (value - low)) / (high - low)), 19))::INT AS bin,
           count(*) AS n, min(value) AS min_value, max(value) AS max_value
    FROM ranged
    GROUP BY ALL
"""

COLUMN_DISTRIBUTIONS = f"""
    WITH {CLEAN_CTE},
    banded AS (
        SELECT * REPLACE (floor(annual_premium / 1000)::BIGINT * 1000 AS annual_premium) FROM clean
    )
    SELECT column_name, value, count(*) AS n,
           100 * count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS pct
    FROM {unpivot_sql("banded", COLUMNS[1:], "VARCHAR")}
    WHERE value IS NOT NULL
    GROUP BY column_name, value
"""

RESPONDER_PROFILE = f"""
    WITH {CLEAN_CTE}
    SELECT column_name, response, value, count(*) AS n,
           100 * count(*) / sum(count(*)) OVER (PARTITION BY column_name, response) AS pct
    FROM {unpivot_sql("clean", PROFILE_COLUMNS, "VARCHAR")}
    WHERE value IS NOT NULL AND response IN (0, 1)
    GROUP BY column_name, response, value
"""
