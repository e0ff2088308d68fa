"""DuckDB batch reference queries for the final results of :mod:`propensity.plans.feeds`."""

from propensity.plans.campaign import NUMERIC
from propensity.plans.campaign_sql import (
    CONFUSION_COLUMNS,
    RATE_COLUMNS,
    iqr_bounds_cte,
    outlier_flags_cte,
    unpivot_sql,
)
from propensity.plans.exports_sql import CHECKED_CTE
from propensity.plans.profiles_sql import STATISTICS_COLUMNS

_MESSAGES = "(SELECT DISTINCT * FROM new_leads)"

STREAM_LOAD_CSV = f"""
    WITH {CHECKED_CTE}
    SELECT file_name, count(*) FILTER (reason IS NULL) AS n_loaded, count(reason) AS n_rejected,
           count(*) FILTER (reason IS NULL AND try_cast(f[12] AS INT) = 1) AS n_positive
    FROM checked
    GROUP BY file_name
"""

STREAM_CLASS_BALANCE = """
    SELECT policy_sales_channel,
           count(*) FILTER (response = 0) AS n_negative,
           count(*) FILTER (response = 1) AS n_positive,
           100 * avg(response) AS pct_positive,
           greatest(n_negative, n_positive) // nullif(least(n_negative, n_positive), 0) AS ratio
    FROM policyholders
    WHERE response IN (0, 1)
    GROUP BY policy_sales_channel
"""

STREAM_COLUMN_PROFILE = f"""
    SELECT updated_at::DATE AS event_date, column_name, count(*) AS n_messages,
           count(*) FILTER (value IS NULL) AS n_null, {STATISTICS_COLUMNS}
    FROM {unpivot_sql(_MESSAGES, NUMERIC, "DOUBLE")}
    GROUP BY event_date, column_name
"""

STREAM_DAILY_CONFUSION = f"""
    SELECT model_name, scored_at::DATE AS event_date, {CONFUSION_COLUMNS}, {RATE_COLUMNS}
    FROM (SELECT DISTINCT * FROM model_scores)
    WHERE response IN (0, 1) AND prediction IN (0, 1)
    GROUP BY model_name, event_date
"""

STREAM_SCREEN_LEADS = f"""
    WITH {iqr_bounds_cte("policyholders")}, {outlier_flags_cte(_MESSAGES)}
    SELECT message_id, id, age_out, annual_premium_out, vintage_out, outliers FROM flagged
"""
