"""DuckDB reference queries for :mod:`propensity.plans.features`."""

from propensity.plans.campaign import ALL_FEATURES, CATEGORICAL
from propensity.plans.campaign_sql import (
    UNPIVOTED_CATEGORICAL,
    unpivot_sql,
    weighted_cte,
)

_BLOCK_ORDER = [name for name in ALL_FEATURES.names if name in CATEGORICAL]


def _codes_cte(table: str, weight: str) -> str:
    return f"""
    codes AS (
        SELECT column_name, value,
               (row_number() OVER ranking - 1)::INT AS code, sum({weight})::BIGINT AS weight
        FROM {table}
        WHERE value IS NOT NULL
        GROUP BY column_name, value
        WINDOW ranking AS (PARTITION BY column_name ORDER BY sum({weight}) DESC, value)
    )"""


def _encoded_cte(table: str) -> str:
    """Build the ``encoded`` CTE with each column's ``_levels``, nullable ``_code`` and ``_index``."""
    columns = ", ".join(
        f"""(SELECT count(*) FROM codes WHERE column_name = '{name}') AS {name}_levels,
            (SELECT code FROM codes WHERE column_name = '{name}' AND value = {name})
                AS {name}_code""" for name in CATEGORICAL
    )
    indexes = ", ".join(
        f"coalesce({name}_code, {name}_levels)::DOUBLE AS {name}_index"
        for name in CATEGORICAL
    )
    return f"""
    {_codes_cte(UNPIVOTED_CATEGORICAL, "1")},
    encoded AS (SELECT *, {indexes} FROM (SELECT *, {columns} FROM {table}))"""


def _one_hot_sql(name: str) -> str:
    return f"[(slot = {name}_index)::DOUBLE FOR slot IN range({name}_levels)] AS {name}_vec"


_FEATURES = f"""
    CASE WHEN NOT isnan(annual_premium) AND age IS NOT NULL AND vintage IS NOT NULL
         THEN [{", ".join(ALL_FEATURES.encoded_names)}] END AS features"""

_SLOTS = ", ".join(
    " + ".join(
        [
            f"{name}_code",
            *(f"{prev_name}_levels" for prev_name in _BLOCK_ORDER[:position]),
        ]
    )
    for position, name in enumerate(_BLOCK_ORDER)
)

_N_UNSEEN = " + ".join(
    f"({name} IS NOT NULL AND {name}_code IS NULL)::INT" for name in CATEGORICAL
)

LABEL_ENCODE = f"""
    WITH {_encoded_cte("policyholders")}
    SELECT id, {", ".join(f"{name}_index" for name in CATEGORICAL)}, response FROM encoded
"""

BALANCED_CATEGORY_CODES = f"""
    WITH {weighted_cte("policyholders")},
    {_codes_cte(unpivot_sql("weighted", CATEGORICAL, "VARCHAR"), "copies")}
    SELECT * FROM codes
"""

ONE_HOT_ENCODE = f"""
    WITH {_encoded_cte("policyholders")}
    SELECT id, {_one_hot_sql("vehicle_damage")}, age, {_one_hot_sql("previously_insured")}, response
    FROM encoded
"""

ONE_HOT_ENCODE_ALL = f"""
    WITH {_encoded_cte("policyholders")}
    SELECT id, (SELECT count(*) FROM codes)::INT AS n_slots,
           [slot::INT FOR slot IN [{_SLOTS}] IF slot IS NOT NULL] AS active_slots, response
    FROM encoded
"""

FEATURE_SLOTS = f"""
    WITH {_codes_cte(UNPIVOTED_CATEGORICAL, "1")},
    slots AS (
        SELECT unnest(range(10))::INT AS slot, unnest({list(ALL_FEATURES.names)}) AS feature
    )
    SELECT slot, feature, if(feature IN {CATEGORICAL}, 'nominal', 'numeric') AS kind,
           if(kind = 'nominal', count(value), NULL)::INT AS n_levels,
           if(kind = 'nominal', coalesce(list(value ORDER BY code) FILTER (code >= 0), []), NULL)
               AS levels
    FROM slots LEFT JOIN codes ON column_name = feature
    GROUP BY slot, feature
"""

ASSEMBLE_FEATURES = f"""
    WITH {_encoded_cte("policyholders")}
    SELECT id, {_FEATURES}, response FROM encoded
"""

ENCODE_NEW_LEADS = f"""
    WITH {_encoded_cte("(SELECT DISTINCT * FROM new_leads)")}
    SELECT message_id, id, {_FEATURES}, {_N_UNSEEN} AS n_unseen FROM encoded
"""

UNSEEN_CATEGORIES = f"""
    SELECT column_name, value,
           count(DISTINCT message_id) AS n_messages, count(DISTINCT id) AS n_leads
    FROM {unpivot_sql("new_leads", CATEGORICAL, "VARCHAR")}
    ANTI JOIN {UNPIVOTED_CATEGORICAL} USING (column_name, value)
    WHERE value IS NOT NULL
    GROUP BY column_name, value
"""
