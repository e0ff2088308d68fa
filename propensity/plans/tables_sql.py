"""DuckDB SQL equivalents of the jobs in :mod:`propensity.plans.tables`."""

from propensity.plans.campaign import CATEGORICAL, COLUMNS

# DuckDB formats doubles like Spark for magnitudes in [0.001, 1e7), which covers the category codes.
_RETYPED_CODES = """
    driving_license::VARCHAR AS driving_license,
    previously_insured::VARCHAR AS previously_insured,
    if(isnan(region_code), 'NaN', region_code::VARCHAR) AS region_code,
    if(isnan(policy_sales_channel), 'NaN', policy_sales_channel::VARCHAR) AS policy_sales_channel
"""

APPLY_SCHEMA = (
    f"SELECT * REPLACE (id::VARCHAR AS id, {_RETYPED_CODES}) FROM past_campaign"
)

UNION_CAMPAIGNS = f"""
    SELECT * FROM policyholders
    UNION ALL BY NAME
    SELECT * REPLACE ({_RETYPED_CODES}) FROM past_campaign
"""

REDUCED_MODEL_TABLE = """
    SELECT id, vehicle_damage, age, previously_insured, response AS label FROM policyholders
"""

FILTER_BY_CLASS = """
    SELECT *, if(response = 1, 'yes', 'no') AS subset FROM policyholders WHERE response IN (0, 1)
"""

_DISPLAY_NAMES = ", ".join(
    f"""coalesce((SELECT display_name FROM code_names
                  WHERE column_name = '{name}' AND code = p.{name}), p.{name}) AS {name}"""
    for name in CATEGORICAL
)

RECODE_VALUES = f"SELECT id, {_DISPLAY_NAMES} FROM policyholders p"

PREVIEW_ROWS = f"""
    SELECT row_number() OVER (ORDER BY {", ".join(COLUMNS)})::INT AS row_no, *
    FROM policyholders
    QUALIFY row_no <= 20
"""
