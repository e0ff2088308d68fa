"""DuckDB reference queries for :mod:`propensity.plans.exports`."""

from propensity.plans.campaign_sql import iqr_bounds_cte, outlier_flags_cte

_FIELD = '("(?:[^"]|"")*"|[^",]*),'
_INTEGER = "[+-]?[0-9]+"
_DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _is_integer(expr: str, sql_type: str = "INT") -> str:
    is_in_range = f"try_cast({expr} AS {sql_type}) IS NOT NULL"
    return f"(regexp_full_match({expr}, '{_INTEGER}') AND {is_in_range})"


_SPLIT_CTE = f"""
    split AS (
        SELECT *,
               CASE WHEN regexp_full_match(line_text || ',', '(?:{_FIELD})+') THEN [
                   nullif(if(raw[1] = '"', replace(raw[2:-2], '""', '"'), raw), '')
                   FOR raw IN regexp_extract_all(line_text || ',', '{_FIELD}', 1)
               ] END AS f
        FROM export_lines
    )"""

CHECKED_CTE = f"""
    {_SPLIT_CTE},
    checked AS (
        SELECT *,
               CASE WHEN f IS NULL OR len(f) != 12 THEN 'shape'
                    WHEN f[3] IS NOT NULL AND NOT {_is_integer("f[3]")} THEN 'age'
                    WHEN NOT regexp_full_match(f[9], '{_DECIMAL}') THEN 'annual_premium'
                    WHEN f[11] IS NOT NULL AND NOT {_is_integer("f[11]")} THEN 'vintage'
                    WHEN f[12] IS NOT NULL AND NOT {_is_integer("f[12]")} THEN 'response'
               END AS reason
        FROM split
        WHERE line_no != 1 AND NOT regexp_full_match(line_text, ' *')
    )"""

_LOADED_CTE = f"""
    {CHECKED_CTE},
    loaded AS (
        SELECT f[1] AS id, f[2] AS gender, try_cast(f[3] AS INT) AS age, f[4] AS driving_license,
               f[5] AS region_code, f[6] AS previously_insured, f[7] AS vehicle_age,
               f[8] AS vehicle_damage, try_cast(f[9] AS DOUBLE) AS annual_premium,
               f[10] AS policy_sales_channel, try_cast(f[11] AS INT) AS vintage,
               try_cast(f[12] AS INT) AS response
        FROM checked
        WHERE reason IS NULL
    )"""

LOAD_CAMPAIGN_CSV = f"WITH {_LOADED_CTE} SELECT * FROM loaded"

CLEAN_CAMPAIGN_CSV = f"""
    WITH {_LOADED_CTE}, {iqr_bounds_cte("loaded")}, {outlier_flags_cte("loaded")}
    SELECT * FROM clean
"""

CSV_REJECTED_LINES = f"""
    WITH {CHECKED_CTE}
    SELECT line_id, file_name, line_no, reason, line_text FROM checked WHERE reason IS NOT NULL
"""

CSV_INFER_SCHEMA = f"""
    WITH {_SPLIT_CTE},
    fields AS (
        SELECT file_name, line_no, len(f) AS n_fields,
               generate_subscripts(f, 1)::INT AS field_no, unnest(f) AS field
        FROM split
    )
    SELECT file_name, field_no, coalesce(header.field, '') AS column_name,
           CASE WHEN count(body.field) = 0 THEN 'string'
                WHEN bool_and({_is_integer("body.field")}) THEN 'int'
                WHEN bool_and({_is_integer("body.field", "BIGINT")}) THEN 'bigint'
                WHEN bool_and(regexp_full_match(body.field, '{_DECIMAL}')) THEN 'double'
                ELSE 'string'
           END AS inferred_type,
           count(body.field) AS n_values
    FROM (SELECT * FROM fields WHERE line_no = 1) header
    LEFT JOIN (SELECT * FROM fields WHERE line_no != 1 AND field IS NOT NULL) body
        USING (file_name, n_fields, field_no)
    GROUP BY file_name, field_no, header.field
"""
