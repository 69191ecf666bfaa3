"""DuckDB reference queries for the report jobs."""

from demandgrid.plans.common_sql import union_all, replace_nan_temperature
from demandgrid.plans.profiling_sql import COLUMN_PROFILES
from demandgrid.schema import TABLE_SCHEMAS

EXPLORATION_REPORT = COLUMN_PROFILES

SCORING_DATA_AUDIT = union_all(f"""
    SELECT '{column}' AS column_name,
           {"NULL" if column == "temperature" else column}::VARCHAR AS value_text,
           {column if column == "temperature" else "NULL"}::DOUBLE AS value_number,
           count(*) AS n_rows
    FROM {replace_nan_temperature("scoring_rows")} WHERE {column} IS NOT NULL GROUP BY {column}
    """ for column in TABLE_SCHEMAS["scoring_rows"].names)
