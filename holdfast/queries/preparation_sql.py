"""DuckDB SQL implementations of the preparation queries."""

from holdfast.queries.shared_sql import (
    CATEGORIES,
    LABEL,
    NUMERIC,
    decimal,
    finite_or_null,
)

_EXPORTS_CTE = """exports AS (
    SELECT 'subscribers' AS source_table, * FROM subscribers
    UNION ALL SELECT 'subscribers_drifted', * FROM subscribers_drifted)"""

CLEAN_TRAINING_ROWS = f"""
SELECT row_id, tenure, {finite_or_null('monthly_charges')} AS monthly_charges, coalesce(billed, 0) AS total_charges,
       billed IS NULL AS was_filled, {LABEL} AS churned
FROM (SELECT *, {decimal('total_charges')} AS billed FROM subscribers)"""

LABEL_CHECK = f"""
WITH {_EXPORTS_CTE}
SELECT source_table, churn, {LABEL} AS churned, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY source_table) AS row_share, min(row_id) AS first_row_id
FROM exports GROUP BY source_table, churn"""


def _column_profile_sql(table: str, column: str, role: str) -> str:
    value_expr = finite_or_null(column) if column == "monthly_charges" else column
    return f"""
SELECT '{table}' AS source_table, '{column}' AS column_name, '{role}' AS column_role, count(*) AS n_rows,
       count(*) - count({value_expr}) AS n_missing, count(*) FILTER (regexp_full_match({column}::VARCHAR, ' *')) AS n_blank,
       count(DISTINCT {value_expr}) AS n_distinct
FROM {table}"""


_ROLES = {"customer_id": "id", "churn": "target"} | dict.fromkeys(NUMERIC, "numeric")
_ROLES |= dict.fromkeys(CATEGORIES, "category")

COLUMN_PROFILE = " UNION ALL ".join(
    _column_profile_sql(table, column, role)
    for table in ("subscribers", "subscribers_drifted")
    for column, role in _ROLES.items()
)

MERGE_EXPORTS = f"""
WITH {_EXPORTS_CTE}
SELECT customer_id,
       CASE WHEN source_table = 'subscribers' THEN 'kept'
            WHEN bool_or(source_table = 'subscribers') OVER (PARTITION BY customer_id) THEN 'updated'
            ELSE 'inserted' END AS action,
       row_id AS source_row_id, tenure, monthly_charges, total_charges, churn
FROM exports WHERE customer_id IS NOT NULL AND churn IN ('Yes', 'No')
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY source_table DESC, row_id DESC) = 1"""

MARKET_SPLIT_PLAN = """
WITH counts AS (
    SELECT market, count(*) FILTER (churn = 'Yes') AS n_yes, count(*) FILTER (churn = 'No') AS n_no,
           count(*) - n_yes - n_no AS n_bad, n_yes + n_no AS n, ceil(n / 5)::BIGINT AS t
    FROM subscribers GROUP BY market)
SELECT market, n_yes, n_no, n_bad, n_yes >= 2 AND n_no >= 2 AND t >= 2 AND n - t >= 2 AS feasible,
       CASE WHEN feasible THEN floor(n_yes * t / n + 0.5)::BIGINT END AS test_yes, t - test_yes AS test_no
FROM counts"""

HOLDOUT_LEAKAGE = """
WITH held AS (SELECT DISTINCT run_id, row_id FROM holdout_scores),
members AS (
    SELECT held.*, s.row_id IS NULL AS unmatched, s.customer_id FROM held LEFT JOIN subscribers s USING (row_id)),
leaks AS (
    SELECT DISTINCT m.run_id, m.row_id, true AS leaked
    FROM members m JOIN subscribers other USING (customer_id)
    WHERE NOT EXISTS (SELECT 1 FROM held WHERE held.run_id = m.run_id AND held.row_id = other.row_id))
SELECT run_id, count(*) AS n_rows, count(*) FILTER (unmatched) AS n_unmatched, count(leaked) AS n_leaked,
       count(leaked) / count(*) AS leak_share
FROM members LEFT JOIN leaks USING (run_id, row_id) GROUP BY run_id"""
