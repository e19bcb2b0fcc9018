"""DuckDB SQL equivalents of the scaling and encoding queries."""

from holdfast.queries.shared_sql import (
    LOG_CTE,
    NUMERIC,
    SCALER_CTE,
    categories,
    clean,
    finite_or_null,
    unpivot_numeric,
    standardised,
)


def _vocabulary(table_name: str) -> str:
    order_by = "number NULLS LAST, category NULLS LAST"
    return f"""(
    SELECT *, CASE WHEN NOT dropped THEN column_name || '_' || coalesce(category, 'nan') END AS feature_name,
           CASE WHEN NOT dropped THEN 3 + row_number() OVER (PARTITION BY dropped ORDER BY column_no, {order_by}) END::INT
               AS feature_no
    FROM (SELECT column_no, column_name, category, number, count(*) AS n_rows,
                 row_number() OVER (PARTITION BY column_no ORDER BY {order_by}) = 1 AS dropped
          FROM {categories(table_name, 'row_id')} GROUP BY column_no, column_name, category, number))"""


_CATEGORY_JOIN_CONDITION = (
    "a.column_name = b.column_name AND a.category IS NOT DISTINCT FROM b.category"
)

SCALER_FIT = f"WITH {SCALER_CTE} SELECT * FROM scaler"

SCALE_DRIFTED_EXPORT = f"""
WITH {SCALER_CTE}
SELECT row_id, {standardised('tenure')} AS tenure_scaled, {standardised('monthly_charges')} AS monthly_scaled,
       {standardised('total_charges')} AS total_scaled
FROM {clean('subscribers_drifted')}"""

ONEHOT_FIT = f"""
SELECT column_name, category, n_rows, dropped, feature_name, feature_no FROM {_vocabulary('subscribers')}"""

_TOTAL_COUNT = "count(*) OVER () AS n_all"

UNSEEN_CATEGORIES = f"""
WITH {LOG_CTE},
later AS (
    SELECT * FROM {categories('subscribers_drifted', f"'subscribers_drifted' AS source_table, {_TOTAL_COUNT}")}
    UNION ALL SELECT * FROM {categories('log', f"'prediction_log' AS source_table, {_TOTAL_COUNT}")})
SELECT source_table, column_name, category, count(*) AS n_rows, count(*) / n_all AS row_share
FROM later a ANTI JOIN {_vocabulary('subscribers')} b ON {_CATEGORY_JOIN_CONDITION}
GROUP BY source_table, column_name, category, n_all"""

_ENCODED_CTE = f"""
vocabulary AS {_vocabulary('subscribers')},
encoded AS (
    SELECT row_id, coalesce(list(feature_name ORDER BY a.column_no) FILTER (NOT dropped), []) AS active_features,
           count(*) FILTER (dropped IS NULL)::INT AS n_unseen, list(coalesce(feature_no, 0)) AS places
    FROM {categories('subscribers_drifted', 'row_id')} a LEFT JOIN vocabulary b ON {_CATEGORY_JOIN_CONDITION} GROUP BY row_id)"""

ONEHOT_LENIENT = (
    f"WITH {_ENCODED_CTE} SELECT row_id, active_features, n_unseen FROM encoded"
)

INSTANCE_VECTORS = f"""
WITH {SCALER_CTE}, {_ENCODED_CTE}, layout AS (SELECT coalesce(max(feature_no), 3) AS width FROM vocabulary)
SELECT row_id, [{', '.join(map(standardised, NUMERIC))}]
               || [list_contains(places, i)::DOUBLE FOR i IN range(4, width + 1)] AS instance
FROM {clean('subscribers_drifted')} JOIN encoded USING (row_id), layout"""

FEATURE_LAYOUT_DIFF = f"""
SELECT coalesce(a.column_name, b.column_name) AS column_name, coalesce(a.category, b.category) AS category,
       a.feature_no AS old_no, b.feature_no AS new_no,
       CASE WHEN old_no IS NULL THEN 'added' WHEN new_no IS NULL THEN 'removed'
            WHEN old_no = new_no THEN 'same' ELSE 'moved' END AS change_kind
FROM {_vocabulary('subscribers')} a FULL JOIN {_vocabulary('subscribers_drifted')} b ON {_CATEGORY_JOIN_CONDITION}
WHERE a.feature_no IS NOT NULL OR b.feature_no IS NOT NULL"""

SCALER_FIT_STREAM = f"""
WITH {LOG_CTE}, filled AS (SELECT * REPLACE (coalesce({finite_or_null('total_charges')}, 0) AS total_charges) FROM log)
SELECT endpoint_id, feature, count(*) AS n_values, avg(x) AS mean_value, stddev_pop(x) AS deviation
FROM {unpivot_numeric('filled', 'endpoint_id')} WHERE x IS NOT NULL GROUP BY ALL"""
