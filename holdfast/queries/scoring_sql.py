"""DuckDB SQL versions of the scoring queries. Trees are traversed with a recursive CTE over the node table."""

from collections.abc import Callable

from holdfast.queries.ingestion_sql import REQUESTS_CTE
from holdfast.queries.shared_sql import (
    CATEGORIES,
    HAS_SCORE,
    LABEL,
    LOG_CTE,
    NUMERIC,
    SCALER_CTE,
    exceeds_threshold,
    clean,
    day,
    finite_or_null,
    metrics,
    standardised,
    utc,
)

_RECENT_ROWS = clean("subscribers_drifted")
_LABELLED_ROWS = f"(SELECT * FROM {_RECENT_ROWS} WHERE churned IS NOT NULL)"


def _scoring_ctes(
    source: str, model_filter: str = "true", scaled: Callable[[str], str] = standardised
) -> str:
    """Build the CTEs ``records``, ``leaves`` (row_id, model_id, tree_no, value) and ``scored`` (adds probabilities)."""
    feature_cases = " ".join(f"WHEN '{column}' THEN r.z_{column}" for column in NUMERIC)
    for column in CATEGORIES:
        feature_cases += f" WHEN '{column}' THEN coalesce(r.{column}::VARCHAR = n.category, false)::DOUBLE"
    return f"""{SCALER_CTE},
records AS (SELECT *, {', '.join(f'{scaled(column)} AS z_{column}' for column in NUMERIC)} FROM {source}),
nodes AS (SELECT * FROM model_nodes WHERE {model_filter}),
walk AS (
    SELECT row_id, model_id, tree_no, 1::BIGINT AS node_no FROM records, (SELECT DISTINCT model_id, tree_no FROM nodes)
    UNION ALL
    SELECT row_id, model_id, tree_no,
           2 * node_no + 1 - coalesce(CASE n.feature {feature_cases} END < n.split_value, n.missing_left)::INT
    FROM walk JOIN nodes n USING (model_id, tree_no, node_no) JOIN records r USING (row_id)
    WHERE n.feature IS NOT NULL),
leaves AS (
    SELECT row_id, model_id, tree_no, coalesce(split_value, 0) AS value
    FROM walk LEFT JOIN nodes USING (model_id, tree_no, node_no) WHERE feature IS NULL),
scored AS (
    SELECT * FROM records JOIN (
        SELECT row_id, model_id, 1 / (1 + exp(-list_sum(list(value ORDER BY tree_no)))) AS probability
        FROM leaves GROUP BY ALL) USING (row_id))"""


EVALUATE_SAVED_MODELS = f"""
WITH RECURSIVE {_scoring_ctes(_LABELLED_ROWS)}
SELECT model_id, coalesce(n_rows, 0) AS n_rows, auc, coalesce(f1, 0) AS f1, {exceeds_threshold('auc', '0.70')} AS approved
FROM (SELECT DISTINCT model_id FROM model_nodes) LEFT JOIN {metrics('scored', 'model_id')} USING (model_id)"""

_DEPLOYED_MODEL_FILTER = """model_id = (
    SELECT deployed_model_id FROM endpoints WHERE endpoint_name = 'retention-main' ORDER BY endpoint_id LIMIT 1)"""

SCORE_DRIFTED_EXPORT = f"""
WITH RECURSIVE {_scoring_ctes(_RECENT_ROWS, _DEPLOYED_MODEL_FILTER)}
SELECT row_id, (row_number() OVER (ORDER BY row_id) - 1) // 100 AS batch_no, probability,
       (probability > 0.5)::INT AS prediction
FROM scored"""

SCORING_BATCHES = """
SELECT i // 100 AS batch_no, min(i) AS start_index, max(i) + 1 AS end_index,
       min(row_id) AS first_row_id, max(row_id) AS last_row_id
FROM (SELECT row_id, row_number() OVER (ORDER BY row_id) - 1 AS i FROM subscribers_drifted) GROUP BY ALL"""

_DECODED_FEATURES = ", ".join(
    [
        *(
            f"{finite_or_null(f'v[{position}]')} AS {column}"
            for position, column in enumerate(NUMERIC, 1)
        ),
        *(
            f"(SELECT value FROM decoded WHERE row_id = c.row_id AND name = '{name}') AS {name}"
            for name in CATEGORIES
        ),
    ]
)

SCORE_REQUEST_LOG = f"""
WITH RECURSIVE {REQUESTS_CTE},
calls AS (
    SELECT [request_id, instance_no] AS row_id, instances.*, deployed_model_id AS model_id, CASE
        WHEN NOT EXISTS (FROM model_nodes n WHERE n.model_id = deployed_model_id) THEN 'no_model'
        WHEN len(v) <> (SELECT coalesce(max(feature_no), 3) FROM request_layout) THEN 'bad_width'
        ELSE 'ok' END AS status
    FROM instances LEFT JOIN endpoints USING (endpoint_id)),
decoded AS (
    SELECT row_id, column_name AS name,
           coalesce(arg_min(category, feature_no) FILTER (v[feature_no] = 1),
                    if(bool_and(v[feature_no] IS NOT DISTINCT FROM 0), min(dropped_category), NULL)) AS value
    FROM calls, request_layout GROUP BY ALL),
{_scoring_ctes(f"(SELECT row_id, {_DECODED_FEATURES} FROM calls c WHERE status = 'ok')", scaled=str)}
SELECT request_id, instance_no, endpoint_id, model_id, status, probability, (probability > 0.5)::INT AS prediction
FROM calls LEFT JOIN scored USING (row_id, model_id)"""

SCORE_STREAM = f"""
WITH RECURSIVE {_scoring_ctes(_RECENT_ROWS, 'model_id = (SELECT max(model_id) FROM model_nodes)')}
SELECT row_id, customer_id, model_id, probability, (probability > 0.5)::INT AS prediction FROM scored"""

_LOGGED_ROWS = f"""(
    SELECT * EXCLUDE (model_id, probability)
             REPLACE ({finite_or_null('monthly_charges')} AS monthly_charges,
                      coalesce({finite_or_null('total_charges')}, 0) AS total_charges),
           prediction_id AS row_id, CASE WHEN {HAS_SCORE} THEN probability END AS logged FROM log)"""

SHADOW_SCORING = f"""
WITH RECURSIVE {LOG_CTE}, {_scoring_ctes(_LOGGED_ROWS)}
SELECT endpoint_id, model_id AS shadow_model_id, count(*) AS n_rows, avg(probability) AS mean_probability,
       count(*) FILTER (probability > 0.5) AS n_flagged, count(logged) AS n_compared,
       count(*) FILTER ((logged > 0.5) <> (probability > 0.5)) AS n_flipped
FROM scored GROUP BY ALL"""

STAGED_MODEL_LOSS = f"""
WITH RECURSIVE {_scoring_ctes(_LABELLED_ROWS)},
staged AS (
    SELECT model_id, tree_no, churned,
           1 / (1 + exp(-sum(value) OVER (PARTITION BY row_id, model_id ORDER BY tree_no))) AS p
    FROM leaves JOIN records USING (row_id))
SELECT *, row_number() OVER (PARTITION BY model_id ORDER BY round(log_loss, 9), tree_no) = 1 AS is_best
FROM (SELECT model_id, tree_no, avg(-ln(if(churned = 1, p, 1 - p))) AS log_loss,
             avg(((p > 0.5)::INT = churned)::INT) AS accuracy
      FROM staged GROUP BY ALL)"""

LIVE_PERFORMANCE = f"""
WITH {LOG_CTE},
labels AS (
    SELECT customer_id, arg_max({LABEL}, row_id) AS churned FROM subscribers_drifted
    WHERE churn IN ('Yes', 'No') GROUP BY ALL),
served AS (
    SELECT model_id, {day('served_at')} AS served_date, probability, churned
    FROM log LEFT JOIN labels USING (customer_id) WHERE model_id IS NOT NULL AND {HAS_SCORE}),
labelled AS (SELECT * FROM served WHERE churned IS NOT NULL)
SELECT model_id, served_date, n_all AS n_rows, coalesce(m.n_rows, 0) AS n_labelled, auc, coalesce(f1, 0) AS f1
FROM (SELECT model_id, served_date, count(*) AS n_all FROM served GROUP BY ALL)
LEFT JOIN {metrics('labelled', 'model_id, served_date')} m USING (model_id, served_date)"""

_LATEST_PREDICTIONS_CTE = f"""{LOG_CTE}, latest AS (
    SELECT *, count(*) OVER (PARTITION BY customer_id) AS n_predictions
    FROM log WHERE customer_id IS NOT NULL AND {HAS_SCORE}
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY served_at DESC, prediction_id DESC) = 1)"""

LATEST_RISK_STREAM = f"""
WITH {_LATEST_PREDICTIONS_CTE}
SELECT customer_id, prediction_id, {utc('served_at')} AS served_at, model_id, probability, n_predictions FROM latest"""

TOP_RISK_CUSTOMERS = f"""
WITH {_LATEST_PREDICTIONS_CTE}
SELECT market, row_number() OVER (PARTITION BY market ORDER BY probability DESC, customer_id)::INT AS risk_rank,
       customer_id, probability
FROM latest QUALIFY risk_rank <= 100"""
