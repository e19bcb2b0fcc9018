"""DuckDB SQL implementations of the run and registry queries."""

from holdfast.queries.shared_sql import (
    GATE_CTE,
    LOG_CTE,
    RUN_METRICS_CTE,
    exceeds_threshold,
    decimal,
    utc,
)

REGISTER_APPROVED_RUNS = f"""
WITH {GATE_CTE}
SELECT model_name, version_no, run_id, false AS is_new, NULL::DOUBLE AS auc FROM model_versions
UNION ALL
SELECT model_name,
       (coalesce((SELECT max(version_no) FROM model_versions v WHERE v.model_name = gate.model_name), 0)
        + row_number() OVER (PARTITION BY model_name ORDER BY submitted_at, run_id))::INT,
       run_id, true, auc
FROM gate WHERE approved AND NOT EXISTS (SELECT 1 FROM model_versions v WHERE v.run_id = gate.run_id)"""

DEPLOY_TO_EMPTY_ENDPOINTS = """
WITH chosen AS (
    SELECT *, coalesce(deployed_model_id,
        (SELECT arg_max(model_id, version_no) FROM model_versions v WHERE v.model_name = e.model_name)) AS model_id
    FROM endpoints e)
SELECT endpoint_id,
       CASE WHEN deployed_model_id IS NOT NULL THEN 'kept' WHEN model_id IS NULL THEN 'no_model' ELSE 'deployed' END
           AS action,
       model_id, version_no, row_number() OVER (PARTITION BY endpoint_name ORDER BY endpoint_id) = 1 AS found_by_name
FROM chosen LEFT JOIN model_versions USING (model_id)"""

CHAMPION_ALIAS = f"""
WITH {RUN_METRICS_CTE},
passing AS (
    SELECT * FROM model_versions JOIN run_metrics USING (run_id) WHERE {exceeds_threshold('auc', '0.70')}
    QUALIFY version_no = max(version_no) OVER (PARTITION BY model_name))
SELECT model_name, latest_version, version_no AS champion_version, model_id AS champion_model_id, auc,
       version_labels.data_version
FROM (SELECT model_name, max(version_no) AS latest_version FROM model_versions GROUP BY ALL)
LEFT JOIN passing USING (model_name)"""

STALE_MODEL_TRAFFIC = f"""
WITH {LOG_CTE},
lags AS (
    SELECT endpoint_id, model_id, served_at, CASE WHEN own.model_name IS NOT NULL THEN
        (SELECT count(*) FROM model_versions v
         WHERE v.model_name = own.model_name AND v.version_no > own.version_no
           AND v.registered_at <= served_at) END AS n
    FROM log LEFT JOIN model_versions own USING (model_id))
SELECT endpoint_id, model_id, count(*) AS n_rows, sum((n > 0)::INT)::BIGINT AS n_stale, max(n)::INT AS max_lag,
       min({utc('served_at')}) FILTER (n > 0) AS first_stale_at
FROM lags GROUP BY ALL"""

_PARAMS_CTE = """params AS (
    SELECT run_id, entry_name, entry_value FROM run_events WHERE kind = 'param' AND entry_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, entry_name ORDER BY logged_at DESC, event_id DESC) = 1)"""

LOG_RUN_RESULTS = f"""
WITH {RUN_METRICS_CTE}, {_PARAMS_CTE}
SELECT run_id, 'param' AS entry_kind, entry_name, entry_value AS text_value, {decimal('entry_value')} AS number_value
FROM params
UNION ALL
SELECT run_id, 'metric', unnest(['accuracy', 'precision', 'recall', 'f1_score']), NULL,
       unnest([(tp + tn) / n_rows, coalesce(tp / nullif(tp + fp, 0), 0), coalesce(tp / nullif(tp + fn, 0), 0), f1])
FROM run_metrics"""

_STEPS_CTE = """steps AS (
    SELECT *, count(*) FILTER (kind = 'started') OVER step AS n_attempts,
           count(*) FILTER (kind = 'failed') OVER (PARTITION BY run_id) AS n_failures,
           max(logged_at) FILTER (kind = 'started') OVER step AS started_at
    FROM (SELECT DISTINCT * FROM run_events) WHERE kind IN ('started', 'ended', 'failed', 'cached')
    WINDOW step AS (PARTITION BY run_id, step_name)
    QUALIFY row_number() OVER (PARTITION BY run_id, step_name ORDER BY logged_at DESC, event_id DESC) = 1)"""

RUN_STATUS = f"""
WITH {_STEPS_CTE},
unfinished AS (
    SELECT run_id, step_name, kind
    FROM (SELECT run_id, unnest(['prepare', 'train', 'evaluate']) AS step_name, unnest([1, 2, 3]) AS step_no
          FROM training_runs) LEFT JOIN steps USING (run_id, step_name)
    WHERE kind IS NULL OR kind IN ('started', 'failed')
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY step_no) = 1),
named AS (SELECT run_id, strftime({utc('submitted_at')}, 'churn-run-%Y%m%d-%H%M%S') AS run_name FROM training_runs)
SELECT run_id, run_name, count(*) OVER (PARTITION BY run_name) > 1 AS name_clash,
       CASE WHEN step_name IS NULL THEN 'succeeded' WHEN kind IS NULL THEN 'waiting'
            WHEN kind = 'started' THEN 'open' ELSE 'failed' END AS status,
       step_name AS resume_step,
       coalesce((SELECT max(n_failures) FROM steps WHERE steps.run_id = named.run_id), 0) AS n_failures
FROM named LEFT JOIN unfinished USING (run_id)"""

STEP_STATUS_STREAM = f"""
WITH {_STEPS_CTE}
SELECT run_id, step_name, kind AS step_state, {utc('logged_at')} AS changed_at, n_attempts,
       CASE WHEN kind IN ('ended', 'failed') THEN (epoch_us(logged_at) - epoch_us(started_at)) // 1000000 END
           AS duration_seconds
FROM steps"""


def _param(name: str) -> str:
    return f"(SELECT entry_value FROM params WHERE params.run_id = gate.run_id AND entry_name = '{name}') AS {name}"


RUN_LEADERBOARD = f"""
WITH {GATE_CTE}, {_PARAMS_CTE}
SELECT model_name, experiment,
       row_number() OVER (PARTITION BY model_name, experiment ORDER BY round(auc, 9) DESC, run_id)::INT AS run_rank,
       run_id, auc, {_param('learning_rate')}, {_param('max_depth')}, {_param('n_estimators')}
FROM gate WHERE auc IS NOT NULL QUALIFY run_rank <= 5"""
