"""DuckDB SQL equivalents of the evaluation queries."""

from holdfast.queries.shared_sql import (
    GATE_CTE,
    RUN_METRICS_CTE,
    USABLE_SCORES_CTE,
    exceeds_threshold,
    metrics,
)

CLASSIFICATION_METRICS = f"""
WITH {RUN_METRICS_CTE}
SELECT run_id, tp, fp, fn, tn, (tp + tn) / n_rows AS accuracy, coalesce(tp / nullif(tp + fp, 0), 0) AS precision_score,
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall, f1
FROM run_metrics"""

AUC_EXACT = f"WITH {RUN_METRICS_CTE} SELECT run_id, n1 AS n_churned, n0 AS n_retained, auc FROM run_metrics"

APPROVAL_GATE = (
    f"WITH {GATE_CTE} SELECT run_id, n_rows, auc, f1, threshold, approved FROM gate"
)

_ROC_POINTS_CTE = f"""{RUN_METRICS_CTE}, points AS (
    SELECT DISTINCT run_id, probability AS cutoff, n1, n0, f1 AS default_f1,
           sum(churned) OVER from_top::BIGINT AS tp, sum(1 - churned) OVER from_top::BIGINT AS fp
    FROM usable JOIN run_metrics USING (run_id) WINDOW from_top AS (PARTITION BY run_id ORDER BY probability DESC))"""

ROC_CURVE = f"""
WITH {_ROC_POINTS_CTE}
SELECT run_id, cutoff, tp, fp, tp / nullif(n1, 0) AS tpr, fp / nullif(n0, 0) AS fpr, tp / (tp + fp) AS precision_score
FROM points"""

BEST_F1_CUTOFF = f"""
WITH {_ROC_POINTS_CTE}
SELECT run_id, cutoff, 2 * tp / (tp + fp + n1) AS best_f1, tp + fp AS n_flagged, default_f1
FROM points WHERE n1 > 0 QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY best_f1 DESC, cutoff DESC) = 1"""

CALIBRATION_BINS = f"""
WITH {USABLE_SCORES_CTE}
SELECT run_id, least(floor(10 * probability), 9)::INT AS bin_no, count(*) AS n_rows,
       avg(probability) AS mean_probability, avg(churned) AS churn_rate,
       avg((probability - churned) ** 2) AS squared_error
FROM usable GROUP BY ALL"""

GAINS_DECILES = f"""
WITH {RUN_METRICS_CTE},
ranked AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY probability DESC, row_id) AS r FROM usable),
deciles AS (
    SELECT run_id, n1, n1 / n_rows AS rate, (10 * (r - 1) // n_rows + 1)::INT AS decile, count(*) AS n,
           sum(churned)::BIGINT AS n_churned
    FROM ranked JOIN run_metrics USING (run_id) GROUP BY ALL)
SELECT run_id, decile, n AS n_rows, n_churned,
       sum(n_churned) OVER (PARTITION BY run_id ORDER BY decile) / nullif(n1, 0) AS captured,
       n_churned / n / nullif(rate, 0) AS lift
FROM deciles"""

METRICS_BY_SEGMENT = f"""
WITH {USABLE_SCORES_CTE},
segments AS (
    SELECT usable.*, unnest(['market', 'contract_term']) AS column_name, unnest([market, contract_term]) AS category
    FROM usable JOIN subscribers USING (row_id))
SELECT run_id, column_name, category, n_rows, auc, f1 FROM {metrics('segments', 'run_id, column_name, category')}"""

AUC_INTERVAL = f"""
WITH {USABLE_SCORES_CTE},
placements AS (
    SELECT a.run_id, a.row_id, a.churned,
           avg((1 + sign(a.probability - b.probability) * (a.churned - b.churned)) / 2) AS placement
    FROM usable a JOIN usable b ON a.run_id = b.run_id AND a.churned <> b.churned GROUP BY ALL),
spread AS (
    SELECT run_id, sum(churned) AS n1, sum(1 - churned) AS n0, avg(placement) FILTER (churned = 1) AS auc,
           var_samp(placement) FILTER (churned = 1) AS v1, var_samp(placement) FILTER (churned = 0) AS v0
    FROM placements GROUP BY run_id)
SELECT run_id, auc, sqrt(v1 / n1 + v0 / n0) AS std_error, greatest(auc - 1.96 * std_error, 0) AS auc_low,
       least(auc + 1.96 * std_error, 1) AS auc_high, {exceeds_threshold('auc_low', '0.70')} AS clear_pass
FROM spread WHERE n1 >= 2 AND n0 >= 2"""

CHALLENGER_COMPARISON = f"""
WITH {USABLE_SCORES_CTE},
incumbents AS (
    SELECT model_name, run_id AS incumbent_run_id FROM model_versions
    QUALIFY version_no = max(version_no) OVER (PARTITION BY model_name)),
shared AS (
    SELECT r.run_id, incumbent_run_id, ours, theirs,
           (ours.churned = 1) = (ours.probability > 0.5) AS we_are_right,
           (theirs.churned = 1) = (theirs.probability > 0.5) AS they_are_right
    FROM training_runs r JOIN incumbents USING (model_name)
    JOIN usable ours ON ours.run_id = r.run_id AND r.run_id <> incumbent_run_id
    JOIN usable theirs ON theirs.run_id = incumbent_run_id AND theirs.row_id = ours.row_id)
SELECT run_id, incumbent_run_id, n_shared, c.auc AS challenger_auc, i.auc AS incumbent_auc, n_gained, n_lost
FROM (SELECT run_id, incumbent_run_id, count(*) AS n_shared,
             count(*) FILTER (we_are_right > they_are_right) AS n_gained,
             count(*) FILTER (we_are_right < they_are_right) AS n_lost FROM shared GROUP BY ALL)
JOIN {metrics('(SELECT run_id, ours.churned, ours.probability FROM shared)', 'run_id')} c USING (run_id)
JOIN {metrics('(SELECT run_id, theirs.churned, theirs.probability FROM shared)', 'run_id')} i USING (run_id)"""
