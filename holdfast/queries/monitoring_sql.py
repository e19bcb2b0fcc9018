"""DuckDB SQL implementations of the monitoring queries."""

from holdfast.queries.ingestion_sql import REQUESTS_CTE
from holdfast.queries.shared_sql import (
    NUMERIC_FEATURE_ROWS,
    HAS_SCORE,
    IS_LATE,
    LOG_CTE,
    exceeds_threshold,
    categories,
    clean,
    day,
    js_divergence,
    histogram,
    hour,
    unpivot_numeric,
    value_or_default,
)

_MONITORED_FEATURES = ("tenure", "monthly_charges")
_BIN = "CASE WHEN x IS NOT NULL THEN least(greatest(floor(x / if(feature = 'tenure', 8, 15)), 0), 9)::INT END"
_ALERT = f"{exceeds_threshold('distance', '0.3')} AS alert"
_CHI_SQUARE_LIMITS = (
    "[10.828, 13.816, 16.266, 18.467, 20.515, 22.458, 24.322, 26.124, 27.877]"
)
_HOURLY_WINDOW = "PARTITION BY endpoint_id, feature ORDER BY hour_start"

_BINNED_CTE = f"""{LOG_CTE}, binned AS (
    SELECT *, {_BIN} AS bin_no
    FROM {unpivot_numeric('log', f"endpoint_id, {hour('served_at')} AS hour_start, {IS_LATE} AS late", _MONITORED_FEATURES)})"""


def _hourly_histograms_sql(condition: str = "true") -> str:
    return f"""(
    SELECT endpoint_id, feature, hour_start, count(*) AS n_values, {histogram('bin_no')} AS counts
    FROM binned WHERE bin_no IS NOT NULL AND {condition} GROUP BY ALL)"""


def _hourly_distances_sql(condition: str = "true") -> str:
    return f"""(
    SELECT *, {js_divergence('counts', 'previous')} AS distance
    FROM (SELECT *, lag(hour_start) OVER ({_HOURLY_WINDOW}) AS previous_start, lag(counts) OVER ({_HOURLY_WINDOW}) AS previous
          FROM {_hourly_histograms_sql(condition)}))"""


DRIFT_MONITOR = f"""
WITH {_BINNED_CTE}
SELECT endpoint_id, feature, hour_start, previous_start, n_values, distance,
       {value_or_default('drift_threshold', '0.3')} AS threshold, {exceeds_threshold('distance', 'threshold')} AS alert
FROM {_hourly_distances_sql()} LEFT JOIN endpoints USING (endpoint_id) WHERE previous_start IS NOT NULL"""

DRIFT_MONITOR_STREAM = f"""
WITH {_BINNED_CTE}
SELECT endpoint_id, feature, hour_start, previous_start, n_values, distance
FROM {_hourly_distances_sql('NOT late')} WHERE {exceeds_threshold('distance', '0.3')}"""

ENDPOINT_ALERTS_STREAM = f"""
WITH {_BINNED_CTE}
SELECT endpoint_id, feature, hour_start, previous_start, n_values, distance,
       if(feature = 'tenure', 0.3, {value_or_default('drift_threshold', '0.3')}) AS threshold,
       coalesce(alert_email, 'monitoring@example.invalid') AS recipient
FROM {_hourly_distances_sql()} LEFT JOIN endpoints USING (endpoint_id) WHERE {exceeds_threshold('distance', 'threshold')}"""

DRIFT_SIGNIFICANCE = f"""
WITH {_BINNED_CTE},
cells AS (
    SELECT *, list_sum(previous)::BIGINT AS n_previous, unnest(counts) AS own, unnest(previous) AS earlier
    FROM {_hourly_distances_sql()} WHERE previous_start IS NOT NULL),
tested AS (
    SELECT endpoint_id, feature, hour_start, n_values, n_previous, distance,
           sum((own - share * n_values) ** 2 / (share * n_values)
               + (earlier - share * n_previous) ** 2 / (share * n_previous)) AS chi_square,
           (count(*) - 1)::INT AS degrees_of_freedom
    FROM (SELECT *, (own + earlier) / (n_values + n_previous) AS share FROM cells) WHERE share > 0 GROUP BY ALL)
SELECT *, {exceeds_threshold('chi_square', f'{_CHI_SQUARE_LIMITS}[degrees_of_freedom]')} AS significant FROM tested"""

REQUEST_DRIFT = f"""
WITH {REQUESTS_CTE},
named AS (
    SELECT endpoint_id, {hour('received_at')} AS hour_start, v[1] AS tenure, v[2] AS monthly_charges FROM instances),
binned AS (
    SELECT *, least(greatest(floor(2 * x) + 5, 0), 9) AS bin_no
    FROM {unpivot_numeric('named', 'endpoint_id, hour_start', _MONITORED_FEATURES)} WHERE x IS NOT NULL)
SELECT endpoint_id, feature, hour_start, n_values, distance, {_ALERT}
FROM {_hourly_distances_sql()} WHERE previous_start IS NOT NULL"""

EXPORT_DRIFT = f"""
WITH ranged AS (
    SELECT *, min(x) OVER (PARTITION BY feature) AS low, max(x) OVER (PARTITION BY feature) AS high,
           CASE WHEN high = low THEN 0 ELSE least(floor(10 * (x - low) / (high - low)), 9) END AS bin_no
    FROM (SELECT * FROM {unpivot_numeric(clean('subscribers'), 'false AS is_new')}
          UNION ALL SELECT * FROM {unpivot_numeric(clean('subscribers_drifted'), 'true AS is_new')})),
counted AS (
    SELECT feature, count(x) FILTER (NOT is_new) AS n_old, count(x) FILTER (is_new) AS n_new, low, high,
           {histogram('bin_no', 'x IS NOT NULL AND NOT is_new')} AS earlier,
           {histogram('bin_no', 'x IS NOT NULL AND is_new')} AS later
    FROM {NUMERIC_FEATURE_ROWS} LEFT JOIN ranged USING (feature) GROUP BY ALL)
SELECT feature, n_old, n_new, low, high, {js_divergence('earlier', 'later')} AS distance, {_ALERT} FROM counted"""

HOURLY_HISTOGRAMS = f"""
WITH {_BINNED_CTE}
SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY endpoint_id, hour_start, feature) AS row_share
FROM (SELECT endpoint_id, hour_start, feature, coalesce(bin_no, -1) AS bin_no, count(*) AS n_rows
      FROM binned GROUP BY ALL)"""

DRIFT_VS_HISTORY = f"""
WITH {_BINNED_CTE},
pooled AS (
    SELECT h.*, count(*) AS n_history, {histogram('b.bin_no')} AS history
    FROM {_hourly_histograms_sql()} h JOIN binned b
      ON b.endpoint_id = h.endpoint_id AND b.feature = h.feature AND b.hour_start < h.hour_start
    WHERE b.bin_no IS NOT NULL GROUP BY ALL)
SELECT endpoint_id, feature, hour_start, n_values, n_history, {js_divergence('counts', 'history')} AS distance, {_ALERT}
FROM pooled"""

TRAINING_SERVING_SKEW = f"""
WITH {LOG_CTE},
training AS (SELECT * FROM {unpivot_numeric('subscribers', 'row_id', _MONITORED_FEATURES)} WHERE x IS NOT NULL),
edges AS (
    SELECT feature, [sorted[ceil(k * len(sorted) / 10)::BIGINT] FOR k IN range(1, 10)] AS edges
    FROM (SELECT feature, list(x ORDER BY x) AS sorted FROM training GROUP BY ALL)),
baseline AS (
    SELECT feature, {histogram('bin_no')} AS baseline
    FROM (SELECT feature, len([e FOR e IN edges IF e < x]) AS bin_no FROM training JOIN edges USING (feature))
    GROUP BY ALL),
days AS (
    SELECT endpoint_id, served_date, feature, count(*) AS n_values, {histogram('bin_no')} AS counts
    FROM (SELECT *, len([e FOR e IN edges IF e < x]) AS bin_no
          FROM {unpivot_numeric('log', f"endpoint_id, {day('served_at')} AS served_date", _MONITORED_FEATURES)}
          JOIN edges USING (feature) WHERE x IS NOT NULL) GROUP BY ALL)
SELECT endpoint_id, served_date, feature, n_values, {js_divergence('counts', 'baseline')} AS distance, {_ALERT}
FROM days JOIN baseline USING (feature)"""

CATEGORY_DRIFT = f"""
WITH {LOG_CTE},
served AS (
    SELECT endpoint_id, served_date, column_name, category,
           count(*) / sum(count(*)) OVER (PARTITION BY endpoint_id, served_date, column_name) AS share
    FROM {categories('log', f"endpoint_id, {day('served_at')} AS served_date")}
    GROUP BY endpoint_id, served_date, column_name, category),
training AS (
    SELECT column_name, category, count(*) / (SELECT count(*) FROM subscribers) AS share
    FROM {categories('subscribers', 'row_id')} GROUP BY column_name, category),
gaps AS (
    SELECT endpoint_id, served_date, column_name, category, abs(sum(share)) AS gap
    FROM (SELECT * FROM served UNION ALL
          SELECT endpoint_id, served_date, column_name, category, -share
          FROM (SELECT DISTINCT endpoint_id, served_date FROM served), training)
    WHERE EXISTS (SELECT 1 FROM subscribers) GROUP BY ALL)
SELECT endpoint_id, served_date, column_name, max(gap) AS distance,
       first(category ORDER BY round(gap, 9) DESC, category NULLS LAST) AS top_category, {_ALERT}
FROM gaps GROUP BY endpoint_id, served_date, column_name"""

_SCORE_BIN = "least(floor(10 * probability), 9)"

SCORE_DRIFT = f"""
WITH {LOG_CTE},
days AS (
    SELECT model_id, {day('served_at')} AS served_date, count(*) AS n_rows,
           avg((probability > 0.5)::INT) AS flagged_share, {histogram(_SCORE_BIN)} AS counts
    FROM log WHERE model_id IS NOT NULL AND {HAS_SCORE} GROUP BY ALL),
baselines AS (
    SELECT model_id, count(*) AS n, {histogram(_SCORE_BIN)} AS baseline
    FROM (SELECT DISTINCT * FROM holdout_scores) JOIN model_versions USING (run_id)
    WHERE {HAS_SCORE} GROUP BY ALL)
SELECT model_id, served_date, n_rows, flagged_share, coalesce(n, 0) AS n_baseline,
       {js_divergence('counts', 'baseline')} AS distance, {_ALERT}
FROM days LEFT JOIN baselines USING (model_id)"""

DRIFT_EPISODES = f"""
WITH {_BINNED_CTE},
baseline AS (
    SELECT feature, {histogram(_BIN)} AS baseline FROM {unpivot_numeric('subscribers', 'row_id', _MONITORED_FEATURES)} GROUP BY ALL),
distances AS (SELECT *, {js_divergence('counts', 'baseline')} AS distance FROM {_hourly_histograms_sql()} JOIN baseline USING (feature)),
breaches AS (
    SELECT *, lag(hour_start) OVER ({_HOURLY_WINDOW}) IS DISTINCT FROM hour_start - INTERVAL 1 HOUR AS opens
    FROM distances WHERE {exceeds_threshold('distance', '0.3')})
SELECT endpoint_id, feature, min(hour_start) AS started_at, max(hour_start) + INTERVAL 1 HOUR AS ended_at,
       sum(n_values)::BIGINT AS n_values, max(distance) AS peak_distance
FROM (SELECT *, sum(opens::INT) OVER ({_HOURLY_WINDOW}) AS episode FROM breaches) GROUP BY endpoint_id, feature, episode"""

LATE_TRAFFIC_BACKFILL = f"""
WITH {_BINNED_CTE},
merged AS (
    SELECT endpoint_id, feature, hour_start, coalesce(l.n_values, 0) AS n_late,
           o.distance AS old_distance, n.distance AS new_distance
    FROM {_hourly_distances_sql()} n LEFT JOIN {_hourly_distances_sql('NOT late')} o USING (endpoint_id, feature, hour_start)
    LEFT JOIN {_hourly_histograms_sql('late')} l USING (endpoint_id, feature, hour_start))
SELECT *, CASE WHEN {exceeds_threshold('new_distance', '0.3')} > {exceeds_threshold('old_distance', '0.3')} THEN 'raised'
               WHEN {exceeds_threshold('new_distance', '0.3')} < {exceeds_threshold('old_distance', '0.3')} THEN 'withdrawn'
               ELSE 'none' END AS alert_change
FROM merged QUALIFY n_late > 0 OR lag(n_late) OVER ({_HOURLY_WINDOW}) > 0"""

TRAFFIC_HOURLY = f"""
WITH {LOG_CTE}
SELECT *, date_diff('hour', lag(hour_start) OVER (PARTITION BY endpoint_id ORDER BY hour_start), hour_start) - 1
              AS silent_hours
FROM (SELECT endpoint_id, {hour('served_at')} AS hour_start, count(*) AS n_rows,
             count(DISTINCT customer_id) AS n_customers,
             count(*) - count(*) FILTER ({HAS_SCORE}) AS n_failed,
             count(*) FILTER (probability > 0.5 AND {HAS_SCORE}) AS n_flagged,
             avg(probability) FILTER ({HAS_SCORE}) AS mean_probability
      FROM log GROUP BY ALL)"""
