"""Explicit schemas for the input tables. Schema inference is not used."""

_CATEGORY_FIELDS = """market string, contract_term string, access_type string, payment_mode string, support_plan string,
    e_billing string, senior int, line_count int, handset string, currency string"""

# A customer export as read from CSV; total_charges remains a string because it is blank for new customers.
EXPORT = f"""row_id bigint, customer_id string, {_CATEGORY_FIELDS},
    tenure int, monthly_charges double, total_charges string, churn string"""

# Delivered CSV files, one row per line; line 1 is the header.
EXPORT_LINES = (
    "file_id bigint, line_no bigint, delivered_at timestamp, line_text string"
)

# Served predictions with named, unscaled features. served_at is the event time and logged_at is the ingestion time.
PREDICTION_LOG = f"""prediction_id bigint, endpoint_id bigint, model_id bigint, served_at timestamp,
    logged_at timestamp, customer_id string, {_CATEGORY_FIELDS},
    tenure int, monthly_charges double, total_charges double, probability double"""

# Raw scoring requests; the body is JSON containing positional, scaled feature vectors.
REQUEST_LOG = (
    "request_id bigint, endpoint_id bigint, received_at timestamp, body string"
)

# 1-based positions of the one-hot features in the request vectors. A column's dropped category is encoded as all zeros.
REQUEST_LAYOUT = (
    "feature_no bigint, column_name string, category string, dropped_category string"
)

TRAINING_RUNS = "run_id bigint, model_name string, experiment string, submitted_at timestamp, auc_threshold double"

RUN_EVENTS = """event_id bigint, run_id bigint, logged_at timestamp, step_name string, kind string,
    entry_name string, entry_value string"""

# Each training run's predictions on its holdout set.
HOLDOUT_SCORES = "run_id bigint, row_id bigint, churned int, probability double"

MODEL_VERSIONS = """model_id bigint, model_name string, version_no int, run_id bigint, registered_at timestamp,
    version_labels struct<env: string, use_case: string, data_version: string>, description string"""

# One model's trees. Node n has children 2n and 2n + 1; a leaf has a null feature and stores its value in split_value.
TREE_NODES = "tree_no int, node_no int, feature string, category string, split_value double, missing_left boolean"

ENDPOINTS = """endpoint_id bigint, endpoint_name string, model_name string, deployed_model_id bigint,
    created_at timestamp, drift_threshold double, sample_rate double, alert_email string"""

TABLE_SCHEMAS = {
    "subscribers": EXPORT,
    "subscribers_drifted": EXPORT,
    "export_lines": EXPORT_LINES,
    "prediction_log": PREDICTION_LOG,
    "request_log": REQUEST_LOG,
    "request_layout": REQUEST_LAYOUT,
    "training_runs": TRAINING_RUNS,
    "run_events": RUN_EVENTS,
    "holdout_scores": HOLDOUT_SCORES,
    "model_versions": MODEL_VERSIONS,
    "model_nodes": f"model_id bigint, {TREE_NODES}",
    "endpoints": ENDPOINTS,
}
