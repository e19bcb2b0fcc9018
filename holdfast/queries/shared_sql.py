"""Shared DuckDB SQL fragments for the reference queries.

The reference queries favour simplicity over scalability and reuse none of the library's expressions, so that
the tests compare two independent implementations. Timestamps are returned as timezone-naive UTC.
"""

NUMERIC = ("tenure", "monthly_charges", "total_charges")
CATEGORIES = (
    "market",
    "contract_term",
    "access_type",
    "payment_mode",
    "support_plan",
    "e_billing",
    "senior",
    "line_count",
    "handset",
    "currency",
)

LABEL = "CASE churn WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END"
LOG_CTE = "log AS (SELECT DISTINCT * FROM prediction_log)"
IS_LATE = "epoch_us(logged_at) - epoch_us(served_at) > 3600e6"
# DuckDB may evaluate a range predicate from Parquet statistics, which ignore NaN.
HAS_SCORE = "(probability BETWEEN 0 AND 1 AND NOT isnan(probability))"
USABLE_SCORES_CTE = f"""usable AS (
    SELECT DISTINCT * FROM holdout_scores WHERE churned IN (0, 1) AND {HAS_SCORE})"""


def finite_or_null(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}::DOUBLE) THEN {expr}::DOUBLE END"


def decimal(expr: str) -> str:
    whitespace = r"[ \t\n\v\f\r]*"
    parsed = f"try_cast(regexp_replace({expr}, '{whitespace}', '', 'g') AS DOUBLE)"
    pattern = rf"{whitespace}[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?{whitespace}"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN {finite_or_null(parsed)} END"


def utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def hour(timestamp: str) -> str:
    return f"date_trunc('hour', {utc(timestamp)})"


def day(timestamp: str) -> str:
    return f"{utc(timestamp)}::DATE"


def exceeds_threshold(expr: str, threshold: str) -> str:
    return f"coalesce(round({expr}, 9) > {threshold}, false)"


def value_or_default(column: str, default: str) -> str:
    return f"CASE WHEN {column} IS NULL OR isnan({column}) THEN {default}::DOUBLE ELSE {column} END"


def clean(source: str) -> str:
    """Build a subquery that cleans an export's numeric columns and adds the ``churned`` label."""
    return f"""(SELECT * REPLACE (tenure::DOUBLE AS tenure, {finite_or_null('monthly_charges')} AS monthly_charges,
        coalesce({decimal('total_charges')}, 0) AS total_charges), {LABEL} AS churned FROM {source})"""


def unpivot_numeric(
    source: str, id_columns: str, features: tuple[str, ...] = NUMERIC
) -> str:
    """Build a subquery that unpivots the numeric columns into (feature, x) rows."""
    selects = (
        f"SELECT {id_columns}, '{feature}' AS feature, {finite_or_null(feature)} AS x FROM {source}"
        for feature in features
    )
    return f"({' UNION ALL '.join(selects)})"


def categories(source: str, id_columns: str) -> str:
    """Build a subquery that unpivots the categorical columns into (column_no, column_name, category, number) rows."""
    selects = (
        f"""SELECT {id_columns}, {position} AS column_no, '{column}' AS column_name, {column}::VARCHAR AS category,
            {column if column in ('senior', 'line_count') else 0} AS number FROM {source}"""
        for position, column in enumerate(CATEGORIES)
    )
    return f"({' UNION ALL '.join(selects)})"


NUMERIC_FEATURE_ROWS = f"(SELECT unnest({list(NUMERIC)}) AS feature)"

SCALER_CTE = f"""scaler AS (
    SELECT feature, count(x) AS n_values, avg(x) AS mean_value, stddev_pop(x) AS deviation,
           coalesce(nullif(stddev_pop(x), 0), 1) AS divisor
    FROM {NUMERIC_FEATURE_ROWS} LEFT JOIN {unpivot_numeric(clean('subscribers'), 'row_id')} USING (feature) GROUP BY feature)"""


def standardised(feature: str) -> str:
    mean, divisor = (
        f"(SELECT {name} FROM scaler WHERE feature = '{feature}')"
        for name in ("mean_value", "divisor")
    )
    return f"(({feature} - {mean}) / {divisor})"


def metrics(source: str, group_keys: str) -> str:
    """Build a subquery that computes the confusion matrix, F1 and AUC (Mann-Whitney rank sum) for each group."""
    return f"""(
    SELECT *, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
           (rank_sum - n1 * (n1 + 1) / 2) / nullif(n1 * n0, 0) AS auc
    FROM (SELECT {group_keys}, count(*) AS n_rows, count(*) FILTER (churned = 1) AS n1, count(*) FILTER (churned = 0) AS n0,
                 sum(mid_rank * churned) AS rank_sum,
                 count(*) FILTER (churned = 1 AND probability > 0.5) AS tp,
                 count(*) FILTER (churned = 0 AND probability > 0.5) AS fp,
                 count(*) FILTER (churned = 1 AND probability <= 0.5) AS fn,
                 count(*) FILTER (churned = 0 AND probability <= 0.5) AS tn
          FROM (SELECT *, rank() OVER (PARTITION BY {group_keys} ORDER BY probability)
                          + (count(*) OVER (PARTITION BY {group_keys}, probability) - 1) / 2 AS mid_rank FROM {source})
          GROUP BY {group_keys}))"""


RUN_METRICS_CTE = f"{USABLE_SCORES_CTE}, run_metrics AS {metrics('usable', 'run_id')}"

GATE_CTE = f"""{RUN_METRICS_CTE}, gate AS (
    SELECT r.*, coalesce(n_rows, 0) AS n_rows, auc, coalesce(f1, 0) AS f1,
           {value_or_default('auc_threshold', '0.70')} AS threshold, {exceeds_threshold('auc', 'threshold')} AS approved
    FROM training_runs r LEFT JOIN run_metrics USING (run_id))"""


def histogram(bin_expr: str, condition: str = "true") -> str:
    return (
        "["
        + ", ".join(
            f"count(*) FILTER ({bin_expr} = {bin_index} AND {condition})"
            for bin_index in range(10)
        )
        + "]"
    )


def js_divergence(p_counts: str, q_counts: str) -> str:
    """Build the Jensen-Shannon divergence of two histograms: the entropy of the mixture minus the mean entropy."""

    def entropy(prob: str) -> str:
        return f"list_sum([CASE WHEN {prob} > 0 THEN -({prob}) * log2({prob}) ELSE 0 END FOR i IN range(1, 11)])"

    p, q = (f"{counts}[i] / list_sum({counts})" for counts in (p_counts, q_counts))
    divergence = f"{entropy(f'({p} + {q}) / 2')} - ({entropy(p)} + {entropy(q)}) / 2"
    return f"CASE WHEN list_sum({p_counts}) > 0 AND list_sum({q_counts}) > 0 THEN greatest({divergence}, 0) END"
