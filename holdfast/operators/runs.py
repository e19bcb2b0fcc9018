"""Query the run tracker's event log. Events can arrive out of order; they sort by ``logged_at``, then ``event_id``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.numbers import parse_decimal, or_default, round_for_comparison
from holdfast.functions.times import seconds_between, format_utc_timestamp
from holdfast.operators.metrics import (
    AUC_THRESHOLD,
    confusion_table,
    evaluate_scores,
    filter_valid_scores,
    with_approval,
)

RUN_NAME_PREFIX = "churn-run-"
STEPS = ("prepare", "train", "evaluate")
STATES = ("started", "ended", "failed", "cached")
ENTRY_KEYS = ["run_id", "entry_kind", "entry_name"]

# Maps each metric name that a training run logs to its column in the confusion table.
LOGGED_METRICS = {
    "accuracy": "accuracy",
    "precision": "precision_score",
    "recall": "recall",
    "f1_score": "f1",
}


def gate_runs(
    runs: DataFrame, holdout_scores: DataFrame, default_threshold: float = AUC_THRESHOLD
) -> DataFrame:
    """Add ``n_rows``, ``auc``, ``f1``, ``threshold`` and the ``approved`` flag to every run."""
    metrics = evaluate_scores(filter_valid_scores(holdout_scores), ["run_id"]).select(
        "run_id", "n_rows", "auc", "f1"
    )
    runs_with_metrics = runs.join(metrics, "run_id", "left").fillna(0, ["n_rows", "f1"])
    return with_approval(
        runs_with_metrics, or_default("auc_threshold", default_threshold)
    )


def state_changes(events: DataFrame) -> DataFrame:
    """Return the events that change a step's state, without their messages. Does not deduplicate."""
    return events.filter(F.col("kind").isin(*STATES)).select(
        "event_id", "run_id", "logged_at", "step_name", "kind"
    )


def step_states(changes: DataFrame) -> DataFrame:
    """Compute state, attempts and duration per run and step from deduplicated state changes. Supports streaming."""
    is_start = F.col("kind") == "started"
    steps = changes.groupBy("run_id", "step_name").agg(
        _latest_value("kind").alias("step_state"),
        F.max("logged_at").alias("changed_at"),
        F.count_if(is_start).alias("n_attempts"),
        F.max(F.when(is_start, F.col("logged_at"))).alias("started_at"),
    )
    duration = F.when(
        F.col("step_state").isin("ended", "failed"),
        seconds_between("started_at", "changed_at"),
    )
    return steps.withColumn("duration_seconds", duration).drop("started_at")


def summarize_run_states(runs: DataFrame, events: DataFrame) -> DataFrame:
    """Return each run's name, name collision flag, status, step to resume from, and failure count."""
    states = [
        _latest_value("kind", F.col("step_name") == step).alias(step) for step in STEPS
    ]
    n_failures = F.count_if(F.col("kind") == "failed").alias("n_failures")
    progress = (
        state_changes(events).distinct().groupBy("run_id").agg(*states, n_failures)
    )

    run_names = runs.select(
        "run_id",
        F.concat(F.lit(RUN_NAME_PREFIX), format_utc_timestamp("submitted_at")).alias(
            "run_name"
        ),
    )
    # Many runs can share a name, so avoid a skewed join key by finding the uniquely named runs and joining on run_id.
    uniquely_named_runs = (
        run_names.groupBy("run_name")
        .agg(F.min("run_id").alias("run_id"), (F.count("*") == 1).alias("owns_name"))
        .filter("owns_name")
        .drop("run_name")
    )

    first_unfinished = F.coalesce(*map(_step_if_unfinished, STEPS))
    status = (
        F.when(first_unfinished.isNull(), "succeeded")
        .when(first_unfinished["state"] == "failed", "failed")
        .when(first_unfinished["state"] == "started", "open")
        .otherwise("waiting")
    )
    return (
        run_names.join(uniquely_named_runs, "run_id", "left")
        .join(progress, "run_id", "left")
        .select(
            "run_id",
            "run_name",
            F.isnull("owns_name").alias("name_clash"),
            status.alias("status"),
            first_unfinished["step"].alias("resume_step"),
            F.zeroifnull("n_failures").alias("n_failures"),
        )
    )


def build_experiment_entries(events: DataFrame, holdout_scores: DataFrame) -> DataFrame:
    """Return each run's latest parameters and holdout metrics, one row per entry."""
    params = (
        events.filter((F.col("kind") == "param") & F.isnotnull("entry_name"))
        .groupBy("run_id", F.col("kind").alias("entry_kind"), "entry_name")
        .agg(_latest_value("entry_value").alias("text_value"))
        .withColumn("number_value", parse_decimal("text_value"))
    )
    metric_cols = [F.col(metric).alias(name) for name, metric in LOGGED_METRICS.items()]
    metrics = (
        confusion_table(filter_valid_scores(holdout_scores), ["run_id"])
        .unpivot("run_id", metric_cols, "entry_name", "number_value")
        .withColumn("entry_kind", F.lit("metric"))
    )
    return params.unionByName(metrics, allowMissingColumns=True)


def build_leaderboard(
    runs: DataFrame,
    holdout_scores: DataFrame,
    events: DataFrame,
    params: Sequence[str],
    top: int,
) -> DataFrame:
    """Return the ``top`` runs by AUC per model and experiment, with the latest logged value of each parameter.

    Spark applies the limit within each task before the shuffle, so no task sorts an entire experiment.
    """
    rank_window = Window.partitionBy("model_name", "experiment").orderBy(
        round_for_comparison("auc").desc(), "run_id"
    )
    top_runs = (
        gate_runs(runs, holdout_scores)
        .filter(F.isnotnull("auc"))
        .select(
            "model_name",
            "experiment",
            F.row_number().over(rank_window).alias("run_rank"),
            "run_id",
            "auc",
        )
        .filter(F.col("run_rank") <= top)
    )
    param_aggs = [
        _latest_value("entry_value", F.col("entry_name") == name).alias(name)
        for name in params
    ]
    latest_params = (
        events.filter(F.col("kind") == "param").groupBy("run_id").agg(*param_aggs)
    )
    return top_runs.join(latest_params, "run_id", "left").select(
        *top_runs.columns, *params
    )


def _latest_value(column: str, condition: Column | None = None) -> Column:
    """Aggregate to the column's value in the latest event, even if null, optionally filtered by ``condition``."""
    event = F.struct("logged_at", "event_id", column)
    return F.max(event if condition is None else F.when(condition, event))[column]


def _step_if_unfinished(step: str) -> Column:
    state = F.col(step)
    is_unfinished = state.isNull() | state.isin("started", "failed")
    return F.when(
        is_unfinished, F.struct(F.lit(step).alias("step"), state.alias("state"))
    )
