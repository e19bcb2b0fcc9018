"""Queries for training runs, model versions and endpoints."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators import registry, runs, traffic
from holdfast.plans.registration import Registry
from holdfast.queries.inputs import job_settings, new_stream_runner, new_workspace
from holdfast.sources.files import checkpoint_rows
from holdfast.sources.tables import read_table, read_tables, stream_table
from holdfast.streaming.runs import track_steps

TOP_RUNS = 5


def register_approved_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register runs that pass the holdout AUC gate as new model versions and return the updated registry."""
    model_registry = Registry(spark, job_settings(spark, data_dir))
    model_registry.register_approved_runs(
        *read_tables(spark, data_dir, "training_runs", "holdout_scores")
    )
    return model_registry.versions().select(
        "model_name", "version_no", "run_id", F.isnotnull("auc").alias("is_new"), "auc"
    )


def deploy_to_empty_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deploy the latest registered version of each empty endpoint's model and return the action for every endpoint."""
    actions_df = Registry(
        spark, job_settings(spark, data_dir)
    ).deploy_to_empty_endpoints()
    return actions_df.select(
        "endpoint_id", "action", "model_id", "version_no", "found_by_name"
    )


def champion_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point each model's champion alias at its latest version that still passes the AUC gate."""
    model_registry = Registry(spark, job_settings(spark, data_dir))
    champions_df = checkpoint_rows(
        registry.select_champions(
            model_registry.versions(), read_table(spark, data_dir, "holdout_scores")
        )
    )
    model_registry.point_champions(
        champions_df.withColumnsRenamed(
            {"champion_model_id": "model_id", "champion_version": "version_no"}
        )
    )
    return champions_df


def stale_model_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the traffic each endpoint served with a model that already had a newer registered version."""
    return traffic.summarize_stale_traffic(
        *read_tables(spark, data_dir, "prediction_log", "model_versions")
    )


def log_run_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each run's latest parameters and test metrics into a single long-format experiment log."""
    entries_df = runs.build_experiment_entries(
        *read_tables(spark, data_dir, "run_events", "holdout_scores")
    )
    return new_workspace(spark).experiment_log.upsert(entries_df)


def run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's name, status (succeeded, failed, open or waiting) and the step a restart would resume from."""
    return runs.summarize_run_states(
        *read_tables(spark, data_dir, "training_runs", "run_events")
    )


def step_status_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the state, attempt count and duration of each training step from the run event stream."""
    return track_steps(
        stream_table(spark, data_dir, "run_events"), new_stream_runner(spark)
    )


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five runs by AUC for each model and experiment, with their hyperparameters."""
    input_dfs = read_tables(
        spark, data_dir, "training_runs", "holdout_scores", "run_events"
    )
    return runs.build_leaderboard(
        *input_dfs, params=("learning_rate", "max_depth", "n_estimators"), top=TOP_RUNS
    )
