"""Queries for training, tuning and retraining the churn model."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from holdfast.boosting.model import read_nodes
from holdfast.boosting.training import ProgressCallback
from holdfast.columns import ROW_ID
from holdfast.errors import RunStopped
from holdfast.operators.cleaning import clean_features, labelled_rows
from holdfast.plans import experiments, publishing
from holdfast.plans.alert_retraining import retrain_on_alert
from holdfast.plans.daily_retraining import run_daily_job
from holdfast.plans.segment_models import train_per_segment
from holdfast.plans.training import (
    TrainingAttempt,
    read_test_predictions,
    run_training_job,
)
from holdfast.queries.inputs import (
    read_both_exports,
    job_settings,
    load_latest_saved_model,
    read_recent_labelled_rows,
)
from holdfast.settings import Settings
from holdfast.sources.tables import create_empty_df, create_local_df, read_table

STRICT_AUC_THRESHOLD = 0.85
N_FOLDS = 3
SEARCH_GRID = {
    "learning_rates": (0.1, 0.3),
    "max_depths": (3, 5),
    "tree_counts": (50, 100),
}

_ATTEMPTS = """attempt_no int, prepare_action string, train_action string, train_rows bigint, test_rows bigint,
    auc double, approved boolean"""


def train_to_approval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job and return one row: split sizes, test metrics, approval status and version, if approved."""
    return run_training_job(spark, job_settings(spark, data_dir))


def train_and_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the stored training set, log the run, save the model and return its test set predictions."""
    attempt = TrainingAttempt(spark, job_settings(spark, data_dir))
    return read_test_predictions(spark, attempt.train(attempt.prepare()))


def resume_training_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exercise restart recovery: interrupt a training attempt, restart it, then rerun with a stricter AUC threshold."""
    settings = job_settings(spark, data_dir)
    attempts = [
        _run_training_attempt(spark, settings, _stop_after_first_tree),
        _run_training_attempt(spark, settings),
        _run_training_attempt(
            spark, replace(settings, auc_threshold=STRICT_AUC_THRESHOLD)
        ),
    ]
    return create_local_df(
        spark,
        [(attempt_no, *attempt) for attempt_no, attempt in enumerate(attempts, 1)],
        _ATTEMPTS,
    )


def fit_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the full training export, publish the trees as a node table and validate it against the model."""
    export_df = read_table(spark, data_dir, "subscribers")
    model, model_dir = publishing.publish_model(
        export_df, job_settings(spark, data_dir)
    )
    publishing.validate_round_trip(labelled_rows(export_df), model, model_dir)
    return read_nodes(spark, model_dir)


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the drifted export with both a newly trained model and its saved and reloaded copy."""
    training_df, drifted_df = read_both_exports(spark, data_dir)
    model, model_dir = publishing.publish_model(
        training_df, job_settings(spark, data_dir)
    )
    return publishing.score_round_trip(
        clean_features(drifted_df, ROW_ID), model, model_dir
    )


def boosting_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training and test loss after each tree, to show where the model starts to overfit."""
    return experiments.compute_loss_curve(
        read_table(spark, data_dir, "subscribers"), job_settings(spark, data_dir)
    )


def hyperparameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search learning rate, depth and tree count on a validation set; score only the best on the test set."""
    export_df = read_table(spark, data_dir, "subscribers")
    settings = job_settings(spark, data_dir)
    return experiments.run_grid_search(export_df, settings, **SEARCH_GRID)


def cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled row's out-of-fold probability, for a more stable AUC than a single test set gives."""
    export_df = read_table(spark, data_dir, "subscribers")
    settings = job_settings(spark, data_dir)
    return experiments.cross_validate(export_df, settings, N_FOLDS)


def market_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and evaluate a separate model for each market, and apply the quality gate to each."""
    export_df = read_table(spark, data_dir, "subscribers")
    settings = job_settings(spark, data_dir)
    return train_per_segment(export_df, "market", settings).drop("model_path")


def daily_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each delivery date, retrain on all files to date and register the model if it passes the quality gate."""
    return run_daily_job(spark, job_settings(spark, data_dir))


def retrain_after_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the original and retrained models on the same recent customers to measure the gain from retraining."""
    return experiments.compare_with_retrained(
        *read_both_exports(spark, data_dir), job_settings(spark, data_dir)
    )


def refresh_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the latest saved model's leaves on the drifted export and return each leaf's row count and new value."""
    model_id, model = load_latest_saved_model(spark, data_dir)
    if model is None:
        return create_empty_df(spark, publishing.REFRESHED_LEAVES_SCHEMA)
    labelled_df = read_recent_labelled_rows(spark, data_dir)
    settings = job_settings(spark, data_dir)
    return publishing.publish_refreshed_model(labelled_df, model_id, model, settings)


def drift_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect multivariate drift with adversarial validation.

    Returns each holdout row's predicted probability of belonging to the drifted export.
    """
    return experiments.run_adversarial_validation(
        *read_both_exports(spark, data_dir), job_settings(spark, data_dir)
    )


def drift_triggered_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor, retrain, validate, deploy and rescore; return the new model and its impact for each alerted endpoint."""
    return retrain_on_alert(spark, job_settings(spark, data_dir))


def _run_training_attempt(
    spark: SparkSession, settings: Settings, progress: ProgressCallback | None = None
) -> tuple:
    attempt = TrainingAttempt(spark, settings)
    splits = attempt.prepare()
    try:
        evaluation = attempt.evaluate(splits, attempt.train(splits, progress))
        result = (evaluation.auc, evaluation.approved)
    except RunStopped:
        result = (None, None)
    return (
        attempt.actions["prepare"],
        attempt.actions["train"],
        splits.train_rows,
        splits.test_rows,
        *result,
    )


def _stop_after_first_tree(n_finished: int) -> None:
    if n_finished:
        raise RunStopped("The restart drill stopped this attempt")
