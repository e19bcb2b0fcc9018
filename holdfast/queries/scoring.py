"""Queries for scoring with saved models and monitoring served predictions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.boosting.importance import auc_drops
from holdfast.boosting.reasons import explain
from holdfast.boosting.scoring import score_with_all_models, staged_losses
from holdfast.columns import CUSTOMER_ROLES, ROW_ID
from holdfast.functions.numbers import round_for_comparison
from holdfast.operators import batching, comparison, requests, traffic
from holdfast.operators.cleaning import clean_features
from holdfast.operators.preprocessing import Preprocessor
from holdfast.plans.evaluation import build_model_report
from holdfast.plans.scoring import run_scoring_job
from holdfast.plans.serving import run_serving_job
from holdfast.queries.inputs import (
    read_both_exports,
    job_settings,
    new_stream_runner,
    load_latest_saved_model,
    read_recent_labelled_rows,
    load_saved_models,
)
from holdfast.sources.tables import (
    create_empty_df,
    read_table,
    read_tables,
    stream_table,
)
from holdfast.streaming.customers import SCORES_SCHEMA, score_records
from holdfast.streaming.traffic import track_latest_risk

TOP_CUSTOMERS = 100

_REASONS = "row_id bigint, margin double, base_margin double, contributions array<double>, top_reason string"


def evaluate_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved model's AUC, F1 and approval status on unseen labelled rows from the drifted export."""
    labelled_df = read_recent_labelled_rows(spark, data_dir)
    models = load_saved_models(spark, data_dir)
    return build_model_report(labelled_df, models, job_settings(spark, data_dir)).drop(
        "threshold"
    )


def score_drifted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scoring job on the drifted export in batches of 100, using the main endpoint's model."""
    return run_scoring_job(spark, job_settings(spark, data_dir))


def scoring_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the drifted export into scoring batches of 100 rows and return each batch's row range."""
    row_ids_df = read_table(spark, data_dir, "subscribers_drifted").select(ROW_ID)
    return batching.batch_ranges(batching.with_batch_no(row_ids_df))


def scoring_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the drifted export as JSON requests of 100 rows each, for a model served outside Spark."""
    training_df, drifted_df = read_both_exports(spark, data_dir)
    return requests.build_requests(
        clean_features(drifted_df, ROW_ID),
        Preprocessor.fit(clean_features(training_df)).vector(),
    )


def score_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the serving job and return a prediction or failure status for each feature vector in the valid requests."""
    return run_serving_job(spark, job_settings(spark, data_dir))


def score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score streaming customer records with the latest saved model, writing each result exactly once."""
    model_id, model = load_latest_saved_model(spark, data_dir)
    if model is None:
        return create_empty_df(spark, SCORES_SCHEMA)
    stream_df = stream_table(spark, data_dir, "subscribers_drifted")
    return score_records(stream_df, new_stream_runner(spark), model_id, model)


def shadow_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay logged traffic through each saved model and count the decisions that would change if it were deployed."""
    log_df = read_table(spark, data_dir, "prediction_log")
    features_df = clean_features(
        log_df, "prediction_id", "endpoint_id", F.col("probability").alias("logged")
    )
    models = load_saved_models(spark, data_dir)
    rescored_df = score_with_all_models(
        features_df, models, "prediction_id", "endpoint_id", "logged", distinct=True
    )
    changes_df = traffic.count_decision_changes(
        rescored_df, ["endpoint_id", "model_id"]
    )
    return changes_df.withColumnRenamed("model_id", "shadow_model_id")


def staged_model_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved model's loss and accuracy on recent customers after each tree, flagging the best iteration."""
    losses_df = staged_losses(
        read_recent_labelled_rows(spark, data_dir), load_saved_models(spark, data_dir)
    )
    loss_window = Window.partitionBy("model_id").orderBy(
        round_for_comparison("log_loss"), "tree_no"
    )
    return losses_df.drop("part").withColumn(
        "is_best", F.row_number().over(loss_window) == 1
    )


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drop in the latest saved model's AUC on recent customers when each feature is permuted."""
    _, model = load_latest_saved_model(spark, data_dir)
    return auc_drops(
        read_recent_labelled_rows(spark, data_dir), model, CUSTOMER_ROLES.features
    )


def churn_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recent customer's feature contributions and top churn reason under the latest saved model."""
    _, model = load_latest_saved_model(spark, data_dir)
    if model is None:
        return create_empty_df(spark, _REASONS)
    training_df, drifted_df = read_both_exports(spark, data_dir)
    return explain(
        clean_features(drifted_df, ROW_ID), model, clean_features(training_df), ROW_ID
    )


def live_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each served model's daily AUC and F1 from its logged predictions and the drifted export's labels."""
    metrics_df = comparison.served_metrics(
        *read_tables(spark, data_dir, "prediction_log", "subscribers_drifted")
    )
    return metrics_df.select(
        "model_id", "served_date", "n_rows", "n_labelled", "auc", "f1"
    )


def latest_risk_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each customer's latest churn risk from the prediction log stream."""
    latest_risk_df = track_latest_risk(
        stream_table(spark, data_dir, "prediction_log"), new_stream_runner(spark)
    )
    return latest_risk_df.select(
        "customer_id",
        "prediction_id",
        "served_at",
        "model_id",
        "probability",
        "n_predictions",
    )


def top_risk_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 customers in each market, ranked by their latest churn probability."""
    return traffic.top_risk_by_segment(
        read_table(spark, data_dir, "prediction_log"), "market", TOP_CUSTOMERS
    )
