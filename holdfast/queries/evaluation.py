"""Evaluation metrics for each training run, computed from its holdout predictions."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import comparison, curves, metrics
from holdfast.plans.evaluation import write_run_report
from holdfast.queries.inputs import read_holdout_scores, job_settings
from holdfast.sources.tables import read_tables

RUN = ["run_id"]


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's confusion matrix counts, accuracy, precision, recall and F1."""
    return metrics.confusion_table(read_holdout_scores(spark, data_dir), RUN)


def auc_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact ROC AUC, giving half credit to tied scores."""
    metrics_df = metrics.evaluate_scores(read_holdout_scores(spark, data_dir), RUN)
    return metrics_df.selectExpr(
        "run_id", "positives AS n_churned", "negatives AS n_retained", "auc"
    )


def auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cheap estimate of each run's AUC, with guaranteed bounds tight enough for most approval decisions."""
    return metrics.approximate_auc(read_holdout_scores(spark, data_dir), RUN)


def approval_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each submitted run's AUC, F1 and threshold, and whether it is approved for production."""
    runs_df, scores_df = read_tables(spark, data_dir, "training_runs", "holdout_scores")
    return write_run_report(runs_df, scores_df, job_settings(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every point on each run's ROC and precision-recall curves."""
    return curves.roc_points(read_holdout_scores(spark, data_dir), RUN)


def best_f1_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decision cutoff that maximises each run's F1, along with the F1 at the default cutoff of 0.5."""
    return curves.best_f1(read_holdout_scores(spark, data_dir), RUN)


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's predicted probabilities with the observed churn rate, by probability bin."""
    return metrics.calibration(read_holdout_scores(spark, data_dir), RUN)


def gains_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's cumulative gains: the share of churners reached by targeting the highest-risk deciles."""
    return curves.cumulative_gains(read_holdout_scores(spark, data_dir), RUN)


def metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's AUC and F1 by market and by contract term, to find where an approved model underperforms."""
    scores_df, export_df = read_tables(spark, data_dir, "holdout_scores", "subscribers")
    metrics_df = comparison.segment_metrics(
        scores_df, export_df, ["market", "contract_term"]
    )
    return metrics_df.select("run_id", "column_name", "category", "n_rows", "auc", "f1")


def auc_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% confidence interval for each run's AUC, to check if it significantly exceeds the approval threshold."""
    return curves.auc_with_interval(read_holdout_scores(spark, data_dir), RUN)


def challenger_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run with the latest registered version of its model on their shared holdout rows."""
    scores_df, runs_df, versions_df = read_tables(
        spark, data_dir, "holdout_scores", "training_runs", "model_versions"
    )
    return comparison.compare_with_incumbent(scores_df, runs_df, versions_df)
