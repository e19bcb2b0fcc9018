"""Training job: prepare the data, train and evaluate a model, and register it if it passes the approval gate."""

import hashlib
import json
import logging
from collections.abc import Callable
from dataclasses import asdict
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from holdfast.boosting.model import BoostedModel
from holdfast.boosting.scoring import score
from holdfast.boosting.training import ProgressCallback, fit_trees
from holdfast.columns import LABEL, ROW_ID
from holdfast.operators.metrics import confusion_table, evaluate_scores, with_approval
from holdfast.operators.preprocessing import Preprocessor
from holdfast.operators.runs import LOGGED_METRICS
from holdfast.plans.preparation import Preparation, PreparedSets, read_labelled_export
from holdfast.plans.registration import Candidate, Registry, Version
from holdfast.plans.tracking import Entries, Metrics, Run
from holdfast.plans.workspace import Workspace
from holdfast.settings import Settings
from holdfast.sources import files
from holdfast.sources.stores import append_report, write_table
from holdfast.sources.tables import create_local_df

logger = logging.getLogger(__name__)

_SUMMARY_SCHEMA = """rejected_rows bigint, train_rows bigint, test_rows bigint, accuracy double, precision_score double,
    recall double, f1 double, auc double, approved boolean, version_no int"""

# A step function takes an output directory and a metrics dict to update, and returns the outputs for downstream steps.
_StepFn = Callable[[str, Metrics], dict[str, Any]]


def run_training_job(spark: SparkSession, settings: Settings) -> DataFrame:
    """Run all steps and return one row with the row counts, test metrics, approval status and model version, if any."""
    attempt = TrainingAttempt(spark, settings)
    datasets = attempt.prepare()
    model_path = attempt.train(datasets)
    evaluation = attempt.evaluate(datasets, model_path)
    version = attempt.promote(model_path, evaluation)

    row_counts = datasets.rejected_rows, datasets.train_rows, datasets.test_rows
    metrics = [
        evaluation[name] for name in (*LOGGED_METRICS.values(), "auc", "approved")
    ]
    return create_local_df(
        spark,
        [(*row_counts, *metrics, version.version_no if version else None)],
        _SUMMARY_SCHEMA,
    )


class TrainingAttempt:
    """A single attempt of the training job, tracked as a run. Its steps must be called in order.

    ``prepare`` and ``train`` reuse an earlier attempt's completed output if the inputs and parameters match;
    ``actions`` records whether each one ran or was reused. ``evaluate`` always runs.
    """

    def __init__(self, spark: SparkSession, settings: Settings):
        settings.require("workspace", "training_export", "model_name", "endpoint_name")
        self._spark = spark
        self._settings = settings
        self._workspace = Workspace(settings.workspace)
        self._run = Run(spark, settings)
        self.actions: dict[str, str] = {}

    def prepare(self) -> PreparedSets:
        settings = self._settings

        def write_datasets(output_dir: str, metrics: Metrics) -> dict[str, Any]:
            export_df = read_labelled_export(
                self._spark, settings.training_export, settings
            )
            datasets = Preparation(export_df, output_dir, settings).clean_sets()
            metrics.update(
                train_rows=datasets.train_rows,
                test_rows=datasets.test_rows,
                rejected_rows=datasets.rejected_rows,
            )
            return asdict(datasets)

        inputs = {
            "export": settings.training_export,
            "files": files.listing_digest(self._spark, settings.training_export),
            "columns": asdict(settings.columns),
            "multiline_csv": settings.multiline_csv,
            "strict_categories": settings.strict_categories,
        }
        params = {"test_fraction": settings.test_fraction, "seed": settings.seed}
        return PreparedSets(
            **self._reuse_or_run("prepare", inputs, params, write_datasets)
        )

    def train(
        self, datasets: PreparedSets, on_progress: ProgressCallback | None = None
    ) -> str:
        """Train a model and return its directory, which also contains its test set predictions."""
        params = self._settings.boosting

        def fit_and_save_model(output_dir: str, metrics: Metrics) -> dict[str, Any]:
            preprocessor = Preprocessor.load(self._spark, datasets.preprocessing_path)
            model = fit_trees(
                self._spark.read.parquet(datasets.train_path),
                preprocessor,
                params,
                on_progress,
            )
            predictions_df = write_table(
                _predict(self._spark, model, datasets.test_path),
                f"{output_dir}/test_predictions",
            )
            confusion_row = confusion_table(predictions_df).first()
            metrics.update(
                {name: confusion_row[column] for name, column in LOGGED_METRICS.items()}
            )
            model.save(
                self._spark,
                output_dir,
                {"run_name": self._run.name, **params.logged(), **metrics},
            )
            return {"model_path": output_dir}

        inputs = {"sets": datasets.train_path, **asdict(params)}
        return self._reuse_or_run("train", inputs, params.logged(), fit_and_save_model)[
            "model_path"
        ]

    def evaluate(self, datasets: PreparedSets, model_path: str) -> Row:
        """Load the saved model, score the test set, and report its metrics and approval status."""
        threshold = self._settings.auc_threshold
        with self._run.step("evaluate", {"auc_threshold": threshold}) as metrics:
            predictions_df = _predict(
                self._spark,
                BoostedModel.load(self._spark, model_path),
                datasets.test_path,
            )
            run_id = F.lit(self._run.run_id).cast("bigint").alias("run_id")
            report_df = with_approval(
                evaluate_scores(predictions_df), threshold
            ).select(run_id, "*")
            evaluation = append_report(report_df, self._workspace.evaluations).first()
            metrics.update(auc=evaluation.auc, approved=evaluation.approved)
        gate_result = "passes" if evaluation.approved else "fails"
        logger.info(
            "AUC %s, F1 %.4f: the model %s the threshold %s",
            evaluation.auc,
            evaluation.f1,
            gate_result,
            threshold,
        )
        return evaluation

    def promote(self, model_path: str, evaluation: Row) -> Version | None:
        """Register the model and add an endpoint for it. Returns ``None`` if the model was not approved."""
        if not evaluation.approved:
            return None
        registry = Registry(self._spark, self._settings)
        model_name = self._settings.model_name
        (version,) = registry.register(
            [Candidate(model_name, self._run.run_id, model_path, evaluation.auc)]
        )
        registry.add_endpoint(
            self._settings.endpoint_name, model_name, version.model_id
        )
        return version

    def _reuse_or_run(
        self, step_name: str, inputs: Entries, params: Entries, step_fn: _StepFn
    ) -> dict[str, Any]:
        """Return the step's cached output for these inputs and parameters, or run the step if there is none.

        Each attempt uses its own directory and writes its completion marker last, so partial output is never reused.
        """
        cache_key = {**inputs, **params}
        digest = hashlib.sha256(
            json.dumps(cache_key, sort_keys=True).encode()
        ).hexdigest()[:24]
        cache_dir = f"{self._workspace.steps}/{step_name}/{digest}"
        if marker_paths := files.glob_paths(
            self._spark, f"{cache_dir}/*/finished.json"
        ):
            self._run.reuse(step_name, params)
            self.actions[step_name] = "reused"
            return files.read_json(self._spark, marker_paths[0])["output"]

        output_dir = f"{cache_dir}/{files.unique_name('attempt')}"
        self.actions[step_name] = "stopped"
        with self._run.step(step_name, params) as metrics:
            output = step_fn(output_dir, metrics)
            files.write_json(
                self._spark,
                f"{output_dir}/finished.json",
                {"origin": cache_key, "output": output},
            )
        self.actions[step_name] = "ran"
        return output


def read_test_predictions(spark: SparkSession, model_path: str) -> DataFrame:
    return spark.read.parquet(f"{model_path}/test_predictions")


def _predict(spark: SparkSession, model: BoostedModel, dataset_path: str) -> DataFrame:
    return score(spark.read.parquet(dataset_path), model).select(
        ROW_ID, LABEL, "probability", "prediction"
    )
