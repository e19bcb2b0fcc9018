"""Train several models together, evaluate each on its own holdout set, and save those that pass the quality gate."""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from holdfast.boosting.model import BoostedModel
from holdfast.boosting.scoring import score_with_assigned_model
from holdfast.boosting.training import fit_models
from holdfast.boosting.trees import MODEL_NO
from holdfast.columns import LABEL, ColumnRoles
from holdfast.concurrency import run_concurrently
from holdfast.operators.metrics import evaluate_scores, with_approval
from holdfast.operators.runs import LOGGED_METRICS
from holdfast.operators.splitting import stratify, train_test_quotas
from holdfast.plans.workspace import Workspace
from holdfast.settings import Settings

# Minimum rows per class. With fewer, a 20% test split would contain no rows of that class.
MIN_LABEL_ROWS = 5


class GatedModel(NamedTuple):
    """A model's holdout evaluation result. Only approved models are saved and have a ``model_path``."""

    test_rows: int
    auc: float | None
    approved: bool
    model_path: str | None
    metrics: dict[str, float | None]


def label_count_aggregates() -> list[Column]:
    """Return aggregate expressions that count the rows of each class as ``negatives`` and ``positives``."""
    return [
        F.count_if(F.col(LABEL) == 0).alias("negatives"),
        F.count_if(F.col(LABEL) == 1).alias("positives"),
    ]


def train_and_gate(
    rows: DataFrame,
    model_metadata: Sequence[Mapping[str, object]],
    roles: ColumnRoles,
    key_columns: Sequence[str],
    settings: Settings,
) -> list[GatedModel]:
    """Split the rows, then train and gate one model per ``model_no``. Approved models are saved with their metadata."""
    split = stratify(
        rows,
        train_test_quotas(settings.test_fraction),
        settings.seed,
        key_columns,
        MODEL_NO,
        len(model_metadata),
    )
    models = fit_models(
        split.select(rows, "train"), [settings.boosting] * len(model_metadata), roles
    )
    metrics = evaluate_scores(
        score_with_assigned_model(split.select(rows, "test"), models), [MODEL_NO]
    )
    results = {
        row[MODEL_NO]: row
        for row in with_approval(metrics, settings.auc_threshold).collect()
    }
    save_tasks = [
        partial(
            save_if_approved,
            rows.sparkSession,
            model,
            results[model_no],
            metadata,
            settings,
        )
        for model_no, (model, metadata) in enumerate(zip(models, model_metadata))
    ]
    return run_concurrently(rows.sparkSession, *save_tasks)


def save_if_approved(
    spark: SparkSession,
    model: BoostedModel,
    result: Row,
    purpose: Mapping[str, object],
    settings: Settings,
) -> GatedModel:
    """Save the model if it was approved. ``result`` holds its holdout metrics and approval flag."""
    metrics = {name: result[column] for name, column in LOGGED_METRICS.items()} | {
        "auc": result.auc
    }
    path = Workspace(settings.workspace).new_path("models") if result.approved else None
    if path:
        model.save(spark, path, {**purpose, **settings.boosting.logged(), **metrics})
    return GatedModel(result.n_rows, result.auc, result.approved, path, metrics)
