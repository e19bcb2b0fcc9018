"""Experiment jobs that train models to evaluate the data or the hyperparameters.

When a job needs several models, they are trained together to share passes over the data.
"""

import statistics
from collections.abc import Mapping, Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.boosting.model import BoostedModel
from holdfast.boosting.params import BoostingParams
from holdfast.boosting.scoring import (
    score,
    score_with_all_models,
    score_with_assigned_model,
    staged_losses,
)
from holdfast.boosting.training import fit_model, fit_models, fit_overlapping_models
from holdfast.boosting.trees import MODEL_NO
from holdfast.columns import LABEL, ROW_ID
from holdfast.operators.cleaning import clean_features
from holdfast.operators.metrics import evaluate_scores, with_approval
from holdfast.operators.splitting import kfold_quotas, stratify, train_valid_test_quotas
from holdfast.plans.preparation import split_train_test, prepare_training_rows
from holdfast.plans.tracking import Run, run_together
from holdfast.plans.workspace import Workspace
from holdfast.settings import Settings
from holdfast.sources.stores import write_table
from holdfast.sources.tables import create_local_df

_SEARCH_RESULT_SCHEMA = """learning_rate double, max_depth int, n_estimators int, train_rows bigint, valid_rows bigint,
    valid_auc double, is_best boolean, test_auc double"""


def compute_loss_curve(export: DataFrame, settings: Settings) -> DataFrame:
    """Return the train and test log loss after each tree, flagging the tree count with the lowest test loss."""
    rows, roles = prepare_training_rows(export, settings)
    split = split_train_test(rows, settings)
    model = fit_model(split.select(rows, "train"), settings.boosting, roles)

    split_names = ["train", "test"]
    loss_aggs = [
        F.max(F.when(F.col("part") == name, F.col("log_loss"))).alias(f"{name}_loss")
        for name in split_names
    ]
    test_loss_window = Window.partitionBy("model_id").orderBy("test_loss", "tree_no")
    return (
        staged_losses(rows, {0: model}, split.part)
        .groupBy("model_id", "tree_no")
        .agg(*loss_aggs)
        .select(
            F.col("tree_no").alias("n_trees"),
            *(
                F.lit(split.n_rows(name)).cast("bigint").alias(f"{name}_rows")
                for name in split_names
            ),
            "train_loss",
            "test_loss",
            (F.row_number().over(test_loss_window) == 1).alias("is_best"),
        )
    )


def run_grid_search(
    export: DataFrame,
    settings: Settings,
    learning_rates: Sequence[float],
    max_depths: Sequence[int],
    tree_counts: Sequence[int],
) -> DataFrame:
    """Evaluate each hyperparameter combination on a validation set and log it as a run.

    Only the best model is evaluated on the test set and saved. A model with fewer trees is a prefix of one with
    more, so only the largest tree count is trained.
    """
    spark = export.sparkSession
    rows, roles = prepare_training_rows(export, settings)
    split = stratify(
        rows, train_valid_test_quotas(settings.test_fraction), settings.seed
    )
    split.require_feasible()
    max_tree_params = [
        replace(
            settings.boosting,
            learning_rate=rate,
            max_depth=depth,
            n_estimators=max(tree_counts),
        )
        for rate, depth in product(learning_rates, max_depths)
    ]
    param_grid = [
        replace(params, n_estimators=count)
        for params, count in product(max_tree_params, tree_counts)
    ]

    runs = [Run(spark, settings) for _ in param_grid]
    with run_together(runs, [params.logged() for params in param_grid]) as metrics:
        full_models = fit_models(
            split.select(rows, "train"), max_tree_params, roles, same_rows=True
        )
        models = dict(
            enumerate(
                model.first_trees(count)
                for model, count in product(full_models, tree_counts)
            )
        )
        for index, auc in _compute_auc_by_model(
            split.select(rows, "valid"), models
        ).items():
            metrics[index]["valid_auc"] = auc
        best = min(
            models,
            key=lambda index: _candidate_sort_key(
                metrics[index]["valid_auc"], param_grid[index]
            ),
        )
        metrics[best]["test_auc"] = _compute_auc_by_model(
            split.select(rows, "test"), {best: models[best]}
        )[best]
        models[best].save(
            spark,
            Workspace(settings.workspace).new_path("models"),
            param_grid[best].logged() | metrics[best],
        )

    split_sizes = (split.n_rows("train"), split.n_rows("valid"))
    results = []
    for index, (params, aucs) in enumerate(zip(param_grid, metrics)):
        hyperparams = params.learning_rate, params.max_depth, params.n_estimators
        results.append(
            (
                *hyperparams,
                *split_sizes,
                aucs["valid_auc"],
                index == best,
                aucs.get("test_auc"),
            )
        )
    return create_local_df(spark, results, _SEARCH_RESULT_SCHEMA)


def cross_validate(export: DataFrame, settings: Settings, n_folds: int) -> DataFrame:
    """Run k-fold cross-validation and return each labelled row's ``fold_no`` and out-of-fold probability."""
    rows, roles = prepare_training_rows(export, settings)
    split = stratify(rows, kfold_quotas(n_folds), settings.seed)
    split.require_feasible()
    fold_rows = rows.withColumn("fold_no", split.part.cast("int"))
    fold_index = F.col("fold_no") - 1
    models_by_fold = [
        [model_no for model_no in range(n_folds) if model_no != fold]
        for fold in range(n_folds)
    ]

    with Run(export.sparkSession, settings).all_steps(
        settings.boosting.logged() | {"n_folds": n_folds}
    ) as metrics:
        models = fit_overlapping_models(
            fold_rows, fold_index, models_by_fold, [settings.boosting] * n_folds, roles
        )
        scored = score_with_assigned_model(
            fold_rows.withColumn(MODEL_NO, fold_index), models
        )
        path = Workspace(settings.workspace).new_path("fold_predictions")
        predictions = write_table(
            scored.select(ROW_ID, LABEL, "fold_no", "probability"), path
        )

        aucs = dict(
            evaluate_scores(predictions, ["fold_no"]).select("fold_no", "auc").collect()
        )
        metrics.update({f"auc_fold_{fold}": auc for fold, auc in sorted(aucs.items())})
        if non_null_aucs := [auc for auc in aucs.values() if auc is not None]:
            metrics.update(
                auc_mean=statistics.fmean(non_null_aucs),
                auc_deviation=statistics.pstdev(non_null_aucs),
            )
    return predictions


def compare_with_retrained(
    old_export: DataFrame, new_export: DataFrame, settings: Settings
) -> DataFrame:
    """Compare a model trained on the old export with one trained on both, using a holdout set from the new export."""
    old_rows, roles = prepare_training_rows(old_export, settings)
    new_rows, _ = prepare_training_rows(new_export, settings)
    split = split_train_test(new_rows, settings)
    new_train_rows = split.select(new_rows, "train").withColumn("_part", F.lit(1))
    train_rows = old_rows.withColumn("_part", F.lit(0)).unionByName(
        new_train_rows, allowMissingColumns=True
    )
    models = fit_overlapping_models(
        train_rows, F.col("_part"), [[0, 1], [1]], [settings.boosting] * 2, roles
    )

    metrics = evaluate_scores(
        score_with_all_models(
            split.select(new_rows, "test"), dict(enumerate(models)), LABEL
        ),
        ["model_id"],
    )
    is_old = F.col("model_id") == 0
    n_old = old_rows.count()
    return with_approval(metrics, settings.auc_threshold).select(
        F.when(is_old, "old").otherwise("retrained").alias("model_kind"),
        F.when(is_old, n_old)
        .otherwise(n_old + split.n_rows("train"))
        .cast("bigint")
        .alias("train_rows"),
        F.col("n_rows").alias("test_rows"),
        "auc",
        "approved",
    )


def run_adversarial_validation(
    old_export: DataFrame, new_export: DataFrame, settings: Settings
) -> DataFrame:
    """Train a classifier to distinguish the two exports and log its holdout AUC; 0.5 means no multivariate drift.

    Returns the holdout rows with the ``drifted`` label (1 for the new export) and its predicted probability.
    """
    roles = settings.columns.for_columns(old_export.columns)
    old_rows, new_rows = (
        clean_features(export, F.lit(is_new).alias(LABEL), ROW_ID, roles=roles)
        for is_new, export in enumerate((old_export, new_export))
    )
    rows = old_rows.unionByName(new_rows)
    split = split_train_test(rows, settings)

    with Run(rows.sparkSession, settings).all_steps(
        settings.boosting.logged()
    ) as metrics:
        model = fit_model(split.select(rows, "train"), settings.boosting, roles)
        scored = score(split.select(rows, "test"), model).select(
            LABEL, ROW_ID, "probability"
        )
        predictions = write_table(
            scored, Workspace(settings.workspace).new_path("drift_predictions")
        )
        metrics["drift_auc"] = evaluate_scores(predictions).first().auc
    return predictions.withColumnRenamed(LABEL, "drifted")


def _compute_auc_by_model(
    rows: DataFrame, models: Mapping[int, BoostedModel]
) -> dict[int, float | None]:
    return dict(
        evaluate_scores(score_with_all_models(rows, models, LABEL), ["model_id"])
        .select("model_id", "auc")
        .collect()
    )


def _candidate_sort_key(auc: float | None, params: BoostingParams) -> tuple:
    """Return a key that sorts by descending AUC, breaking ties in favour of the simplest model."""
    return (-(auc or 0), params.n_estimators, params.max_depth, params.learning_rate)
