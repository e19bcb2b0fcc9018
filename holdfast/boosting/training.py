"""Train a single model, or several models that share passes over the data."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.boosting.binning import Binning, Thresholds
from holdfast.boosting.blocks import TrainingBlocks
from holdfast.boosting.growth import Booster
from holdfast.boosting.histograms import predict_cells
from holdfast.boosting.model import BoostedModel
from holdfast.boosting.params import BoostingParams
from holdfast.boosting.trees import MODEL_NO
from holdfast.columns import CUSTOMER_ROLES, LABEL, ColumnRoles
from holdfast.concurrency import run_concurrently
from holdfast.errors import DataError
from holdfast.functions.names import col
from holdfast.operators.ordering import quantile_edges
from holdfast.operators.preprocessing import (
    GroupMembership,
    Preprocessor,
    explode_by_group,
)

# Maximum number of models trained together. Larger sets are trained in successive batches to bound the cache size.
MODELS_PER_WAVE = 32

# Offset of a threshold above its quantile, so that rounding in the scaler cannot push that value across the split.
_CLEARANCE = 1e-9

# Called after every pass with the number of completed trees; it may raise to abort training.
ProgressCallback = Callable[[int], None]


def fit_model(
    df: DataFrame, params: BoostingParams, roles: ColumnRoles = CUSTOMER_ROLES
) -> BoostedModel:
    """Fit the preprocessor and the trees on rows with cleaned features and a binary label."""
    return fit_models(df.withColumn(MODEL_NO, F.lit(0)), [params], roles)[0]


def fit_models(
    df: DataFrame,
    params: Sequence[BoostingParams],
    roles: ColumnRoles = CUSTOMER_ROLES,
    same_rows: bool = False,
) -> list[BoostedModel]:
    """Fit model i, with its own preprocessor, on the rows whose ``model_no`` is i.

    With ``same_rows``, every model trains on all rows. ``model_no`` is then not required, and the rows are
    preprocessed and cached only once.
    """
    models = []
    for start in range(0, len(params), MODELS_PER_WAVE):
        batch_params = params[start : start + MODELS_PER_WAVE]
        model_no = F.lit(0) if same_rows else F.col(MODEL_NO) - start
        batch_df = df.filter(model_no.between(0, len(batch_params) - 1)).withColumn(
            MODEL_NO, model_no
        )
        models += _fit_model_batch(
            batch_df,
            batch_params,
            roles,
            n_sharing=len(batch_params) if same_rows else 1,
        )
    return models


def fit_overlapping_models(
    df: DataFrame,
    part: Column,
    learners: Sequence[Sequence[int]],
    params: Sequence[BoostingParams],
    roles: ColumnRoles = CUSTOMER_ROLES,
) -> list[BoostedModel]:
    """Like ``fit_models``, but every model in ``learners[i]`` trains on the rows whose ``part`` is i.

    A row's categories are counted and transferred to Python once, regardless of how many models train on it.
    """
    models = []
    for start in range(0, len(params), MODELS_PER_WAVE):
        batch_params = params[start : start + MODELS_PER_WAVE]
        batch_learners = [
            [i - start for i in model_nos if 0 <= i - start < len(batch_params)]
            for model_nos in learners
        ]
        models += _fit_model_batch(
            df.withColumn(MODEL_NO, part),
            batch_params,
            roles,
            n_sharing=1,
            learners=batch_learners,
        )
    return models


def _fit_model_batch(
    df: DataFrame,
    params: Sequence[BoostingParams],
    roles: ColumnRoles,
    n_sharing: int,
    learners: GroupMembership = None,
) -> list[BoostedModel]:
    n_groups = len(params) // n_sharing
    fit_results = run_concurrently(
        df.sparkSession,
        lambda: Preprocessor.fit_each(df, roles, MODEL_NO, n_groups, learners),
        lambda: _fit_thresholds(
            explode_by_group(df, MODEL_NO, learners), roles.numeric, params
        )[:n_groups],
    )
    preprocessors, thresholds = (per_group * n_sharing for per_group in fit_results)
    return _boost(
        df, preprocessors, thresholds, params, n_sharing=n_sharing, learners=learners
    )


def fit_trees(
    df: DataFrame,
    preprocessor: Preprocessor,
    params: BoostingParams,
    on_progress: ProgressCallback | None = None,
) -> BoostedModel:
    """Like ``fit_model``, but use an already fitted preprocessor."""
    train_df = df.withColumn(MODEL_NO, F.lit(0))
    thresholds = _fit_thresholds(
        train_df, list(preprocessor.scaler.statistics), [params]
    )
    return _boost(train_df, [preprocessor], thresholds, [params], on_progress)[0]


def _boost(
    df: DataFrame,
    preprocessors: Sequence[Preprocessor],
    thresholds: Sequence[Thresholds],
    params: Sequence[BoostingParams],
    on_progress: ProgressCallback | None = None,
    n_sharing: int = 1,
    learners: GroupMembership = None,
) -> list[BoostedModel]:
    input_df = df.select(
        F.col(MODEL_NO).cast("int"),
        F.col(LABEL).cast("int"),
        *preprocessors[0].inputs(),
    )
    binnings = list(map(Binning, thresholds, map(_non_null_categories, preprocessors)))
    boosters = [
        Booster(model_params, binning, preprocessor.scaler.statistics)
        for model_params, binning, preprocessor in zip(
            params, binnings, preprocessors, strict=True
        )
    ]

    def encode(group_no: int, batch: pa.RecordBatch) -> dict[int, list[np.ndarray]]:
        return {
            model_no: binnings[model_no].codes(batch)
            for model_no in (learners[group_no] if learners else [group_no])
        }

    n_codes = max(size for binning in binnings for size in binning.layout().sizes)
    with TrainingBlocks(input_df, encode, n_codes, predict_cells, n_sharing) as blocks:
        while active := {
            model_no: booster
            for model_no, booster in enumerate(boosters)
            if not booster.is_done
        }:
            aggregates = blocks.summarise(
                {model_no: booster.summary() for model_no, booster in active.items()}
            )
            for model_no, booster in active.items():
                if model_no not in aggregates:
                    raise DataError("There are no labelled rows to learn from")
                if completed_tree := booster.advance(aggregates[model_no]):
                    blocks.add_tree(model_no, completed_tree)
            if on_progress:
                on_progress(min(len(booster.trees) for booster in active.values()))

    return [
        BoostedModel(dict(enumerate(booster.trees, 1)), preprocessor)
        for booster, preprocessor in zip(boosters, preprocessors)
    ]


def _fit_thresholds(
    df: DataFrame, features: Sequence[str], params: Sequence[BoostingParams]
) -> list[Thresholds]:
    """Compute each model's bin thresholds from the exact quantiles of its numeric features."""
    unpivoted_df = df.unpivot(MODEL_NO, list(map(col, features)), "feature", "value")
    edges_df = quantile_edges(
        unpivoted_df,
        [MODEL_NO, "feature"],
        max(model_params.max_bins for model_params in params),
    )
    thresholds = [{feature: [] for feature in features} for _ in params]
    for model_no, feature, edge, *_ in sorted(edges_df.collect()):
        thresholds[model_no][feature].append(edge + _CLEARANCE * max(abs(edge), 1))
    return thresholds


def _non_null_categories(preprocessor: Preprocessor) -> dict[str, list[str]]:
    return {
        feature: [value for value in values if value is not None]
        for feature, values in preprocessor.vocabulary.items()
    }
