"""Save models as portable node tables, and validate that predictions are unchanged after a save/load round trip."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.boosting.model import BoostedModel
from holdfast.boosting.refresh import refresh_leaves
from holdfast.boosting.scoring import probability
from holdfast.boosting.training import fit_model
from holdfast.columns import ROW_ID
from holdfast.errors import DataError
from holdfast.plans.preparation import prepare_training_rows
from holdfast.plans.workspace import Workspace
from holdfast.settings import Settings
from holdfast.sources.tables import create_local_df

ROUND_TRIP_TOLERANCE = 1e-9

REFRESHED_LEAVES_SCHEMA = "tree_no int, node_no int, n_rows bigint, new_value double"


def publish_model(export: DataFrame, settings: Settings) -> tuple[BoostedModel, str]:
    """Train on all labelled rows and save the model. Returns the in-memory model and the path it was saved to."""
    rows, roles = prepare_training_rows(export, settings)
    model = fit_model(rows, settings.boosting, roles)
    model_path = Workspace(settings.workspace).new_path("models")
    model.save(export.sparkSession, model_path, settings.boosting.logged())
    return model, model_path


def publish_refreshed_model(
    rows: DataFrame, model_id: int, model: BoostedModel, settings: Settings
) -> DataFrame:
    """Save a copy of the model with leaf values refitted on ``rows``. Returns each leaf's row count and new value."""
    spark = rows.sparkSession
    refreshed, leaf_counts = refresh_leaves(rows, model, settings.boosting)
    refreshed.save(
        spark,
        Workspace(settings.workspace).new_path("models"),
        {"refreshed_from": model_id},
    )
    leaves = [
        (tree_no, leaf, n, refreshed.trees[tree_no].values[leaf])
        for (tree_no, leaf), n in leaf_counts.items()
    ]
    return create_local_df(spark, leaves, REFRESHED_LEAVES_SCHEMA)


def score_round_trip(
    rows: DataFrame, model: BoostedModel, model_path: str
) -> DataFrame:
    """Score each row with both the in-memory model and the model reloaded from ``model_path``."""
    reloaded = BoostedModel.load(rows.sparkSession, model_path)
    return rows.select(
        ROW_ID,
        probability(model).alias("probability_before"),
        probability(reloaded).alias("probability_after"),
    )


def validate_round_trip(rows: DataFrame, model: BoostedModel, model_path: str) -> None:
    """Raise ``DataError`` unless the saved and in-memory models agree on every row's probability, within tolerance."""
    abs_diff = F.abs(F.col("probability_before") - F.col("probability_after"))
    (max_diff,) = (
        score_round_trip(rows, model, model_path)
        .agg(F.zeroifnull(F.max(abs_diff)))
        .first()
    )
    if not max_diff <= ROUND_TRIP_TOLERANCE:
        raise DataError(
            f"The model saved at {model_path} differs from the trained one by up to {max_diff}"
        )
