"""Look up and load saved models, whether trained by this library or imported as a node table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.boosting.model import BoostedModel, is_saved, models_from_table
from holdfast.columns import ColumnRoles, require_columns
from holdfast.errors import DataError
from holdfast.functions.names import ColumnOrName
from holdfast.operators.cleaning import clean_features
from holdfast.operators.preprocessing import Preprocessor
from holdfast.operators.scaling import Scaler
from holdfast.plans.preparation import read_unlabelled_export
from holdfast.plans.registration import Registry
from holdfast.settings import Settings
from holdfast.sources.tables import read_table


def load_model(
    spark: SparkSession, settings: Settings, model_id: int | None
) -> BoostedModel | None:
    """Load a model from its registered path, falling back to the imported node table. Returns None if not found."""
    if model_id is None:
        return None
    version = (
        Registry(spark, settings)
        .versions()
        .filter(F.col("model_id") == model_id)
        .first()
    )
    if version and version.model_path:
        return BoostedModel.load(spark, version.model_path)
    return (
        load_imported_models(spark, settings, model_id).get(model_id)
        if settings.imported_tables
        else None
    )


def require_model(
    spark: SparkSession, settings: Settings, model_id: int | None
) -> BoostedModel:
    model = load_model(spark, settings, model_id)
    if model is None:
        raise DataError(f"There is no saved model with the id {model_id}")
    return model


def load_imported_models(
    spark: SparkSession, settings: Settings, model_id: int | None = None
) -> dict[int, BoostedModel]:
    """Load models from the imported node table. They have no preprocessor, so one is fitted on the training export."""
    settings.require("imported_tables", "training_export")
    export = read_unlabelled_export(spark, settings.training_export, settings)
    roles = settings.columns.for_columns(export.columns)
    scaler = Scaler.fit(clean_features(export, roles=roles), roles.numeric)
    # Tree nodes store the category values they split on, so scoring needs no vocabulary.
    preprocessor = Preprocessor(scaler, {column: [] for column in roles.categories})
    nodes = read_table(spark, settings.imported_tables, "model_nodes")
    return models_from_table(
        nodes if model_id is None else nodes.filter(F.col("model_id") == model_id),
        preprocessor,
    )


def load_serving_models(
    spark: SparkSession, settings: Settings, model_ids: Sequence[int]
) -> dict[int, BoostedModel]:
    """Load the requested models for scoring numeric features already standardised by the client. Skips missing models."""
    is_requested, roles, models = (
        F.col("model_id").isin(*model_ids),
        settings.columns,
        {},
    )
    if settings.imported_tables:
        unfitted_preprocessor = Preprocessor(
            Scaler(dict.fromkeys(roles.numeric)),
            {column: [] for column in roles.categories},
        )
        nodes = read_table(spark, settings.imported_tables, "model_nodes")
        models |= models_from_table(nodes.filter(is_requested), unfitted_preprocessor)
    for version in (
        Registry(spark, settings)
        .versions()
        .filter(is_requested & F.isnotnull("model_path"))
        .collect()
    ):
        if is_saved(spark, version.model_path):
            models[version.model_id] = BoostedModel.load(spark, version.model_path)
    return {
        model_id: model.on_standardised_rows() for model_id, model in models.items()
    }


def select_model_inputs(
    rows: DataFrame, model: BoostedModel, roles: ColumnRoles, *passthrough: ColumnOrName
) -> DataFrame:
    """Select the ``passthrough`` columns and the model's cleaned input features. Raises if a feature is missing."""
    model_roles = roles.for_columns(model.preprocessor.vocabulary)
    require_columns(rows.columns, model_roles.features)
    return clean_features(rows, *passthrough, roles=model_roles)
