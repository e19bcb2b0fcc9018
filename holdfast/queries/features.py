"""Feature scaling and one-hot encoding, fitted on the training export and applied to new data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.columns import CUSTOMER_ROLES, ROW_ID
from holdfast.concurrency import run_concurrently
from holdfast.operators import vocabulary
from holdfast.operators.cleaning import clean_features
from holdfast.operators.preprocessing import Preprocessor
from holdfast.operators.requests import SCALED_COLUMNS
from holdfast.operators.scaling import Scaler, column_moments
from holdfast.queries.inputs import read_both_exports, new_stream_runner
from holdfast.sources.files import fresh_folder
from holdfast.sources.stores import write_table
from holdfast.sources.tables import read_table, stream_table
from holdfast.streaming.traffic import track_feature_moments


def scaler_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the mean and population standard deviation of each numeric column in the training export."""
    features_df = clean_features(read_table(spark, data_dir, "subscribers"))
    return write_table(
        column_moments(features_df, CUSTOMER_ROLES.numeric),
        fresh_folder(spark, "scaler"),
    )


def scale_drifted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the drifted export's numeric columns using the training export's statistics."""
    training_df, drifted_df = read_both_exports(spark, data_dir)
    scaler = Scaler.fit(clean_features(training_df), CUSTOMER_ROLES.numeric)
    scaled_columns = [
        scaler.scaled(column).alias(name)
        for column, name in zip(CUSTOMER_ROLES.numeric, SCALED_COLUMNS)
    ]
    return clean_features(drifted_df, ROW_ID).select(ROW_ID, *scaled_columns)


def onehot_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the training export's category vocabulary, with the name and position of each one-hot feature."""
    vocabulary_df = vocabulary.fit_vocabulary(
        read_table(spark, data_dir, "subscribers")
    )
    return write_table(vocabulary_df, fresh_folder(spark, "vocabulary"))


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unseen categories in the drifted export and live traffic, which a strict encoder would reject."""
    columns = CUSTOMER_ROLES.categories
    training_df, drifted_df = read_both_exports(spark, data_dir)
    traffic_df = (
        read_table(spark, data_dir, "prediction_log")
        .select("prediction_id", *columns)
        .distinct()
    )
    combined_df = drifted_df.select(
        F.lit("subscribers_drifted").alias("source_table"), *columns
    ).unionByName(
        traffic_df.select(F.lit("prediction_log").alias("source_table"), *columns)
    )
    return vocabulary.compute_unseen_shares(
        combined_df,
        vocabulary.category_counts(training_df, columns),
        columns,
        "source_table",
    )


def onehot_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the drifted export as lists of active feature names; unseen categories encode as all zeros."""
    training_df, drifted_df = read_both_exports(spark, data_dir)
    return vocabulary.encode_sparse(
        drifted_df, vocabulary.fit_vocabulary(training_df), ROW_ID
    ).drop("active")


def instance_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the drifted export's rows to positional feature vectors using a saved and reloaded preprocessor."""
    training_df, drifted_df = read_both_exports(spark, data_dir)
    path = f"{fresh_folder(spark, 'preprocessing')}/preprocessing.json"
    Preprocessor.fit(clean_features(training_df)).save(spark, path)
    return clean_features(drifted_df, ROW_ID).select(
        ROW_ID, Preprocessor.load(spark, path).vector().alias("instance")
    )


def feature_layout_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how refitting the encoder on the drifted export would change the vector layout an existing model expects."""
    training_df, drifted_df = read_both_exports(spark, data_dir)
    old_vocab_df, new_vocab_df = run_concurrently(
        spark,
        lambda: vocabulary.fit_vocabulary(training_df),
        lambda: vocabulary.fit_vocabulary(drifted_df),
    )
    return vocabulary.diff_feature_layouts(old_vocab_df, new_vocab_df)


def scaler_fit_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the running mean and standard deviation of each feature per endpoint, to detect a stale scaler."""
    return track_feature_moments(
        stream_table(spark, data_dir, "prediction_log"), new_stream_runner(spark)
    )
