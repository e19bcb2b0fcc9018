"""Queries that clean, validate, merge and split the customer exports."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.columns import CUSTOMER_ROLES, LABEL, ROW_ID
from holdfast.functions.scores import is_valid_label, encode_label
from holdfast.operators import cleaning, comparison, profiling
from holdfast.operators.splitting import (
    SEED,
    compute_segment_quotas,
    split_by_entity,
    stratify,
    train_test_quotas,
)
from holdfast.plans.preparation import (
    Preparation,
    merge_export,
    read_labelled_export,
    write_split,
)
from holdfast.queries.inputs import EXPORTS, job_settings, new_workspace
from holdfast.sources.files import fresh_folder
from holdfast.sources.stores import write_table
from holdfast.sources.tables import read_table, read_tables

OTHER_SEED = 7


def prepare_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the preparation job to write encoded train and test sets; return each labelled row's split and features."""
    settings = job_settings(spark, data_dir)
    export_df = read_labelled_export(spark, settings.training_export, settings)
    preparation = Preparation(export_df, settings.workspace, settings)
    preparation.encoded_sets()
    return preparation.vectors()


def clean_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training export with customer IDs dropped, charges cast to numbers and the label encoded as 1 or 0."""
    clean_df = write_table(
        cleaning.clean_export(read_table(spark, data_dir, "subscribers")),
        fresh_folder(spark, "clean"),
    )
    return clean_df.select(ROW_ID, *CUSTOMER_ROLES.numeric, "was_filled", LABEL)


def label_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw label values in both exports to identify rows that must be excluded from training."""
    return _union_export_reports(spark, data_dir, profiling.label_counts)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of both exports: role, missing and blank counts, and cardinality."""
    return _union_export_reports(spark, data_dir, profiling.profile_columns)


def merge_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the next training table by upserting the later export's labelled customers into the first export's."""
    workspace, (first_table, later_table) = new_workspace(spark), EXPORTS
    merge_export(read_table(spark, data_dir, first_table), first_table, workspace)
    merged_df = merge_export(
        read_table(spark, data_dir, later_table), later_table, workspace
    )
    action = F.when(F.col("source") == first_table, "kept").when(
        F.col("first_source") == first_table, "updated"
    )
    return merged_df.select(
        "customer_id",
        action.otherwise("inserted").alias("action"),
        F.col(ROW_ID).alias("source_row_id"),
        *CUSTOMER_ROLES.numeric,
        CUSTOMER_ROLES.target,
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deterministic, stratified train/test split of the labelled rows, with exact sizes per label."""
    settings = job_settings(spark, data_dir)
    splits_df = write_split(
        read_table(spark, data_dir, "subscribers"), settings.workspace, settings
    )
    return splits_df.select(ROW_ID, LABEL, "split_name")


def customer_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out 20% of customers rather than rows, so no customer appears in both the train and test sets."""
    labelled_df = read_table(spark, data_dir, "subscribers").filter(
        is_valid_label(CUSTOMER_ROLES.target)
    )
    encoded_df = labelled_df.select(
        ROW_ID, CUSTOMER_ROLES.id, encode_label(CUSTOMER_ROLES.target).alias(LABEL)
    )
    return split_by_entity(encoded_df, CUSTOMER_ROLES.id, train_test_quotas())


def split_seed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count test set overlap per label. Expect full overlap with the same seed and chance overlap with another."""
    labelled_df = cleaning.labelled_rows(
        read_table(spark, data_dir, "subscribers")
    ).select(ROW_ID, LABEL)
    repartitioned_df = labelled_df.repartition(F.xxhash64(ROW_ID))
    in_baseline_test, in_same_seed_test, in_other_seed_test = (
        stratify(df, train_test_quotas(), seed).part == "test"
        for df, seed in (
            (labelled_df, SEED),
            (repartitioned_df, SEED),
            (labelled_df, OTHER_SEED),
        )
    )
    return labelled_df.groupBy(LABEL).agg(
        F.count("*").alias("n_rows"),
        F.count_if(in_baseline_test).alias("test_rows"),
        F.count_if(in_baseline_test & in_same_seed_test).alias("same_seed_rows"),
        F.count_if(in_baseline_test & in_other_seed_test).alias("other_seed_rows"),
    )


def market_split_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether a stratified split is feasible within each market, along with its test quotas."""
    return compute_segment_quotas(read_table(spark, data_dir, "subscribers"), "market")


def holdout_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's holdout rows whose customer also appears outside the holdout set, which inflates metrics."""
    return comparison.count_leaked_rows(
        *read_tables(spark, data_dir, "holdout_scores", "subscribers")
    )


def _union_export_reports(
    spark: SparkSession, data_dir: str, report: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    first_df, later_df = (
        report(read_table(spark, data_dir, name)).select(
            F.lit(name).alias("source_table"), "*"
        )
        for name in EXPORTS
    )
    return first_df.unionByName(later_df)
