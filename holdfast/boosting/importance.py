"""Permutation feature importance, measured as the drop in AUC."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.boosting.model import BoostedModel
from holdfast.boosting.trees import (
    BranchEvaluator,
    FeatureBatch,
    to_list_array,
    sigmoid,
    predict_margins,
)
from holdfast.columns import LABEL, ROW_ID
from holdfast.operators.joins import shuffle_partitions
from holdfast.operators.metrics import evaluate_scores
from holdfast.operators.splitting import SEED
from holdfast.sources.tables import create_local_df

ROWS_PER_SHUFFLE_GROUP = 1000


def auc_drops(
    df: DataFrame, model: BoostedModel | None, columns: Sequence[str], seed: int = SEED
) -> DataFrame:
    """Return the model's ``base_auc`` and, for each input column, the ``auc_drop`` when its values are permuted.

    Columns the model never splits on have a drop of 0. Both metrics are null if there is no model or a class is absent.
    """
    aucs = _aucs_by_shuffled_column(df, model, columns, seed) if model else {}
    base_auc = aucs.get(None)
    drops = [
        (
            name,
            base_auc,
            None if base_auc is None else base_auc - aucs.get(name, base_auc),
        )
        for name in columns
    ]
    return create_local_df(
        df.sparkSession, drops, "column_name string, base_auc double, auc_drop double"
    )


def _aucs_by_shuffled_column(
    df: DataFrame, model: BoostedModel, columns: Sequence[str], seed: int
) -> dict[str | None, float | None]:
    """Compute the AUC with each split column permuted, plus the baseline keyed by ``None``, in a single pass."""
    permuted_columns = [None, *sorted(model.tested_features().intersection(columns))]
    trees, encoding = model.for_tasks()

    @F.arrow_udf("array<double>")
    def predict_permuted(original_values: pa.Array, donor_values: pa.Array) -> pa.Array:
        original = FeatureBatch(original_values, encoding)
        donor = FeatureBatch(donor_values, encoding)
        return to_list_array(
            [
                sigmoid(
                    predict_margins(
                        trees,
                        _permuted_evaluator(original, donor, name),
                        original.n_rows,
                    )
                )
                for name in permuted_columns
            ]
        )

    exploded_scores = F.posexplode(predict_permuted("own", "donor")).alias(
        "variant", "probability"
    )
    metrics_df = evaluate_scores(
        _with_donor_features(df, model, seed).select(LABEL, exploded_scores),
        ["variant"],
    )
    return {
        permuted_columns[variant]: auc
        for variant, auc in metrics_df.select("variant", "auc").collect()
    }


def _permuted_evaluator(
    original: FeatureBatch, donor: FeatureBatch, permuted_column: str | None
) -> BranchEvaluator:
    return lambda rule: (
        donor if rule.feature == permuted_column else original
    ).goes_right(rule)


def _with_donor_features(df: DataFrame, model: BoostedModel, seed: int) -> DataFrame:
    """Pair each row's ``own`` features with those of a random ``donor`` row, using every row as a donor exactly once.

    Rows are hashed into small buckets, and each takes the features of the next row in its bucket, wrapping around.
    """
    row_hash = F.xxhash64(F.lit(seed), ROW_ID)
    bucket = F.pmod(row_hash, df.count() // ROWS_PER_SHUFFLE_GROUP + 1)
    bucketed_df = df.select(
        LABEL,
        row_hash.alias("draw"),
        bucket.alias("circle"),
        model.input_struct().alias("own"),
    )
    # Fix the partition count, because downstream scoring costs far more than the partition sizes suggest.
    partitioned_df = bucketed_df.repartition(shuffle_partitions(df), "circle")
    window = Window.partitionBy("circle").orderBy("draw")
    return partitioned_df.withColumn(
        "donor", F.coalesce(F.lead("own").over(window), F.first("own").over(window))
    )
