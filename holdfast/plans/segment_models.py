"""Per-segment training: one model for each value of a categorical column, such as market."""

from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.boosting.training import MODELS_PER_WAVE
from holdfast.boosting.trees import MODEL_NO
from holdfast.columns import ROW_ID
from holdfast.functions.names import col
from holdfast.operators.joins import join_null_safe
from holdfast.plans.gating import MIN_LABEL_ROWS, label_count_aggregates, train_and_gate
from holdfast.plans.preparation import prepare_training_rows
from holdfast.plans.workspace import Workspace
from holdfast.settings import Settings
from holdfast.sources.files import checkpoint_rows
from holdfast.sources.tables import create_local_df

_RESULT_SCHEMA = (
    "segment string, test_rows bigint, auc double, approved boolean, model_path string"
)


def train_per_segment(
    export_df: DataFrame,
    segment_column: str,
    settings: Settings,
    wave_size: int = MODELS_PER_WAVE,
) -> DataFrame:
    """Train a separate model on each segment with enough rows per label, and apply the approval gate.

    Segments are trained in waves of ``wave_size`` that share passes over the data, so a large segment still uses
    the whole cluster. Each segment's result and approved model path are stored in the workspace table
    ``segment_models/<segment_column>``.
    """
    spark = export_df.sparkSession
    results_table = Workspace(settings.workspace).segment_models(segment_column)
    prepared_df, roles = prepare_training_rows(export_df, settings)
    segment = col(segment_column).cast("string")
    counts_df = checkpoint_rows(
        prepared_df.groupBy(segment.alias("segment"))
        .agg(F.count("*").alias("n_rows"), *label_count_aggregates())
        .select(
            "segment",
            "n_rows",
            (F.least("negatives", "positives") >= MIN_LABEL_ROWS).alias("trained"),
        )
    )

    for wave in batched(
        (row.segment for row in counts_df.filter("trained").toLocalIterator()),
        wave_size,
    ):
        model_no = F.coalesce(
            *(
                F.when(segment.eqNullSafe(value), index)
                for index, value in enumerate(wave)
            )
        )
        wave_df = prepared_df.withColumn(MODEL_NO, model_no).filter(
            F.isnotnull(MODEL_NO)
        )
        models = train_and_gate(
            wave_df,
            [{segment_column: value} for value in wave],
            roles,
            [ROW_ID],
            settings,
        )
        results = [
            (value, m.test_rows, m.auc, m.approved, m.model_path)
            for value, m in zip(wave, models)
        ]
        results_table.put(create_local_df(spark, results, _RESULT_SCHEMA).coalesce(1))

    trained_df = results_table.read(spark, _RESULT_SCHEMA).withColumn(
        "trained", F.lit(True)
    )
    summary_df = join_null_safe(
        counts_df, trained_df, ["segment", "trained"], "left"
    ).fillna(False, ["approved"])
    return summary_df.withColumnRenamed("segment", segment_column)
