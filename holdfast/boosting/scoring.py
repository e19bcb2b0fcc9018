"""Score rows of cleaned features. Scoring is a projection, so it needs no shuffle and supports streaming."""

from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.boosting.model import BoostedModel
from holdfast.boosting.trees import (
    MODEL_NO,
    Encoding,
    FeatureBatch,
    Tree,
    to_list_array,
    rows_by_model,
    sigmoid,
)
from holdfast.columns import LABEL
from holdfast.functions.scores import DECISION_CUTOFF, prediction

# Each tree costs about a hundred calls per batch, so batches are coalesced until they reach either of these limits.
ROWS_PER_LOSS_SUM = 50_000
BYTES_PER_LOSS_SUM = 2**24

_LOSS_SUMS = "model_id bigint, part string, tree_no int, n_rows bigint, loss double, n_right bigint"


def probability(model: BoostedModel) -> Column:
    """Return a column with the model's predicted probability of label 1."""
    trees, encoding = model.for_tasks()

    @F.arrow_udf("double")
    def churn_probability(features: pa.Array) -> pa.Array:
        return pa.array(FeatureBatch(features, encoding).probabilities(trees))

    return churn_probability(model.input_struct())


def score(df: DataFrame, model: BoostedModel) -> DataFrame:
    """Add the ``probability`` and binary ``prediction`` columns."""
    return df.withColumn("probability", probability(model)).withColumn(
        "prediction", prediction()
    )


def score_with_assigned_model(
    df: DataFrame, models: Sequence[BoostedModel]
) -> DataFrame:
    """Add ``probability``, scoring each row with the model at index ``model_no``."""
    task_models = [model.for_tasks() for model in models]

    @F.arrow_udf("double")
    def predict_assigned(model_numbers: pa.Array, features: pa.Array) -> pa.Array:
        probabilities = np.empty(len(features))
        for model_no, row_indices in rows_by_model(model_numbers):
            trees, encoding = task_models[model_no]
            probabilities[row_indices] = FeatureBatch(
                features.take(row_indices), encoding
            ).probabilities(trees)
        return pa.array(probabilities)

    return df.withColumn(
        "probability", predict_assigned(MODEL_NO, F.struct(*_input_columns(models)))
    )


def score_with_all_models(
    df: DataFrame,
    models: Mapping[int, BoostedModel],
    *keep_cols: str,
    distinct: bool = False,
) -> DataFrame:
    """Return one row per input row and model, with ``keep_cols``, ``model_id`` and ``probability``.

    Features are transferred to Python once, regardless of the number of models. With ``distinct``, rows are
    deduplicated on ``keep_cols`` and their scores; only those columns are shuffled.
    """
    if not models:
        null_cols = F.lit(None).cast("bigint").alias("model_id"), F.lit(None).cast(
            "double"
        ).alias("probability")
        return df.select(*keep_cols, *null_cols).limit(0)
    task_models = [model.for_tasks() for model in models.values()]

    @F.arrow_udf("array<double>")
    def predict_all(features: pa.Array) -> pa.Array:
        return to_list_array(
            [
                FeatureBatch(features, encoding).probabilities(trees)
                for trees, encoding in task_models
            ]
        )

    scored_df = df.select(
        *keep_cols,
        predict_all(F.struct(*_input_columns(models.values()))).alias("probabilities"),
    )
    if distinct:
        scored_df = scored_df.distinct()
    # A non-outer explode would make Spark infer a filter on the scores and evaluate the UDF twice.
    exploded = F.posexplode_outer("probabilities").alias(MODEL_NO, "probability")
    model_id = F.lit(list(models))[F.col(MODEL_NO)].cast("bigint")
    return scored_df.select(*keep_cols, exploded).select(
        *keep_cols, model_id.alias("model_id"), "probability"
    )


def staged_losses(
    df: DataFrame, models: Mapping[int, BoostedModel], part: Column | str = "all"
) -> DataFrame:
    """Compute log loss and accuracy after each tree of each model, grouped by the string ``part``.

    Tasks pre-aggregate each batch, which avoids emitting one row per input row and tree.
    """
    task_models = {
        model_id: (model.trees, model.for_tasks()[1])
        for model_id, model in models.items()
    }

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _coalesce_batches(batches):
            parts = batch["part"].dictionary_encode()
            for part_idx, part_name in enumerate(parts.dictionary.to_pylist()):
                part_batch = batch.filter(
                    parts.indices.to_numpy() == part_idx
                ).drop_columns("part")
                for model_id, (trees, encoding) in task_models.items():
                    group_keys = {
                        "model_id": np.full(len(trees), model_id),
                        "part": [part_name] * len(trees),
                    }
                    yield pa.record_batch(
                        group_keys | _loss_sums(part_batch, trees, encoding)
                    )

    n_rows = F.sum("n_rows")
    return (
        df.select(F.lit(part).alias("part"), LABEL, *_input_columns(models.values()))
        .mapInArrow(compute_partial_sums, _LOSS_SUMS)
        .groupBy("model_id", "tree_no", "part")
        .agg(
            (F.sum("loss") / n_rows).alias("log_loss"),
            (F.sum("n_right") / n_rows).alias("accuracy"),
        )
    )


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    batches = iter(batches)
    for first_batch in batches:
        buffer = [first_batch]
        n_rows = len(first_batch)
        n_bytes = first_batch.nbytes
        while (
            n_rows < ROWS_PER_LOSS_SUM
            and n_bytes < BYTES_PER_LOSS_SUM
            and (batch := next(batches, None))
        ):
            buffer.append(batch)
            n_rows = n_rows + len(batch)
            n_bytes = n_bytes + batch.nbytes
        yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()


def _loss_sums(
    batch: pa.RecordBatch, trees: Mapping[int, Tree], encoding: Encoding
) -> dict[str, Sequence]:
    is_positive = batch[LABEL].to_numpy() == 1
    signs = np.where(is_positive, -1.0, 1.0)
    losses = []
    n_correct = []
    for margins in FeatureBatch(batch.drop_columns(LABEL), encoding).staged_margins(
        trees.values()
    ):
        losses.append(_softplus(signs * margins).sum())
        n_correct.append(
            np.count_nonzero((sigmoid(margins) > DECISION_CUTOFF) == is_positive)
        )
    row_counts = np.full(len(trees), len(batch))
    return {
        "tree_no": np.array(list(trees), np.int32),
        "n_rows": row_counts,
        "loss": losses,
        "n_right": n_correct,
    }


def _softplus(x: np.ndarray) -> np.ndarray:
    """Compute log(1 + exp(x)) without overflow. ``np.logaddexp`` is equivalent, but processes one value at a time."""
    return np.maximum(x, 0) + np.log1p(np.exp(-np.abs(x)))


def _input_columns(models: Iterable[BoostedModel]) -> list[Column]:
    """Return the union of the models' input columns."""
    columns = {}
    for model in models:
        if not columns.keys() >= set(model.preprocessor.columns):
            columns |= zip(model.preprocessor.columns, model.preprocessor.inputs())
    return list(columns.values())
