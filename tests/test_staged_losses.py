"""Tests for the staged log loss, computed after each boosting round."""

import numpy as np
import pytest

from holdfast.boosting import scoring
from holdfast.boosting.model import BoostedModel
from holdfast.boosting.trees import SplitRule, Tree
from holdfast.operators.preprocessing import Preprocessor
from holdfast.operators.scaling import Scaler
from tests.support import session_config


@pytest.mark.parametrize(
    ("max_rows", "max_bytes", "n_walks"), [(40, 2**20, 3), (40, 1, 10)]
)
def test_small_arrow_batches_are_coalesced_without_dropping_rows(
    spark, monkeypatch, max_rows, max_bytes, n_walks
):
    call_count = spark.sparkContext.accumulator(0)
    original_loss_sums = scoring._loss_sums

    def spy_loss_sums(*args):
        call_count.add(1)
        return original_loss_sums(*args)

    monkeypatch.setattr(scoring, "_loss_sums", spy_loss_sums)
    monkeypatch.setattr(scoring, "ROWS_PER_LOSS_SUM", max_rows)
    monkeypatch.setattr(scoring, "BYTES_PER_LOSS_SUM", max_bytes)
    trees = {
        tree_no: Tree(
            {1: SplitRule("age", None, 30.0, True)}, {2: -leaf_value, 3: leaf_value}
        )
        for tree_no, leaf_value in [(1, 0.5), (2, 900.0)]
    }
    model = BoostedModel(trees, Preprocessor(Scaler({"age": (0.0, 1.0)}), {}))
    df = spark.range(95, numPartitions=1).selectExpr(
        "CAST(id AS DOUBLE) AS age", "INT(id % 3 = 0) AS churned"
    )
    with session_config(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}):
        losses = {
            row.tree_no: row.log_loss
            for row in scoring.staged_losses(df, {0: model}).collect()
        }

    signs = np.where((np.arange(95) >= 30) == (np.arange(95) % 3 == 0), -1, 1)
    expected = {
        tree_no: np.logaddexp(0, signs * margin).mean()
        for tree_no, margin in [(1, 0.5), (2, 900.5)]
    }
    assert losses == pytest.approx(expected, rel=1e-12)
    assert call_count.value == n_walks
