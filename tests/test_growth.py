"""Tests for the number of data passes needed to grow a tree."""

import numpy as np
import pytest

from holdfast.boosting.binning import Binning
from holdfast.boosting.blocks import Block
from holdfast.boosting.growth import Booster
from holdfast.boosting.histograms import predict_cells
from holdfast.boosting.params import BoostingParams
from holdfast.boosting.trees import sigmoid

N_TREES = 20


def grow_random_trees(max_depth):
    """Train on random data and return the trees and the number of data passes."""
    rng = np.random.default_rng(0)
    binning = Binning({"age": [*map(float, range(10))]}, {"plan": [*"abc"]})
    codes = rng.integers([[10], [4]], size=(2, 5000)).astype(np.uint8)
    labels = rng.random(5000) < sigmoid(codes[0] / 3 + codes[1] / 2 - 3)
    margins = np.zeros(5000)
    booster = Booster(
        BoostingParams(n_estimators=N_TREES, max_depth=max_depth),
        binning,
        {"age": (0.0, 1.0)},
    )
    n_passes = 0
    while not booster.is_done:
        summary = booster.summary()
        n_passes = n_passes + 1
        selection = summary.wanted(codes) if summary.wanted else slice(None)
        block = Block(
            codes[:, selection],
            np.ones(5000)[selection],
            labels[selection],
            margins[selection],
        )
        if finished_tree := booster.advance(
            list(map(summary.conclude, summary.tally(block)))
        ):
            margins += predict_cells([finished_tree], codes)
    return booster.trees, n_passes


@pytest.mark.parametrize("max_depth", [2, 4])
def test_most_trees_need_one_fewer_pass_than_max_depth(max_depth):
    assert grow_random_trees(max_depth)[1] < (max_depth - 0.5) * N_TREES


@pytest.mark.parametrize("max_depth", [1, 2, 4])
@pytest.mark.parametrize("guess", [None, (1, 1, 1), (0, 5, 9)], ids=str)
def test_wrong_or_missing_speculative_root_split_does_not_change_trees(
    monkeypatch, max_depth, guess
):
    expected_trees, _ = grow_random_trees(max_depth)
    monkeypatch.setattr(Booster, "_next_root", lambda *_: guess)
    assert grow_random_trees(max_depth)[0] == expected_trees
