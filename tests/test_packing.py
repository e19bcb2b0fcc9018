"""Tests for the packed format that stores feature codes between passes."""

import numpy as np
import pytest

from holdfast.boosting.packing import packed, unpack_codes


@pytest.mark.parametrize(
    ("sizes", "code_type", "n_words"),
    [
        ([64, 66, 65, 9, 6, 5, 5, 5, 3, 3, 8, 26, 1], np.uint8, 7),
        ([256, 1, 256], np.uint8, 2),
        ([1, 1], np.uint8, 1),
        ([300, 66, 5, 2], np.uint16, 2),
        ([70_000, 66, 2], np.uint32, 1),
    ],
)
def test_codes_pack_into_shared_words_and_round_trip(sizes, code_type, n_words):
    codes = (
        np.random.default_rng(0)
        .integers(sizes, size=(2000, len(sizes)))
        .T.astype(code_type)
    )
    words, fields = packed(codes)
    assert words.shape == (n_words, 2000)
    np.testing.assert_array_equal(unpack_codes((words, fields)), codes, strict=True)
