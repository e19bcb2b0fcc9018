"""Tests for joins and ordering on skewed data, where one hot key holds a third of the rows."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from holdfast.operators.joins import skew_aware_lookup
from holdfast.operators.metrics import evaluate_scores
from holdfast.operators.ordering import (
    SLICE_ID,
    quantile_edges,
    with_range_slice_id,
    with_global_row_number,
    with_running_totals,
)
from holdfast.sources.tables import create_local_df
from tests.support import assert_same_rows, pairwise_auc

pytestmark = pytest.mark.usefixtures("as_if_large")

HOT_KEY = 0
N_ROWS = 3000


@pytest.fixture(scope="module")
def values():
    rng = random.Random(0)
    keys = [HOT_KEY] * 20 + [None, *range(1, 40)]
    return [
        (row_id, rng.choice(keys), rng.randint(0, 1), rng.randint(0, 400) / 400)
        for row_id in range(N_ROWS)
    ]


@pytest.fixture
def rows(spark, values):
    return create_local_df(
        spark, values, "id bigint, key int, churned int, probability double"
    ).repartition(5)


def group_by_key(values):
    groups = defaultdict(list)
    for row in values:
        groups[row[1]].append(row)
    return groups


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_lookup_matches_plain_join_and_spreads_hot_key(spark, rows, how):
    lookup_df = create_local_df(
        spark, [(key, f"name {key}") for key in range(0, 60, 2)], "key int, name string"
    )
    joined_df = skew_aware_lookup(rows, lookup_df, "key", spread_by="id", how=how)
    assert_same_rows(joined_df, rows.join(lookup_df, "key", how))

    hot_key_counts = Counter(
        partition_id
        for key, partition_id in joined_df.select(
            "key", F.spark_partition_id()
        ).collect()
        if key == HOT_KEY
    )
    assert max(hot_key_counts.values()) < hot_key_counts.total() / 2


def test_range_slices_split_hot_key(rows):
    slice_sizes = dict(
        with_range_slice_id(rows, ["key"], ["probability"])
        .groupBy(SLICE_ID)
        .count()
        .collect()
    )
    assert max(slice_sizes.values()) < N_ROWS / 5


def test_global_row_numbers_are_consecutive_across_slices(rows, values):
    row_numbers = dict(
        with_global_row_number(rows, [F.desc("probability"), "id"])
        .select("id", "place")
        .collect()
    )
    sorted_rows = sorted(values, key=lambda row: (-row[3], row[0]))
    assert row_numbers == {
        row[0]: row_number for row_number, row in enumerate(sorted_rows, 1)
    }


def test_running_totals_accumulate_across_slices(rows, values):
    expected = {}
    for group in group_by_key(values).values():
        running_total = 0
        group_total = sum(row[2] for row in group)
        for row_id, _, churned, _ in group:
            running_total += churned
            expected[row_id] = (running_total, group_total)
    totals = with_running_totals(rows, ["key"], ["id"], ["churned"]).collect()
    assert {
        row.id: (row.churned_through, row.churned_total) for row in totals
    } == expected


def test_quantile_edges_are_exact(rows, values):
    edges = quantile_edges(
        rows.withColumnRenamed("probability", "value"), ["key"], 10
    ).collect()
    for key, group in group_by_key(values).items():
        sorted_values = sorted(row[3] for row in group)
        expected = {
            sorted_values[math.ceil(k * len(group) / 10) - 1]: k for k in range(1, 11)
        }
        assert {
            edge.value: edge.last_edge_no for edge in edges if edge.key == key
        } == expected


def test_auc_matches_pairwise_reference(rows, values):
    expected = {
        key: pairwise_auc(*list(zip(*group))[2:])
        for key, group in group_by_key(values).items()
    }
    assert dict(
        evaluate_scores(rows, ["key"]).select("key", "auc").collect()
    ) == pytest.approx(expected)
    assert evaluate_scores(rows).first().auc == pytest.approx(
        pairwise_auc(*list(zip(*values))[2:])
    )
