from collections import Counter

import pytest
from pyspark.sql import functions as F

from holdfast.errors import DataError
from holdfast.operators import splitting
from holdfast.operators.splitting import (
    LabelCounts,
    kfold_quotas,
    stratify,
    train_test_quotas,
    train_valid_test_quotas,
)


def labelled(spark, n_negatives, n_positives):
    ids_df = spark.range(n_negatives + n_positives)
    return ids_df.select(
        F.col("id").alias("row_id"),
        (F.col("id") >= n_negatives).cast("int").alias("churned"),
    )


def collect_split_assignments(df, *args, **kwargs):
    assigned_df = stratify(df, *args, **kwargs).assign(df)
    return {row.row_id: (row.split_name, row.churned) for row in assigned_df.collect()}


@pytest.mark.parametrize(
    ("counts", "expected"),
    [
        ((792, 708), (158, 142)),
        ((12, 3), (2, 1)),
        ((6, 2), (1, 1)),
        ((5 * 10**16, 1), (10**16 + 1, 0)),
    ],
)
def test_quotas_are_proportional_and_sum_to_fraction_rounded_up(counts, expected):
    assert LabelCounts(*counts).share(0.2) == expected


def test_split_sizes_are_exact(spark):
    sizes = Counter(
        collect_split_assignments(
            labelled(spark, 751, 250), train_valid_test_quotas()
        ).values()
    )
    sizes_by_split = {split: (sizes[split, 0], sizes[split, 1]) for split, _ in sizes}
    assert sizes_by_split == {
        "test": (151, 50),
        "valid": (120, 40),
        "train": (480, 160),
    }


def test_folds_differ_by_at_most_one_row_per_label(spark):
    sizes = Counter(
        collect_split_assignments(labelled(spark, 100, 2), kfold_quotas(3)).values()
    )
    assert [sorted(sizes[fold, label] for fold in "123") for label in (0, 1)] == [
        [33, 33, 34],
        [0, 1, 1],
    ]


def test_split_depends_on_seed_but_not_row_order_or_partitioning(spark):
    df = labelled(spark, 750, 250)
    baseline = collect_split_assignments(df, train_test_quotas())
    assert (
        collect_split_assignments(
            df.orderBy(F.desc("row_id")).repartition(7), train_test_quotas()
        )
        == baseline
    )
    assert collect_split_assignments(df, train_test_quotas(), seed=7) != baseline


def test_split_is_independent_of_number_of_search_passes(spark, monkeypatch):
    df = labelled(spark, 3000, 1000)
    two_pass_assignments = collect_split_assignments(df, train_valid_test_quotas())
    monkeypatch.setattr(splitting, "BITS_PER_PASS", 3)
    monkeypatch.setattr(splitting, "LISTABLE_DRAWS", 4)
    assert (
        collect_split_assignments(df, train_valid_test_quotas()) == two_pass_assignments
    )


def test_groups_are_stratified_independently(spark):
    df = labelled(spark, 300, 100).withColumn(
        "site", (F.col("row_id") % 4 == 0).cast("int")
    )
    test_rows = (
        stratify(df, train_test_quotas(), group="site", n_groups=2)
        .select(df, "test")
        .collect()
    )
    assert Counter((row.site, row.churned) for row in test_rows) == {
        (0, 0): 45,
        (0, 1): 15,
        (1, 0): 15,
        (1, 1): 5,
    }


@pytest.mark.parametrize(
    ("counts", "fault"),
    [((50, 1), "label 1 has 1"), ((2, 2), "test set has 1"), ((0, 0), "has 0")],
)
def test_split_with_too_few_rows_raises(spark, counts, fault):
    with pytest.raises(DataError, match=fault):
        stratify(labelled(spark, *counts), train_test_quotas()).require_feasible()
