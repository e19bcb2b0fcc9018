"""Tests for serializing task functions and running them on Python workers."""

import gc
from functools import partial
from unittest.mock import Mock

from holdfast.boosting import shipping
from holdfast.boosting.trees import Tree


def test_code_is_pickled_once_and_data_on_every_call(spark, monkeypatch):
    def scale_by_leaf_value(tree, x):
        return x * tree.values[1]

    monkeypatch.setattr(shipping, "cloudpickle", Mock(wraps=shipping.cloudpickle))
    serializer = shipping.TaskSerializer()
    rdd = spark.sparkContext.parallelize([1, 2], 2)
    call_counts = set()
    for value in (3, 5, 7):
        assert rdd.map(
            serializer.packed(partial(scale_by_leaf_value, Tree({}, {1: value})))
        ).collect() == [value, 2 * value]
        call_counts.add(shipping.cloudpickle.dumps.call_count)
    assert len(call_counts) == 1


def test_gc_freeze_applies_to_workers_but_not_driver(spark):
    get_freeze_count = shipping.TaskSerializer().packed(lambda _: gc.get_freeze_count())
    assert all(
        spark.sparkContext.parallelize([1, 2], 2).map(get_freeze_count).collect()
    )
    assert not gc.get_freeze_count()
