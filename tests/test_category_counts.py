"""Tests for value counts of categorical columns."""

import re

from holdfast.operators.vocabulary import category_counts
from holdfast.sources.tables import create_local_df


def test_counts_values_per_column_without_grouping_by_column_name(spark, capsys):
    df = create_local_df(
        spark,
        [(0, "1", 1), (0, "1", None), (None, None, 1)],
        "day int, `a.b` string, category int",
    )
    counts_df = category_counts(df, ["a.b", "category"], ["day"])
    expected = [(0, "a.b", "1", 2), (0, "category", "1", 1), (0, "category", None, 1)]
    expected += [(None, "a.b", None, 1), (None, "category", "1", 1)]
    assert sorted(map(tuple, counts_df.collect()), key=str) == sorted(expected, key=str)
    counts_df.explain()
    grouping_keys = re.findall(r"keys=\[(.*?)\]", capsys.readouterr().out)
    assert grouping_keys and not any("column_name" in keys for keys in grouping_keys)

    empty_df = category_counts(df, [], ["day"])
    assert empty_df.dtypes == counts_df.dtypes and not empty_df.collect()
