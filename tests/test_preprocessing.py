from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from holdfast.columns import ColumnRoles
from holdfast.operators.layouts import VectorLayout
from holdfast.operators.preprocessing import Preprocessor
from holdfast.operators.scaling import Scaler
from holdfast.sources.tables import create_local_df

ROLES = ColumnRoles(
    numeric=("age",),
    zero_filled=(),
    categories=("plan.name", "lines"),
    integer_categories=("lines",),
)
SCHEMA = "age double, `plan.name` string, lines int"


@pytest.fixture(scope="module")
def rows(spark):
    return create_local_df(
        spark,
        [(1.0, "A", 10), (3.0, "b`", 2), (None, "B`", 2), (None, None, 1)],
        SCHEMA,
    )


@pytest.fixture(scope="module")
def fitted(rows):
    return Preprocessor.fit(rows, ROLES)


def test_feature_names_are_ordered_and_drop_first_category(fitted):
    assert fitted.feature_names() == [
        "age",
        "plan.name_B`",
        "plan.name_b`~2",
        "plan.name_nan",
        "lines_2",
        "lines_10",
    ]


def test_unseen_categories_encode_as_zeros_and_are_reported(spark, fitted):
    new_df = create_local_df(spark, [(4.0, "new", None), (None, None, 10)], SCHEMA)
    vectors = [vector for (vector,) in new_df.select(fitted.vector()).collect()]
    assert vectors == [[2, 0, 0, 0, 0, 0], [None, 0, 0, 1, 0, 1]]
    assert set(fitted.unseen(new_df).collect()) == {
        ("plan.name", "new", 1),
        ("lines", None, 1),
    }


def test_vector_matches_encoded_columns_in_order(rows, fitted):
    encoded_df = fitted.encode(rows)
    assert encoded_df.columns == fitted.feature_names()
    assert list(map(list, encoded_df.collect())) == [
        vector for (vector,) in rows.select(fitted.vector()).collect()
    ]


def test_vector_distinguishes_null_from_first_category(rows, fitted):
    decoded_df = rows.select(
        *(
            VectorLayout.of(fitted).value(fitted.vector(), name)
            for name in fitted.columns
        )
    )
    assert decoded_df.collect() == [
        (-1, "A", "10"),
        (1, "b`", "2"),
        (None, "B`", "2"),
        (None, None, "1"),
    ]


def test_preprocessor_save_load_round_trip(spark, fitted, tmp_path):
    fitted.save(spark, f"{tmp_path}/preprocessing.json")
    assert Preprocessor.load(spark, f"{tmp_path}/preprocessing.json") == fitted


def test_constant_column_scales_to_zero_regardless_of_partitioning(spark):
    df = spark.range(0, 1001, 1, 7).select(
        F.lit(0.1).alias("fee"), F.lit(None).cast("double").alias("unknown")
    )
    assert Scaler.fit(df, ["fee", "unknown"]).statistics == {
        "fee": (0.1, 1.0),
        "unknown": (None, 1.0),
    }


def test_fit_supports_export_without_categorical_columns(rows):
    assert Preprocessor.fit(rows, ROLES.for_columns(["age"])).feature_names() == ["age"]


def test_undeclared_integer_categories_are_sorted_numerically(rows):
    assert Preprocessor.fit(rows, replace(ROLES, integer_categories=())).vocabulary[
        "lines"
    ] == ["1", "2", "10"]
