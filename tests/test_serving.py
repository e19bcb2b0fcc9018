"""Tests for scoring requests with positional feature vectors and explaining scores with Shapley values."""

import math
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from holdfast.boosting.scoring import score
from holdfast.columns import CUSTOMER_ROLES
from holdfast.operators.cleaning import clean_features
from holdfast.operators.layouts import DummyEncoding, VectorLayout
from holdfast.operators.requests import build_requests
from holdfast.plans.publishing import publish_model
from holdfast.plans.registration import Candidate, Registry
from holdfast.plans.serving import answer_requests
from holdfast.plans.workspace import Workspace
from holdfast.queries import scoring
from holdfast.sources.schemas import REQUEST_LOG
from holdfast.sources.tables import create_local_df
from tests.awkward_tables import generate_edge_case_tables, write_tables
from tests.support import at, find_leaf, records, run_sql, group_nodes_by_tree
from tests.test_model_queries import load_clean_rows, standardise_rows


def test_served_probabilities_match_batch_scoring(spark, settings):
    model, model_dir = publish_model(
        spark.read.parquet(settings.training_export), settings
    )
    registry = Registry(spark, settings)
    workspace = Workspace(settings.workspace)
    (version,) = registry.register([Candidate("fresh", 1, model_dir, 0.9)])
    registry.add_endpoint("vectors", "fresh", version.model_id)
    endpoint_id = registry.require_endpoint("vectors").endpoint_id

    features_df = clean_features(spark.read.parquet(settings.scoring_export), "row_id")
    bodies = dict(
        build_requests(features_df, model.preprocessor.vector())
        .select("batch_no", "body")
        .collect()
    )
    # Add two synthetic malformed requests: a vector that is too short and a truncated JSON body.
    bodies |= {-1: '{"instances": [[1, 2, 3]]}', -2: '{"instances": [[1'}
    requests_df = create_local_df(
        spark,
        [(request_id, endpoint_id, at(0), body) for request_id, body in bodies.items()]
        * 2,
        REQUEST_LOG,
    )

    def collect_responses():
        return sorted(
            answer_requests(
                requests_df, VectorLayout.of(model.preprocessor), settings
            ).collect()
        )

    assert {row.status for row in collect_responses()} == {"no_model"}
    registry.deploy_to_empty_endpoints()
    bad_width_row, *scored_rows = collect_responses()
    assert (bad_width_row.status, bad_width_row.probability) == ("bad_width", None)
    expected = [row.probability for row in sorted(score(features_df, model).collect())]
    assert [row.probability for row in scored_rows] == pytest.approx(expected)

    assert collect_responses() == [bad_width_row, *scored_rows]
    assert workspace.answers.read(spark).filter(F.size("vector") > 3).count() == len(
        scored_rows
    )
    assert workspace.rejected_requests.read(spark).select(
        "request_id", "status"
    ).collect() == [(-2, "bad_json")]


def test_dummy_decoding_handles_non_contiguous_multi_hot_and_invalid_indicators(spark):
    expected_by_vector = {
        (0, 1, 0): "dropped",
        (1, 0, 1): "a",
        (None, 0, 1): "b",
        (0, 0, None): None,
        (0.5, 0, 0): None,
    }
    df = create_local_df(
        spark,
        [(list(vector),) for vector in expected_by_vector],
        "vector array<double>",
    )
    decoded_df = df.select(
        DummyEncoding("dropped", {1: "a", 3: "b"}).decoded(F.col("vector"))
    )
    assert [value for (value,) in decoded_df.collect()] == list(
        expected_by_vector.values()
    )


def expected_value(tree, node_counts, row, masked_features, node_no=1):
    node = tree.get(node_no, {"feature": None, "split_value": 0})
    if node["feature"] is None:
        return node["split_value"]
    children = 2 * node_no, 2 * node_no + 1
    if node["feature"] not in masked_features:
        return expected_value(
            tree,
            node_counts,
            row,
            masked_features,
            children[find_leaf({1: node}, row) - 2],
        )
    fractions = [
        node_counts[child] / node_counts[node_no] if node_counts[node_no] else 0.5
        for child in children
    ]
    return sum(
        fraction * expected_value(tree, node_counts, row, masked_features, child)
        for fraction, child in zip(fractions, children)
    )


def test_churn_reasons_match_brute_force_shapley_values(spark, tmp_path):
    tables = generate_edge_case_tables()
    unreachable_node = tables["model_nodes"][-1] | {
        "node_no": 40,
        "feature": "tenure",
        "category": None,
    }
    data_dir = write_tables(
        tmp_path, tables | {"model_nodes": [*tables["model_nodes"], unreachable_node]}
    )
    trees = group_nodes_by_tree(
        records(run_sql("SELECT * FROM model_nodes WHERE model_id = 3", data_dir))
    ).values()
    train_rows = load_clean_rows("subscribers", data_dir)
    leaves_per_tree = (
        [find_leaf(tree, row) for row in standardise_rows(train_rows, train_rows)]
        for tree in trees
    )
    node_counts = [
        Counter(leaf >> shift for leaf in leaves for shift in range(leaf.bit_length()))
        for leaves in leaves_per_tree
    ]
    split_features = frozenset(
        node["feature"] for tree in trees for node in tree.values()
    ) & set(CUSTOMER_ROLES.features)
    coalitions = [
        frozenset(subset)
        for size in range(len(split_features) + 1)
        for subset in combinations(split_features, size)
    ]

    actual_by_id = {
        row["row_id"]: row for row in records(scoring.churn_reasons(spark, data_dir))
    }
    for row in standardise_rows(
        load_clean_rows("subscribers_drifted", data_dir), train_rows
    ):
        margins = {
            coalition: sum(
                expected_value(*pair, row, split_features - coalition)
                for pair in zip(trees, node_counts)
            )
            for coalition in coalitions
        }
        shap_values = dict.fromkeys(CUSTOMER_ROLES.features, 0.0)
        for coalition in coalitions:
            for feature in split_features - coalition:
                normaliser = len(split_features) * math.comb(
                    len(split_features) - 1, len(coalition)
                )
                shap_values[feature] += (
                    margins[coalition | {feature}] - margins[coalition]
                ) / normaliser
        top_feature = max(
            shap_values, key=lambda feature: round(shap_values[feature], 9)
        )
        assert actual_by_id.pop(row["row_id"]) == {
            "row_id": row["row_id"],
            "margin": pytest.approx(margins[split_features]),
            "base_margin": pytest.approx(margins[frozenset()]),
            "contributions": pytest.approx(list(shap_values.values())),
            "top_reason": (
                top_feature if round(shap_values[top_feature], 9) > 0 else None
            ),
        }
    assert not actual_by_id


def test_churn_reasons_are_empty_without_a_model(spark, empty_dir):
    assert scoring.churn_reasons(spark, empty_dir).isEmpty()
