"""Test queries that train or modify a model, at full settings, using holdout metrics and brute-force references."""

import math
import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from statistics import fmean, pstdev

import numpy as np
import pytest

from holdfast.columns import CUSTOMER_ROLES
from holdfast.queries import scoring, training
from holdfast.queries.ingestion_sql import PARSED_LINES_CTE
from holdfast.queries.shared_sql import clean, day
from tests.support import (
    data_dir,
    find_leaf,
    log_loss,
    logistic,
    pairwise_auc,
    records,
    run_sql,
    group_nodes_by_tree,
)


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def running_queries(request, spark, folder):
    """Run the selected tests' queries concurrently, since training on small tables leaves most cores idle."""

    def run_query(test_name):
        return records(
            getattr(training, test_name.removeprefix("test_"))(spark, folder)
        )

    test_names = [
        test.name
        for test in request.session.items
        if "running_queries" in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_query, name) for name in test_names}


@pytest.fixture
def answer(request, running_queries):
    """Return the result rows of the training query that the requesting test is named after."""
    return running_queries[request.node.name].result()


@pytest.fixture(scope="module")
def customers(folder):
    return {
        row["row_id"]: row for row in labelled(load_clean_rows("subscribers", folder))
    }


@pytest.fixture(scope="module")
def later(folder):
    return {
        row["row_id"]: row for row in load_clean_rows("subscribers_drifted", folder)
    }


@pytest.fixture(scope="module")
def sizes(customers):
    test_rows = math.ceil(len(customers) / 5)
    return {"train_rows": len(customers) - test_rows, "test_rows": test_rows}


@pytest.fixture(scope="module")
def baseline(customers):
    return compute_tenure_baseline_auc(customers.values())


def load_clean_rows(table, folder):
    return records(run_sql(f"SELECT * FROM {clean(table)} ORDER BY row_id", folder))


def labelled(rows):
    return [row for row in rows if row["churned"] is not None]


def column(rows, name):
    return [row[name] for row in rows]


def compute_tenure_baseline_auc(rows):
    return pairwise_auc(
        column(rows, "churned"), [-(row["tenure"] or 0) for row in rows]
    )


def standardise_rows(rows, reference_rows):
    scaled = [dict(row) for row in rows]
    for name in CUSTOMER_ROLES.numeric:
        values = [value for value in column(reference_rows, name) if value is not None]
        mean, stddev = fmean(values), pstdev(values)
        for row in scaled:
            row[name] = None if row[name] is None else (row[name] - mean) / stddev
    return scaled


def margins(trees, rows):
    return [
        sum(
            tree.get(find_leaf(tree, row), {}).get("split_value", 0)
            for tree in trees.values()
        )
        for row in rows
    ]


def load_latest_model_and_recent_rows(folder):
    nodes = records(
        run_sql(
            "SELECT * FROM model_nodes QUALIFY model_id = max(model_id) OVER ()", folder
        )
    )
    rows = labelled(load_clean_rows("subscribers_drifted", folder))
    return group_nodes_by_tree(nodes), standardise_rows(
        rows, load_clean_rows("subscribers", folder)
    )


def test_train_to_approval(answer, folder, sizes, baseline):
    (result,) = answer
    versions = records(
        run_sql(
            "SELECT version_no FROM model_versions WHERE model_name = 'churn-core'",
            folder,
        )
    )
    assert sizes.items() <= result.items()
    assert result["rejected_rows"] == len(load_clean_rows("subscribers", folder)) - sum(
        sizes.values()
    )
    assert result["f1"] == pytest.approx(
        2 / (1 / result["precision_score"] + 1 / result["recall"])
    )
    assert result["auc"] > baseline
    assert (result["approved"], result["version_no"]) == (
        True,
        max(column(versions, "version_no")) + 1,
    )


def test_train_and_log(answer, customers, sizes):
    rows = answer
    holdout_rows = [customers[row["row_id"]] for row in rows]
    labels = column(holdout_rows, "churned")
    probabilities = column(rows, "probability")
    assert len(set(column(rows, "row_id"))) == len(rows) == sizes["test_rows"]
    assert column(rows, "churned") == labels
    assert column(rows, "prediction") == [
        int(probability > 0.5) for probability in probabilities
    ]
    assert pairwise_auc(labels, probabilities) > compute_tenure_baseline_auc(
        holdout_rows
    )
    assert fmean(probabilities) == pytest.approx(fmean(labels), abs=0.02)


def test_resume_training_run(answer, sizes, baseline):
    stopped, resumed, stricter = attempts = answer
    assert column(attempts, "prepare_action") == ["ran", "reused", "reused"]
    assert column(attempts, "train_action") == ["stopped", "ran", "reused"]
    assert all(sizes.items() <= attempt.items() for attempt in attempts)
    assert stopped["auc"] is None and resumed["auc"] == stricter["auc"] > baseline
    assert column(attempts, "approved") == [
        None,
        resumed["auc"] > 0.7,
        resumed["auc"] > 0.85,
    ]


def test_fit_boosted_trees(answer, customers, baseline):
    trees = group_nodes_by_tree(answer)
    assert list(trees) == list(range(1, 101))
    for tree in trees.values():
        split_nodes = [
            node_no for node_no, node in tree.items() if node["feature"] is not None
        ]
        assert (
            set(tree)
            == {1, *(2 * node_no + side for node_no in split_nodes for side in (0, 1))}
            and max(tree) <= 63
        )

    rows = standardise_rows(customers.values(), customers.values())
    labels = column(rows, "churned")
    probabilities = list(map(logistic, margins(trees, rows)))
    assert log_loss(labels, probabilities) < 0.7 * log_loss(
        labels, [fmean(labels)] * len(labels)
    )
    assert pairwise_auc(labels, probabilities) > baseline


def test_model_roundtrip(answer, later):
    rows = answer
    assert sorted(column(rows, "row_id")) == list(later)
    assert column(rows, "probability_before") == column(rows, "probability_after")
    assert (
        pairwise_auc(
            [later[row["row_id"]]["churned"] for row in rows],
            column(rows, "probability_after"),
        )
        > 0.6
    )


def test_boosting_curve(answer, customers, sizes):
    curve = sorted(answer, key=lambda row: row["n_trees"])
    (best,) = [row for row in curve if row["is_best"]]
    labels = column(customers.values(), "churned")
    assert (
        column(curve, "n_trees") == list(range(1, 101))
        and sizes.items() <= best.items()
    )
    assert column(curve, "train_loss") == sorted(
        column(curve, "train_loss"), reverse=True
    )
    assert (
        best["test_loss"]
        == min(column(curve, "test_loss"))
        < log_loss(labels, [fmean(labels)] * len(labels))
    )


def test_hyperparameter_search(answer, sizes, baseline):
    rows = answer
    (best,) = [row for row in rows if row["is_best"] or row["test_auc"] is not None]
    assert (
        len(
            {
                (row["learning_rate"], row["max_depth"], row["n_estimators"])
                for row in rows
            }
        )
        == 8
    )
    assert len(set(column(rows, "valid_auc"))) == 8
    assert (
        best["valid_rows"]
        == math.ceil(sizes["train_rows"] / 5)
        == sizes["train_rows"] - best["train_rows"]
    )
    assert (
        best["valid_auc"] == max(column(rows, "valid_auc"))
        and best["test_auc"] > baseline
    )


def test_cross_validation(answer, customers):
    rows = answer
    assert sorted(column(rows, "row_id")) == list(customers)
    for fold_no in (1, 2, 3):
        fold = [
            customers[row["row_id"]] | row for row in rows if row["fold_no"] == fold_no
        ]
        assert sum(column(fold, "churned")) == pytest.approx(
            sum(column(rows, "churned")) / 3, abs=0.7
        )
        assert pairwise_auc(
            column(fold, "churned"), column(fold, "probability")
        ) > compute_tenure_baseline_auc(fold)


def test_market_models(answer, customers):
    results = {row["market"]: row for row in answer}
    assert {market: row["n_rows"] for market, row in results.items()} == Counter(
        column(customers.values(), "market")
    )
    for market, result in results.items():
        rows = [row for row in customers.values() if row["market"] == market]
        assert result["trained"] == (
            min(column(rows, "churned").count(label) for label in (0, 1)) >= 5
        )
        assert result["test_rows"] == (
            math.ceil(len(rows) / 5) if result["trained"] else None
        )
        assert result["approved"] == (result["trained"] and result["auc"] > 0.7)
        assert len(rows) < 2000 or result["auc"] > compute_tenure_baseline_auc(rows)


def test_daily_retraining(answer, folder):
    select_sql = f"SELECT {day('delivered_at')} AS day, (churn = 'Yes')::INT AS churned, tenure FROM records"
    delivered = records(
        run_sql(
            f"WITH {PARSED_LINES_CTE} {select_sql} WHERE churn IN ('Yes', 'No')", folder
        )
    )
    daily_results = answer
    assert column(daily_results, "run_date") == sorted(set(column(delivered, "day")))
    assert set(np.diff(column(daily_results, "version_no"))) == {1}
    for result in daily_results:
        rows = [row for row in delivered if row["day"] <= result["run_date"]]
        assert (result["n_rows"], result["test_rows"]) == (
            len(rows),
            math.ceil(len(rows) / 5),
        )
        assert result["status"] == "approved" and result[
            "auc"
        ] > compute_tenure_baseline_auc(rows)


def test_retrain_after_drift(answer, customers, later):
    results = {row["model_kind"]: row for row in answer}
    old = results["old"]
    retrained = results["retrained"]
    n_recent = len(labelled(later.values()))
    assert old["test_rows"] == retrained["test_rows"] == math.ceil(n_recent / 5)
    assert old["train_rows"] == len(customers)
    assert retrained["train_rows"] == len(customers) + n_recent - old["test_rows"]
    assert retrained["auc"] > old["auc"]


def test_drift_classifier(answer, folder, later):
    exports = [
        {row["row_id"]: row for row in load_clean_rows("subscribers", folder)},
        later,
    ]
    rows = answer
    charges = [
        exports[row["drifted"]][row["row_id"]]["monthly_charges"] or 0 for row in rows
    ]
    assert len(rows) == math.ceil(sum(map(len, exports)) / 5)
    assert pairwise_auc(
        column(rows, "drifted"), column(rows, "probability")
    ) > pairwise_auc(column(rows, "drifted"), charges)


def test_drift_triggered_retraining(answer, folder, later):
    endpoints = answer
    log = records(
        run_sql(
            "SELECT DISTINCT prediction_id, endpoint_id, served_at FROM prediction_log",
            folder,
        )
    )
    assert endpoints
    for result in endpoints:
        served_times = [
            row["served_at"]
            for row in log
            if row["endpoint_id"] == result["endpoint_id"]
        ]
        assert result["approved"] and result["auc"] > compute_tenure_baseline_auc(
            labelled(later.values())
        )
        assert result["model_id"] != result["previous_model_id"]
        assert result["n_rescored"] == sum(
            served_at >= result["alerted_at"] for served_at in served_times
        )


def test_refresh_saved_model_matches_row_by_row_tree_traversal(spark, awkward_dir):
    trees, rows = load_latest_model_and_recent_rows(awkward_dir)
    row_margins, expected = [0.0] * len(rows), {}
    for tree_no, tree in trees.items():
        row_leaves = [find_leaf(tree, row) for row in rows]
        for leaf in (
            node_no for node_no, node in tree.items() if node["feature"] is None
        ):
            probabilities = {
                i: logistic(row_margins[i])
                for i, node_no in enumerate(row_leaves)
                if node_no == leaf
            }
            residual = sum(rows[i]["churned"] - p for i, p in probabilities.items())
            leaf_value = (
                0.1 * residual / (sum(p * (1 - p) for p in probabilities.values()) + 1)
            )
            expected[tree_no, leaf] = (
                len(probabilities),
                pytest.approx(leaf_value, abs=1e-12),
            )
            for i in probabilities:
                row_margins[i] += leaf_value
    leaves = training.refresh_saved_model(spark, awkward_dir).collect()
    assert {
        (leaf.tree_no, leaf.node_no): (leaf.n_rows, leaf.new_value) for leaf in leaves
    } == expected


def test_permutation_importance_matches_python_reference(spark):
    folder = data_dir("sf0.001")
    rng = random.Random(0)
    trees, rows = load_latest_model_and_recent_rows(folder)
    labels = column(rows, "churned")
    used_features = {
        node["feature"] for tree in trees.values() for node in tree.values()
    }
    base_auc = pairwise_auc(labels, margins(trees, rows))

    def compute_auc_drop(name):
        permuted = [
            row | {name: source_row[name]}
            for row, source_row in zip(rows, rng.sample(rows, len(rows)))
        ]
        return base_auc - pairwise_auc(labels, margins(trees, permuted))

    results = records(scoring.permutation_importance(spark, folder))
    assert column(results, "column_name") == list(CUSTOMER_ROLES.features)
    assert results == records(scoring.permutation_importance(spark, folder))
    for name, result in zip(CUSTOMER_ROLES.features, results):
        expected = fmean(compute_auc_drop(name) for _ in range(5))
        assert result["base_auc"] == pytest.approx(base_auc)
        assert result["auc_drop"] == (
            pytest.approx(expected, abs=0.06) if name in used_features else 0
        )


def test_latest_model_queries_handle_missing_model(spark, empty_dir):
    assert training.refresh_saved_model(spark, empty_dir).isEmpty()
    assert (
        column(records(scoring.permutation_importance(spark, empty_dir)), "auc_drop")
        == [None] * 13
    )
