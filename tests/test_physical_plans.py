"""Tests for the physical plan properties that determine whether a query scales to large tables."""

import re

import pytest

from holdfast.queries import (
    evaluation,
    features,
    ingestion,
    monitoring,
    preparation,
    registry,
    scoring,
)
from tests.support import data_dir


@pytest.fixture
def plan_of(spark, capsys):
    def explain(query) -> str:
        query(spark, data_dir("sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain


def name_of(query) -> str:
    return query.__name__


@pytest.mark.parametrize(
    "query",
    [features.scale_drifted_export, features.instance_vectors, features.onehot_lenient],
    ids=name_of,
)
def test_encoding_uses_no_shuffle_or_python_udf(plan_of, query):
    assert not re.search("Exchange|Python", plan_of(query))


@pytest.mark.parametrize(
    "query", [scoring.top_risk_customers, registry.run_leaderboard], ids=name_of
)
def test_top_n_limit_is_applied_before_shuffle(plan_of, query):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(query))


@pytest.mark.parametrize(
    "query",
    [evaluation.auc_exact, evaluation.roc_curve, evaluation.gains_deciles],
    ids=name_of,
)
def test_scores_are_sorted_per_slice_without_single_partition(plan_of, query):
    plan = plan_of(query)
    assert "hashpartitioning(_slice" in plan and "SinglePartition" not in plan


@pytest.mark.parametrize(
    "query", [ingestion.request_check, monitoring.request_drift], ids=name_of
)
def test_request_body_is_parsed_once(plan_of, query):
    assert plan_of(query).count("format_string") == 1


@pytest.mark.parametrize(
    ("query", "wide_column"),
    [
        (ingestion.request_check, "body"),
        (monitoring.request_drift, "body"),
        (scoring.shadow_scoring, "handset"),
    ],
)
def test_deduplication_does_not_shuffle_wide_columns(plan_of, query, wide_column):
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan_of(query))
    assert shuffle_inputs and not any(
        f"{wide_column}#" in columns for columns in shuffle_inputs
    )


def test_prepared_rows_are_not_cleaned_again(plan_of):
    assert not re.search(
        "RLIKE|subscribers|Exchange", plan_of(preparation.prepare_splits)
    )


def test_drift_scan_prunes_unmonitored_columns(plan_of):
    (schema,) = re.findall(
        r"ReadSchema: struct<(.*)>", plan_of(monitoring.drift_vs_history)
    )
    assert re.findall(r"(\w+):", schema) == [
        "prediction_id",
        "endpoint_id",
        "served_at",
        "tenure",
        "monthly_charges",
    ]


def test_invalid_score_filters_are_pushed_down(plan_of):
    (filters,) = re.findall(
        r"PushedFilters: (.*)", plan_of(evaluation.classification_metrics)
    )
    assert "In(churned" in filters and "LessThanOrEqual(probability,1.0)" in filters


def test_shadow_models_share_one_python_udf_evaluation(plan_of):
    assert re.findall(r"\(\d+\) (\w+Python)", plan_of(scoring.shadow_scoring)) == [
        "ArrowEvalPython"
    ]
