"""Test queries that sample, approximate, split randomly or write JSON against row-by-row Python references."""

import json
import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from holdfast.columns import CUSTOMER_ROLES
from holdfast.operators import traffic
from holdfast.queries import evaluation, monitoring, preparation, scoring
from holdfast.queries.features_sql import INSTANCE_VECTORS
from holdfast.queries.monitoring_sql import DRIFT_MONITOR
from holdfast.queries.shared_sql import LOG_CTE, USABLE_SCORES_CTE, clean, day
from holdfast.sources.tables import read_table
from tests.awkward_tables import write_tables
from tests.support import at, data_dir, pairwise_auc, records, run_sql


@pytest.fixture(params=["sf0.01", "awkward"])
def folder(request, awkward_dir):
    return awkward_dir if request.param == "awkward" else data_dir(request.param)


@pytest.fixture
def log(folder):
    return records(
        run_sql(
            f"WITH {LOG_CTE} SELECT *, {day('served_at')} AS served_date FROM log",
            folder,
        )
    )


def group_rows(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def test_preprocessing_is_fitted_on_train_split_only(spark, folder):
    results = {
        row["row_id"]: row for row in records(preparation.prepare_splits(spark, folder))
    }
    rows = records(
        run_sql(
            f"SELECT * FROM {clean('subscribers')} WHERE churned IS NOT NULL", folder
        )
    )
    train = [row for row in rows if results[row["row_id"]]["split_name"] == "train"]
    assert (len(results), len(results) - len(train)) == (
        len(rows),
        math.ceil(len(rows) / 5),
    )

    expected = []
    for name in CUSTOMER_ROLES.numeric:
        values, train_values = (
            np.array([row[name] for row in source], float) for source in (rows, train)
        )
        expected.append((values - np.nanmean(train_values)) / np.nanstd(train_values))
    for name in CUSTOMER_ROLES.categories:
        categories = sorted(
            {row[name] for row in train}, key=lambda value: (value is None, value)
        )
        expected += [[row[name] == value for row in rows] for value in categories[1:]]
    actual = np.array([results[row["row_id"]]["features"] for row in rows], float)
    np.testing.assert_allclose(actual, np.transpose(expected), atol=1e-9)


def test_stratified_split_preserves_label_proportions(spark, folder):
    counts = Counter(
        (row.split_name, row.churned)
        for row in preparation.stratified_split(spark, folder).collect()
    )
    test_fraction = math.ceil(counts.total() / 5) / counts.total()
    assert counts["test", 0] + counts["test", 1] == math.ceil(counts.total() / 5)
    for label in (0, 1):
        assert (
            abs(
                counts["test", label]
                - (counts["test", label] + counts["train", label]) * test_fraction
            )
            <= 0.5
        )


def test_customer_split_holds_out_one_fifth_of_customers_without_overlap(
    spark, folder, as_if_large
):
    rows = preparation.customer_split(spark, folder).collect()
    customer_splits = defaultdict(set)
    for row in rows:
        customer_splits[row.row_id if row.customer_id is None else row.customer_id].add(
            row.split_name
        )
    n_test = math.ceil(len(customer_splits) / 5)
    assert Counter(map(tuple, customer_splits.values())) == {
        ("test",): n_test,
        ("train",): len(customer_splits) - n_test,
    }
    assert (
        len(rows)
        == run_sql(
            "SELECT * FROM subscribers WHERE churn IN ('Yes', 'No')", folder
        ).num_rows
    )


def test_scoring_requests_contain_all_vectors_in_order(spark, folder, as_if_large):
    requests = sorted(scoring.scoring_requests(spark, folder).collect())
    batches = [json.loads(request.body)["instances"] for request in requests]
    expected = records(run_sql(f"{INSTANCE_VECTORS} ORDER BY row_id", folder))
    assert [request.first_row_id for request in requests] == [
        row["row_id"] for row in expected[::100]
    ]
    assert [request.n_instances for request in requests] == [
        len(vectors) for vectors in batches
    ]
    actual = np.concatenate([np.array(vectors, float) for vectors in batches])
    np.testing.assert_allclose(
        actual, np.array([row["instance"] for row in expected], float), atol=1e-9
    )


def test_split_is_reproducible_per_seed_and_independent_across_seeds(spark, folder):
    results = preparation.split_seed_overlap(spark, folder).collect()
    assert len(results) == 2
    for result in results:
        expected_overlap = result.test_rows**2 / result.n_rows
        assert result.same_seed_rows == result.test_rows
        assert abs(result.other_seed_rows - expected_overlap) <= 4 * math.sqrt(
            expected_overlap
        )


def test_approximate_auc_tightly_bounds_exact_auc(spark, folder):
    runs = group_rows(
        records(run_sql(f"WITH {USABLE_SCORES_CTE} SELECT * FROM usable", folder)),
        "run_id",
    )
    results = evaluation.auc_approx(spark, folder).collect()
    assert {(result.run_id,): result.n_rows for result in results} == {
        run: len(rows) for run, rows in runs.items()
    }
    for result in results:
        labels, scores = (
            np.array([row[name] for row in runs[result.run_id,]])
            for name in ("churned", "probability")
        )
        gaps = abs(np.subtract.outer(scores[labels == 1], scores[labels == 0]))
        if gaps.size:
            assert (
                result.auc_low - 1e-9
                <= pairwise_auc(labels, scores)
                <= result.auc_high + 1e-9
            )
            assert (
                result.auc_low
                <= result.auc
                <= result.auc_high
                <= result.auc_low + (gaps < 0.001).mean() + 1e-9
            )
        else:
            assert (result.auc, result.auc_low, result.auc_high) == (None, None, None)


def test_each_endpoint_is_sampled_at_configured_rate(spark, folder, log):
    endpoints = records(
        run_sql("SELECT * FROM endpoints WHERE NOT isnan(sample_rate)", folder)
    )
    rates = {
        row["endpoint_id"]: min(max(row["sample_rate"], 0), 1) for row in endpoints
    }
    sampled = monitoring.traffic_sample(spark, folder).collect()
    assert len({row.prediction_id for row in sampled}) == len(sampled)
    for (endpoint_id,), rows in group_rows(log, "endpoint_id").items():
        rate = rates.get(endpoint_id, 1)
        applied_rates = [
            row.sample_rate for row in sampled if row.endpoint_id == endpoint_id
        ]
        assert set(applied_rates) <= {rate}
        assert abs(len(applied_rates) - rate * len(rows)) <= 4 * math.sqrt(
            len(rows) * rate * (1 - rate)
        )


def test_sampled_monitor_matches_exact_monitor_on_25_percent_sample(
    spark, folder, log, tmp_path
):
    sampled = records(
        traffic.sample(read_table(spark, folder, "prediction_log").distinct(), 0.25)
    )
    assert abs(len(sampled) - len(log) / 4) < 2 * math.sqrt(len(log))
    exact = records(
        run_sql(DRIFT_MONITOR, write_tables(tmp_path, {"prediction_log": sampled}))
    )
    expected = {
        (row["endpoint_id"], row["feature"], row["hour_start"]): (
            row["n_values"],
            pytest.approx(row["distance"]),
        )
        for row in exact
        if (row["hour_start"] - row["previous_start"]).total_seconds() == 3600
    }
    assert expected == {
        (row["endpoint_id"], row["feature"], row["hour_start"].replace(tzinfo=None)): (
            row["n_kept"],
            row["distance"],
        )
        for row in records(monitoring.sampled_drift_monitor(spark, folder))
    }


def test_approximate_quantiles_are_within_rank_tolerance(spark, folder, log):
    expected = defaultdict(list)
    for row in log:
        for feature in CUSTOMER_ROLES.numeric:
            if row[feature] is not None and math.isfinite(row[feature]):
                expected[row["endpoint_id"], row["served_date"], feature].append(
                    row[feature]
                )
    results = monitoring.feature_quantiles_approx(spark, folder).collect()
    assert {result[:3]: result.n_values for result in results} == {
        key: len(rows) for key, rows in expected.items()
    }
    for result in results:
        values = np.array(expected[result[:3]])
        tolerance = 0.002 * result.n_values + 1
        for name, q in traffic.QUANTILES.items():
            assert (
                sum(values < result[name]) - tolerance
                <= q * len(values)
                <= sum(values <= result[name]) + tolerance
            )


def test_approximate_distinct_customers_are_close_to_exact_counts(spark, folder, log):
    daily_rows = group_rows(
        [row for row in log if row["customer_id"] is not None],
        "endpoint_id",
        "served_date",
    )
    results = sorted(monitoring.distinct_customers_approx(spark, folder).collect())
    cumulative = defaultdict(set)
    assert [result[:2] for result in results] == sorted(daily_rows)
    for result in results:
        customers = {row["customer_id"] for row in daily_rows[result[:2]]}
        cumulative[result.endpoint_id] |= customers
        assert result[2:] == pytest.approx(
            (len(customers), len(cumulative[result.endpoint_id])), rel=0.03
        )


def test_large_distinct_estimates_are_independent_of_duplicates_and_partitioning(spark):
    customer_id = (F.col("id") % 100_000).cast("string")
    columns = {
        "endpoint_id": F.lit(1),
        "served_at": F.lit(at(0)),
        "customer_id": customer_id,
    }
    without_duplicates, with_duplicates = (
        traffic.daily_customers(
            spark.range(0, n_rows, 1, n_partitions).withColumns(columns)
        ).first()
        for n_rows, n_partitions in ((100_000, 1), (350_000, 7))
    )
    assert without_duplicates == with_duplicates
    assert without_duplicates.customers_day == pytest.approx(100_000, rel=0.03)
