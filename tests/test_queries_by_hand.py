"""Test queries on small synthetic inputs against hand-computed expected results."""

import math

import pytest

from holdfast.queries import evaluation, ingestion, monitoring, registry
from tests.awkward_tables import write_tables
from tests.support import at, records

# The Jensen-Shannon divergence between the distributions (1, 0) and (1/2, 1/2).
HALF_SHIFT_JS_DIVERGENCE = pytest.approx(1.5 - 0.75 * math.log2(3))


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(query, order_by, **tables):
        return [
            tuple(row.values())
            for row in records(
                query(spark, write_tables(tmp_path, tables)).orderBy(order_by)
            )
        ]

    return run_query


def make_rows(column_names, *rows):
    return [dict(zip(column_names.split(), row, strict=True)) for row in rows]


def traffic(column, *rows):
    """Build prediction log rows for endpoint 1 from (hour served, logging delay in hours, column value) tuples."""
    log_rows = (
        (key, 1, at(hour), at(hour + delay), value)
        for key, (hour, delay, value) in enumerate(rows)
    )
    return make_rows(
        f"prediction_id endpoint_id served_at logged_at {column}", *log_rows
    )


def test_drift_significance(answer):
    # Chi-square for (20, 0) vs. (10, 10), with expected counts 15 and 5 per hour: 2 * (25 / 15 + 25 / 5) = 40 / 3.
    # Chi-square for (10, 10) vs. (2, 0): 22 * (10 * 0 - 10 * 2) ** 2 / (20 * 2 * 12 * 10) = 11 / 6.
    log = traffic(
        "tenure", *[(0, 0, 1)] * 20, *[(1, 0, 1), (1, 0, 9)] * 10, *[(5, 0, 1)] * 2
    )
    assert answer(monitoring.drift_significance, "hour_start", prediction_log=log) == [
        (
            1,
            "tenure",
            at(1),
            20,
            20,
            HALF_SHIFT_JS_DIVERGENCE,
            pytest.approx(40 / 3),
            1,
            True,
        ),
        (
            1,
            "tenure",
            at(5),
            2,
            20,
            HALF_SHIFT_JS_DIVERGENCE,
            pytest.approx(11 / 6),
            1,
            False,
        ),
    ]


def test_late_traffic_backfill(answer):
    on_time = [(0, 0, 1), (1, 1, 9), (2, 0, 9), (3, 0, 1)]
    log = traffic("tenure", *on_time, (0, 2, 9), (1, 2, 1), (7, 2, 1))
    assert answer(
        monitoring.late_traffic_backfill, "hour_start", prediction_log=log + log[-1:]
    ) == [
        (1, "tenure", at(0), 1, None, None, "none"),
        (1, "tenure", at(1), 1, 1, 0, "withdrawn"),
        (1, "tenure", at(2), 0, 0, HALF_SHIFT_JS_DIVERGENCE, "raised"),
        (1, "tenure", at(7), 1, None, 0, "none"),
    ]


def test_run_status(answer):
    runs = make_rows(
        "run_id submitted_at", (1, at(2)), (2, at(2)), (3, at(26.5)), (4, at(3))
    )
    events = make_rows(
        "event_id run_id logged_at step_name kind",
        (1, 1, at(3), "prepare", "cached"),
        (3, 1, at(4), "train", "failed"),
        (3, 1, at(4), "train", "failed"),
        (2, 1, at(5), "train", "ended"),
        (4, 1, at(6), "evaluate", "ended"),
        (5, 2, at(3), "prepare", "ended"),
        (6, 2, at(4), "train", "started"),
        (7, 2, at(4), "train", "failed"),
        (8, 3, at(27), "prepare", "started"),
        (9, 99, at(3), "train", "failed"),
    )
    assert answer(
        registry.run_status, "run_id", training_runs=runs, run_events=events
    ) == [
        (1, "churn-run-20250303-020000", True, "succeeded", None, 1),
        (2, "churn-run-20250303-020000", True, "failed", "train", 1),
        (3, "churn-run-20250304-023000", False, "open", "prepare", 0),
        (4, "churn-run-20250303-030000", False, "waiting", "prepare", 0),
    ]


def test_stale_model_traffic(answer):
    registered = [
        (1, "a", 1, at(0)),
        (2, "a", 4, at(10)),
        (3, "a", 5, at(20)),
        (4, "A", 9, at(0)),
    ]
    versions = make_rows("model_id model_name version_no registered_at", *registered)
    log = traffic("model_id", (9, 0, 1), (10, 0, 1), (25, 0, 1), (19, 5, 2), (1, 0, 77))
    assert answer(
        registry.stale_model_traffic,
        "model_id",
        prediction_log=log + log[:2],
        model_versions=versions,
    ) == [
        (1, 1, 3, 2, 2, at(10)),
        (1, 2, 1, 0, 0, None),
        (1, 77, 1, None, None, None),
    ]


def test_challenger_comparison(answer):
    runs = make_rows("run_id model_name", (1, "a"), (2, "a"), (3, "b"))
    versions = make_rows(
        "model_id model_name version_no run_id", (1, "a", 1, 2), (2, "a", 2, 1)
    )
    champion = [(1, 1, 1, 0.9), (1, 2, 1, 0.4), (1, 3, 0, 0.6), (1, 4, 0, 0.1)]
    challenger = [
        (2, 1, 1, 0.5),
        (2, 2, 1, 0.8),
        (2, 3, 0, 0.5),
        (2, 4, 0, 0.2),
        (2, 5, 0, 0.99),
    ]
    scores = make_rows(
        "run_id row_id churned probability", *champion, *challenger, (3, 1, 1, 0.7)
    )
    tables = {
        "holdout_scores": scores,
        "training_runs": runs,
        "model_versions": versions,
    }
    assert answer(evaluation.challenger_comparison, "run_id", **tables) == [
        (2, 1, 4, 3.5 / 4, 3 / 4, 2, 1)
    ]


def test_encode_export_files(answer):
    # One-hot indices: 4 is rooms=10, 5 is plan="b", and 6 is a missing plan.
    first = [
        "rooms,tenure,monthly_charges,total_charges,plan",
        "10,1,5,,b",
        "2,3,NA,,10",
        "1,x,5,,a",
    ]
    second = ["tenure,monthly_charges,total_charges,rooms", ",5,,2.0"]
    lines = [
        (key, no, at(0), text)
        for key, file in enumerate([first, second])
        for no, text in enumerate(file, 1)
    ]
    export_lines = make_rows("file_id line_no delivered_at line_text", *lines)
    assert answer(
        ingestion.encode_export_files, ["file_id", "line_no"], export_lines=export_lines
    ) == [
        (0, 2, [-1, 0, 0], [4, 5], 6),
        (0, 3, [1, None, 0], [], 6),
        (1, 2, [None, 0, 0], [6], 6),
    ]
